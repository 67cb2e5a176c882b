"""Single-pass aggregation over the trailing windows of multiple run dates."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import typed_literal, total
from callsheet.functions.times import utc_midnight, utc_day
from callsheet.run_calendar import WINDOW_DAYS, daily_runs

ONE_DAY = timedelta(days=1)
# Spark's whole-stage codegen only handles aggregates of up to 100 columns, including grouping keys.
_MAX_TOTALS_PER_ROW = 90


@dataclass(frozen=True)
class RunWindows:
    """Trailing windows of ``days`` UTC days, each ending on its run date (inclusive)."""

    run_dates: tuple[date, ...]
    days: int = WINDOW_DAYS

    @property
    def _edges(self) -> list[date]:
        """Sorted window boundaries: inclusive start dates and exclusive end dates."""
        end_dates = {run_date + ONE_DAY for run_date in self.run_dates}
        return sorted(
            end_dates | {end_date - timedelta(days=self.days) for end_date in end_dates}
        )

    def spans(self, time: str) -> Column:
        """Return whether a timestamp falls between the start of the first window and the end of the last."""
        boundaries = self._edges
        return (F.col(time) >= utc_midnight(boundaries[0])) & (
            F.col(time) < utc_midnight(boundaries[-1])
        )

    def totals(
        self,
        entities: DataFrame,
        facts: DataFrame,
        key: str,
        time: str,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
    ) -> DataFrame:
        """Return one row per entity and run date with the window's sums (0 if there are no facts) and maxima.

        Facts are pre-aggregated by entity and interval between consecutive window boundaries, then rolled up per run.
        This avoids skew from high-volume entities, and extra runs do not shuffle more facts. A small number of runs
        is aggregated in one wide row per entity; otherwise the intervals are exploded by run date.
        """
        agg_exprs = [F.sum(value).alias(name) for name, value in sums.items()]
        agg_exprs += [F.max(value).alias(name) for name, value in maxima.items()]
        facts = facts.where(self.spans(time))
        exploded_run_dates = F.explode(typed_literal(self.run_dates, "array<date>"))
        if len(self.run_dates) == 1:
            joined = entities.join(facts.groupBy(key).agg(*agg_exprs), key, "left")
            return joined.fillna(0, list(sums)).withColumn(
                "run_date", exploded_run_dates
            )

        interval_aggs = facts.groupBy(
            key, self._stretch_start(time).alias("stretch")
        ).agg(*agg_exprs)
        joined = entities.join(interval_aggs, key, "left")

        def build_run_aggs(run_date: Column) -> list[Column]:
            in_window = F.datediff(run_date, "stretch").between(0, self.days - 1)
            return [
                *[total(F.when(in_window, F.col(name))).alias(name) for name in sums],
                *[F.max(F.when(in_window, F.col(name))).alias(name) for name in maxima],
            ]

        if len(self.run_dates) * len(agg_exprs) > _MAX_TOTALS_PER_ROW:
            exploded = joined.withColumn("run_date", exploded_run_dates)
            return exploded.groupBy(*entities.columns, "run_date").agg(
                *build_run_aggs(F.col("run_date"))
            )
        run_structs = [
            F.struct(F.lit(day).alias("run_date"), *build_run_aggs(F.lit(day)))
            for day in self.run_dates
        ]
        wide_aggs = joined.groupBy(*entities.columns).agg(
            F.array(*run_structs).alias("runs")
        )
        return wide_aggs.select(*entities.columns, F.inline("runs"))

    def _stretch_start(self, time: str) -> Column:
        bounds = self._edges
        starts = [
            bounds[bisect_right(bounds, day) - 1]
            for day in daily_runs(bounds[0], bounds[-1])
        ]
        return F.get(
            typed_literal(starts, "array<date>"),
            F.datediff(utc_day(time), F.lit(bounds[0])),
        )
