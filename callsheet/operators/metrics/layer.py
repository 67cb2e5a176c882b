"""Execute metric requests by filtering, joining and aggregating each mart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property, partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.errors import Refused
from callsheet.functions.frames import (
    all_of,
    materialize_in_small_tasks,
    create_literal_df,
)
from callsheet.functions.skew import lookup
from callsheet.functions.times import utc_day
from callsheet.operators.metrics import catalog
from callsheet.operators.metrics.catalog import Subject
from callsheet.operators.metrics.requests import (
    DEFAULT_GRANULARITY,
    Filter,
    MetricRequest,
)
from callsheet.run_calendar import resolve_run_date
from callsheet.vocabulary import ACCOUNT_RUN_KEY


class MartSource(Protocol):
    """A source that exposes the five metric marts as attributes, either computed or read from storage."""

    @property
    def run_dates(self) -> Sequence[date]: ...

    def events_around(self, since: date | None, until: date | None) -> DataFrame: ...


class MetricLayer:
    """Query interface over the marts. Output columns use member names, prefixed with the subject on a collision."""

    def __init__(self, marts: MartSource) -> None:
        self.marts = marts

    @cached_property
    def latest_run(self) -> date:
        return resolve_run_date(None, self.marts.run_dates)

    def query(self, request: MetricRequest) -> DataFrame:
        """Execute a request and return one row per group.

        A request pinned to the latest run adds a ``pinned_run_date`` column. A request with a limit adds each row's
        ``position`` and a ``truncated`` flag.
        """
        measures = [name for name in request.members if catalog.is_measure(name)]
        having = [
            f.holds_for(F.col(_column_alias(f.member)))
            for f in request.filters
            if f.member in measures
        ]
        result_df = self._aggregate(request, measures).where(all_of(having))
        result_df = result_df.select(
            *map(_column_alias, [*request.groups, *request.measures])
        )
        if request.limit is not None:
            result_df = _sort_and_limit(result_df, request)
        return self._presented(result_df, request)

    def query_segments(
        self, measures: Sequence[str], segments: Mapping[str, Sequence[Filter]]
    ) -> DataFrame:
        """Compute event measures for each segment (a named list of filters) in a single scan of the events."""
        request = MetricRequest(
            measures, filters=[f for filters in segments.values() for f in filters]
        )
        segment_mask = F.concat(
            *[
                F.when(_passes(filters), "1").otherwise("0")
                for filters in segments.values()
            ]
        )
        labels = [
            F.when(F.substring("cell", pos, 1) == "1", label)
            for pos, label in enumerate(segments, 1)
        ]
        counts_df = _count_overlapping_groups(
            self._events(request), measures, segment_mask, labels
        )
        segments_df = create_literal_df(
            counts_df.sparkSession,
            [{"label": label} for label in segments],
            "label string",
        )
        result_df = _fill_null_counts(
            segments_df.join(counts_df, "label", "left"), measures
        )
        return self._presented(result_df.withColumnRenamed("label", "segment"), request)

    def query_grains(
        self, measures: Sequence[str], time_dimension: str, granularities: Sequence[str]
    ) -> DataFrame:
        """Compute event measures as a time series at several granularities in a single scan of the events."""
        request = MetricRequest(
            measures, time_dimension=time_dimension, granularity="day"
        )
        grain_requests = [
            replace(request, granularity=granularity) for granularity in granularities
        ]
        periods = [
            F.struct(
                F.lit(req.granularity).alias("granularity"),
                _truncate_to_period(F.col("cell"), req).alias("period_start"),
            )
            for req in grain_requests
        ]
        counts_df = _count_overlapping_groups(
            self._events(request),
            measures,
            _group_by_column(time_dimension, request),
            periods,
        )
        return self._presented(
            counts_df.select("label.*", *map(_column_alias, measures)), request
        )

    def _mart(self, subject: Subject, request: MetricRequest) -> DataFrame:
        if subject is catalog.EVENTS:
            time_filters = [
                f for f in request.filters if f.member == "events.event_timestamp"
            ]
            since = max(
                (f.first_day for f in time_filters if f.first_day), default=None
            )
            until = min((f.last_day for f in time_filters if f.last_day), default=None)
            return self.marts.events_around(since, until)
        mart_df = getattr(self.marts, subject.mart)
        return (
            mart_df.where(F.col("run_date") == self.latest_run)
            if request.is_pinned
            else mart_df
        )

    def _events(self, request: MetricRequest) -> DataFrame:
        if request.subjects != [catalog.EVENTS] or any(
            catalog.is_measure(f.member) for f in request.filters
        ):
            raise Refused(
                "a batch takes event measures, and filters on event dimensions"
            )
        return self.marts.events_around(None, None)

    def _aggregate(self, request: MetricRequest, measures: Sequence[str]) -> DataFrame:
        """Aggregate each mart at its own grain, then merge the results, so join fan-out cannot inflate a measure."""
        group_cols = list(map(_column_alias, request.groups))
        if not measures:
            finest_grain_subject = max(
                request.subjects, key=lambda subject: subject.rows_per_account != "one"
            )
            return (
                self._rows(finest_grain_subject, request).select(*group_cols).distinct()
            )
        aggregated_dfs = [
            self._rows(subject, request)
            .groupBy(*group_cols)
            .agg(*map(_measure_column, subject_measures))
            for subject in request.subjects
            if (subject_measures := _filter_by_subject(subject, measures))
        ]
        if len(aggregated_dfs) == 1:
            return aggregated_dfs[0]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), aggregated_dfs
        )
        merged_df = union_df.groupBy(*group_cols).agg(
            *[F.max(alias).alias(alias) for alias in map(_column_alias, measures)]
        )
        return _fill_null_counts(merged_df, measures)

    def _rows(self, subject: Subject, request: MetricRequest) -> DataFrame:
        """Return the mart's rows that match all dimension filters, once for each group they belong to."""
        group_cols, filters = _get_groups_and_filters(subject, request)
        df = (
            self._mart(subject, request)
            .where(_passes(filters))
            .select("*", *group_cols)
        )
        for other in request.subjects:
            group_cols, filters = _get_groups_and_filters(other, request)
            if other is subject or not (group_cols or filters):
                continue
            passes_filters = _passes(filters).eqNullSafe(True).alias("_passes")
            mart_df = self._mart(other, request)
            dimension_df = mart_df.select(*ACCOUNT_RUN_KEY, *group_cols, passes_filters)
            dimension_df = (
                dimension_df
                if other.rows_per_account == "one"
                else dimension_df.distinct()
            )
            if subject.rows_per_account == "many":
                df = lookup(df, dimension_df, ACCOUNT_RUN_KEY)
            elif other.rows_per_account == "many" and group_cols:
                # A left outer join can only split skewed keys on its left side, so the skewed mart must go there.
                unmatched_df = df.join(
                    mart_df.select(*ACCOUNT_RUN_KEY).distinct(),
                    ACCOUNT_RUN_KEY,
                    "left_anti",
                )
                df = lookup(
                    dimension_df, df, ACCOUNT_RUN_KEY, "inner", mart_df
                ).unionByName(unmatched_df, allowMissingColumns=True)
            else:
                df = df.join(dimension_df, ACCOUNT_RUN_KEY, "left")
            keep_unmatched = F.lit(all(f.passes_null for f in filters))
            df = df.where(F.coalesce("_passes", keep_unmatched)).drop("_passes")
        return df

    def _presented(self, result_df: DataFrame, request: MetricRequest) -> DataFrame:
        output_members = [
            name for name in request.members if _column_alias(name) in result_df.columns
        ]
        name_counts = Counter(catalog.member(name).name for name in output_members)
        renames = {
            _column_alias(name): catalog.member(name).name
            for name in output_members
            if name_counts[catalog.member(name).name] == 1
        }
        result_df = result_df.withColumnsRenamed(renames)
        return (
            result_df.withColumn("pinned_run_date", F.lit(self.latest_run))
            if request.is_pinned
            else result_df
        )


def _column_alias(name: str) -> str:
    return name.replace(".", "_")


def _filter_by_subject(subject: Subject, names: Sequence[str]) -> list[str]:
    return [name for name in names if catalog.subject_of(name) is subject]


def _measure_column(name: str) -> Column:
    return catalog.member(name).aggregate().alias(_column_alias(name))


def _fill_null_counts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.fillna(
        0, [_column_alias(name) for name in measures if catalog.member(name).is_count]
    )


def _dimension_column(name: str) -> Column:
    return catalog.member(name).value()


def _group_by_column(name: str, request: MetricRequest) -> Column:
    """Return a dimension's column, truncating the time dimension to its UTC period start. Weeks start on Monday."""
    if name != request.time_dimension:
        return _dimension_column(name)
    return _truncate_to_period(
        (
            utc_day(_dimension_column(name))
            if catalog.member(name).data_type == "timestamp"
            else _dimension_column(name)
        ),
        request,
    )


def _truncate_to_period(date_col: Column, request: MetricRequest) -> Column:
    granularity = request.granularity or DEFAULT_GRANULARITY
    return date_col if granularity == "day" else F.trunc(date_col, granularity)


def _passes(filters: Sequence[Filter]) -> Column:
    return all_of(f.holds_for(_dimension_column(f.member)) for f in filters)


def _get_groups_and_filters(
    subject: Subject, request: MetricRequest
) -> tuple[list[Column], list[Filter]]:
    """Return the request's grouping columns and dimension filters that belong to ``subject``."""
    group_cols = [
        _group_by_column(name, request).alias(_column_alias(name))
        for name in _filter_by_subject(subject, request.groups)
    ]
    dimensions = [
        name
        for name in _filter_by_subject(subject, request.members)
        if not catalog.is_measure(name)
    ]
    return group_cols, [f for f in request.filters if f.member in dimensions]


def _count_overlapping_groups(
    df: DataFrame, measures: Sequence[str], group_key: Column, labels: Sequence[Column]
) -> DataFrame:
    """Count rows and distinct values per ``label``. A row's labels all derive from ``group_key``, aliased ``cell``.

    Rows are pre-aggregated by group key and counted value, then repartitioned by value before the labels are
    exploded, so the exploded rows are never shuffled. They are held in memory, so tasks are kept small.
    """
    distinct_cols = {name: catalog.member(name).distinct_column for name in measures}
    values = [
        (F.col(column) if column else F.lit(None)).cast("string")
        for column in distinct_cols.values()
    ]
    measure_structs = [
        F.struct(F.lit(index).alias("counter"), value.alias("value"))
        for index, value in enumerate(values)
    ]
    value_counts_df = (
        df.select(group_key.alias("cell"), *filter(None, distinct_cols.values()))
        .select("cell", F.inline(F.array(*measure_structs)))
        .groupBy("counter", "value", "cell")
        .agg(F.count("*").alias("rows"))
        .repartition("counter", "value")
        .withColumn("label", F.explode(F.array(*labels)))
        .where(F.col("label").isNotNull())
        .groupBy("counter", "value", "label")
        .agg(F.sum("rows").alias("rows"))
    )
    count_exprs = []
    for index, (name, column) in enumerate(distinct_cols.items()):
        matches_measure = F.col("counter") == index
        count_expr = (
            F.count(F.when(matches_measure, F.col("value")))
            if column
            else F.sum(F.when(matches_measure, F.col("rows")))
        )
        count_exprs.append(count_expr.alias(_column_alias(name)))
    return materialize_in_small_tasks(
        value_counts_df.groupBy("label").agg(*count_exprs)
    )


def _sort_and_limit(df: DataFrame, request: MetricRequest) -> DataFrame:
    """Sort, limit and number the rows, breaking ties by the grouping columns. The limit bounds ``collect_list``."""
    default_order = (
        [request.time_dimension]
        if request.time_dimension
        else [f"-{name}" for name in request.measures[:1]]
    )
    sort_cols = [
        (
            F.desc_nulls_last(_column_alias(name[1:]))
            if name.startswith("-")
            else F.asc_nulls_last(_column_alias(name))
        )
        for name in [*(request.order or default_order), *request.groups]
    ]
    limited_df = df.orderBy(*sort_cols).limit(request.limit)
    indexed_df = limited_df.select(
        F.struct(F.monotonically_increasing_id(), F.struct("*").alias("row")).alias(
            "ranked"
        )
    )
    return (
        indexed_df.agg(F.sort_array(F.collect_list("ranked")).alias("rows"))
        .select(
            F.posexplode("rows.row"),
            (F.size("rows") >= request.limit).alias("truncated"),
        )
        .select(
            "col.*", (F.col("pos").cast("bigint") + 1).alias("position"), "truncated"
        )
    )
