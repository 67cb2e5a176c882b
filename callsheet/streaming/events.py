"""Streaming jobs that consume the raw product event feed."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.functions.skew import lookup
from callsheet.functions.times import utc_day
from callsheet.operators.cleaning import has_valid_name, is_before
from callsheet.operators.staging import apply_types
from callsheet.run_calendar import DATA_CUTOFF
from callsheet.sources.keyed_table import KeyedTable, build_key_range_filter
from callsheet.streaming.changes import EventHistory
from callsheet.streaming.feeds import FeedJob, increment_counts


class EventFeedJob(FeedJob):
    """Base class for jobs that consume raw events. ``users`` is a static table of user_id and organization_id."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        cutoff: date = DATA_CUTOFF,
    ) -> None:
        super().__init__(spark, folder)
        self.users = users
        self.cutoff = cutoff


class CleanEvents(EventFeedJob):
    """Maintain the clean event mart. Occurrence numbers are omitted because late events would shift them."""

    schema = (
        "event_id string, user_id string, organization_id string, organization_was_filled boolean, event_name string, "
        "event_timestamp timestamp"
    )
    keys = ("event_id",)

    @cached_property
    def history(self) -> EventHistory:
        return EventHistory(self.spark, self.folder, self.users, self.cutoff)

    def merge(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(version, self.history.changes(batch_df, version))


class EventQuality(EventFeedJob):
    """Maintain daily counts of the data quality issues in the raw feed that cleaning must handle."""

    schema = "event_day string, row_count bigint, missing_org bigint, bad_user bigint, bad_name bigint, after_cutoff bigint"
    keys = ("event_day",)

    def merge(self, batch_df: DataFrame, version: int) -> None:
        event_day = F.coalesce(
            utc_day("event_timestamp").cast("string"), F.lit("unknown")
        ).alias("event_day")
        metrics = {
            "row_count": F.count("*"),
            "missing_org": F.count_if(F.isnull("organization_id")),
            "bad_name": F.count_if(~has_valid_name().eqNullSafe(True)),
            "after_cutoff": F.count_if(~is_before(self.cutoff)),
        }
        # Pre-aggregate to one row per user and day so high-volume users do not skew the join.
        increments = (
            apply_types("product_events", batch_df)
            .groupBy(event_day, "user_id")
            .agg(*[expr.alias(name) for name, expr in metrics.items()])
            .join(
                self.users.select("user_id", F.lit(True).alias("is_known")),
                "user_id",
                "left",
            )
            .withColumn(
                "bad_user", F.when(F.col("is_known"), 0).otherwise(F.col("row_count"))
            )
            .groupBy("event_day")
            .agg(*[F.sum(name).alias(name) for name in (*metrics, "bad_user")])
        )
        increment_counts(self.table, version, increments)


class BuyingSignals(EventFeedJob):
    """Aggregate daily pricing visits and trial starts per account, so Sales can see them between Monday runs.

    No cutoff applies, and late rows are counted. The streaming query is stateless: deduplication uses a date-keyed
    table with one row per visit or user rather than a set per account. Each batch reads only the dates it covers.
    """

    schema = (
        "organization_id string, signal_date date, pricing_visits bigint, trial_users bigint, people bigint, "
        "first_at timestamp, last_at timestamp"
    )
    keys = ("signal_date", "organization_id")

    @cached_property
    def counted(self) -> KeyedTable:
        schema = (
            "signal_date date, organization_id string, counter string, thing string"
        )
        return KeyedTable(
            self.spark,
            f"{self.folder}/counted",
            schema,
            [*self.keys, "counter", "thing"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        buying_events = stream_df.where(
            F.col("event_name").isin("visit_pricing", "start_trial")
        )
        return apply_types("product_events", buying_events).dropna(
            subset="event_timestamp"
        )

    def signals(self, batch_df: DataFrame) -> DataFrame:
        """Return events with their date and account, using a skew-aware lookup for high-volume service users."""
        is_missing_org = F.col("organization_id").isNull()
        user_orgs = self.users.select("user_id", "organization_id")
        filled_df = lookup(
            batch_df.where(is_missing_org).drop("organization_id"),
            user_orgs,
            ["user_id"],
            "inner",
        )
        signal_date = utc_day("event_timestamp").alias("signal_date")
        events = batch_df.unionByName(filled_df).where(~is_missing_org)
        return events.select(
            signal_date,
            "organization_id",
            "event_id",
            "user_id",
            "event_name",
            "event_timestamp",
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        signals = materialize(self.signals(batch_df))
        id_exprs = {
            "pricing_visits": F.when(
                F.col("event_name") == "visit_pricing", F.col("event_id")
            ),
            "trial_users": F.when(
                F.col("event_name") == "start_trial", F.col("user_id")
            ),
            "people": F.col("user_id"),
        }
        id_structs = [
            F.struct(F.lit(name).alias("counter"), expr.alias("thing"))
            for name, expr in id_exprs.items()
        ]
        batch_ids = signals.select(*self.keys, F.inline(F.array(*id_structs)))
        date_filter = build_key_range_filter(signals, "signal_date")
        seen_ids = self.counted.read(version, within=date_filter)
        new_ids = self.counted.upsert(
            version,
            batch_ids.dropna()
            .distinct()
            .join(seen_ids, batch_ids.columns, "left_anti"),
        )

        increments = new_ids.select(
            *self.keys,
            *[(F.col("counter") == name).cast("long").alias(name) for name in id_exprs],
        )
        timestamps = signals.select(
            *self.keys,
            *[F.col("event_timestamp").alias(name) for name in ("first_at", "last_at")],
        )
        merged_df = (
            self.table.read(version, within=date_filter)
            .unionByName(increments, allowMissingColumns=True)
            .unionByName(
                timestamps.withColumn("touched", F.lit(True)), allowMissingColumns=True
            )
            .groupBy(*self.keys)
            .agg(
                *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in id_exprs],
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max("touched").alias("touched"),
            )
        )
        self.table.upsert(version, merged_df.where(F.col("touched")))
