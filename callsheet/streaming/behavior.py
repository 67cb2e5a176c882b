"""Incrementally update the user behaviour mart from event batches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet import files
from callsheet.functions.frames import fits_broadcast, materialize, scratch_scope
from callsheet.operators.behavior import (
    COUNT_COLUMNS,
    event_count_merge_exprs,
    join_user_event_counts,
)
from callsheet.run_calendar import DATA_CUTOFF
from callsheet.session import run_concurrently
from callsheet.sources.keyed_table import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    build_key_range_filter,
)
from callsheet.streaming.changes import EventHistory
from callsheet.vocabulary import EVENT_NAMES

_USER_COUNTS_SCHEMA = (
    "user_id string, first_event_at timestamp, last_event_at timestamp, "
    + ", ".join(f"{column} bigint" for column in COUNT_COLUMNS)
)
_EVENT_TIME_SCHEMA = (
    "user_id string, at timestamp, delivery int, event_name string, times bigint"
)


def _aggregate_user_deltas(event_deltas: DataFrame) -> DataFrame:
    """Return each affected user's count deltas and the time ranges of their changed and retracted events."""
    delta = F.col("times")
    retracted_at = F.when(F.col("times") < 0, F.col("at"))
    count_exprs = {
        name: F.sum(F.when(F.col("event_name") == name, delta).otherwise(0))
        for name in EVENT_NAMES
    }
    return event_deltas.groupBy("user_id").agg(
        F.min("at").alias("first_event_at"),
        F.max("at").alias("last_event_at"),
        F.min(retracted_at).alias("first_lost"),
        F.max(retracted_at).alias("last_lost"),
        *[expr.alias(f"{name}_count") for name, expr in count_exprs.items()],
    )


class IncrementalBehavior:
    """Maintain the user behaviour mart in ``folder``. Results do not depend on batch order or boundaries."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        cutoff: date = DATA_CUTOFF,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.users = users
        self.history = EventHistory(spark, folder, users, cutoff)
        self.tallies = KeyedTable(
            spark, f"{folder}/table", _USER_COUNTS_SCHEMA, ["user_id"]
        )
        # Net count of clean events added or retracted per timestamp, batch and event name, sorted by user.
        delta_keys = ["user_id", "at", "delivery", "event_name"]
        self.moments = KeyedTable(
            spark, f"{folder}/moments", _EVENT_TIME_SCHEMA, delta_keys
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Merge raw events, upserting only the affected users. Redelivered rows have no effect."""
        version = self.tallies.next_version()
        with scratch_scope(self.spark):
            # An event that is valid both before and after this batch nets to zero.
            event_deltas = (
                self.history.changes(batch_df, version)
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id", "event_name", F.col("event_timestamp").alias("at"))
                .agg(
                    F.sum(F.when(F.col(TOMBSTONE_COLUMN), -1).otherwise(1)).alias(
                        "times"
                    ),
                    F.lit(version).alias("delivery"),
                )
                .where(F.col("times") != 0)
            )
            user_deltas = materialize(
                _aggregate_user_deltas(self.moments.upsert(version, event_deltas))
            )
            merged_df, no_retractions = run_concurrently(
                self.spark,
                lambda: self._add_changes(user_deltas, version),
                user_deltas.where(F.col("first_lost").isNotNull()).isEmpty,
            )
            self.tallies.upsert(
                version,
                merged_df if no_retractions else self._renew_spans(merged_df, version),
            )

    def _add_changes(self, user_deltas: DataFrame, version: int) -> DataFrame:
        """Add deltas to affected users' stored counts, setting ``is_stale`` if a first or last event was retracted."""
        in_range_df = self.tallies.read(
            version,
            within=build_key_range_filter(user_deltas, "user_id") if version else None,
        )
        existing_df = in_range_df.join(
            user_deltas.select("user_id"), "user_id", "left_semi"
        )
        is_stale = (F.min("first_lost") == F.min("first_event_at")) | (
            F.max("last_lost") == F.max("last_event_at")
        )
        combined_df = user_deltas.unionByName(existing_df, allowMissingColumns=True)
        return combined_df.groupBy("user_id").agg(
            *event_count_merge_exprs(), is_stale.eqNullSafe(True).alias("is_stale")
        )

    def _renew_spans(self, merged_df: DataFrame, version: int) -> DataFrame:
        """Recompute first and last event times for stale users. Unlike counts, min and max cannot be retracted.

        The few stale users are materialized first, so Spark knows their size and can avoid shuffling ``moments``.
        """
        merged_df = materialize(merged_df)
        stale_df = materialize(
            merged_df.where(F.col("is_stale")).drop("first_event_at", "last_event_at")
        )
        stale_user_ids = stale_df.select("user_id")
        time_ranges = (
            self.moments.read(
                version + 1,
                matching=stale_user_ids,
                crowded=not fits_broadcast(stale_user_ids),
            )
            .groupBy("user_id", "at")
            .agg(F.sum("times").alias("times"))
            .where(F.col("times") > 0)
            .groupBy("user_id")
            .agg(
                F.min("at").alias("first_event_at"), F.max("at").alias("last_event_at")
            )
        )
        return merged_df.where(~F.col("is_stale")).unionByName(
            stale_df.join(time_ranges, "user_id", "left")
        )

    def catch_up(self, batches: Mapping[str, DataFrame]) -> DataFrame:
        """Apply each named batch that has no completion marker, then return the mart."""
        for name, batch_df in batches.items():
            marker_path = f"{self.folder}/applied/{quote(name, safe='')}"
            if not files.exists(self.spark, marker_path):
                self.apply(batch_df)
                files.write_text(self.spark, marker_path, "")
        return self.read()

    def read(self) -> DataFrame:
        return join_user_event_counts(self.users, self.tallies.read())
