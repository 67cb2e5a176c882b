"""Convert batches of raw rows into change records for staged and cleaned data.

Late rows can invalidate earlier results: a higher-priority duplicate replaces the stored record, and an earlier signup
replaces the current one. Each change is therefore either an insert or a retraction flagged with ``_deleted``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators import staging
from callsheet.operators.cleaning import USER_EVENT_KEYS, is_one_time, trusted_events
from callsheet.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from callsheet.sources.tables import get_key_column, build_string_schema

_EVENT_SCHEMA = "user_id string, event_name string, event_id string, organization_id string, event_timestamp timestamp"


class IncrementalDeduplicator:
    """Keep the highest-priority record per event or CI run. Each batch reads only stored ID ranges around its IDs."""

    def __init__(self, spark: SparkSession, folder: str, table_name: str) -> None:
        self.source = table_name
        self.columns = list(staging.CORE_COLUMNS[table_name])
        self.stored = KeyedTable(
            spark,
            f"{folder}/{table_name}",
            build_string_schema(self.columns),
            self.columns,
        )

    def merge(self, raw_df: DataFrame, version: int) -> DataFrame:
        """Deduplicate and upsert raw rows, returning typed change records. Redelivered rows have no effect.

        Most rows have a new, unique ID and are written directly, without a shuffle.
        """
        key = get_key_column(self.source)
        sort_key = staging.dedup_sort_key(self.source, self.columns)
        raw_df = raw_df.select(*self.columns)
        existing_df, duplicate_keys = self.stored.read_contested(version, raw_df)
        resolved_df = (
            duplicate_keys.marked(raw_df)
            .select(key, sort_key.alias("copy"))
            .unionByName(
                existing_df.select(
                    key, sort_key.alias("copy"), sort_key.alias("holder")
                ),
                allowMissingColumns=True,
            )
            .groupBy(key)
            .agg(F.min("copy").alias("winner"), F.min("holder").alias("holder"))
            .where(~F.col("winner").eqNullSafe(F.col("holder")))
        )
        change_pair = F.array(
            F.struct(
                F.col("winner").alias("copy"), F.lit(False).alias(TOMBSTONE_COLUMN)
            ),
            F.struct(
                F.col("holder").alias("copy"), F.lit(True).alias(TOMBSTONE_COLUMN)
            ),
        )
        changes_df = (
            resolved_df.select(key, F.inline(change_pair))
            .where(F.col("copy").isNotNull())
            .select(key, "copy.*", TOMBSTONE_COLUMN)
        )
        unique_df = duplicate_keys.unmarked(raw_df).withColumn(
            TOMBSTONE_COLUMN, F.lit(False)
        )
        upserted_df = self.stored.upsert(
            version, unique_df.unionByName(changes_df.select(*unique_df.columns))
        )
        return staging.apply_types(self.source, upserted_df)


class EventHistory:
    """State for incremental event cleaning: all events by ID, plus the small set of one-time events by user."""

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, cutoff: date
    ) -> None:
        self.users = users
        self.cutoff = cutoff
        self.copies = IncrementalDeduplicator(spark, folder, "product_events")
        self.one_time = KeyedTable(
            spark,
            f"{folder}/one_time_events",
            _EVENT_SCHEMA,
            [*USER_EVENT_KEYS, "event_id"],
        )

    def changes(self, raw_df: DataFrame, version: int) -> DataFrame:
        """Ingest raw events and return the resulting changes to trusted events.

        Applies the batch cleaning rules to the before and after states of the changed events and of other candidates
        for the same one-time event. An event valid in both states appears as both a retraction and an insert.
        """
        changes_df = self.copies.merge(raw_df, version).select(
            *self.one_time.columns, TOMBSTONE_COLUMN
        )
        one_time_changes = self.one_time.upsert(
            version, changes_df.where(is_one_time())
        )
        existing_df = self.one_time.read(
            version, matching=one_time_changes.select(*USER_EVENT_KEYS), crowded=True
        )
        # A candidate unchanged by this batch has a null tombstone flag, so it exists both before and after.
        existed_before = F.coalesce(F.max(TOMBSTONE_COLUMN), F.lit(True))
        exists_after = ~F.min(TOMBSTONE_COLUMN).eqNullSafe(True)
        candidates_df = (
            existing_df.unionByName(one_time_changes, allowMissingColumns=True)
            .groupBy(*self.one_time.columns)
            .agg(existed_before.alias("was_there"), exists_after.alias("is_there"))
            .withColumn(TOMBSTONE_COLUMN, F.explode(F.lit([True, False])))
            .where(
                F.when(F.col(TOMBSTONE_COLUMN), F.col("was_there")).otherwise(
                    F.col("is_there")
                )
            )
            .select(*changes_df.columns)
        )
        events = changes_df.where(~is_one_time()).unionByName(candidates_df)
        return trusted_events(
            events, self.users, self.cutoff, apart_by=[TOMBSTONE_COLUMN]
        )
