"""Incrementally update account scores from the event and CI feeds between Monday batch runs."""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.functions.skew import detect_hot_groups
from callsheet.functions.times import utc_midnight
from callsheet.operators import scoring
from callsheet.operators.run_windows import RunWindows
from callsheet.run_calendar import DATA_CUTOFF, LATEST_RUN
from callsheet.session import run_concurrently
from callsheet.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from callsheet.sources.weights import Weights
from callsheet.streaming.changes import EventHistory, IncrementalDeduplicator
from callsheet.streaming.feeds import FeedJob, increment_counts

_COUNT_SCHEMA = "organization_id string, behavior string, times bigint"


def union_feeds(events: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Union the event and CI feeds so they share a checkpoint. Either feed may run ahead of the other."""
    return events.unionByName(pipelines, allowMissingColumns=True)


class LiveScores(FeedJob):
    """Maintain the scores and quadrants of all eligible accounts for one run date.

    Each batch applies its inserts and retractions to the stored counts per account and behaviour. Quadrants are
    relative, so all accounts are then re-ranked from those counts without rescanning the events.
    """

    schema = (
        "organization_id string, n_users bigint, pipelines_run bigint, event_usage_points bigint, usage_score double, "
        "buying_score bigint, intent_score double, quadrant string"
    )
    keys = ("organization_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        organizations: DataFrame,
        users: DataFrame,
        weights: Weights,
        run_date: date = LATEST_RUN,
        cutoff: date = DATA_CUTOFF,
    ) -> None:
        super().__init__(spark, folder)
        self.accounts = materialize(scoring.eligible_accounts(organizations, users))
        self.run_accounts = self.accounts.withColumn("run_date", F.lit(run_date))
        self.is_crowded = detect_hot_groups(self.run_accounts, ["run_date"]) is not None
        self.weights = weights
        self.run_date = run_date
        self.windows = RunWindows((run_date,))
        self.events = EventHistory(spark, folder, users, cutoff)
        self.pipelines = IncrementalDeduplicator(spark, folder, "ci_pipelines")
        self.counts = KeyedTable(
            spark, f"{folder}/counts", _COUNT_SCHEMA, ["organization_id", "behavior"]
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        increment_counts(self.counts, version, self._count_changes(batch_df, version))
        actions = self.counts.read(before=version + 1).withColumn(
            "occurred_at", utc_midnight(self.run_date)
        )
        activity = scoring.account_activity(
            self.accounts, actions, self.weights.account_behaviors, self.windows
        )
        scores = scoring.score_accounts(activity, self.weights)
        if self.is_crowded:
            # Materialize first: ranking takes multiple passes when there are too many accounts for one task.
            scores = materialize(scores.drop("counts", "last_seen"))
        self.table.replace(
            version, scoring.rank_accounts(scores, sized_by=self.run_accounts)
        )

    def _take_in(self, batch_df: DataFrame, version: int) -> list[DataFrame]:
        """Ingest a batch of raw rows and return the changes to trusted events and CI runs.

        Each feed takes multiple passes, and Spark would read every column of both feeds' files on each pass. To avoid
        that, the required columns are read once and temporarily persisted to executor disk.
        """
        columns = dict.fromkeys([*self.events.copies.columns, *self.pipelines.columns])
        raw_df = batch_df.select(*columns).persist(StorageLevel.DISK_ONLY)
        try:
            # Populate the cache eagerly so the two concurrent jobs do not both try to compute it.
            raw_df.select("event_id").write.save(format="noop", mode="append")
            return run_concurrently(
                self.spark,
                lambda: self.events.changes(
                    raw_df.where(F.isnotnull("event_id")), version
                ),
                lambda: self.pipelines.merge(
                    raw_df.where(F.isnotnull("pipeline_id")), version
                ),
            )
        finally:
            raw_df.unpersist()

    def _count_changes(self, batch_df: DataFrame, version: int) -> DataFrame:
        events, ci_runs = self._take_in(batch_df, version)
        return (
            scoring.union_account_actions(
                events, ci_runs, times=F.when(F.col(TOMBSTONE_COLUMN), -1).otherwise(1)
            )
            .where(self.windows.spans("occurred_at"))
            .groupBy(*self.counts.keys)
            .agg(F.sum("times").alias("times"))
            .where(F.col("times") != 0)
        )
