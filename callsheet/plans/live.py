"""Streaming jobs that keep tables up to date between weekly batch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.errors import Refused
from callsheet.plans.marts import Marts
from callsheet.run_calendar import LATEST_RUN, DateLike
from callsheet.sources.warehouse import Warehouse
from callsheet.streaming.agent_runs import LiveRuns
from callsheet.streaming.events import BuyingSignals, CleanEvents, EventQuality
from callsheet.streaming.feeds import FeedJob, read_feed, read_outcome_feed
from callsheet.streaming.outcomes import LatestOutcomes
from callsheet.streaming.scores import LiveScores, union_feeds

_EVENT_JOBS = {
    "clean_events": CleanEvents,
    "buying_signals": BuyingSignals,
    "event_quality": EventQuality,
}
LIVE_TABLES = (*_EVENT_JOBS, "latest_outcomes", "org_scores", "agent_runs")
_DATED_TABLES = ("clean_events", "event_quality", "org_scores")


def build_job_and_stream(
    marts: Marts,
    table: str,
    feeds_dir: str,
    table_dir: str,
    files_per_batch: int | None = None,
) -> tuple[FeedJob, DataFrame]:
    """Return the job that maintains a live table in ``table_dir`` and its input stream. ``marts`` supplies static tables."""
    spark = marts.spark

    def read_stream(source: str) -> DataFrame:
        return read_feed(spark, f"{feeds_dir}/{source}", source, files_per_batch)

    if table in _EVENT_JOBS:
        return _EVENT_JOBS[table](
            spark, table_dir, marts.users, marts.cutoff
        ), read_stream("product_events")
    if table == "latest_outcomes":
        return LatestOutcomes(spark, table_dir), read_outcome_feed(
            spark, f"{feeds_dir}/call_outcomes", files_per_batch
        )
    if table == "agent_runs":
        return LiveRuns(spark, table_dir), read_stream("run_logs")
    if table == "org_scores":
        static_inputs = (marts.organization_dimension, marts.users, marts.weights)
        job = LiveScores(
            spark, table_dir, *static_inputs, marts.latest_run, marts.cutoff
        )
        return job, union_feeds(
            read_stream("product_events"), read_stream("ci_pipelines")
        )
    raise Refused(f"the live tables are {', '.join(LIVE_TABLES)}")


def follow(
    spark: SparkSession,
    data_dir: str,
    table: str,
    feeds_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
    run_date: DateLike = LATEST_RUN,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from ``<feeds_dir>/<input table>`` into a live table and return the table.

    The job resumes from its checkpoint and runs a micro-batch every ``trigger_interval``. Without an interval, it
    processes the available data and stops. The run date sets the scoring window and the cutoff, so tables that depend
    on them are rebuilt for each run date.
    """
    marts = Marts(spark, data_dir, [run_date])
    relative_path = f"{table}/{marts.latest_run}" if table in _DATED_TABLES else table
    table_dir = f"{Warehouse(spark, out_dir).root}/live/{relative_path}"
    job, stream_df = build_job_and_stream(
        marts, table, feeds_dir, table_dir, files_per_batch
    )
    job.start(stream_df, trigger_interval).awaitTermination()
    return job.table.read()
