"""Streaming job that consumes the call outcome log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsheet.operators.outcomes import get_latest_outcomes
from callsheet.operators.staging import stage_outcomes
from callsheet.streaming.feeds import FeedJob
from callsheet.vocabulary import ACCOUNT_RUN_KEY


class LatestOutcomes(FeedJob):
    """Maintain the latest outcome per account and run. An older row that arrives late only increments the count."""

    schema = (
        "organization_id string, run_date date, outcome_id string, outcome string, logged_at_utc timestamp, "
        "n_times_logged bigint"
    )
    keys = ACCOUNT_RUN_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_outcomes(stage_outcomes(stream_df))
