"""Jobs that build the event and behaviour marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators import cleaning
from callsheet.plans.marts import Marts
from callsheet.run_calendar import DATA_CUTOFF, DateLike
from callsheet.sources.warehouse import Warehouse


def clean_events(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = DATA_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the clean event mart with deduplicated, known events before the cutoff, dropping one-time event repeats."""
    return Warehouse(spark, out_dir).replace(
        "clean_events", Marts(spark, data_dir, cutoff=cutoff).clean_events
    )


def flag_events(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DATA_CUTOFF
) -> DataFrame:
    """Return all deduplicated events, flagged with any reasons for exclusion from the clean event mart."""
    marts = Marts(spark, data_dir, cutoff=cutoff)
    return cleaning.flag_events(
        marts.staged("product_events"),
        marts.users,
        marts.cutoff,
        marts.raw("product_events"),
    )


def user_behavior(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = DATA_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the mart of event totals and behaviour counts per user, including users with no events."""
    return Warehouse(spark, out_dir).replace(
        "user_behavior", Marts(spark, data_dir, cutoff=cutoff).user_behavior
    )


def org_behavior(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = DATA_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the mart of headcount, event totals and behaviour counts per organization, including empty ones."""
    return Warehouse(spark, out_dir).replace(
        "org_behavior", Marts(spark, data_dir, cutoff=cutoff).org_behavior
    )
