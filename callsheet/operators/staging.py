"""Staging: deduplicate and cast raw records. Orphans and unexpected values are retained for the data quality checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import with_pushdown_barrier, total
from callsheet.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_instant,
    parse_int,
)
from callsheet.functions.repeats import DuplicateKeyBitmap
from callsheet.functions.skew import lookup
from callsheet.functions.text import SPACE_SEPARATORS, null_if_empty, strip
from callsheet.functions.times import seconds_between
from callsheet.sources.tables import get_key_column

# Parsers for the string columns cast during staging. Each table's first entry is its record creation timestamp.
TYPED_COLUMNS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "organizations": {"created_at": parse_instant, "is_active": parse_boolean},
    "org_users": {"created_at": parse_instant},
    "product_events": {"event_timestamp": parse_instant},
    "ci_projects": {"created_at": parse_instant},
    "ci_pipelines": {"created_at": parse_instant, "updated_at": parse_instant},
    "ci_workflows": {"created_at": parse_instant, "duration_seconds": parse_int},
    "ci_jobs": {
        "started_at": parse_instant,
        "stopped_at": parse_instant,
        "duration_seconds": parse_int,
    },
}

# The primary deduplication sort key for the two exports that contain duplicates. The row with the lowest value is kept.
DEDUP_PREFERENCE = {
    "product_events": lambda: F.isnull("project_id"),
    "ci_pipelines": lambda: F.col("created_at"),
}

# The leading columns of those exports. Later columns only break ties between duplicates that match on these, so a job
# that needs only these can prune the rest before the shuffle and still get the same values.
CORE_COLUMNS = {
    "product_events": (
        "event_id",
        "user_id",
        "organization_id",
        "event_name",
        "event_timestamp",
        "project_id",
    ),
    "ci_pipelines": ("pipeline_id", "project_id", "organization_id", "created_at"),
}


def get_time_column(table: str) -> str:
    return next(iter(TYPED_COLUMNS[table]))


def dedup_sort_key(table: str, columns: list[str]) -> Column:
    """Build a struct that orders duplicates by ``DEDUP_PREFERENCE``, then by each raw non-key column, nulls last."""
    preference = DEDUP_PREFERENCE[table]()
    fields = [
        preference.isNull().alias("_no_preference"),
        preference.alias("_preference"),
    ]
    for column in columns:
        if column != get_key_column(table):
            fields += [F.isnull(column).alias(f"_no_{column}"), column]
    return F.struct(*fields)


def drop_copies(table: str, raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows by key. Uses an aggregation instead of a window to reduce duplicates before the shuffle."""
    if table not in DEDUP_PREFERENCE:
        return raw
    key_column = get_key_column(table)
    deduplicated = raw.groupBy(key_column).agg(
        F.min(dedup_sort_key(table, raw.columns)).alias("kept")
    )
    return deduplicated.select(
        *[
            column if column == key_column else f"kept.{column}"
            for column in raw.columns
        ]
    )


def drop_sparse_duplicates(table: str, raw: DataFrame) -> DataFrame:
    """Deduplicate like ``drop_copies``, but sort and shuffle only the rows that may have duplicates.

    Intended for jobs that write the result: it costs an eager pass over the keys, plus two scans per evaluation.
    """
    duplicate_keys = DuplicateKeyBitmap(raw, get_key_column(table))
    return duplicate_keys.unmarked(raw).unionByName(
        drop_copies(table, duplicate_keys.marked(raw))
    )


def apply_types(table: str, raw: DataFrame) -> DataFrame:
    parsers = TYPED_COLUMNS[table]
    parsed_columns = {
        column: parse(F.col(column))
        for column, parse in parsers.items()
        if column in raw.columns
    }
    if table in DEDUP_PREFERENCE:
        # Nearly every job filters these two tables by timestamp.
        raw = with_pushdown_barrier(
            raw, get_time_column(table), parsed_columns.pop(get_time_column(table))
        )
    return raw.withColumns(parsed_columns)


def repair_job_durations(jobs: DataFrame) -> DataFrame:
    """Recompute durations from start and stop times. The recorded values are often wrong, but are kept for reference."""
    computed_duration = F.rint(seconds_between("started_at", "stopped_at")).cast(
        "bigint"
    )
    renamed = jobs.withColumnRenamed("duration_seconds", "duration_seconds_recorded")
    return renamed.withColumn("duration_seconds", computed_duration)


def stage_table(table: str, raw: DataFrame) -> DataFrame:
    """Stage any of the seven product tables."""
    staged = apply_types(table, drop_copies(table, raw))
    return repair_job_durations(staged) if table == "ci_jobs" else staged


def clean_log_field(name: str) -> Column:
    """Trim a field of the manually maintained outcome log. Empty input becomes null, as CSV treats the two alike."""
    return strip(null_if_empty(F.col(name)), SPACE_SEPARATORS)


def is_test_call() -> Column:
    return F.lower(clean_log_field("is_test")).eqNullSafe("true")


def stage_outcomes(raw: DataFrame) -> DataFrame:
    """Parse the outcome log into typed columns, retaining test rows, corrections and invalid outcomes."""
    return raw.select(
        clean_log_field("outcome_id").alias("outcome_id"),
        parse_instant(clean_log_field("logged_at_utc")).alias("logged_at_utc"),
        clean_log_field("organization_id").alias("organization_id"),
        parse_date(clean_log_field("run_date")).alias("run_date"),
        F.lower(clean_log_field("outcome")).alias("outcome"),
        null_if_empty(clean_log_field("note")).alias("note"),
        is_test_call().alias("is_test"),
        clean_log_field("logged_by").alias("logged_by"),
    )


def user_dimension(users: DataFrame, organizations: DataFrame) -> DataFrame:
    """Enrich staged users with their organization's current plan."""
    plans = organizations.select(
        "organization_id", F.col("plan_type").alias("organization_plan_type")
    )
    return lookup(users, plans, ["organization_id"]).select(
        *users.columns, "organization_plan_type"
    )


def staging_summary(table: str, raw: DataFrame) -> DataFrame:
    """Return a one-row summary of a table: raw and staged row counts, unparseable value count and timestamp range."""
    parse_failure_count = sum(
        (F.isnotnull(column) & parse(F.col(column)).isNull()).cast("int")
        for column, parse in TYPED_COLUMNS[table].items()
    )
    timestamp = parse_instant(F.col(get_time_column(table)))
    staged_metrics = drop_copies(table, raw).select(
        F.lit(1).alias("staged_row"),
        parse_failure_count.alias("unreadable"),
        timestamp.alias("time"),
    )
    row_metrics = staged_metrics.unionByName(
        raw.select(F.lit(1).alias("raw_row")), allowMissingColumns=True
    )
    return row_metrics.select(
        F.lit(table).alias("table_name"),
        total("raw_row").alias("raw_rows"),
        total("staged_row").alias("staged_rows"),
        total("unreadable").alias("unreadable_values"),
        F.min("time").alias("first_at"),
        F.max("time").alias("last_at"),
    )
