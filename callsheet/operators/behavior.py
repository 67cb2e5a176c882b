"""All-time event aggregates per user and per organization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.vocabulary import EVENT_NAMES

COUNT_COLUMNS = [f"{name}_count" for name in EVENT_NAMES]


def count_users_by_org(users: DataFrame, output_col: str) -> DataFrame:
    return users.groupBy("organization_id").agg(F.count("*").alias(output_col))


def aggregate_events(events: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's first and last event timestamps and a count per behaviour, in a single pass."""
    return events.groupBy(*keys).agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        *[
            F.count_if(F.col("event_name") == name).alias(f"{name}_count")
            for name in EVENT_NAMES
        ],
    )


def event_count_merge_exprs() -> list[Column]:
    """Return the expressions that merge partial event aggregates."""
    return [
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        *[F.sum(column).alias(column) for column in COUNT_COLUMNS],
    ]


def _select_behavior_columns(event_counts: DataFrame, *leading_cols: str) -> DataFrame:
    """Select the mart columns, deriving totals from the counts to avoid a distinct aggregation."""
    return event_counts.fillna(0).select(
        *leading_cols,
        sum(map(F.col, COUNT_COLUMNS)).alias("total_events"),
        sum(F.least(column, F.lit(1)) for column in COUNT_COLUMNS).alias(
            "distinct_event_types"
        ),
        "first_event_at",
        "last_event_at",
        *COUNT_COLUMNS,
    )


def join_user_event_counts(users: DataFrame, event_counts: DataFrame) -> DataFrame:
    """Build the user behaviour mart from per-user event counts. Users without events get zero counts."""
    joined = users.select("user_id", "organization_id").join(
        event_counts, "user_id", "left"
    )
    return _select_behavior_columns(joined, "user_id", "organization_id")


def user_behavior(users: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate clean events to one row per user, regardless of each event's ``organization_id``."""
    return join_user_event_counts(users, aggregate_events(events, "user_id"))


def org_behavior(
    organizations: DataFrame, users: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate events by their own ``organization_id`` to one row per organization, including empty ones."""
    return build_org_behavior(organizations, users, aggregate_member_events(events))


def aggregate_member_events(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by organization and user. Both behaviour marts can be rolled up from the result."""
    return aggregate_events(events, "organization_id", "user_id")


def aggregate_counts_by_user(member_counts: DataFrame) -> DataFrame:
    return member_counts.groupBy("user_id").agg(*event_count_merge_exprs())


def build_org_behavior(
    organizations: DataFrame, users: DataFrame, member_counts: DataFrame
) -> DataFrame:
    """Build the organization behaviour mart from per-member event counts."""
    org_counts = member_counts.groupBy("organization_id").agg(
        F.count("user_id").alias("users_with_events"), *event_count_merge_exprs()
    )
    joined = (
        organizations.select("organization_id")
        .join(count_users_by_org(users, "total_users"), "organization_id", "left")
        .join(org_counts, "organization_id", "left")
    )
    return _select_behavior_columns(
        joined, "organization_id", "total_users", "users_with_events"
    )
