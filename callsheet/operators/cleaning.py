"""Validate and deduplicate staged events.

An event is valid if its name is a tracked behaviour, its timestamp is before the cutoff, and it does not duplicate a
one-time event of the same user. Deduplication needs the full history, so do not filter by a scoring window first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.ranking import with_row_number
from callsheet.functions.times import utc_midnight
from callsheet.run_calendar import DATA_CUTOFF
from callsheet.vocabulary import EVENT_NAMES, ONE_TIME_EVENTS

TRUSTED_COLUMNS = (
    "event_id",
    "user_id",
    "organization_id",
    "organization_was_filled",
    "event_name",
    "event_timestamp",
)
USER_EVENT_KEYS = ["user_id", "event_name"]


def has_valid_name() -> Column:
    return F.col("event_name").isin(*EVENT_NAMES)


def is_one_time() -> Column:
    return F.col("event_name").isin(*ONE_TIME_EVENTS)


def is_before(cutoff: date) -> Column:
    return F.col("event_timestamp") < utc_midnight(cutoff)


def _needs_org_lookup() -> Column:
    """Match events with no organization. Null user IDs are excluded because they would skew the join."""
    return F.col("organization_id").isNull() & F.col("user_id").isNotNull()


def _needs_dedup_or_lookup() -> Column:
    return is_one_time() | _needs_org_lookup()


def _flag_missing_organization(events: DataFrame) -> DataFrame:
    return events.withColumn("organization_was_filled", F.isnull("organization_id"))


def _join_user_organization(events: DataFrame, users: DataFrame) -> DataFrame:
    """Look up missing organizations in ``users``. Adaptive query execution handles user skew in this small subset."""
    user_orgs = users.select("user_id", F.col("organization_id").alias("home"))
    joined = _flag_missing_organization(events).join(user_orgs, "user_id", "left")
    return joined.withColumn(
        "organization_id", F.coalesce("organization_id", "home")
    ).drop("home")


def fill_organization(events: DataFrame, users: DataFrame) -> DataFrame:
    """Fill a null ``organization_id`` with the user's organization. Only those events are shuffled for the join."""
    filled = _join_user_organization(events.where(_needs_org_lookup()), users)
    return _flag_missing_organization(events.where(~_needs_org_lookup())).unionByName(
        filled
    )


def trusted_events(
    events: DataFrame,
    users: DataFrame,
    cutoff: date = DATA_CUTOFF,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Return valid, deduplicated events with missing organizations filled.

    Most events need neither a user lookup nor deduplication, and skip the shuffle. For the rest, an aggregation keeps
    each user's first occurrence of a one-time event, which avoids sorting user histories. The ``apart_by`` columns
    extend the deduplication key, so each of their groups is cleaned independently.
    """
    valid_events = events.where(has_valid_name() & is_before(cutoff))
    repeatable_event_id = F.when(~is_one_time(), F.col("event_id")).alias("own_group")
    deduplicated = (
        valid_events.where(_needs_dedup_or_lookup())
        .groupBy(*USER_EVENT_KEYS, *apart_by, repeatable_event_id)
        .agg(
            F.min(F.struct("event_timestamp", "event_id", "organization_id")).alias(
                "first"
            )
        )
        .select(*USER_EVENT_KEYS, *apart_by, "first.*")
    )
    return (
        _flag_missing_organization(valid_events.where(~_needs_dedup_or_lookup()))
        .select(*TRUSTED_COLUMNS, *apart_by)
        .unionByName(_join_user_organization(deduplicated, users))
    )


def select_relevant_events(
    events: DataFrame, event_names: Sequence[str], in_period: Column
) -> DataFrame:
    """Prune staged events to the rows and columns that ``trusted_events`` needs for a period.

    One-time events are kept from the full history. Event IDs dominate the data size, so they are kept only where
    needed as tie-breakers.
    """
    relevant_events = events.where(
        F.col("event_name").isin(*event_names) & (in_period | is_one_time())
    )
    tie_breaker = F.when(_needs_dedup_or_lookup(), F.col("event_id")).alias("event_id")
    return relevant_events.select(
        tie_breaker, "user_id", "organization_id", "event_name", "event_timestamp"
    )


def add_occurrence_number(
    events: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add ``user_event_occurrence``: 1 for the first time a user did something, 2 for the second, and so on."""
    order_by = [F.asc_nulls_last("event_timestamp"), "event_id"]
    return with_row_number(
        events, "user_event_occurrence", USER_EVENT_KEYS, order_by, sized_by
    )


def clean_events(
    events: DataFrame,
    users: DataFrame,
    cutoff: date = DATA_CUTOFF,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Build the clean event mart. Dropped rows sort after retained rows, so it is safe to number after filtering."""
    return add_occurrence_number(trusted_events(events, users, cutoff), sized_by)


def flag_events(
    events: DataFrame,
    users: DataFrame,
    cutoff: date = DATA_CUTOFF,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return all staged events, with a flag for each rule that could exclude them from the clean mart."""
    return add_occurrence_number(fill_organization(events, users), sized_by).select(
        "event_id",
        "user_id",
        "organization_id",
        "organization_was_filled",
        "event_name",
        has_valid_name().alias("is_valid_event_name"),
        "event_timestamp",
        is_before(cutoff).alias("is_within_data_period"),
        "project_id",
        "plan_type",
        "country",
        "device_type",
        "source",
        "user_event_occurrence",
        (is_one_time() & (F.col("user_event_occurrence") > 1)).alias(
            "is_repeat_of_one_time_event"
        ),
    )
