"""Catalog of queryable measures and dimensions, named ``<subject>.<member>``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from difflib import get_close_matches
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsheet.errors import Refused
from callsheet.functions.frames import all_of


@dataclass(frozen=True)
class Measure:
    """An aggregate over one mart. On empty input, counts return 0 and other measures return null.

    ``aggregate`` is a callable because building a Column requires an active SparkSession.
    """

    name: str
    aggregate: Callable[[], Column]
    description: str
    is_count: bool = False
    distinct_column: str | None = None


def _count_measure(name: str, description: str, *flag_columns: str) -> Measure:
    """Build a measure that counts rows where all the given boolean columns are true."""
    return Measure(
        name,
        lambda: F.count_if(all_of(map(F.col, flag_columns))),
        description,
        is_count=True,
    )


def _distinct_count_measure(name: str, description: str, column: str) -> Measure:
    return Measure(
        name,
        lambda: F.count_distinct(column),
        description,
        is_count=True,
        distinct_column=column,
    )


@dataclass(frozen=True)
class Dimension:
    """A field to group or filter by: ``columns`` concatenated with ``|``, or by default the mart column ``name``."""

    name: str
    data_type: str
    description: str
    columns: tuple[str, ...] = ()

    def value(self) -> Column:
        first, *rest = self.columns or (self.name,)
        return (
            F.concat(first, *[part for column in rest for part in (F.lit("|"), column)])
            if rest
            else F.col(first)
        )

    @property
    def is_time(self) -> bool:
        return self.data_type in ("date", "timestamp")


@dataclass(frozen=True)
class Subject:
    """A mart's measures and dimensions. Subjects that set ``rows_per_account`` can be combined in one request."""

    name: str
    mart: str
    measures: tuple[Measure, ...]
    dimensions: tuple[Dimension, ...]
    is_snapshot: bool = True
    rows_per_account: Literal["one", "few", "many"] | None = None


_ORGANIZATION = Dimension("organization_id", "string", "The organization.")
_RUN_DATE = Dimension(
    "run_date", "date", "The run; its scores cover the 90 days that end on this day."
)
_ACCOUNT_RUN_KEY = Dimension(
    "org_run_key", "string", "Organization and run.", ("organization_id", "run_date")
)
_PLAN = Dimension(
    "plan_type", "string", "The plan the organization was on when it was scored."
)
_QUADRANT = Dimension(
    "quadrant", "string", "The box: pqa, heavy_user, tyre_kicker or not_now."
)
_IS_PQA = Dimension(
    "is_pqa",
    "boolean",
    "Whether the organization is in the top third on both usage and buying.",
)

ORG_SCORES = Subject(
    name="org_scores",
    mart="org_scores",
    rows_per_account="one",
    measures=(
        _count_measure(
            "eligible_orgs",
            "Scored organizations: active and below the enterprise plan.",
        ),
        _count_measure("pqa_count", "Product-qualified accounts.", "is_pqa"),
        Measure(
            "pqa_share",
            lambda: F.avg(F.col("is_pqa").cast("int")),
            "PQAs over scored organizations.",
        ),
        Measure(
            "total_pipelines_run",
            lambda: F.sum("pipelines_run"),
            "CI runs inside the scoring window.",
        ),
        Measure(
            "avg_usage_score",
            lambda: F.avg("usage_score"),
            "Mean usage score, zeros included.",
        ),
        Measure(
            "avg_buying_score",
            lambda: F.avg("buying_score"),
            "Mean buying score, zeros included.",
        ),
    ),
    dimensions=(
        _ACCOUNT_RUN_KEY,
        _ORGANIZATION,
        _RUN_DATE,
        _QUADRANT,
        _IS_PQA,
        _PLAN,
        Dimension("contact_user_id", "string", "Whom Sales should ask for."),
        Dimension("n_users", "double", "Headcount."),
        Dimension("pipelines_run", "double", "CI runs inside the scoring window."),
        Dimension(
            "usage_score", "double", "Weighted CI runs plus usage points per user."
        ),
        Dimension("buying_score", "double", "Points from pricing visits and trials."),
        Dimension(
            "intent_score", "double", "Usage plus buying; it only orders the list."
        ),
        Dimension(
            "usage_pct_rank",
            "double",
            "Share of the other organizations with a lower usage score.",
        ),
        Dimension(
            "buying_pct_rank",
            "double",
            "Share of the other organizations with a lower buying score.",
        ),
        Dimension("score_version", "string", "Version of the scoring rules."),
    ),
)

USER_SCORES = Subject(
    name="user_scores",
    mart="user_scores",
    rows_per_account="many",
    measures=(
        _count_measure("user_count", "Scored users, whatever their organization."),
        _count_measure(
            "contact_count", "Users who are their organization's contact.", "is_contact"
        ),
        Measure(
            "avg_user_intent_score",
            lambda: F.avg("intent_score"),
            "Mean user score, zeros included.",
        ),
    ),
    dimensions=(
        Dimension("user_run_key", "string", "User and run.", ("user_id", "run_date")),
        Dimension("user_id", "string", "The user."),
        _ORGANIZATION,
        _RUN_DATE,
        Dimension(
            "user_usage_score", "double", "The user's usage points.", ("usage_score",)
        ),
        Dimension(
            "user_buying_score",
            "double",
            "The user's buying points.",
            ("buying_score",),
        ),
        Dimension(
            "user_intent_score",
            "double",
            "The user's usage plus buying points.",
            ("intent_score",),
        ),
        Dimension(
            "rank_in_org", "double", "Place among the organization's users, from 1."
        ),
        Dimension("is_contact", "boolean", "Whether Sales should ask for this user."),
        Dimension("last_event_at", "timestamp", "The user's last scored event."),
    ),
)

SIGNAL_REASONS = Subject(
    name="signal_reasons",
    mart="signal_reasons",
    rows_per_account="few",
    measures=(
        _count_measure(
            "signal_rows", "Pairs of organization and signal, zeros included."
        ),
        _count_measure(
            "reason_count", "Signals given to Sales as a reason.", "is_reason"
        ),
    ),
    dimensions=(
        Dimension(
            "signal_row_key",
            "string",
            "Organization, run and signal.",
            ("organization_id", "run_date", "signal"),
        ),
        _ORGANIZATION,
        _RUN_DATE,
        Dimension(
            "signal", "string", "A behaviour that counts towards the account score."
        ),
        Dimension(
            "family", "string", "The axis the signal counts on: usage or buying."
        ),
        Dimension("weight", "double", "Points per occurrence."),
        Dimension("event_count", "double", "Occurrences inside the scoring window."),
        Dimension("points", "double", "What the signal adds to the score."),
        Dimension(
            "pct_rank",
            "double",
            "Share of the other organizations with fewer points on this signal.",
        ),
        Dimension(
            "standout_rank",
            "double",
            "Place among the organization's signals; 1 stands out most.",
        ),
        Dimension("is_reason", "boolean", "Whether the signal is given as a reason."),
        Dimension(
            "reason_rank",
            "double",
            "Place among the organization's reasons, if it is one.",
        ),
        Dimension(
            "reason_text", "string", "The reason as Sales reads it, if it is one."
        ),
        Dimension(
            "last_seen_at",
            "timestamp",
            "The last occurrence inside the scoring window.",
        ),
    ),
)

OUTCOMES = Subject(
    name="outcomes",
    mart="org_outcomes",
    measures=(
        _count_measure("scored_orgs", "Scored organizations, called or not."),
        _count_measure("pqa_orgs", "Organizations on the call list.", "is_pqa"),
        _count_measure(
            "called_orgs", "Organizations with a real logged outcome.", "was_called"
        ),
        _count_measure(
            "called_pqas",
            "Listed organizations that were called.",
            "is_pqa",
            "was_called",
        ),
        _count_measure(
            "reached_orgs",
            "Called organizations where somebody replied.",
            "was_reached",
        ),
        _count_measure(
            "meetings_booked", "Organizations that booked a meeting.", "meeting_booked"
        ),
        Measure(
            "meeting_rate",
            lambda: F.try_divide(
                F.count_if("meeting_booked"), F.count_if("was_called")
            ),
            "Meetings over called organizations; null without calls.",
        ),
    ),
    dimensions=(
        _ACCOUNT_RUN_KEY,
        _ORGANIZATION,
        _RUN_DATE,
        _PLAN,
        _QUADRANT,
        _IS_PQA,
        Dimension("outcome", "string", "The last real outcome logged, or not_called."),
        Dimension("was_called", "boolean", "Whether a real outcome was logged."),
        Dimension(
            "meeting_booked", "boolean", "Whether that outcome is a booked meeting."
        ),
        Dimension(
            "outcome_logged_at",
            "timestamp",
            "When it was logged.",
            ("outcome_logged_at_utc",),
        ),
    ),
)

EVENTS = Subject(
    name="events",
    mart="clean_events",
    is_snapshot=False,
    measures=(
        _count_measure("event_count", "Clean product events."),
        _distinct_count_measure(
            "active_users", "Users with an event, counted exactly.", "user_id"
        ),
        _distinct_count_measure(
            "active_orgs",
            "Organizations with an event, counted exactly.",
            "organization_id",
        ),
    ),
    dimensions=(
        Dimension("event_id", "string", "The event."),
        Dimension("user_id", "string", "Who did it."),
        _ORGANIZATION,
        Dimension("event_name", "string", "Which of the thirteen behaviours it is."),
        Dimension("event_timestamp", "timestamp", "When it happened."),
        Dimension(
            "organization_was_filled",
            "boolean",
            "Whether the event arrived without an organization.",
        ),
        Dimension(
            "user_event_occurrence",
            "double",
            "1 for the first time the user did this, 2 for the second.",
        ),
    ),
)

SUBJECTS = (ORG_SCORES, USER_SCORES, SIGNAL_REASONS, OUTCOMES, EVENTS)
MEMBERS: dict[str, tuple[Subject, Measure | Dimension]] = {
    f"{subject.name}.{member.name}": (subject, member)
    for subject in SUBJECTS
    for member in (*subject.measures, *subject.dimensions)
}


def _lookup_member(name: str) -> tuple[Subject, Measure | Dimension]:
    if name not in MEMBERS:
        suggestions = get_close_matches(name, MEMBERS)
        raise Refused(
            f"there is no metric or field {name!r}"
            + (f"; try {', '.join(suggestions)}" if suggestions else "")
        )
    return MEMBERS[name]


def subject_of(name: str) -> Subject:
    return _lookup_member(name)[0]


def member(name: str) -> Measure | Dimension:
    return _lookup_member(name)[1]


def is_measure(name: str) -> bool:
    return isinstance(member(name), Measure)
