"""Data quality rules for the staged sources, signal weights and marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from callsheet.operators.quality.rules import (
    AcceptedValues,
    ForeignKey,
    InRange,
    NotNull,
    Rule,
    Unique,
)
from callsheet.run_calendar import DATA_CUTOFF
from callsheet.sources.tables import RAW_COLUMNS, get_key_column
from callsheet.vocabulary import (
    CALL_OUTCOMES,
    EVENT_NAMES,
    NOT_CALLED,
    QUADRANT_LABELS,
    QUADRANTS,
)

# Accepted values for the categorical source columns.
COUNTRIES = ("AM", "AU", "BR", "CA", "DE", "FR", "GB", "IN", "IR", "NL", "SE", "US")
PLANS = ("free", "performance", "scale", "enterprise")
DEVICE_TYPES = ("mobile", "laptop", "desktop")
SIGNUP_SOURCES = ("referral", "google", "direct", "github", "docs", "organic")
REPO_PROVIDERS = ("github", "bitbucket", "gitlab")
DEFAULT_BRANCHES = ("main", "master", "develop")
RUN_STATUSES = ("success", "failed", "canceled", "on_hold")
RUN_BRANCHES = ("main", "feature/api", "release", "develop", "feature/auth")
TRIGGER_TYPES = ("webhook", "scheduled", "manual", "api", "push")
WORKFLOW_NAMES = ("lint", "test", "integration-tests", "deploy", "build-and-test")
STEP_STATUSES = ("success", "failed", "canceled", "running")
JOB_NAMES = (
    "lint",
    "install-dependencies",
    "security-scan",
    "unit-tests",
    "checkout",
    "integration-tests",
    "deploy",
    "build",
)

CHECKED_SOURCES = (*RAW_COLUMNS, "signal_weights")

# Before staging, also report duplicate (organization_id, run_date) keys in the outcome log: they are corrections.
RAW_KEY_RULES = (
    *(Unique(table, get_key_column(table)) for table in RAW_COLUMNS),
    Unique("call_outcomes", "organization_id,run_date"),
)


def _not_null_rules(table: str, *columns: str) -> list[Rule]:
    return [NotNull(table, column) for column in columns]


WEIGHT_RULES = (
    Unique("signal_weights", "behavior"),
    *_not_null_rules(
        "signal_weights",
        "behavior",
        "source",
        "family",
        "weight",
        "in_org_score",
        "in_user_score",
    ),
    AcceptedValues("signal_weights", "source", ("event", "ci")),
    AcceptedValues("signal_weights", "family", ("setup", "usage", "buying")),
    InRange("signal_weights", "weight", at_least=0),
)


def source_rules(cutoff: date = DATA_CUTOFF) -> list[Rule]:
    """Return the staged source rules. Known issues that cleaning fixes or scoring ignores are only warnings."""
    return [
        *(Unique(table, get_key_column(table)) for table in CHECKED_SOURCES),
        *_not_null_rules("organizations", "plan_type", "created_at"),
        AcceptedValues("organizations", "country", COUNTRIES),
        AcceptedValues("organizations", "plan_type", PLANS),
        *_not_null_rules("org_users", "organization_id", "created_at"),
        AcceptedValues("org_users", "country", COUNTRIES),
        AcceptedValues("org_users", "device_type", DEVICE_TYPES),
        AcceptedValues("org_users", "source", SIGNUP_SOURCES),
        ForeignKey("org_users", "organization_id", "organizations"),
        *_not_null_rules("ci_projects", "organization_id"),
        AcceptedValues("ci_projects", "repo_provider", REPO_PROVIDERS),
        AcceptedValues("ci_projects", "default_branch", DEFAULT_BRANCHES),
        ForeignKey("ci_projects", "organization_id", "organizations"),
        *_not_null_rules(
            "ci_pipelines", "project_id", "organization_id", "created_at", "status"
        ),
        AcceptedValues("ci_pipelines", "status", RUN_STATUSES, severity="warn"),
        AcceptedValues("ci_pipelines", "branch", RUN_BRANCHES),
        AcceptedValues("ci_pipelines", "trigger_type", TRIGGER_TYPES),
        ForeignKey("ci_pipelines", "project_id", "ci_projects", severity="warn"),
        ForeignKey("ci_pipelines", "organization_id", "organizations"),
        *_not_null_rules(
            "ci_workflows",
            "pipeline_id",
            "project_id",
            "organization_id",
            "status",
            "duration_seconds",
        ),
        AcceptedValues("ci_workflows", "workflow_name", WORKFLOW_NAMES),
        AcceptedValues("ci_workflows", "status", STEP_STATUSES),
        InRange("ci_workflows", "duration_seconds", at_least=0),
        ForeignKey("ci_workflows", "pipeline_id", "ci_pipelines", severity="warn"),
        ForeignKey("ci_workflows", "project_id", "ci_projects"),
        ForeignKey("ci_workflows", "organization_id", "organizations"),
        *_not_null_rules(
            "ci_jobs",
            "workflow_id",
            "project_id",
            "organization_id",
            "status",
            "started_at",
            "duration_seconds",
        ),
        AcceptedValues("ci_jobs", "job_name", JOB_NAMES),
        AcceptedValues("ci_jobs", "status", STEP_STATUSES),
        InRange("ci_jobs", "duration_seconds", at_least=0),
        ForeignKey("ci_jobs", "workflow_id", "ci_workflows"),
        ForeignKey("ci_jobs", "project_id", "ci_projects"),
        ForeignKey("ci_jobs", "organization_id", "organizations"),
        *_not_null_rules("product_events", "user_id", "event_name", "event_timestamp"),
        NotNull("product_events", "organization_id", severity="warn"),
        AcceptedValues("product_events", "event_name", EVENT_NAMES, severity="warn"),
        InRange("product_events", "event_timestamp", before=cutoff, severity="warn"),
        ForeignKey("product_events", "user_id", "org_users"),
        ForeignKey("product_events", "organization_id", "organizations"),
        ForeignKey("product_events", "project_id", "ci_projects"),
        *_not_null_rules(
            "call_outcomes", "logged_at_utc", "organization_id", "run_date", "outcome"
        ),
        AcceptedValues("call_outcomes", "outcome", CALL_OUTCOMES),
        InRange("signal_weights", "weight", at_least=0),
    ]


def mart_rules(cutoff: date = DATA_CUTOFF) -> list[Rule]:
    """Return the marts' grain, not-null and accepted-value rules. Issues inherited from sources are only warnings."""
    return [
        *WEIGHT_RULES,
        ForeignKey(
            "signal_weights",
            "behavior",
            "clean_events",
            "event_name",
            where=lambda: F.col("source") == "event",
            severity="warn",
        ),
        Unique("organization_dimension", "organization_id"),
        AcceptedValues("organization_dimension", "plan_type", PLANS, severity="warn"),
        Unique("user_dimension", "user_id"),
        NotNull("user_dimension", "organization_id", severity="warn"),
        ForeignKey(
            "user_dimension",
            "organization_id",
            "organization_dimension",
            severity="warn",
        ),
        Unique("clean_events", "event_id"),
        *_not_null_rules(
            "clean_events",
            "event_id",
            "event_name",
            "event_timestamp",
            "user_event_occurrence",
        ),
        NotNull("clean_events", "user_id", severity="warn"),
        NotNull("clean_events", "organization_id", severity="warn"),
        AcceptedValues("clean_events", "event_name", EVENT_NAMES),
        InRange("clean_events", "event_timestamp", before=cutoff),
        ForeignKey("clean_events", "user_id", "user_dimension", severity="warn"),
        ForeignKey(
            "clean_events", "organization_id", "organization_dimension", severity="warn"
        ),
        Unique("user_behavior", "user_id"),
        *_not_null_rules("user_behavior", "user_id", "total_events"),
        Unique("org_behavior", "organization_id"),
        *_not_null_rules("org_behavior", "organization_id", "total_users"),
        Unique("user_scores", "user_id,run_date"),
        Unique(
            "user_scores", "organization_id,run_date", where=lambda: F.col("is_contact")
        ),
        *_not_null_rules("user_scores", "user_id", "rank_in_org"),
        Unique("org_scores", "organization_id,run_date"),
        *_not_null_rules(
            "org_scores", "organization_id", "usage_score", "buying_score", "quadrant"
        ),
        AcceptedValues("org_scores", "quadrant", QUADRANTS),
        Unique("signal_reasons", "organization_id,run_date,signal"),
        *_not_null_rules(
            "signal_reasons", "organization_id", "signal", "points", "pct_rank"
        ),
        AcceptedValues("signal_reasons", "family", ("usage", "buying")),
        InRange("signal_reasons", "pct_rank", at_least=0, at_most=1),
        ForeignKey("signal_reasons", "organization_id", "org_scores"),
        ForeignKey("signal_reasons", "signal", "signal_weights", "behavior"),
        Unique("org_outcomes", "org_run_key"),
        *_not_null_rules(
            "org_outcomes",
            "org_run_key",
            "run_date",
            "outcome",
            "was_called",
            "was_reached",
            "meeting_booked",
        ),
        AcceptedValues(
            "org_outcomes", "outcome", (*CALL_OUTCOMES, NOT_CALLED), severity="warn"
        ),
        Unique("crm_account_fields", "organization_id"),
        *_not_null_rules(
            "crm_account_fields", "organization_id", "pqa_status", "is_pqa", "run_date"
        ),
        AcceptedValues(
            "crm_account_fields", "pqa_status", tuple(QUADRANT_LABELS.values())
        ),
        Unique("user_properties", "user_id"),
        *_not_null_rules("user_properties", "user_id", "revenue_box", "is_pqa_contact"),
        AcceptedValues("user_properties", "revenue_box", QUADRANTS),
    ]
