"""Input tables and their schemas. Raw exports have only string columns, the first of which is the key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsheet.sources.warehouse import Warehouse

RAW_COLUMNS = {
    "organizations": (
        "organization_id",
        "organization_name",
        "country",
        "plan_type",
        "created_at",
        "is_active",
    ),
    "org_users": (
        "user_id",
        "organization_id",
        "country",
        "device_type",
        "source",
        "created_at",
    ),
    "product_events": (
        "event_id",
        "user_id",
        "organization_id",
        "event_name",
        "event_timestamp",
        "project_id",
        "plan_type",
        "country",
        "device_type",
        "source",
    ),
    "ci_projects": (
        "project_id",
        "organization_id",
        "project_slug",
        "repo_provider",
        "repo_name",
        "default_branch",
        "created_at",
    ),
    "ci_pipelines": (
        "pipeline_id",
        "project_id",
        "organization_id",
        "created_at",
        "updated_at",
        "status",
        "branch",
        "trigger_type",
    ),
    "ci_workflows": (
        "workflow_id",
        "pipeline_id",
        "project_id",
        "organization_id",
        "workflow_name",
        "created_at",
        "status",
        "duration_seconds",
    ),
    "ci_jobs": (
        "job_id",
        "workflow_id",
        "project_id",
        "organization_id",
        "job_name",
        "started_at",
        "stopped_at",
        "status",
        "duration_seconds",
    ),
    "call_outcomes": (
        "outcome_id",
        "logged_at_utc",
        "organization_id",
        "run_date",
        "outcome",
        "note",
        "is_test",
        "logged_by",
    ),
}

# The seven tables exported by the product and its CI system. Call outcomes come from Sales instead.
PRODUCT_TABLES = tuple(table for table in RAW_COLUMNS if table != "call_outcomes")


def build_string_schema(columns: tuple[str, ...] | list[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    **{table: build_string_schema(columns) for table, columns in RAW_COLUMNS.items()},
    "signal_weights": (
        "behavior string, source string, family string, weight int, in_org_score boolean, in_user_score boolean, "
        "description string"
    ),
    "crm_accounts": (
        "organization_id string, account_name string, account_owner string, pqa_status string, is_pqa boolean, "
        "intent_score double, usage_beats_pct int, buying_beats_pct int, reason_1 string, reason_2 string, "
        "reason_3 string, contact_user_id string, plan_type string, n_users bigint, run_date date, score_label string"
    ),
    "brief_drafts": "draft_id bigint, run_date date, organization_id string, field string, sentence string",
    "run_logs": "file_name string, line_no bigint, content string",
}


def get_key_column(table: str) -> str:
    return SCHEMAS[table].split()[0]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table's latest version from the warehouse in ``data_dir``, falling back to ``<table>.parquet``."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(table):
        return warehouse.read(table).to(StructType.fromDDL(SCHEMAS[table]))
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
