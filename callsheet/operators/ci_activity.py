"""CI usage per organization, rolled up through the project > run > workflow > job hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def ci_activity_rollup(
    organizations: DataFrame,
    projects: DataFrame,
    runs: DataFrame,
    workflows: DataFrame,
    jobs: DataFrame,
) -> DataFrame:
    """Aggregate runs, success rate, workflows, jobs and compute seconds per organization for the given staged runs.

    Child records are attributed only through their parent, so orphans are excluded. Each level is pre-aggregated
    before being joined to its parent, which keeps the joins one-to-one and avoids fan-out.
    """
    per_workflow = jobs.groupBy("workflow_id").agg(
        F.count("*").alias("jobs"),
        F.sum(F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))).alias(
            "job_seconds"
        ),
    )
    per_run = (
        workflows.join(per_workflow, "workflow_id", "left")
        .groupBy("pipeline_id")
        .agg(F.count("*").alias("workflows"), *_sum_columns("jobs", "job_seconds"))
    )
    per_project = (
        runs.join(per_run, "pipeline_id", "left")
        .groupBy("organization_id", "project_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == "success").alias("passed"),
            F.count_if(F.col("status").isin("success", "failed")).alias("decided"),
            *_sum_columns("workflows", "jobs", "job_seconds"),
        )
    )
    per_organization = (
        per_project.join(projects.select("project_id"), "project_id", "left_semi")
        .groupBy("organization_id")
        .agg(
            F.count("*").alias("active_projects"),
            *_sum_columns(
                "runs", "passed", "decided", "workflows", "jobs", "job_seconds"
            ),
        )
    )
    return (
        organizations.select("organization_id")
        .join(per_organization, "organization_id", "left")
        .fillna(0)
        .select(
            "organization_id",
            "runs",
            "active_projects",
            F.try_divide("passed", "decided").alias("success_rate"),
            "workflows",
            "jobs",
            "job_seconds",
        )
    )
