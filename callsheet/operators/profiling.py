"""Source data profiling: row counts per cleaning rule, event coverage and cross-table consistency."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize, create_literal_df, total
from callsheet.functions.skew import lookup
from callsheet.operators.cleaning import (
    USER_EVENT_KEYS,
    has_valid_name,
    is_before,
    is_one_time,
)
from callsheet.session import map_concurrently
from callsheet.vocabulary import EVENT_NAMES

USER_FIELDS = ("organization_id", "country", "device_type", "source")
_PARENT_COMPARISON_COLUMNS = ("created_at", "organization_id", "project_id")


def cleaning_waterfall(
    raw_df: DataFrame, staged_df: DataFrame, cutoff: date
) -> DataFrame:
    """Count affected and remaining rows for each cleaning rule, reconciling raw and clean event counts."""
    in_period = has_valid_name() & is_before(cutoff)
    # One-time events deduplicate to one row per user and event name. All other events share the null group.
    one_time_group = F.when(
        in_period & is_one_time(), F.struct(*USER_EVENT_KEYS)
    ).alias("one_time_group")
    group_counts_df = staged_df.groupBy(one_time_group).agg(
        F.count("*").alias("unique"),
        F.count_if(F.col("organization_id").isNull()).alias("unassigned"),
        F.count_if(has_valid_name()).alias("valid"),
        F.count_if(in_period).alias("in_period"),
    )
    deduplicated_count = F.when(
        F.col("one_time_group").isNull(), F.col("in_period")
    ).otherwise(1)
    counts_df = group_counts_df.withColumn("clean", deduplicated_count).drop(
        "one_time_group"
    )
    counts_df = counts_df.unionByName(
        raw_df.agg(F.count("*").alias("raw")), allowMissingColumns=True
    )
    steps = [
        ("raw", F.lit(0).cast("bigint"), "raw"),
        ("duplicates", F.col("raw") - F.col("unique"), "unique"),
        ("fill_organization", F.col("unassigned"), "unique"),
        ("event_name", F.col("unique") - F.col("valid"), "valid"),
        ("data_period", F.col("valid") - F.col("in_period"), "in_period"),
        ("one_time_repeats", F.col("in_period") - F.col("clean"), "clean"),
    ]
    step_structs = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(rule).alias("rule"),
            affected_count.alias("rows_affected"),
            F.col(remaining_col).alias("rows_left"),
        )
        for step_no, (rule, affected_count, remaining_col) in enumerate(steps)
    ]
    return counts_df.agg(
        *[total(name).alias(name) for name in counts_df.columns]
    ).select(F.inline(F.array(*step_structs)))


def behavior_coverage(
    staged_df: DataFrame, users_df: DataFrame, cutoff: date
) -> DataFrame:
    """Count clean events, known users and known users with duplicate one-time events for each event name."""
    user_counts_df = (
        staged_df.where(has_valid_name())
        .groupBy(*USER_EVENT_KEYS)
        .agg(
            F.count("*").alias("logged"),
            F.count_if(is_before(cutoff)).alias("in_period"),
        )
        .join(
            users_df.select("user_id", F.lit(True).alias("is_known")), "user_id", "left"
        )
    )
    event_counts_df = user_counts_df.groupBy("event_name").agg(
        F.sum(
            F.when(is_one_time(), F.least("in_period", F.lit(1))).otherwise(
                F.col("in_period")
            )
        ).alias("event_count"),
        F.count_if(F.col("is_known") & (F.col("in_period") > 0)).alias("user_count"),
        F.count_if(is_one_time() & F.col("is_known") & (F.col("logged") > 1)).alias(
            "repeat_users"
        ),
    )
    event_names_df = create_literal_df(
        staged_df.sparkSession,
        [{"event_name": name} for name in EVENT_NAMES],
        "event_name string",
    )
    user_share = F.try_divide("user_count", F.lit(users_df.count())).alias("user_share")
    coverage_df = event_names_df.join(event_counts_df, "event_name", "left").fillna(0)
    return coverage_df.select(
        "event_name", "event_count", "user_count", user_share, "repeat_users"
    )


def event_field_reliability(
    staged_df: DataFrame, users_df: DataFrame, organizations_df: DataFrame
) -> DataFrame:
    """Compute how often denormalized event attributes match the user and organization tables."""

    def build_field_checks(field: str) -> dict[str, Column]:
        is_mismatch = F.col(field) != F.col("recorded")[field]
        return {
            f"{field}_null_count": F.col(field).isNull(),
            f"{field}_compared": is_mismatch.isNotNull(),
            f"{field}_mismatches": is_mismatch,
        }

    def count_events_where(conditions: Mapping[str, Column]) -> list[Column]:
        return [
            total(F.when(condition, F.col("events"))).alias(name)
            for name, condition in conditions.items()
        ]

    # Pre-aggregate by attribute combination before each join so that high-volume users do not cause skew.
    user_checks = {
        name: condition
        for field in USER_FIELDS
        for name, condition in build_field_checks(field).items()
    }
    totals_df = (
        staged_df.groupBy("user_id", "plan_type", *USER_FIELDS)
        .agg(F.count("*").alias("events"))
        .join(
            users_df.select("user_id", F.struct(*USER_FIELDS).alias("recorded")),
            "user_id",
            "left",
        )
        .groupBy("organization_id", "plan_type")
        .agg(F.sum("events").alias("events"), *count_events_where(user_checks))
        .join(
            organizations_df.select(
                "organization_id", F.struct("plan_type").alias("recorded")
            ),
            "organization_id",
            "left",
        )
        .agg(
            total("events").alias("event_count"),
            *[total(name).alias(name) for name in user_checks],
            *count_events_where(build_field_checks("plan_type")),
        )
    )
    field_structs = [
        F.struct(
            F.lit(field).alias("field"),
            "event_count",
            *[
                F.col(f"{field}_{metric}").alias(metric)
                for metric in ("null_count", "compared", "mismatches")
            ],
        )
        for field in (*USER_FIELDS, "plan_type")
    ]
    match_count = F.col("compared") - F.col("mismatches")
    return totals_df.select(F.inline(F.array(*field_structs))).withColumn(
        "match_share", F.try_divide(match_count, "compared")
    )


def _count_rule_violations(df: DataFrame, **rules: Column) -> DataFrame:
    """Count checked rows and violations per rule. A rule is true when violated and null when it cannot be checked."""
    rule_structs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(is_violation).alias("checked"),
            F.count_if(is_violation).alias("contradictions"),
        )
        for rule, is_violation in rules.items()
    ]
    return df.agg(F.array(*rule_structs).alias("rules")).select(F.inline("rules"))


def consistency_profile(
    staged_tables: Mapping[str, DataFrame], cutoff: date
) -> DataFrame:
    """Count consistency rule violations across the seven staged tables."""
    users_df = staged_tables["org_users"]
    projects_df = staged_tables["ci_projects"]
    workflows_df = staged_tables["ci_workflows"]
    jobs_df = staged_tables["ci_jobs"].select(
        "job_id", "workflow_id", "status", "started_at", "stopped_at"
    )
    # event_id is only needed to salt hot keys, so a four-byte hash of it is enough.
    deduplicated_dfs = [
        staged_tables["product_events"].withColumn("event_id", F.hash("event_id")),
        staged_tables["ci_pipelines"],
    ]
    events_df, pipelines_df = map_concurrently(
        users_df.sparkSession, materialize, deduplicated_dfs
    )

    def join_parents(child_df: DataFrame, **parent_dfs: DataFrame) -> DataFrame:
        joined_df = child_df
        for name, parent_df in parent_dfs.items():
            join_key = parent_df.columns[0]
            parent_struct = F.struct(
                *[
                    column
                    for column in _PARENT_COMPARISON_COLUMNS
                    if column in parent_df.columns
                ]
            )
            joined_df = lookup(
                joined_df,
                parent_df.select(join_key, parent_struct.alias(name)),
                [join_key],
                sized_by=child_df,
            )
        return joined_df

    def first_event_timestamp(event_name: str) -> Column:
        return F.min(
            F.when(F.col("event_name") == event_name, F.col("event_timestamp"))
        ).alias(event_name)

    is_milestone = F.col("user_id").isNotNull() & F.col("event_name").isin(
        "signup", "first_pipeline"
    )
    milestones_df = events_df.where(is_before(cutoff) & is_milestone)
    milestones_df = milestones_df.groupBy("user_id").agg(
        first_event_timestamp("signup"), first_event_timestamp("first_pipeline")
    )
    created_at = F.col("created_at")
    organization_id = F.coalesce("organization_id", "actor.organization_id")
    return reduce(
        DataFrame.unionByName,
        [
            _count_rule_violations(
                join_parents(events_df, actor=users_df, project=projects_df),
                event_before_user=F.col("event_timestamp") < F.col("actor.created_at"),
                event_project_other_org=organization_id
                != F.col("project.organization_id"),
            ),
            _count_rule_violations(
                join_parents(users_df, organization=staged_tables["organizations"]),
                user_before_org=created_at < F.col("organization.created_at"),
            ),
            _count_rule_violations(
                join_parents(pipelines_df, project=projects_df),
                pipeline_before_project=created_at < F.col("project.created_at"),
            ),
            _count_rule_violations(
                join_parents(workflows_df, run=pipelines_df),
                workflow_before_pipeline=created_at < F.col("run.created_at"),
                workflow_other_project=F.col("project_id") != F.col("run.project_id"),
            ),
            _count_rule_violations(
                join_parents(jobs_df, workflow=workflows_df),
                job_before_workflow=F.col("started_at") < F.col("workflow.created_at"),
                running_job_stopped=F.when(
                    F.col("status") == "running", F.col("stopped_at").isNotNull()
                ),
            ),
            _count_rule_violations(
                milestones_df,
                first_pipeline_before_signup=F.col("first_pipeline") < F.col("signup"),
            ),
        ],
    )
