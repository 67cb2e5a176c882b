"""Analyses that validate the scoring design, size the opportunity and forecast quadrant sizes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.functions.frames import (
    all_of,
    typed_literal,
    materialize,
    create_literal_df,
    total,
)
from callsheet.functions.ranking import with_rank_counts
from callsheet.functions.rounding import quotient_half_up
from callsheet.operators.behavior import count_users_by_org
from callsheet.sources.weights import Weights
from callsheet.vocabulary import ACCOUNT_RUN_KEY, QUADRANTS

FORECAST_WEEKS = 13

# Maps each behaviour count to the records it should correlate with if events reflect real activity, as
# (table name, allowed values per column).
EVENT_COUNTERPARTS = {
    "total_events": ("org_users", {}),
    "create_project_count": ("ci_projects", {}),
    "connect_repository_count": ("ci_projects", {}),
    "first_pipeline_count": ("ci_pipelines", {}),
    "successful_pipeline_count": ("ci_pipelines", {"status": ["success"]}),
    "failed_pipeline_count": ("ci_pipelines", {"status": ["failed"]}),
    "run_workflow_count": ("ci_workflows", {}),
    "run_test_count": ("ci_jobs", {"job_name": ["unit-tests", "integration-tests"]}),
}


def rank_correlations(
    df: DataFrame, pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute both totals and the rank correlation for each named pair of expressions.

    Tied values share the lowest rank. The correlation is null if either expression is constant.
    """
    pair_structs = [
        F.struct(F.lit(name).alias("pair"), x.alias("x"), y.alias("y"))
        for name, (x, y) in pairs.items()
    ]
    stacked = materialize(df.select(F.inline(F.array(*pair_structs))))
    ranked = with_rank_counts(stacked, {"x_rank": "x", "y_rank": "y"}, ["pair"])
    covariance = F.covar_pop("x_rank.below", "y_rank.below")
    correlation = F.try_divide(
        covariance, F.stddev_pop("x_rank.below") * F.stddev_pop("y_rank.below")
    )
    pair_stats = ranked.groupBy("pair").agg(
        F.sum("x").alias("x_total"),
        F.sum("y").alias("y_total"),
        F.round(correlation, 2).alias("rank_corr"),
    )
    pair_names = create_literal_df(
        df.sparkSession, [{"pair": name} for name in pairs], "pair string"
    )
    return pair_names.join(pair_stats, "pair", "left").fillna(0, ["x_total", "y_total"])


def measure_headcount_bias(scores: DataFrame) -> DataFrame:
    """Summarize in one row how a run's scores correlate with headcount, before and after per-user normalization."""
    users = F.col("n_users")
    points = F.col("event_usage_points")
    pipelines = F.col("pipelines_run")
    pairs = {
        "users_vs_event_points": (users, points),
        "users_vs_pipelines": (users, pipelines),
        "users_vs_undivided_usage": (users, points + pipelines),
        "users_vs_usage_score": (users, F.col("usage_score")),
        "users_vs_buying_score": (users, F.col("buying_score")),
        "pipelines_vs_usage_score": (pipelines, F.col("usage_score")),
    }
    correlations = rank_correlations(scores, pairs).select("pair", "rank_corr")
    return (
        scores.select(points, pipelines)
        .unionByName(correlations, allowMissingColumns=True)
        .agg(
            F.count("pipelines_run").alias("orgs"),
            quotient_half_up(F.sum(points), F.sum(points + pipelines), 2).alias(
                "event_share"
            ),
            *[
                F.max(F.when(F.col("pair") == name, F.col("rank_corr"))).alias(name)
                for name in pairs
            ],
        )
    )


def event_ci_corr(
    org_behavior: DataFrame, staged_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Correlate event volume with headcount, and CI event counts with CI record counts, across organizations."""
    joined = org_behavior
    for table, df in staged_tables.items():
        counts = [
            F.count_if(
                all_of(F.col(name).isin(values) for name, values in filters.items())
            ).alias(f"records_{measure}")
            for measure, (source_table, filters) in EVENT_COUNTERPARTS.items()
            if source_table == table
        ]
        joined = joined.join(
            df.groupBy("organization_id").agg(*counts), "organization_id", "left"
        )
    pairs = {
        measure: (F.col(measure), F.coalesce(f"records_{measure}", F.lit(0)))
        for measure in EVENT_COUNTERPARTS
    }
    return rank_correlations(joined, pairs).toDF(
        "measure", "event_total", "record_total", "rank_corr"
    )


def compare_behavior_by_plan(
    organizations: DataFrame,
    users: DataFrame,
    recent_events: DataFrame,
    weights: Weights,
) -> DataFrame:
    """Compare behaviour frequency between active paid and free organizations. Return no rows if either group is empty.

    There is no plan history, so the current plan is the only indicator of which behaviours are associated with paying.
    """
    rules = weights.events
    counts = F.array(
        *[F.count_if(F.col("event_name") == rule.behavior) for rule in rules]
    ).alias("events")
    active_orgs = (
        organizations.where(F.col("is_active"))
        .join(count_users_by_org(users, "n_users"), "organization_id", "left")
        .join(
            recent_events.groupBy("organization_id").agg(counts),
            "organization_id",
            "left",
        )
    )
    rules_array = typed_literal(
        [vars(rule) for rule in rules],
        "array<struct<behavior string, family string, weight int>>",
    )
    is_free = F.lower("plan_type").eqNullSafe("free").alias("is_free")
    per_rule = active_orgs.select(
        is_free, "n_users", "events", F.posexplode(rules_array).alias("rule_no", "rule")
    )
    org_rule_counts = per_rule.select(
        "is_free", "n_users", "rule.*", F.get("events", "rule_no").alias("events")
    )

    groups = {"paid": ~F.col("is_free"), "free": F.col("is_free")}
    shares = {
        f"pct_{name}_orgs": quotient_half_up(
            100 * F.count_if(in_group & (F.col("events") > 0)), F.count_if(in_group), 1
        )
        for name, in_group in groups.items()
    }
    rates = {
        f"per_100_users_{name}": quotient_half_up(
            100 * total(F.when(in_group, F.col("events"))),
            F.sum(F.when(in_group, F.col("n_users"))),
            1,
        )
        for name, in_group in groups.items()
    }
    agg_exprs = [expr.alias(name) for name, expr in (shares | rates).items()]
    return (
        org_rule_counts.groupBy("behavior", "family", "weight")
        .agg(*agg_exprs)
        .dropna(subset=list(shares))
    )


def opportunity_sizing(
    org_scores: DataFrame, org_outcomes: DataFrame, run_date: date
) -> DataFrame:
    """Size a run's opportunity by quadrant and plan, by quadrant and overall, in counts as there is no price data."""
    accounts = org_scores.where(F.col("run_date") == run_date).join(
        org_outcomes.select(*ACCOUNT_RUN_KEY, "was_called", "meeting_booked"),
        ACCOUNT_RUN_KEY,
        "left",
    )
    agg_exprs = [
        F.count("*").alias("orgs"),
        total("n_users").alias("users"),
        total("pipelines_run").alias("pipelines"),
        F.count_if(F.col("is_pqa") & F.col("was_called")).alias("called_pqas"),
        F.count_if("meeting_booked").alias("meetings_booked"),
    ]
    by_quadrant = accounts.groupingSets(
        [["quadrant", "plan_type"], ["quadrant"]], "quadrant", "plan_type"
    ).agg(
        F.when(F.grouping("plan_type") == 0, "box_plan")
        .otherwise("box")
        .alias("level"),
        *agg_exprs,
    )
    # Aggregate the grand total separately, because a rollup would omit it on empty input.
    overall = accounts.select(
        F.lit("total").alias("level"),
        F.lit("all").alias("quadrant"),
        F.lit("all").alias("plan_type"),
        *agg_exprs,
    )
    return overall.unionByName(by_quadrant.fillna("all", ["plan_type"]))


def qualification_streaks(daily_scores: DataFrame) -> DataFrame:
    """Summarize each account's PQA days, longest streak and intent score range. Expects scores for consecutive days."""
    org_window = Window.partitionBy("organization_id").orderBy("run_date")
    pqa_day = F.when(F.col("is_pqa"), F.col("run_date"))
    last_non_pqa_day = F.max(F.when(~F.col("is_pqa"), F.col("run_date"))).over(
        org_window
    )
    streak = F.coalesce(
        F.datediff("run_date", last_non_pqa_day), F.count("*").over(org_window)
    )
    return (
        daily_scores.withColumn("streak", streak)
        .groupBy("organization_id")
        .agg(
            F.count(pqa_day).alias("pqa_days"),
            F.min(pqa_day).alias("first_pqa_day"),
            F.max(pqa_day).alias("last_pqa_day"),
            F.max("streak").alias("longest_streak"),
            F.min("intent_score").alias("min_intent_score"),
            F.max("intent_score").alias("max_intent_score"),
        )
    )


def quadrant_forecast(
    org_scores: DataFrame, run_date: date, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Forecast weekly quadrant sizes per plan after a run, using a Markov chain of historical transitions."""
    org_window = Window.partitionBy("organization_id").orderBy("run_date")

    def transition_probability(origin: str, target: str) -> Column:
        from_origin = F.col("came_from") == origin
        transition_count = F.count_if(from_origin & (F.col("quadrant") == target))
        return F.coalesce(
            F.try_divide(transition_count, F.count_if(from_origin)),
            F.lit(float(origin == target)),
        )

    is_current_run = F.col("run_date") == run_date
    current_sizes = F.array(
        *[
            F.count_if(is_current_run & (F.col("quadrant") == quadrant)).cast("double")
            for quadrant in QUADRANTS
        ]
    )
    transition_matrix = F.array(
        *[
            F.array(*[transition_probability(origin, target) for origin in QUADRANTS])
            for target in QUADRANTS
        ]
    )
    per_plan = (
        org_scores.withColumn("came_from", F.lag("quadrant").over(org_window))
        .groupBy("plan_type")
        .agg(current_sizes.alias("today"), transition_matrix.alias("inflows"))
    )

    def append_next_week(acc: Column, _: Column) -> Column:
        sizes = F.element_at(acc, -1)
        return F.array_append(
            acc,
            F.transform(
                "inflows",
                lambda inflow: sum(sizes[i] * inflow[i] for i in range(len(QUADRANTS))),
            ),
        )

    initial_state = F.array("today").cast("array<array<double>>")
    forecast = F.aggregate(
        F.array_repeat(F.lit(0), weeks), initial_state, append_next_week
    )
    weekly = per_plan.select(
        "plan_type", F.posexplode(forecast).alias("weeks_ahead", "sizes")
    )
    size_by_quadrant = F.map_from_arrays(
        typed_literal(QUADRANTS, "array<string>"), "sizes"
    )
    return weekly.select(
        "plan_type",
        "weeks_ahead",
        F.explode(size_by_quadrant).alias("quadrant", "expected_orgs"),
    )
