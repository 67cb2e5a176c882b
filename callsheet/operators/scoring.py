"""Intent scores for users and accounts.

Accounts are scored on two axes: product usage and buying intent. An account in the top third on both is a
product-qualified account (PQA). Activity is aggregated once into unweighted counts, so alternative weights can be
evaluated without rescanning the events.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.functions.frames import typed_literal
from callsheet.functions.ranking import with_row_number, with_percent_ranks
from callsheet.operators.behavior import count_users_by_org
from callsheet.operators.run_windows import RunWindows
from callsheet.sources.weights import WeightRule, Weights
from callsheet.vocabulary import ACCOUNT_RUN_KEY, PIPELINE_SIGNAL, SCORE_VERSION

# The threshold is inclusive. It must stay a double: in SQL, 2.0 / 3 evaluates to a decimal that is rounded up.
HIGH_RANK_THRESHOLD = 2 / 3

USER_SCORE_COLUMNS = (
    "user_id",
    "organization_id",
    "run_date",
    "usage_score",
    "buying_score",
    "intent_score",
    "last_event_at",
    "rank_in_org",
    "is_contact",
    "score_version",
)
ORG_SCORE_COLUMNS = (
    "organization_id",
    "run_date",
    "plan_type",
    "n_users",
    "pipelines_run",
    "event_usage_points",
    "usage_score",
    "buying_score",
    "intent_score",
    "usage_pct_rank",
    "buying_pct_rank",
    "quadrant",
    "is_pqa",
    "contact_user_id",
    "score_version",
)
_RULE_MAP_SCHEMA = "map<string, struct<family string, weight int, in_org_score boolean, in_user_score boolean>>"


def scored_events(
    events: DataFrame, weights: Weights, windows: RunWindows
) -> DataFrame:
    """Filter clean events to those in the scoring windows that have a weight rule, and add the rule's fields."""
    rule_map = typed_literal(
        {rule.behavior: asdict(rule) for rule in weights.events}, _RULE_MAP_SCHEMA
    )
    has_weight = F.col("event_name").isin([rule.behavior for rule in weights.events])
    return (
        events.where(windows.spans("event_timestamp") & has_weight)
        .withColumn("rule", F.try_element_at(rule_map, "event_name"))
        .select(*events.columns, "rule.*")
    )


def user_points(
    users: DataFrame, weighted_events: DataFrame, windows: RunWindows
) -> DataFrame:
    """Aggregate usage, buying and total points per user and run."""
    family_points = {
        family: F.when(F.col("family") == family, F.col("weight")).otherwise(0)
        for family in ("usage", "buying")
    }
    points = windows.totals(
        users.select("user_id", "organization_id"),
        weighted_events.where(F.col("in_user_score")),
        key="user_id",
        time="event_timestamp",
        sums={f"{family}_score": weight for family, weight in family_points.items()},
        maxima={"last_event_at": F.col("event_timestamp")},
    )
    return points.withColumn(
        "intent_score", F.col("usage_score") + F.col("buying_score")
    )


def _engagement_sort_order() -> list[Column]:
    return [
        F.desc("intent_score"),
        F.desc_nulls_last("last_event_at"),
        F.asc("user_id"),
    ]


def user_scores(points: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Rank users per organization and run, and flag the top user as the contact if their score is positive."""
    ranked = with_row_number(
        points, "rank_in_org", ACCOUNT_RUN_KEY, _engagement_sort_order(), sized_by
    )
    is_contact = (F.col("rank_in_org") == 1) & (F.col("intent_score") > 0)
    new_columns = {"is_contact": is_contact, "score_version": F.lit(SCORE_VERSION)}
    return ranked.withColumns(new_columns).select(*USER_SCORE_COLUMNS)


def top_users(points: DataFrame, top_n: int) -> DataFrame:
    """Return the top N users per organization and run. Spark applies the per-group limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*ACCOUNT_RUN_KEY).orderBy(*_engagement_sort_order())
    )
    top_users = points.withColumn("rank_in_org", row_number).where(
        F.col("rank_in_org") <= top_n
    )
    return top_users.withColumn("rank_in_org", F.col("rank_in_org").cast("bigint"))


def compute_contacts(points: DataFrame) -> DataFrame:
    """Compute the same contacts that ``user_scores`` flags, using an aggregation instead of ranking all users."""
    sort_key = F.struct(
        -F.col("intent_score"), -F.unix_micros("last_event_at"), "user_id"
    )
    contact_user_id = F.min_by("user_id", sort_key).alias("contact_user_id")
    return (
        points.where(F.col("intent_score") > 0)
        .groupBy(*ACCOUNT_RUN_KEY)
        .agg(contact_user_id)
    )


def get_flagged_contacts(scores: DataFrame) -> DataFrame:
    """Return the same rows as ``compute_contacts`` from precomputed user scores."""
    return scores.where(F.col("is_contact")).select(
        *ACCOUNT_RUN_KEY, F.col("user_id").alias("contact_user_id")
    )


def eligible_accounts(organizations: DataFrame, users: DataFrame) -> DataFrame:
    """Return organizations eligible for an upgrade (active and not on the enterprise plan) with their user counts."""
    return (
        organizations.where(F.col("is_active") & (F.lower("plan_type") != "enterprise"))
        .select("organization_id", "plan_type")
        .join(count_users_by_org(users, "n_users"), "organization_id", "left")
        .fillna(0)
    )


def union_account_actions(
    events: DataFrame, pipelines: DataFrame, times: Column | int = 1
) -> DataFrame:
    """Union clean events and CI runs into one schema: organization, ``behavior``, ``occurred_at`` and a ``times`` count."""
    event_actions = events.select(
        "organization_id", "event_name", "event_timestamp", F.lit(times)
    )
    pipeline_actions = pipelines.select(
        "organization_id", F.lit(PIPELINE_SIGNAL), "created_at", F.lit(times)
    )
    return event_actions.union(pipeline_actions).toDF(
        "organization_id", "behavior", "occurred_at", "times"
    )


def account_activity(
    accounts: DataFrame, actions: DataFrame, behaviors: list[str], windows: RunWindows
) -> DataFrame:
    """Aggregate actions per account and run into ``counts`` and ``last_seen`` structs with one field per behaviour."""
    conditions = [F.col("behavior") == behavior for behavior in behaviors]
    counts = {
        f"count_{index}": F.when(condition, F.col("times"))
        for index, condition in enumerate(conditions)
    }
    last_seen = {
        f"seen_{index}": F.when(condition, F.col("occurred_at"))
        for index, condition in enumerate(conditions)
    }
    matching_actions = actions.where(F.col("behavior").isin(behaviors))
    totals = windows.totals(
        accounts,
        matching_actions,
        "organization_id",
        "occurred_at",
        sums=counts,
        maxima=last_seen,
    )

    def build_struct(columns: Sequence[str]) -> Column:
        return F.struct(
            *[
                F.col(column).alias(behavior)
                for column, behavior in zip(columns, behaviors)
            ]
        )

    structs = [
        build_struct(list(counts)).alias("counts"),
        build_struct(list(last_seen)).alias("last_seen"),
    ]
    return totals.select(*accounts.columns, "run_date", *structs)


def per_user(points: Column) -> Column:
    """Divide points by user count, since usage events scale with team size. Not applied to buying events or CI runs."""
    return F.coalesce(F.try_divide(points, "n_users"), F.lit(0.0))


def _with_scores(
    activity: DataFrame,
    rules: Weights,
    get_weight: Callable[[WeightRule], Column | int],
) -> DataFrame:
    counts = F.col("counts")

    def sum_points(family: str) -> Column:
        terms = [
            counts[rule.behavior] * get_weight(rule)
            for rule in rules.account_events
            if rule.family == family
        ]
        return sum(terms, F.lit(0).cast("bigint"))

    # Sum the integers first and divide once, so accounts with equal activity get exactly equal scores.
    pipeline_count = counts[PIPELINE_SIGNAL]
    usage_points = sum_points("usage")
    buying_score = sum_points("buying")
    usage_score = pipeline_count * get_weight(rules.pipelines) + per_user(usage_points)
    return activity.withColumns(
        {
            "pipelines_run": pipeline_count,
            "event_usage_points": usage_points,
            "usage_score": usage_score,
            "buying_score": buying_score,
            "intent_score": usage_score + buying_score,
        }
    )


def score_accounts(activity: DataFrame, weights: Weights) -> DataFrame:
    """Add the usage, buying and intent scores to account activity."""
    return _with_scores(activity, weights, lambda rule: rule.weight)


def score_scenarios(activity: DataFrame, scenarios: Sequence[Weights]) -> DataFrame:
    """Score each account once per weight set, indexed by ``scenario``. The sets must differ only in weight values."""
    rule_index = {rule.behavior: index for index, rule in enumerate(scenarios[0].rules)}
    weight_matrix = typed_literal(
        [[rule.weight for rule in weights.rules] for weights in scenarios],
        "array<array<int>>",
    )
    exploded = activity.select(
        "*", F.posexplode(weight_matrix).alias("scenario", "weights")
    )
    return _with_scores(
        exploded, scenarios[0], lambda rule: F.col("weights")[rule_index[rule.behavior]]
    ).drop("weights")


def quadrant(threshold: float = HIGH_RANK_THRESHOLD) -> Column:
    """Return an account's quadrant based on its usage and buying percent ranks."""
    high_usage = F.col("usage_pct_rank") >= threshold
    high_buying = F.col("buying_pct_rank") >= threshold
    return (
        F.when(high_usage & high_buying, "pqa")
        .when(high_usage, "heavy_user")
        .when(high_buying, "tyre_kicker")
        .otherwise("not_now")
    )


def rank_accounts(
    scores: DataFrame,
    within: Sequence[str] = ("run_date",),
    threshold: float = HIGH_RANK_THRESHOLD,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute exact usage and buying percent ranks and assign each account to a quadrant."""
    rank_columns = {"usage_pct_rank": "usage_score", "buying_pct_rank": "buying_score"}
    ranked = with_percent_ranks(scores, rank_columns, within, sized_by)
    quadrant_expr = quadrant(threshold)
    return ranked.withColumns(
        {"quadrant": quadrant_expr, "is_pqa": quadrant_expr == "pqa"}
    )


def org_scores(ranked_accounts: DataFrame, account_contacts: DataFrame) -> DataFrame:
    """Build the account score mart by joining ranked accounts to their contacts."""
    return (
        ranked_accounts.join(account_contacts, ACCOUNT_RUN_KEY, "left")
        .withColumn("score_version", F.lit(SCORE_VERSION))
        .select(*ORG_SCORE_COLUMNS)
    )
