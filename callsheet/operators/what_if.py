"""What-if analysis of how alternative weights affect the call list. Changing the live weights is a manual decision."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.errors import Refused
from callsheet.functions.frames import collect_at_most, materialize, create_literal_df
from callsheet.functions.ranking import with_running_totals, log_scale_bucket
from callsheet.operators.scoring import rank_accounts, score_scenarios
from callsheet.sources.weights import Weights
from callsheet.vocabulary import ACCOUNT_RUN_KEY

WEIGHT_RANGE = range(0, 21)
RATIONALE_LENGTHS = range(40, 2001)
MAX_TUNING_STEPS = 10


@dataclass(frozen=True)
class Proposal:
    """A request to change one weight."""

    signal: str
    new_weight: int
    rationale: str

    def __post_init__(self) -> None:
        if type(self.new_weight) is not int or self.new_weight not in WEIGHT_RANGE:
            raise Refused(
                f"a weight is a whole number from {WEIGHT_RANGE[0]} to {WEIGHT_RANGE[-1]}"
            )
        if len(self.rationale) not in RATIONALE_LENGTHS:
            raise Refused(
                f"a rationale has {RATIONALE_LENGTHS[0]} to {RATIONALE_LENGTHS[-1]} characters"
            )

    def applied_to(self, live_weights: Weights) -> Weights:
        """Return the weights with this proposal applied. Raise ``Refused`` for an unknown signal or a no-op change."""
        if live_weights.weight_of(self.signal) == self.new_weight:
            raise Refused(f"{self.signal} already has weight {self.new_weight}")
        return live_weights.with_weight(self.signal, self.new_weight)


@dataclass(frozen=True)
class TuningStep:
    """The weights after one tuning step, and their AUC for predicting booked meetings."""

    weights: Weights
    auc: Fraction
    signal: str | None = None
    old_weight: int | None = None
    new_weight: int | None = None


def count_quadrant_transitions(
    activity: DataFrame, live_weights: Weights, alternatives: Sequence[Weights]
) -> DataFrame:
    """Count accounts by ``alternative`` index, old quadrant and new quadrant. All scenarios are ranked together."""
    ranked = rank_accounts(
        score_scenarios(activity, [live_weights, *alternatives]),
        within=["run_date", "scenario"],
    )
    return (
        ranked.groupBy(*ACCOUNT_RUN_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("scenario", "quadrant")))[
                "quadrant"
            ].alias("boxes")
        )
        .select(
            F.col("boxes")[0].alias("old_quadrant"),
            F.posexplode(F.slice("boxes", 2, len(alternatives))).alias(
                "alternative", "new_quadrant"
            ),
        )
        .groupBy("alternative", "old_quadrant", "new_quadrant")
        .agg(F.count("*").alias("orgs"))
    )


def weight_sensitivity(activity: DataFrame, live_weights: Weights) -> DataFrame:
    """Measure how the call list changes when each signal's weight is zeroed or doubled, one at a time."""
    changes = [
        {
            "signal": rule.behavior,
            "scenario": scenario,
            "new_weight": factor * rule.weight,
        }
        for rule in live_weights.signals
        for scenario, factor in (("off", 0), ("double", 2))
    ]
    labels = create_literal_df(
        activity.sparkSession,
        [{"alternative": index, **change} for index, change in enumerate(changes)],
        "alternative int, signal string, scenario string, new_weight int",
    )
    transitions = count_quadrant_transitions(
        activity,
        live_weights,
        [
            live_weights.with_weight(change["signal"], change["new_weight"])
            for change in changes
        ],
    )
    was_pqa = F.col("old_quadrant") == "pqa"
    is_pqa = F.col("new_quadrant") == "pqa"
    metric_conditions = {
        "pqa_count": is_pqa,
        "pqas_entered": is_pqa & ~was_pqa,
        "pqas_left": was_pqa & ~is_pqa,
        "orgs_moved": F.col("old_quadrant") != F.col("new_quadrant"),
    }
    agg_exprs = [
        F.sum(F.when(condition, F.col("orgs"))).alias(name)
        for name, condition in metric_conditions.items()
    ]
    metrics = transitions.groupBy("alternative").agg(*agg_exprs)
    return labels.join(metrics, "alternative", "left").fillna(0).drop("alternative")


def compute_auc(
    calls: DataFrame, group_column: str, max_groups: int
) -> dict[object, Fraction]:
    """Compute the exact ROC AUC per group: the share of (meeting, other call) pairs where the meeting scores higher.

    ``calls`` has a ``score`` column and the counts ``meetings`` and ``others``. Ties count as half. A cumulative sum
    of other calls by score avoids generating the pairs. Groups that lack either class are omitted.
    """
    score_counts = calls.groupBy(group_column, "score").agg(
        F.sum("meetings").alias("meetings"), F.sum("others").alias("others")
    )
    cumulative_counts = with_running_totals(
        score_counts,
        {"others_up_to": F.col("others")},
        [group_column],
        ["score"],
        log_scale_bucket(F.col("score")),
        sized_by=calls,
    )
    meetings = F.col("meetings")
    others = F.col("others")
    half_wins = meetings.cast("decimal(18,0)") * (2 * F.col("others_up_to") - others)
    totals = cumulative_counts.groupBy(group_column).agg(
        F.sum(half_wins).alias("half_wins"),
        F.sum(meetings).alias("meetings"),
        F.sum(others).alias("others"),
    )
    rows = collect_at_most(
        totals.where((meetings > 0) & (others > 0)),
        max_groups,
        "the table of compared scores",
    )
    return {
        row[group_column]: Fraction(int(row.half_wins), 2 * row.meetings * row.others)
        for row in rows
    }


def tune_weights(
    activity: DataFrame,
    call_outcomes: DataFrame,
    live_weights: Weights,
    max_steps: int = MAX_TUNING_STEPS,
) -> list[TuningStep]:
    """Tune weights by hill climbing, changing one signal's weight by one point per step while the AUC improves.

    The first step holds the live weights. Returns an empty list unless the calls include a meeting and a non-meeting.
    Each step scores all neighbouring weight sets in a single Spark pass.
    """
    calls = materialize(
        activity.join(
            call_outcomes.select(*ACCOUNT_RUN_KEY, "meeting_booked"), ACCOUNT_RUN_KEY
        )
        .groupBy("n_users", "counts")
        .agg(
            F.count_if("meeting_booked").alias("meetings"),
            F.count_if(~F.col("meeting_booked")).alias("others"),
        )
    )

    def evaluate_candidates(candidates: Sequence[Weights]) -> dict[object, Fraction]:
        scores = score_scenarios(calls, candidates).withColumnRenamed(
            "intent_score", "score"
        )
        return compute_auc(scores, "scenario", len(candidates))

    baseline_auc = evaluate_candidates([live_weights]).get(0)
    if baseline_auc is None:
        return []
    steps = [TuningStep(live_weights, baseline_auc)]
    for _ in range(max_steps):
        current_step = steps[-1]
        changes = _one_point_changes(
            current_step.weights, [rule.behavior for rule in live_weights.signals]
        )
        candidates = [
            current_step.weights.with_weight(signal, new_weight)
            for signal, _, new_weight in changes
        ]
        aucs = evaluate_candidates(candidates) if candidates else {}
        # Changes are ordered by signal, then weight, and max returns the first on a tie.
        best_index = max(range(len(candidates)), key=aucs.get, default=None)
        if best_index is None or aucs[best_index] <= current_step.auc:
            break
        steps.append(
            TuningStep(candidates[best_index], aucs[best_index], *changes[best_index])
        )
    return steps


def _one_point_changes(
    weights: Weights, signals: Sequence[str]
) -> list[tuple[str, int, int]]:
    """Return (signal, old weight, new weight) for every one-point change that stays within ``WEIGHT_RANGE``."""
    current_weights = {signal: weights.weight_of(signal) for signal in signals}
    return [
        (signal, old, new)
        for signal, old in current_weights.items()
        for new in (old - 1, old + 1)
        if new in WEIGHT_RANGE
    ]
