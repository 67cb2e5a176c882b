"""Jobs that evaluate call lists against logged outcomes and propose signal weight changes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property
from itertools import count
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callsheet import files
from callsheet.errors import Refused
from callsheet.functions.frames import typed_literal, materialize, create_literal_df
from callsheet.operators import buying_measures, learning, review, scoring, what_if
from callsheet.plans.marts import SCORE_MARTS, Marts, StoredMarts
from callsheet.run_calendar import (
    LATEST_RUN,
    SCORED_RUNS,
    DateLike,
    as_date,
    review_period,
)
from callsheet.sources.csv_files import write_csv
from callsheet.sources.warehouse import Warehouse
from callsheet.sources.weights import Weights

log = logging.getLogger(__name__)

DOCS_PROPOSAL = what_if.Proposal(
    "view_docs",
    3,
    "Reading the documentation may say more about intent than one point gives it credit for.",
)
_PROPOSAL_STATS_SCHEMA = "signal string, old_weight int, new_weight int, rate_with double, rate_without double"


class Review:
    """An evaluation of the scored runs in a date range against the calls made from their lists."""

    def __init__(
        self, marts: Marts | StoredMarts, since: DateLike | None, until: DateLike | None
    ) -> None:
        self.marts = marts
        self.since, self.until = review_period(since, until, marts.run_dates)

    @classmethod
    def of_inputs(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_dates: Sequence[DateLike],
        since: DateLike | None = None,
        until: DateLike | None = None,
        history_dir: str | None = None,
    ) -> Review:
        """Create a review of the calls in ``data_dir`` against the runs stored in ``history_dir``.

        Without ``history_dir``, only the ``run_dates`` within the review period are scored.
        """
        if history_dir:
            history = StoredMarts(Warehouse(spark, history_dir), SCORE_MARTS)
            marts = Marts(spark, data_dir, history.run_dates)
            marts.build_on({name: getattr(history, name) for name in SCORE_MARTS})
            return cls(marts, since, until)
        since, until = review_period(since, until, run_dates)
        runs_in_period = [
            run_date
            for run_date in map(as_date, run_dates)
            if since <= run_date <= until
        ]
        return cls(
            Marts(spark, data_dir, runs_in_period or run_dates[:1]), since, until
        )

    @cached_property
    def totals(self) -> DataFrame:
        return review.review_totals(self.marts.org_outcomes, self.since, self.until)

    @cached_property
    def called(self) -> DataFrame:
        return review.called_in_period(self.marts.org_outcomes, self.since, self.until)

    @cached_property
    def lift(self) -> DataFrame:
        return review.signal_lift(self.called, self.marts.signal_reasons)

    def store(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        """Write the totals, breakdown and lift tables to the period's directory and return them by name."""
        tables = {
            "totals": self.totals,
            "breakdown": review.review_breakdown(self.called),
            "signal_lift": self.lift,
        }
        return warehouse.folder(f"reviews/{self.since}_{self.until}").replace_all(
            tables
        )

    def evidence(self) -> Row:
        """Return the period's totals. Raises ``Refused`` if too few accounts were called to support a weight change."""
        totals = self.totals.first()
        if not totals.enough_evidence:
            raise Refused(
                f"only {totals.called_orgs} accounts were called; changing a weight takes {review.MIN_CALLED}"
            )
        return totals


def monthly_review(
    spark: SparkSession,
    data_dir: str,
    since: DateLike | None = None,
    until: DateLike | None = None,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Review a month of call lists against logged outcomes. Write totals, breakdown and lift, and return the totals."""
    period_review = Review.of_inputs(
        spark, data_dir, run_dates, since, until, history_dir
    )
    return period_review.store(Warehouse(spark, out_dir))["totals"]


def review_breakdown(
    spark: SparkSession,
    data_dir: str,
    since: DateLike | None = None,
    until: DateLike | None = None,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    history_dir: str | None = None,
) -> DataFrame:
    """Break down the period's called accounts by PQA flag, by quadrant and by outcome."""
    return review.review_breakdown(
        Review.of_inputs(spark, data_dir, run_dates, since, until, history_dir).called
    )


def signal_lift(
    spark: SparkSession,
    data_dir: str,
    since: DateLike | None = None,
    until: DateLike | None = None,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    history_dir: str | None = None,
) -> DataFrame:
    """Return the period's meeting rate with and without each signal as a reason."""
    return Review.of_inputs(spark, data_dir, run_dates, since, until, history_dir).lift


def signal_lift_intervals(
    spark: SparkSession,
    data_dir: str,
    since: DateLike | None = None,
    until: DateLike | None = None,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    history_dir: str | None = None,
) -> DataFrame:
    """Return each signal's lift with a 95% confidence interval to distinguish it from sampling noise."""
    return review.signal_lift_intervals(
        Review.of_inputs(spark, data_dir, run_dates, since, until, history_dir).lift
    )


def score_backtest(
    spark: SparkSession, data_dir: str, run_dates: Sequence[DateLike] = SCORED_RUNS
) -> DataFrame:
    """Backtest by score decile whether higher-scored accounts book more meetings when called."""
    return review.score_backtest(Marts(spark, data_dir, run_dates).org_outcomes)


def weight_sensitivity(
    spark: SparkSession, data_dir: str, run_date: DateLike = LATEST_RUN
) -> DataFrame:
    """Measure the sensitivity of a run's call list to each weight by rescoring with that weight zeroed and doubled."""
    marts = Marts(spark, data_dir, [run_date])
    return what_if.weight_sensitivity(marts.account_activity, marts.weights)


def _write_proposal(
    warehouse: Warehouse, name: str, weights: Weights, note_paragraphs: Sequence[str]
) -> None:
    """Write the full weights table and a note to a new versioned directory for manual approval."""
    candidate_dirs = (
        f"{warehouse.root}/proposals/{name}-{version}" for version in count(1)
    )
    proposal_dir = next(
        proposal_dir
        for proposal_dir in candidate_dirs
        if not files.exists(warehouse.spark, proposal_dir)
    )
    write_csv(weights.to_frame(warehouse.spark), f"{proposal_dir}/signal_weights.csv")
    files.write_text(
        warehouse.spark, f"{proposal_dir}/note.md", "\n\n".join(note_paragraphs) + "\n"
    )
    log.info("Wrote a weight proposal to %s", proposal_dir)


def _format_calls_summary(totals: Row) -> str:
    return (
        f"From the lists of {totals.since_date} to {totals.until_date}, Sales made {totals.called_orgs} calls and "
        f"booked {totals.meetings_booked} meetings. Sales chose whom to call, so this is not an experiment."
    )


def create_proposal(
    period_review: Review, proposal: what_if.Proposal, warehouse: Warehouse
) -> DataFrame:
    """Write a proposal with the review's evidence and return the quadrant transitions it would cause in the latest run.

    Raises ``Refused`` before writing if the evidence is insufficient, the signal is unknown or the weight is unchanged.
    """
    current_weights = period_review.marts.weights
    proposed_weights = proposal.applied_to(current_weights)
    totals = period_review.evidence()
    lift_row = period_review.lift.where(F.col("signal") == proposal.signal).first()
    stats = {
        **(lift_row.asDict() if lift_row else {}),
        **asdict(proposal),
        "old_weight": current_weights.weight_of(proposal.signal),
    }
    evidence_template = (
        "With {signal} as a reason, {meetings_with} of {called_with} calls booked a meeting; without it, "
        "{meetings_without} of {called_without} did."
        if lift_row
        else "No called account had {signal} as a reason."
    )
    title_template = "# Change the weight of {signal} from {old_weight} to {new_weight}"
    note_paragraphs = [
        title_template.format(**stats),
        proposal.rationale,
        _format_calls_summary(totals),
        evidence_template.format(**stats),
    ]
    _write_proposal(
        warehouse,
        f"{period_review.until}-{quote(proposal.signal, safe='')}",
        proposed_weights,
        note_paragraphs,
    )

    activity_df = period_review.marts.account_activity.where(
        F.col("run_date") == period_review.marts.latest_run
    )
    transitions_df = what_if.count_quadrant_transitions(
        activity_df, current_weights, [proposed_weights]
    ).withColumn("facts", typed_literal(stats, _PROPOSAL_STATS_SCHEMA))
    return transitions_df.select("old_quadrant", "new_quadrant", "orgs", "facts.*")


def propose_weight_change(
    spark: SparkSession,
    data_dir: str,
    proposal: what_if.Proposal = DOCS_PROPOSAL,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Propose a weight change based on this month's calls. If rejected, log why, write nothing and return no rows."""
    period_review = Review.of_inputs(spark, data_dir, run_dates)
    warehouse = Warehouse(spark, out_dir)
    try:
        return create_proposal(period_review, proposal, warehouse)
    except Refused as exc:
        log.warning("Proposal refused: %s", exc)
        return create_literal_df(
            spark,
            [],
            f"old_quadrant string, new_quadrant string, orgs bigint, {_PROPOSAL_STATS_SCHEMA}",
        )


def tune_weights(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Tune the weights to better separate booked meetings from other calls and write them as a proposal.

    Returns one row per search step with the resulting ROC AUC, or no rows if the evidence is insufficient.
    """
    schema = "round_no int, signal string, old_weight int, new_weight int, auc double"
    period_review = Review.of_inputs(spark, data_dir, run_dates)
    try:
        totals = period_review.evidence()
    except Refused as exc:
        log.warning("Tuning refused: %s", exc)
        return create_literal_df(spark, [], schema)

    steps = what_if.tune_weights(
        period_review.marts.account_activity,
        period_review.called,
        period_review.marts.weights,
    )
    if steps:
        auc_summary = f"They move the area under the ROC curve from {float(steps[0].auc):.3f} to {float(steps[-1].auc):.3f}."
        note_paragraphs = [
            "# Weights tuned on this month's calls",
            auc_summary,
            _format_calls_summary(totals),
        ]
        _write_proposal(
            Warehouse(spark, out_dir),
            f"{period_review.until}-tuned",
            steps[-1].weights,
            note_paragraphs,
        )
    rows = [
        {**asdict(step), "round_no": round_no, "auc": float(step.auc)}
        for round_no, step in enumerate(steps)
    ]
    return create_literal_df(spark, rows, schema)


def learn_signal_weights(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate each signal's association with booked meetings and store it alongside the current weight."""
    marts = Marts(spark, data_dir, run_dates)
    training_set = learning.TrainingSet.of(
        learning.build_account_features(marts.account_scores, marts.weights),
        marts.calls,
    )
    return Warehouse(spark, out_dir).replace(
        "learned_weights", learning.learn_signal_weights(training_set, marts.weights)
    )


def buying_committee_review(
    spark: SparkSession, data_dir: str, run_dates: Sequence[DateLike] = SCORED_RUNS
) -> DataFrame:
    """Compare three measures of buying intent: ``raw`` points, points ``per_user`` and number of ``people``.

    For each run and measure, reports the resulting PQAs, their overlap with the current list and their call outcomes.
    ``auc`` shows how well the measure separates meetings from other calls across all called accounts, and
    ``users_corr`` is its correlation with team size across all accounts. Usage ranks and stored scores are unchanged.
    """
    marts = Marts(spark, data_dir, run_dates)
    accounts_df = marts.ranked_accounts
    scored_events_df = scoring.scored_events(
        marts.recent_events, marts.weights, marts.windows
    )
    ranked_df = buying_measures.rank_by_each_measure(
        accounts_df, buying_measures.count_buying_users(scored_events_df, marts.windows)
    )
    return buying_measures.compare_measures(ranked_df, marts.calls)


def meeting_propensity(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a call books a meeting for each account in the latest run.

    The model is trained on earlier runs, with the latest run's calls held out. Holdout AUC for both the model and the
    expert score is stored alongside the model. Retraining a run saves a new version and preserves earlier models.
    """
    marts = Marts(spark, data_dir, run_dates)
    warehouse = Warehouse(spark, out_dir)
    features_df = learning.build_account_features(marts.account_scores, marts.weights)
    is_latest_run = F.col("run_date") == marts.latest_run
    training_set = learning.TrainingSet.of(
        features_df.where(~is_latest_run), marts.calls
    )

    candidate_paths = (
        f"{warehouse.root}/propensity_models/{marts.latest_run}/{version}"
        for version in count(1)
    )
    model_path = next(path for path in candidate_paths if not files.exists(spark, path))
    learning.fit_propensity(training_set, marts.weights).save(model_path)
    predictions_df = materialize(
        learning.predict_meetings(
            PipelineModel.load(model_path), features_df.where(is_latest_run)
        )
    )

    auc_by_scorer = learning.evaluate_holdout(predictions_df, marts.calls)
    log.info(
        "Area under the ROC curve on the calls of %s: %s",
        marts.latest_run,
        auc_by_scorer,
    )
    rows = [{"scorer": scorer, "auc": auc} for scorer, auc in auc_by_scorer.items()]
    warehouse.replace_run(
        "propensity_quality",
        create_literal_df(spark, rows, "scorer string, auc double"),
        marts.latest_run,
    )
    return predictions_df.drop("run_date").withColumn(
        "training_rows", F.lit(training_set.size).cast("bigint")
    )
