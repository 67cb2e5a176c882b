"""Tests for the minimum sample size, weight proposals and models, checked by brute force or on held-out calls."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from callsheet.errors import Refused
from callsheet.operators.what_if import Proposal
from callsheet.plans import reviews
from callsheet.plans.marts import Marts
from callsheet.run_calendar import SCORED_RUNS
from callsheet.sources.tables import SCHEMAS
from callsheet.sources.warehouse import Warehouse
from callsheet.sources.weights import Weights, read_weights_csv
from tests.compare import (
    assert_same_rows,
    by,
    rows,
    run_sql,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.made_up import EXAMPLE_TABLES, A, org, outcome

RATIONALE = "A made-up rationale that is long enough to be taken seriously."
CALLED_SIGNALS_SQL = """-- uses: org_outcomes, weekly_signal_reasons
    SELECT r.*, meeting_booked FROM org_outcomes JOIN weekly_signal_reasons r USING (organization_id, run_date)
    WHERE was_called"""


def build_called_signal_matrix(
    data_dir: str, value_col: str, since: date = date.min
) -> tuple[dict[str, np.ndarray], list[dict]]:
    """Return one array per signal over all called (account, run) pairs, plus one metadata row per pair."""
    calls = defaultdict(dict)
    for row in run_sql(data_dir, CALLED_SIGNALS_SQL):
        if row["run_date"] >= since:
            calls[row["organization_id"], row["run_date"]][row["signal"]] = row
    signals = sorted(next(iter(calls.values())))
    columns = {
        signal: np.array([call[signal][value_col] for call in calls.values()])
        for signal in signals
    }
    return columns, [call[signals[0]] for call in calls.values()]


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(
        (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2
    )


@pytest.mark.parametrize(
    "weight, rationale",
    [
        (21, RATIONALE),
        (-1, RATIONALE),
        (2.5, RATIONALE),
        (3, "x" * 39),
        (3, "x" * 2001),
    ],
)
def test_invalid_proposal_is_rejected(weight, rationale):
    with pytest.raises(Refused):
        Proposal("view_docs", weight, rationale)


@pytest.mark.parametrize(
    "period", [{"since": "August"}, {"until": "2026-13-01"}, {"since": "2026-09-01"}]
)
def test_invalid_review_period_is_rejected(spark, period):
    with pytest.raises(Refused):
        reviews.monthly_review(spark, "never read", **period)


def test_weight_changes_require_thirty_called_accounts(spark, data_dir, tmp_path):
    org_ids = [f"org_{i:04d}" for i in range(30)]
    calls = [outcome(org_id, "no_reply") for org_id in org_ids[1:]] + [
        outcome(org_ids[0], "no_reply", "2026-08-24")
    ]
    input_dir = data_dir(organizations=list(map(org, org_ids)), call_outcomes=calls)
    for job in (reviews.propose_weight_change, reviews.tune_weights):
        assert (
            rows(
                job(spark, input_dir, run_dates=SCORED_RUNS[-1:], out_dir=str(tmp_path))
            )
            == []
        )
    assert not any(tmp_path.iterdir())

    review = reviews.Review(Marts(spark, input_dir, SCORED_RUNS[-2:]), None, None)
    warehouse = Warehouse(spark, str(tmp_path))
    for signal, weight in (("usage", 3), ("view_docs", 1)):
        with pytest.raises(Refused):
            reviews.create_proposal(
                review, Proposal(signal, weight, RATIONALE), warehouse
            )
    assert not any(tmp_path.iterdir())

    transitions = reviews.create_proposal(
        review, Proposal("view_docs", 3, RATIONALE), warehouse
    )
    assert to_sorted_tuples(transitions) == [
        ("not_now", "not_now", 30, "view_docs", 1, 3, None, None)
    ]
    (proposal_dir,) = (tmp_path / "proposals").iterdir()
    proposed_weights = Weights.from_frame(
        read_weights_csv(spark, str(proposal_dir / "signal_weights.csv"))
    )
    current_weights = Marts(spark, input_dir).weights
    assert current_weights.weight_of(
        "view_docs"
    ) == 1 and proposed_weights == current_weights.with_weight("view_docs", 3)
    assert (
        RATIONALE in (proposal_dir / "note.md").read_text()
        and "30 calls" in (proposal_dir / "note.md").read_text()
    )


def test_tuning_steps_match_brute_force_pairwise_auc(spark, small_dir):
    counts, calls = build_called_signal_matrix(
        small_dir, "event_count", since=date(2026, 8, 1)
    )
    labels, user_counts = (
        np.array([call[name] for call in calls])
        for name in ("meeting_booked", "n_users")
    )
    rules = by(
        "behavior", pq.read_table(f"{small_dir}/signal_weights.parquet").to_pylist()
    )

    def compute_auc(weights: dict[str, int]) -> float:
        def sum_points(source: str, family: str):
            return sum(
                counts[s] * weights[s]
                for s in counts
                if (rules[s]["source"], rules[s]["family"]) == (source, family)
            )

        usage_per_user = np.where(
            user_counts > 0,
            sum_points("event", "usage") / np.maximum(user_counts, 1),
            0,
        )
        return pairwise_auc(
            sum_points("ci", "usage") + usage_per_user + sum_points("event", "buying"),
            labels,
        )

    weights = {signal: rules[signal]["weight"] for signal in counts}
    expected = [
        dict(
            round_no=0,
            signal=None,
            old_weight=None,
            new_weight=None,
            auc=compute_auc(weights),
        )
    ]
    for round_no in range(1, 11):
        candidates = [
            (signal, new)
            for signal, old in weights.items()
            for new in (old - 1, old + 1)
            if 0 <= new <= 20
        ]
        loss, signal, new = min(
            (-compute_auc({**weights, signal: new}), signal, new)
            for signal, new in candidates
        )
        if -loss <= expected[-1]["auc"]:
            break
        expected.append(
            dict(
                round_no=round_no,
                signal=signal,
                old_weight=weights[signal],
                new_weight=new,
                auc=-loss,
            )
        )
        weights[signal] = new
    assert len(expected) > 1
    assert_same_rows(reviews.tune_weights(spark, small_dir), expected)


def test_learned_weights_converge_to_newtons_method_optimum(spark, small_dir):
    points, calls = build_called_signal_matrix(small_dir, "points")
    features = np.column_stack([*map(np.log1p, points.values()), np.ones(len(calls))])
    labels = np.array([call["meeting_booked"] for call in calls])
    l2_penalty = np.array([0.005] * len(points) + [0])

    def objective(coefficients):
        margins = features @ coefficients
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + l2_penalty @ coefficients**2
        )

    newton_coefs = np.zeros(len(l2_penalty))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ newton_coefs))
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels) + np.diag(
            2 * l2_penalty
        )
        newton_coefs -= np.linalg.solve(
            hessian,
            features.T @ (probs - labels) / len(labels) + 2 * l2_penalty * newton_coefs,
        )

    terms = by("term", reviews.learn_signal_weights(spark, small_dir))
    fitted_loss = objective(
        np.array([terms[term]["coefficient"] for term in (*points, "intercept")])
    )
    assert fitted_loss == pytest.approx(objective(newton_coefs), abs=1e-7)
    assert terms["intercept"]["objective"] == pytest.approx(fitted_loss, abs=1e-10)
    assert (terms["intercept"]["training_rows"], terms["intercept"]["meetings"]) == (
        len(labels),
        labels.sum(),
    )


def test_single_class_labels_yield_no_weights_and_constant_predictions(spark, data_dir):
    input_dir = data_dir(
        **EXAMPLE_TABLES, call_outcomes=[outcome(A, "meeting_booked", "2026-08-24")]
    )
    assert rows(reviews.learn_signal_weights(spark, input_dir)) == []
    predictions = to_sorted_tuples(
        reviews.meeting_propensity(spark, input_dir),
        "position",
        "meeting_probability",
        "training_rows",
    )
    assert predictions == [(position, 1, 1) for position in (1, 2, 3, 4)]


def test_propensity_model_generalizes_to_held_out_calls(spark, large_dir, tmp_path):
    predictions = by(
        "organization_id",
        reviews.meeting_propensity(spark, large_dir, out_dir=str(tmp_path)),
    )
    held_out = [
        row
        for row in run_reference_sql(large_dir, "standing_outcomes")
        if row["run_date"] == SCORED_RUNS[-1]
        and row["organization_id"] in predictions
        and row["outcome"] is not None
    ]
    labels = np.array([row["outcome"] == "meeting_booked" for row in held_out])
    scores = {
        name: np.array([predictions[row["organization_id"]][name] for row in held_out])
        for name in ("meeting_probability", "intent_score")
    }
    auc_by_scorer = {
        name: pairwise_auc(values, labels) for name, values in scores.items()
    }
    assert auc_by_scorer["meeting_probability"] >= auc_by_scorer["intent_score"] - 0.02
    assert scores["meeting_probability"].mean() == pytest.approx(
        labels.mean(), abs=0.07
    )
    quality_df = Warehouse(spark, str(tmp_path)).read("propensity_quality")
    assert dict(to_sorted_tuples(quality_df, "scorer", "auc")) == pytest.approx(
        auc_by_scorer
    )


def test_current_week_outcomes_do_not_leak_into_predictions(spark, messy_dir, data_dir):
    tables = {
        table: pq.read_table(Path(messy_dir, f"{table}.parquet")).to_pylist()
        for table in SCHEMAS
    }
    tables["call_outcomes"] = [
        row
        for row in tables["call_outcomes"]
        if "2026-08-31" not in (row["run_date"] or "")
    ]
    with_current_week, without_current_week = (
        by("organization_id", reviews.meeting_propensity(spark, input_dir))
        for input_dir in (messy_dir, data_dir(**tables))
    )
    assert all(
        row == pytest.approx(without_current_week[org_id])
        for org_id, row in with_current_week.items()
    )
