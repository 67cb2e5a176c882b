"""Models trained on logged call outcomes, for comparison with the expert weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize, create_literal_df
from callsheet.functions.ranking import with_row_number
from callsheet.operators.reasons import points_of
from callsheet.operators.what_if import compute_auc
from callsheet.sources.weights import Weights
from callsheet.vocabulary import ACCOUNT_RUN_KEY

# L2 regularization strength: loss = mean log loss + RIDGE_PENALTY * sum of squared coefficients.
RIDGE_PENALTY = 0.005
_TERM_SCHEMA = "term string, coefficient double, live_weight int, training_rows bigint, meetings bigint, objective double"


@dataclass(frozen=True)
class TrainingSet:
    """Called accounts with point-in-time features from their own run; ``label`` is 1 for a booked meeting."""

    rows: DataFrame
    size: int
    meetings: int

    @classmethod
    def of(cls, features: DataFrame, called_accounts: DataFrame) -> TrainingSet:
        labels = called_accounts.select(
            *ACCOUNT_RUN_KEY, F.col("meeting_booked").cast("double").alias("label")
        )
        labeled = materialize(features.join(labels, ACCOUNT_RUN_KEY))
        return cls(
            labeled, *labeled.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        )

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.meetings < self.size


def _signal_feature_names(weights: Weights) -> list[str]:
    return [f"signal_{index}" for index in range(len(weights.signals))]


def build_account_features(scores: DataFrame, weights: Weights) -> DataFrame:
    """Build model features from account scores, log-transformed so that outliers do not dominate the fit."""
    raw_features = dict(
        zip(_signal_feature_names(weights), map(points_of, weights.signals))
    )
    raw_features |= {"log_intent": F.col("intent_score"), "log_users": F.col("n_users")}
    log_features = [
        F.log1p(F.greatest(value, F.lit(0))).alias(name)
        for name, value in raw_features.items()
    ]
    return scores.select(*ACCOUNT_RUN_KEY, "intent_score", *log_features)


def learn_signal_weights(training: TrainingSet, weights: Weights) -> DataFrame:
    """Return a logistic regression coefficient per signal, plus the intercept. Empty unless both labels are present."""
    terms = []
    if training.has_both_labels:
        assembled = VectorAssembler(
            inputCols=_signal_feature_names(weights), outputCol="features"
        ).transform(training.rows)
        # Spark scales the L2 term by 1/2, so double the penalty.
        regression = LogisticRegression(
            regParam=2 * RIDGE_PENALTY, standardization=False, tol=1e-9, maxIter=200
        )
        model = regression.fit(assembled)
        fit_stats = {"training_rows": training.size, "meetings": training.meetings}
        fit_stats["objective"] = model.summary.objectiveHistory[-1]
        terms = [
            {
                "term": rule.behavior,
                "coefficient": coefficient,
                "live_weight": rule.weight,
                **fit_stats,
            }
            for rule, coefficient in zip(weights.signals, model.coefficients.toArray())
        ]
        terms.append({"term": "intercept", "coefficient": model.intercept, **fit_stats})
    return create_literal_df(training.rows.sparkSession, terms, _TERM_SCHEMA)


def fit_propensity(training: TrainingSet, weights: Weights) -> PipelineModel:
    """Fit a propensity model for booking a meeting, falling back to the base rate unless both labels are present."""
    if not training.has_both_labels:
        base_rate = training.meetings / max(training.size, 1)
        base_rate_stage = SQLTransformer(
            statement=f"SELECT *, {1 - base_rate}D AS miss, {base_rate}D AS hit FROM __THIS__"
        )
        return PipelineModel(
            [
                base_rate_stage,
                VectorAssembler(inputCols=["miss", "hit"], outputCol="probability"),
            ]
        )
    assembler = VectorAssembler(
        inputCols=[*_signal_feature_names(weights), "log_intent", "log_users"],
        outputCol="features",
    )
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=2 * RIDGE_PENALTY)]
    ).fit(training.rows)


def predict_meetings(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each account's ``meeting_probability`` and add its rank within the run as ``position``."""
    probability = vector_to_array(F.col("probability"))[1].alias("meeting_probability")
    predictions = model.transform(features).select(
        *ACCOUNT_RUN_KEY, "intent_score", probability
    )
    return with_row_number(
        predictions,
        "position",
        ["run_date"],
        [F.desc("meeting_probability"), "organization_id"],
    )


def evaluate_holdout(
    predictions: DataFrame, called_accounts: DataFrame
) -> dict[str, float | None]:
    """Compute the ROC AUC of the model and of the expert score on held-out calls."""
    scorers = ("meeting_probability", "intent_score")
    calls = predictions.join(
        called_accounts.select(*ACCOUNT_RUN_KEY, "meeting_booked"), ACCOUNT_RUN_KEY
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("scorer"), F.col(name).alias("score"))
                    for name in scorers
                ]
            )
        ),
        F.col("meeting_booked").cast("int").alias("meetings"),
        (~F.col("meeting_booked")).cast("int").alias("others"),
    )
    auc_by_scorer = compute_auc(calls, "scorer", len(scorers))
    return {
        name: float(auc_by_scorer[name]) if name in auc_by_scorer else None
        for name in scorers
    }
