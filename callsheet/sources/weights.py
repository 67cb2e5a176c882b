"""Scoring rules, one reviewed row per behaviour, stored as data so weights can be updated without code changes."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsheet.errors import CheckFailed, Refused
from callsheet.functions.frames import collect_at_most, create_literal_df
from callsheet.sources.csv_files import read_csv
from callsheet.sources.tables import SCHEMAS
from callsheet.vocabulary import PIPELINE_SIGNAL

MAX_RULES = 1_000


@dataclass(frozen=True)
class WeightRule:
    behavior: str
    source: str
    family: str
    weight: int
    in_org_score: bool
    in_user_score: bool
    description: str | None = None


@dataclass(frozen=True)
class Weights:
    """In-memory scoring rules. The table does not grow with the data, so jobs inline it instead of joining it."""

    rules: tuple[WeightRule, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> Weights:
        rules = [
            WeightRule(**row.asDict())
            for row in collect_at_most(df, MAX_RULES, "the weights table")
        ]
        if len({rule.behavior for rule in rules}) < len(rules):
            raise CheckFailed("the weights table lists a behaviour twice")
        return cls(tuple(sorted(rules, key=lambda rule: rule.behavior)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark, map(asdict, self.rules), SCHEMAS["signal_weights"]
        )

    @property
    def events(self) -> list[WeightRule]:
        return [rule for rule in self.rules if rule.source == "event"]

    @property
    def pipelines(self) -> WeightRule:
        """The weight rule for CI runs, which account scoring requires."""
        for rule in self.rules:
            if (rule.behavior, rule.source) == (PIPELINE_SIGNAL, "ci"):
                return rule
        raise CheckFailed(
            f"the weights table has no '{PIPELINE_SIGNAL}' row of source 'ci'"
        )

    @property
    def account_events(self) -> list[WeightRule]:
        """The event rules included in account scores, regardless of their current weight."""
        return [rule for rule in self.events if rule.in_org_score]

    @property
    def account_behaviors(self) -> list[str]:
        """The names of all behaviours to count per account."""
        return [rule.behavior for rule in (*self.account_events, self.pipelines)]

    @property
    def signals(self) -> list[WeightRule]:
        """The rules that can explain an account's score, sorted by behaviour name."""
        positive_rules = [rule for rule in self.account_events if rule.weight > 0]
        return sorted([*positive_rules, self.pipelines], key=lambda rule: rule.behavior)

    def weight_of(self, behavior: str) -> int:
        for rule in self.rules:
            if rule.behavior == behavior:
                return rule.weight
        raise Refused(f"{behavior!r} is not a behaviour in the weights table")

    def with_weight(self, behavior: str, weight: int) -> Weights:
        """Return a copy with the weight of ``behavior`` replaced."""
        updated_rules = [
            replace(rule, weight=weight) if rule.behavior == behavior else rule
            for rule in self.rules
        ]
        return Weights(tuple(updated_rules))


# Initial expert-defined weights for score v0. Fields: behavior, source, family, weight, in_org_score, in_user_score.
DEFAULT_WEIGHTS = Weights(
    (
        WeightRule("signup", "event", "setup", 0, False, False),
        WeightRule("connect_repository", "event", "setup", 0, False, False),
        WeightRule("create_project", "event", "setup", 0, False, False),
        WeightRule("first_pipeline", "event", "setup", 0, False, False),
        WeightRule("run_workflow", "event", "usage", 1, False, True),
        WeightRule("run_test", "event", "usage", 1, False, True),
        WeightRule("successful_pipeline", "event", "usage", 1, False, True),
        WeightRule("failed_pipeline", "event", "usage", 1, False, True),
        WeightRule("view_docs", "event", "usage", 1, True, True),
        WeightRule("invite_member", "event", "usage", 3, True, True),
        WeightRule("use_parallelism", "event", "usage", 10, True, True),
        WeightRule("visit_pricing", "event", "buying", 2, True, True),
        WeightRule("start_trial", "event", "buying", 5, True, True),
        WeightRule(PIPELINE_SIGNAL, "ci", "usage", 1, True, False),
    )
)


def read_weights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed weights from a CSV with a header, such as an accepted proposal. Any invalid value fails the read."""
    schema = StructType.fromDDL(SCHEMAS["signal_weights"])
    typed_columns = []
    for field in schema:
        column = F.col(field.name)
        cast_error = F.raise_error(
            F.format_string(f"'%s' is no valid {field.name}", column)
        )
        typed_columns.append(
            F.coalesce(
                column.try_cast(field.dataType), F.when(column.isNotNull(), cast_error)
            ).alias(field.name)
        )
    return read_csv(spark, path, schema.names).select(*typed_columns)
