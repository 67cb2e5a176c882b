"""Declarative column-level data quality rules. Nulls pass every rule except ``NotNull``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date
from typing import ClassVar, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsheet.functions.frames import all_of
from callsheet.functions.times import utc_midnight, seconds_between

Severity = Literal["error", "warn"]


@dataclass(frozen=True)
class Rule:
    """Base rule. ``error`` blocks publishing and ``warn`` flags a known issue. ``where`` filters the rows to check."""

    check_name: ClassVar[str]

    table: str
    column: str
    _: KW_ONLY
    severity: Severity = "error"
    where: Callable[[], Column] | None = None

    def applies(self) -> Column:
        return self.where() if self.where else F.lit(True)


class RowRule(Rule):
    """A rule evaluated independently for each row."""

    def is_broken(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(RowRule):
    check_name = "not_null"

    def is_broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    check_name = "accepted_values"

    values: Sequence[str]

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class InRange(RowRule):
    """Require a number within inclusive bounds, or a timestamp strictly ``before`` a UTC date."""

    check_name = "range"

    at_least: float | None = None
    at_most: float | None = None
    before: date | None = None

    def excess(self) -> Column:
        """Return how far the value is out of range (in seconds for timestamps), or null if it is in range."""
        value = F.col(self.column)
        if self.before:
            return F.when(
                value >= utc_midnight(self.before),
                seconds_between(utc_midnight(self.before), value),
            )
        number, low, high = (
            F.lit(item).cast("double") for item in (value, self.at_least, self.at_most)
        )
        return F.when(number < low, low - number).when(number > high, number - high)

    def is_broken(self) -> Column:
        return self.excess().isNotNull()


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Require the value to exist in a parent table. ``parent_column`` defaults to ``column``."""

    check_name = "relationships"

    parent: str
    parent_column: str | None = None

    @property
    def target(self) -> tuple[str, str]:
        return self.parent, self.parent_column or self.column


@dataclass(frozen=True)
class Unique(Rule):
    """Require unique values. ``column`` may be a comma-separated list of columns for a composite key."""

    check_name = "unique"

    def key(self) -> Column:
        """Return the key as a string array, or null if any part is null or the rule does not apply to the row."""
        key_cols = [F.col(name).cast("string") for name in self.column.split(",")]
        return F.when(
            all_of([self.applies(), *(col.isNotNull() for col in key_cols)]),
            F.array(*key_cols),
        )
