"""Metric requests and filters, validated on construction before any data is read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import ge, gt, le, lt, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsheet.errors import Refused
from callsheet.functions.frames import all_of
from callsheet.functions.times import utc_midnight, utc_day
from callsheet.operators.metrics import catalog
from callsheet.operators.run_windows import ONE_DAY
from callsheet.run_calendar import as_date

GRANULARITIES = ("day", "week", "month", "quarter", "year")
DEFAULT_GRANULARITY = "month"
DEFAULT_LIMIT = 100
MAX_LIMIT = 500

# Maps each operator to the number of values it takes; None means one or more.
OPERATORS = {
    "equals": None,
    "notEquals": None,
    "contains": None,
    "gt": 1,
    "gte": 1,
    "lt": 1,
    "lte": 1,
    "set": 0,
    "notSet": 0,
    "inDateRange": 2,
    "beforeDate": 1,
    "afterDate": 1,
}
_DATE_OPERATORS = ("inDateRange", "beforeDate", "afterDate")
_COMPARISONS = {
    "gt": gt,
    "gte": ge,
    "lt": lt,
    "lte": le,
    "beforeDate": lt,
    "afterDate": gt,
}
_VALUE_PARSERS = {
    "string": str,
    "double": float,
    "boolean": lambda text: {"true": True, "false": False}[text.lower()],
    "date": as_date,
    "timestamp": as_date,
}


@dataclass(frozen=True)
class Filter:
    """A predicate on a dimension or an aggregated measure. Values are strings; timestamps compare by UTC date."""

    member: str
    operator: str
    values: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.operator not in OPERATORS:
            raise Refused(
                f"there is no filter operator {self.operator!r}; use one of {', '.join(OPERATORS)}"
            )
        arity = OPERATORS[self.operator]
        if isinstance(self.values, str) or (
            not self.values if arity is None else len(self.values) != arity
        ):
            raise Refused(
                f"{self.operator} takes a list of {'one or more' if arity is None else arity} values"
            )
        if self.operator in _DATE_OPERATORS and self._data_type not in (
            "date",
            "timestamp",
        ):
            raise Refused(
                f"{self.operator} needs a time field, and {self.member} is not one"
            )
        if self.operator == "contains" and self._data_type != "string":
            raise Refused(f"contains needs a text field, and {self.member} is not one")
        self._typed_values()

    @property
    def _data_type(self) -> str:
        return (
            "double"
            if catalog.is_measure(self.member)
            else catalog.member(self.member).data_type
        )

    @property
    def passes_null(self) -> bool:
        return self.operator in ("notSet", "notEquals")

    def _typed_values(self) -> list:
        parse = _VALUE_PARSERS[self._data_type]
        try:
            return [parse(value) for value in self.values]
        except (ValueError, KeyError) as error:
            raise Refused(
                f"{self.member} cannot be compared with {list(self.values)}"
            ) from error

    def holds_for(self, column: Column) -> Column:
        values = self._typed_values()
        if self._data_type == "timestamp":
            return self._holds_for(utc_day(column), values) & self._scan_bounds(column)
        return self._holds_for(column, values)

    @property
    def first_day(self) -> date | None:
        """Lower bound on the dates a time filter can match, or None if unbounded."""
        is_bounded = self.operator in (
            "gt",
            "gte",
            "afterDate",
            "inDateRange",
            "equals",
        )
        return min(self._typed_values()) if is_bounded else None

    @property
    def last_day(self) -> date | None:
        """Upper bound on the dates a time filter can match, or None if unbounded."""
        is_bounded = self.operator in (
            "lt",
            "lte",
            "beforeDate",
            "inDateRange",
            "equals",
        )
        return max(self._typed_values()) if is_bounded else None

    def _scan_bounds(self, timestamp_col: Column) -> Column:
        """Build a range predicate on the raw timestamp. Unlike one on the derived date, it can be pushed down."""
        bounds = []
        if self.first_day:
            bounds.append(timestamp_col >= utc_midnight(self.first_day))
        if self.last_day:
            bounds.append(timestamp_col < utc_midnight(self.last_day + ONE_DAY))
        return all_of(bounds)

    def _holds_for(self, column: Column, values: list) -> Column:
        match self.operator:
            case "set":
                return column.isNotNull()
            case "notSet":
                return column.isNull()
            case "equals":
                return column.isin(values)
            case "notEquals":
                return column.isNull() | ~column.isin(values)
            case "contains":
                return reduce(
                    or_,
                    [
                        F.lower(column).contains(substring.lower())
                        for substring in values
                    ],
                )
            case "inDateRange":
                return column.between(*values)
            case comparison:
                return _COMPARISONS[comparison](column, values[0])


@dataclass(frozen=True)
class MetricRequest:
    """A query for measures grouped by dimensions, optionally as a time series.

    Filters are combined with AND. ``order`` lists requested members, prefixed with ``-`` for descending. By default,
    time series sort chronologically and other results sort by the first measure, descending. ``limit=None`` returns
    every group.
    """

    measures: Sequence[str] = ()
    dimensions: Sequence[str] = ()
    filters: Sequence[Filter] = ()
    time_dimension: str | None = None
    granularity: str | None = None
    order: Sequence[str] = ()
    limit: int | None = DEFAULT_LIMIT

    def __post_init__(self) -> None:
        if not self.measures and not self.groups:
            raise Refused("ask for at least one measure or dimension")
        for name in self.measures:
            if not catalog.is_measure(name):
                raise Refused(f"{name} is a dimension, not a measure")
        for name in self.groups:
            if catalog.is_measure(name):
                raise Refused(f"{name} is a measure, not a dimension")
        for name in self.dimensions:
            if catalog.member(name).is_time:
                raise Refused(
                    f"{name} is a time field; ask for it as the time_dimension"
                )
        self._check_time_series()
        self._check_shape()

    def _check_time_series(self) -> None:
        if self.time_dimension and not catalog.member(self.time_dimension).is_time:
            raise Refused(f"{self.time_dimension} is not a time field")
        if self.granularity and not self.time_dimension:
            raise Refused("a granularity needs a time_dimension")
        if self.granularity not in (None, *GRANULARITIES):
            raise Refused(f"the granularity is one of {', '.join(GRANULARITIES)}")

    def _check_shape(self) -> None:
        output_members = [*self.groups, *self.measures]
        if len(set(output_members)) < len(output_members):
            raise Refused("a member is asked for twice")
        if any(name.removeprefix("-") not in output_members for name in self.order):
            raise Refused("only requested members can order the result")
        if self.limit is not None and self.limit not in range(1, MAX_LIMIT + 1):
            raise Refused(f"the limit is a whole number from 1 to {MAX_LIMIT}")
        if len(self.subjects) > 1 and not all(
            subject.rows_per_account for subject in self.subjects
        ):
            raise Refused(
                f"{' and '.join(subject.name for subject in self.subjects)} cannot be combined"
            )

    @property
    def groups(self) -> list[str]:
        return [*filter(None, [self.time_dimension]), *self.dimensions]

    @property
    def members(self) -> list[str]:
        return list(
            dict.fromkeys(
                [*self.measures, *self.groups, *(f.member for f in self.filters)]
            )
        )

    @property
    def subjects(self) -> list[catalog.Subject]:
        return list(dict.fromkeys(map(catalog.subject_of, self.members)))

    @property
    def is_pinned(self) -> bool:
        """Whether the request reads only the latest snapshot.

        Aggregating across weekly snapshots would count each account once per week, so snapshot requests are pinned
        unless they reference ``run_date``.
        """
        return self.subjects[0].is_snapshot and not any(
            name.endswith(".run_date") for name in self.members
        )
