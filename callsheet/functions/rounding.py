"""Named rounding modes, so that each published metric states which one it uses.

Marts and synced fields round half up; metrics quoted in lists and reviews round half to even.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(value: Column, decimals: int = 0) -> Column:
    """Scale the double, then round half away from zero."""
    return F.round(value * 10**decimals) / 10**decimals


def half_even(value: Column, decimals: int = 0) -> Column:
    """Scale the double, then round half to even (banker's rounding)."""
    return F.rint(value * 10**decimals) / 10**decimals


def whole_percent(fraction_col: str, round_fn: Callable[[Column], Column]) -> Column:
    return round_fn(F.col(fraction_col) * 100).cast("int")


def quotient_half_up(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Round the exact quotient of two counts half up. Return null if the denominator is 0."""
    return F.round(_decimal_quotient(numerator, denominator), decimals).cast("double")


def quotient_half_even(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Round the exact quotient of two counts half to even. Return null if the denominator is 0."""
    return F.bround(_decimal_quotient(numerator, denominator), decimals).cast("double")


def _decimal_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide as decimals to preserve ties: 1/80 is an exact tie at three places as a decimal, but not as a double."""
    return F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(18,0)")
    )
