"""Rounding and summation of monetary amounts.

Amounts are stored as doubles but interpreted by their decimal string representation, and half cents
round away from zero. High-precision decimals are slow to sum, so each amount is split into whole
cents and a scaled remainder, both integers that doubles add exactly. Only amounts with fractional
cents need a decimal cast for the split. Amounts of ten trillion or more are added as plain doubles.
"""

from __future__ import annotations

from operator import add, sub

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_PARTS = ("cents", "rest", "huge")
_REMAINDER_UNITS_PER_CENT = 1e15
_LARGE_AMOUNT_THRESHOLD = 1e13


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round a double by its decimal string representation, with ties away from zero."""
    return F.round(value, digits)


def round_mean(mean: Column, digits: int = 2) -> Column:
    """Round a mean of small doubles, first removing order-dependent floating-point error."""
    return round_half_up(F.round(mean, 12), digits)


def add_amounts(left: str, right: str) -> Column:
    """Add two columns and round to two decimals; null if either is null."""
    return _combine_and_round(*map(add, _split_amount(left), _split_amount(right)))


def subtract_amounts(left: str, right: str) -> Column:
    """Subtract `right` from `left` and round to two decimals; null if either is null."""
    return _combine_and_round(*map(sub, _split_amount(left), _split_amount(right)))


def money_sum(column: str) -> Column:
    """Sum a column and round to two decimals; null if it has no non-null values."""
    return _combine_and_round(*map(F.sum, _split_amount(column)))


def subtotal(column: str) -> Column:
    """Aggregate a column into an unrounded partial sum, to be merged or converted to an amount."""
    return F.struct(
        *[F.sum(part).alias(name) for name, part in zip(_PARTS, _split_amount(column))]
    )


def sum_subtotals(column: str, window: WindowSpec | None = None) -> Column:
    """Sum a column of subtotals into a rounded amount, optionally over a `window`."""
    sums = [F.sum(F.col(column)[part]) for part in _PARTS]
    return _combine_and_round(
        *[total.over(window) if window else total for total in sums]
    )


def subtotal_to_amount(column: str) -> Column:
    """Convert a subtotal to an amount rounded to two decimals."""
    return _combine_and_round(*[F.col(column)[part] for part in _PARTS])


def _split_amount(amount: str) -> list[Column]:
    is_large = f"abs({amount}) >= {_LARGE_AMOUNT_THRESHOLD:e}"
    cents = f"rint({amount} * 100)"
    remainder = f"try_cast({amount} AS decimal(31,18)) * 100 - try_cast({cents} AS decimal(16,0))"
    parts = (
        f"if({is_large}, 0, {cents})",
        f"if({is_large} OR {cents} / 100 = {amount}, 0, rint(({remainder}) * {_REMAINDER_UNITS_PER_CENT:e}))",
        f"{amount} * int({is_large})",
    )
    return [F.expr(part) for part in parts]


def _combine_and_round(
    cents: Column, remainder: Column, large_amount: Column
) -> Column:
    sign = F.signum(cents + remainder / _REMAINDER_UNITS_PER_CENT)
    carry = F.floor(
        (sign * remainder + _REMAINDER_UNITS_PER_CENT / 2) / _REMAINDER_UNITS_PER_CENT
    )
    # Adding zero normalizes -0.0 to 0.0.
    return (cents + sign * carry) / 100 + large_amount + 0.0
