"""Exact money sums.

Doubles added in arrival order give results whose last digits depend on that
order. Sums are taken as ``decimal(28,6)`` and returned as double, so every
split of the input gives the same total. Amounts are rounded to six places,
and an accepted amount is always below 1e22 in magnitude, so the cast cannot
overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(28,6)"


def as_amount(col: Column | str) -> Column:
    """An amount as the exact decimal the sums use."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(AMOUNT_TYPE)


def exact_sum(col: Column | str) -> Column:
    """Sum of amounts as ``decimal(28,6)``, returned as double."""
    return F.sum(as_amount(col)).cast("double")


def exact_sum_decimal(col: Column | str) -> Column:
    """Sum of amounts kept as a decimal, for further exact arithmetic."""
    return F.sum(as_amount(col))
