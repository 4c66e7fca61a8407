"""Exact money arithmetic.

Money is ``decimal(18,2)``.  Quantity times price stays decimal, so totals are
exact to the cent; sums of money widen to ``decimal(28,2)`` and sums of line
amounts to ``decimal(38,2)``.  Means are taken as the exact sum divided by the
count, in double precision, so they do not depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(28,2)"
AMOUNT_TOTAL = "decimal(38,2)"


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, exact; NULL when the price is NULL."""
    return _col(quantity) * _col(unit_price)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-NULL values: exact sum over count, as a double."""
    c = _col(col)
    return ratio(F.sum(c), F.count(c))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
