"""Calendar rollups: totals by year and month with subtotal rows.

``calendar_rollup`` groups by the year and month of a date column (and any
further keys) with every rollup level down to a grand total, where rolled-up
keys are NULL.  Spark plans this as one ``Expand`` feeding a partial aggregate,
so each task collapses its rows to one per group and level before the single
shuffle; skewed months cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_rollup(df: DataFrame, date_col: str, aggs: Sequence[Column],
                    extra_keys: Sequence[str | Column] = (), with_level: bool = False) -> DataFrame:
    """Roll ``aggs`` up over ``year``, ``month`` and ``extra_keys`` of ``df``.

    A subtotal row shows NULL in its rolled-up keys, which a genuine NULL key
    also does.  ``with_level`` adds ``rollup_level``, Spark's ``grouping_id()``:
    0 for detail rows, with one bit set per rolled-up key (the last key is the
    lowest bit), so the two can be told apart.
    """
    keys = [F.year(date_col).alias("year"), F.month(date_col).alias("month"), *extra_keys]
    extra = [F.grouping_id().alias("rollup_level")] if with_level else []
    return df.rollup(*keys).agg(*aggs, *extra)


def calendar_groups(df: DataFrame, date_col: str, aggs: Sequence[Column],
                    extra_keys: Sequence[str | Column] = ()) -> DataFrame:
    """Group ``aggs`` by year and month of ``date_col`` and ``extra_keys``, without subtotals."""
    keys = [*extra_keys, F.year(date_col).alias("year"), F.month(date_col).alias("month")]
    return df.groupBy(*keys).agg(*aggs)


def year_month_order() -> list[Column]:
    """Ascending year then month, NULL subtotals before their details."""
    return [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]
