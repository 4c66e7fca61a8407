"""Top-N, paging and top-N per group.

All three keep Spark's distributed top-k plans: a global ``orderBy().limit()``
becomes ``TakeOrderedAndProject`` (each task keeps its best rows and only
those are merged), and a ``row_number() <= n`` filter over a partitioned window
gets a partial ``WindowGroupLimit`` before the shuffle, so a customer that owns
a third of all rows still sends at most ``n`` rows per task across the network.
Callers pass a complete ordering; ties must be broken by a key so that results
do not depend on task timing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(df: DataFrame, order: Sequence[Column | str], ordered: bool = True) -> DataFrame:
    """``df`` sorted by ``order`` when ``ordered``; unchanged otherwise.

    Reports whose full row order is part of the result take ``ordered`` so that
    callers who discard the order (such as the batch runs) skip the global
    sort, which costs a sampling pass and a range shuffle.
    """
    return df.orderBy(*order) if ordered else df


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(n)


def page(df: DataFrame, order: Sequence[Column], offset: int, limit: int) -> DataFrame:
    """Skip ``offset`` rows of ``df`` sorted by ``order`` and return the next ``limit``."""
    return df.orderBy(*order).offset(offset).limit(limit)


def top_n_per_group(df: DataFrame, keys: Sequence[str], n: int, order: Sequence[Column],
                    rank_col: str = "_rank") -> DataFrame:
    """The first ``n`` rows of each group of ``keys`` under ``order``; short groups keep fewer."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).drop(rank_col)
