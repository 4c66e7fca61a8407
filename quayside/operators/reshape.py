"""Pivot and unpivot with a schema fixed up front.

``pivot_count`` turns a list of values into count columns through conditional
counts.  Unlike ``GroupedData.pivot`` this needs no pass to discover values,
takes one shuffle instead of two, and gives 0 rather than NULL for an empty
cell.  ``unpivot_values`` turns columns into rows and drops NULL values; Spark
plans it as an ``Expand`` with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_count(df: DataFrame, group_by: Sequence[Column | str], labels: Mapping[str, object],
                matches: Callable[[object], Column], counted: Column | str) -> DataFrame:
    """One row per group; column ``label`` counts non-NULL ``counted`` where ``matches(value)``.

    ``labels`` maps output column names, in output order, to the value each counts.
    """
    counted_col = F.col(counted) if isinstance(counted, str) else counted
    aggs = [F.count(F.when(matches(value), counted_col)).alias(label)
            for label, value in labels.items()]
    return df.groupBy(*group_by).agg(*aggs)


def unpivot_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                   name_col: str, value_col: str, as_text: bool = False) -> DataFrame:
    """One row per non-NULL value of ``columns``, naming its column in ``name_col``.

    With ``as_text`` every column is cast to text first, so numbers and text can
    share the value column.
    """
    if as_text:
        df = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns])
    return (df.unpivot(list(ids), list(columns), name_col, value_col)
              .where(F.col(value_col).isNotNull()))
