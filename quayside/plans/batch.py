"""Run a set of reports as one job.

A batch returns every result set of a script in a single DataFrame of
``(report, row)`` where ``row`` is the result row as JSON.  All reports are
planned together, so Spark can share scans where the plans coincide, and one
action runs the whole set.  Row order inside a report is not kept, and fully
sorted reports skip their global sort here; each carries its sort columns in
its rows, so sorting on them restores the order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the result sets in ``results`` as ``(report string, row string)`` rows."""
    stacked = [df.select(F.lit(name).alias("report"),
                         F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                   {"ignoreNullFields": "false"}).alias("row"))
               for name, df in results.items()]
    return reduce(DataFrame.unionAll, stacked)
