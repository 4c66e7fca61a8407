"""Running totals and latest known values for keys of any size.

A window function handles each key in one task, so a customer with a third of the
ledger would hold up the whole job.  ``running`` instead sorts all rows by key and
order over many tasks and cuts them into blocks.  A key may span many blocks; each
block passes on what it adds, and the rows of a block start from what the blocks
before it carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import written

BLOCK = "running_block"


def running(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, str] | None = None,
            latest: dict[str, str] | None = None) -> DataFrame:
    """``df`` with running totals and latest known values per key, each row's own value included.

    ``totals`` and ``latest`` map new column names to the columns they follow.  Rows
    go by ``order``, which must tell the rows of a key apart.  A total is NULL until the
    first value that is not NULL, and so is a latest value.
    """
    totals, latest = totals or {}, latest or {}
    blocks = written(df.repartitionByRange(*keys, *order).withColumn(BLOCK, F.spark_partition_id()))
    place = F.struct(*order)
    sums = blocks.groupBy(*keys, BLOCK).agg(
        *(F.sum(column).alias(name) for name, column in totals.items()),
        *(F.max_by(column, F.when(F.col(column).isNotNull(), place)).alias(name) for name, column in latest.items()))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # Sorted rows are cut once per block, so no more keys than blocks have anything to carry over.
    carried = F.broadcast(sums.select(
        *(F.col(k).alias(f"{BLOCK}_{k}") for k in keys), F.col(BLOCK).alias(f"{BLOCK}_at"), F.count("*").over(before).alias("earlier"),
        *(F.sum(name).over(before).alias(f"{BLOCK}_{name}") for name in totals),
        *(F.last(name, ignorenulls=True).over(before).alias(f"{BLOCK}_{name}") for name in latest)).where("earlier > 0").drop("earlier"))
    same = F.col(BLOCK) == F.col(f"{BLOCK}_at")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"{BLOCK}_{key}"))
    so_far = Window.partitionBy(BLOCK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = blocks.select("*", *(F.sum(column).over(so_far).alias(name) for name, column in totals.items()),
                        *(F.last(column, ignorenulls=True).over(so_far).alias(name) for name, column in latest.items()))
    joined = own.join(carried, same, "left")
    added = [F.when(F.col(name).isNotNull() | F.col(f"{BLOCK}_{name}").isNotNull(),
                    F.coalesce(name, F.lit(0)) + F.coalesce(f"{BLOCK}_{name}", F.lit(0))).alias(name) for name in totals]
    return joined.select(*df.columns, *added, *(F.coalesce(name, f"{BLOCK}_{name}").alias(name) for name in latest))
