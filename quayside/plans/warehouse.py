"""Stock movement analytics.

Stock movements, like the ledger, are delivered at least once, and about one
movement in fifty is recorded months after it happened.  Item 217 alone holds
a tenth of all movements, so every aggregate here is one Spark can pre-combine
inside each task: distinct ids, sums, maxima and HyperLogLog sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import distinct_entries
from quayside.sources import Source, as_tables


def stock_on_hand(spark: SparkSession, source: Source) -> DataFrame:
    """Net quantity, distinct movement count and latest movement time per stock item."""
    sit = as_tables(spark, source).stock_item_transactions
    moves = distinct_entries(sit.select("stock_item_transaction_id", "stock_item_id", "quantity",
                                        "transaction_occurred_when"),
                             "stock_item_transactions")
    return (moves.groupBy("stock_item_id")
            .agg(F.sum("quantity").cast("decimal(28,3)").alias("quantity_on_hand"),
                 F.count(F.lit(1)).alias("movement_count"),
                 F.max("transaction_occurred_when").alias("last_movement_when")))


STOCK_ON_HAND_SQL = """
SELECT stock_item_id, sum(quantity) AS quantity_on_hand, count(*) AS movement_count,
       max(transaction_occurred_when) AS last_movement_when
FROM (SELECT DISTINCT * FROM stock_item_transactions)
GROUP BY stock_item_id
"""


def late_stock_movements(spark: SparkSession, source: Source, days: int = 30) -> DataFrame:
    """Distinct movements last edited more than ``days`` × 24 hours after they occurred."""
    sit = as_tables(spark, source).stock_item_transactions
    late = sit.where(F.col("last_edited_when")
                     > F.col("transaction_occurred_when") + dt.timedelta(days=days))
    return distinct_entries(
        late.select("stock_item_transaction_id", "stock_item_id", "transaction_type",
                    "transaction_occurred_when", "last_edited_when"),
        "stock_item_transactions")


LATE_STOCK_MOVEMENTS_SQL = """
SELECT DISTINCT stock_item_transaction_id, stock_item_id, transaction_type,
       transaction_occurred_when, last_edited_when
FROM stock_item_transactions
WHERE last_edited_when > transaction_occurred_when + INTERVAL 30 DAY
"""


def distinct_customer_items(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct (customer, stock item) pairs among movements to a customer."""
    sit = as_tables(spark, source).stock_item_transactions
    return (sit.where(F.col("customer_id").isNotNull())
            .select("customer_id", "stock_item_id").distinct())


DISTINCT_CUSTOMER_ITEMS_SQL = """
SELECT DISTINCT customer_id, stock_item_id FROM stock_item_transactions
WHERE customer_id IS NOT NULL
"""


def approx_distinct_buyers_per_item(spark: SparkSession, source: Source,
                                    precision: int = 14) -> DataFrame:
    """Approximate distinct customers per stock item, from one HyperLogLog sketch each.

    Each task builds one sketch of at most ``2**precision`` registers per item
    and only the sketches are shuffled, so a hot item costs no more than any
    other.  Small counts are kept exactly inside the sketch; the standard error
    of large ones is below 1% at the default precision.
    """
    sit = as_tables(spark, source).stock_item_transactions
    return (sit.where(F.col("customer_id").isNotNull())
            .groupBy("stock_item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(precision)))
                 .cast("double").alias("buyers_estimate")))


def stock_movement_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Issued, received and adjusted quantity per stock item and month of occurrence.

    Each movement counts once.  Issues are reported as a positive quantity
    leaving stock; ``net_quantity`` is the signed sum of all movements.
    """
    sit = as_tables(spark, source).stock_item_transactions
    # Copies are identical, so whole rows can be told apart; unlike one row per id,
    # that aggregates text columns by hashing instead of sorting.
    moves = sit.select("stock_item_transaction_id", "stock_item_id", "transaction_type", "quantity",
                       "transaction_occurred_when").distinct()
    kind = F.col("transaction_type")
    qty = F.col("quantity")

    def total(when):
        return F.coalesce(F.sum(F.when(when, qty)), F.lit(0)).cast("decimal(28,3)")

    return (moves.groupBy("stock_item_id",
                          F.year("transaction_occurred_when").alias("year"),
                          F.month("transaction_occurred_when").alias("month"))
            .agg((-total(kind == "Stock Issue")).cast("decimal(28,3)").alias("issued_quantity"),
                 total(kind == "Stock Receipt").alias("received_quantity"),
                 total(kind == "Stock Adjustment at Stocktake").alias("adjusted_quantity"),
                 F.sum(qty).cast("decimal(28,3)").alias("net_quantity"),
                 F.count(F.lit(1)).alias("movement_count")))


STOCK_MOVEMENT_MONTHLY_SQL = """
SELECT stock_item_id, year(transaction_occurred_when)::INTEGER AS year,
       month(transaction_occurred_when)::INTEGER AS month,
       (-coalesce(sum(CASE WHEN transaction_type = 'Stock Issue' THEN quantity END), 0))::DECIMAL(28,3) AS issued_quantity,
       coalesce(sum(CASE WHEN transaction_type = 'Stock Receipt' THEN quantity END), 0)::DECIMAL(28,3) AS received_quantity,
       coalesce(sum(CASE WHEN transaction_type = 'Stock Adjustment at Stocktake' THEN quantity END), 0)::DECIMAL(28,3) AS adjusted_quantity,
       sum(quantity)::DECIMAL(28,3) AS net_quantity, count(*) AS movement_count
FROM (SELECT DISTINCT * FROM stock_item_transactions)
GROUP BY 1, 2, 3
"""
