"""Which incoming goods went to which customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import distinct_entries
from quayside.operators.running import running
from quayside.sources import Source, as_tables

UNITS = "decimal(28,3)"


def stock_batch_tracing(spark: SparkSession, source: Source) -> DataFrame:
    """Each incoming movement of an item with the outgoing ones that took its units, first in, first out.

    Incoming and outgoing units are each added up over time, so that every movement covers
    a stretch of units.  At the end of a stretch, the movement of either side that covers it
    is the one with the least total not below it.  Both steps run in blocks, so the
    movements of a bestseller are spread over many tasks.
    """
    quantity = F.col("quantity")
    moves = distinct_entries(as_tables(spark, source).stock_item_transactions.select(
        "stock_item_transaction_id", "stock_item_id", "transaction_occurred_when", "supplier_id", "purchase_order_id", "customer_id",
        "invoice_id", "quantity"), "stock_item_transactions").where("quantity != 0").select(
        "*", F.when(quantity > 0, quantity).alias("came"), F.when(quantity < 0, -quantity).alias("went"))
    added = running(moves, ["stock_item_id"], ["transaction_occurred_when", "stock_item_transaction_id"],
                    totals={"all_came": "came", "all_went": "went"})
    comes = quantity > 0
    ends = F.when(comes, F.col("all_came")).otherwise(F.col("all_went")).cast(UNITS)
    stretch = [F.col("stock_item_transaction_id").alias("id"), (ends - F.abs(quantity)).cast(UNITS).alias("begins")]
    sides = added.select(
        "stock_item_id", "stock_item_transaction_id", comes.cast("int").alias("kind"), ends.alias("ends"), (-ends).cast(UNITS).alias("place"),
        F.when(comes, F.struct(*stretch, "supplier_id", "purchase_order_id")).alias("in_move"),
        F.when(~comes, F.struct(*stretch, "customer_id", "invoice_id")).alias("out_move"))
    met = running(sides, ["stock_item_id"], ["place", "kind", "stock_item_transaction_id"], latest={"source": "in_move", "taker": "out_move"})
    shared = (F.col("ends") - F.greatest("source.begins", "taker.begins")).cast(UNITS)
    return met.where("source is not null and taker is not null").select(
        F.col("source.id").alias("in_transaction_id"), F.col("taker.id").alias("out_transaction_id"), "stock_item_id", "source.supplier_id",
        "source.purchase_order_id", "taker.customer_id", "taker.invoice_id", shared.alias("quantity")).where("quantity > 0")


STOCK_BATCH_TRACING_SQL = """
WITH moves AS (SELECT DISTINCT * FROM stock_item_transactions),
stretches AS (SELECT *, quantity > 0 AS comes, sum(abs(quantity)) OVER (
                  PARTITION BY stock_item_id, quantity > 0 ORDER BY transaction_occurred_when, stock_item_transaction_id) AS ends
              FROM moves WHERE quantity != 0)
SELECT i.stock_item_transaction_id, o.stock_item_transaction_id, i.stock_item_id, i.supplier_id, i.purchase_order_id, o.customer_id,
       o.invoice_id, (least(i.ends, o.ends) - greatest(i.ends - i.quantity, o.ends + o.quantity))::DECIMAL(28,3)
FROM stretches i JOIN stretches o ON i.stock_item_id = o.stock_item_id AND i.comes AND NOT o.comes
     AND i.ends > o.ends + o.quantity AND o.ends > i.ends - i.quantity
"""
