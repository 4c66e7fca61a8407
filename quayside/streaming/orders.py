"""Orders that wait for their invoice, while orders and invoices arrive as two streams.

Either stream may run ahead of the other, and rows count however late they come, so no
row can be dropped after a time.  Instead of keeping the rows of both sides to join them
later, the state holds one small row per order: what is known of the order, and its
first invoice.  Rows in any order, and repeated ones, lead to the same state.

Each trigger appends only the orders that changed, under its batch id; the newest row of
an order counts.  A stopped job resumes from its checkpoint, and a batch that is replayed
writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sources import Source
from quayside.streaming.ledger import DEFAULT_FILES_PER_TRIGGER, _is_folder, _state_dir, _use_rocksdb, read_table_stream


def run_updates(spark: SparkSession, aggregated: DataFrame, keys: list[str], state_dir: str) -> DataFrame:
    """Run a streaming aggregate over all available input and return the newest row of each key."""
    results = f"{state_dir}/results"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(results)

    (aggregated.writeStream.outputMode("update").foreachBatch(write_changes)
     .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    if not _is_folder(spark, results):
        return spark.createDataFrame([], aggregated.schema)
    changes = spark.read.schema(T.StructType([*aggregated.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(results)
    values = [c for c in aggregated.columns if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


def streaming_uninvoiced_orders(spark: SparkSession, source: Source, days: int = 7, state_dir: str | None = None,
                                max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Orders without an invoice within ``days`` days, as far as the invoices seen can tell.

    An order appears once some invoice is dated after its due date.  Credit notes show how
    far invoicing has come, but invoice no order.
    """
    _use_rocksdb(spark)
    none = F.lit(None).cast("date")
    orders = read_table_stream(spark, source, "sales_orders", max_files_per_trigger).select(
        "order_id", "customer_id", "order_date", none.alias("invoiced"), none.alias("seen"))
    invoices = read_table_stream(spark, source, "invoices", max_files_per_trigger).select(
        "order_id", F.lit(None).cast("long").alias("customer_id"), none.alias("order_date"),
        F.when(~F.col("is_credit_note"), F.col("invoice_date")).alias("invoiced"), F.col("invoice_date").alias("seen"))
    known = orders.unionByName(invoices).groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("order_date").alias("order_date"),
        F.min("invoiced").alias("first_invoice"), F.max("seen").alias("seen"))
    rows = run_updates(spark, known, ["order_id"], _state_dir(spark, "uninvoiced_orders", state_dir))
    latest = rows.agg(F.max("seen")).scalar()
    due = F.date_add("order_date", days)
    return rows.where((due < latest) & (F.col("first_invoice").isNull() | (F.col("first_invoice") > due))).select(
        "order_id", "customer_id", "order_date", due.alias("due_date"))


STREAMING_UNINVOICED_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, order_date + 7 AS due_date
FROM sales_orders o
WHERE order_date + 7 < (SELECT max(invoice_date) FROM invoices)
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id AND NOT i.is_credit_note AND i.invoice_date <= o.order_date + 7)
"""
