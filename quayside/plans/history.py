"""What changed since last time: prices between purchases, and stock that fell below zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import distinct_entries
from quayside.operators.running import running
from quayside.sources import Source, as_tables


def price_changes_since_last_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Every purchase beside the customer's previous priced purchase of the same item, on an earlier day.

    Purchases are first reduced to one price per customer, item and day, so that looking
    back reads no more rows than there are days, however much a customer buys.
    """
    t = as_tables(spark, source)
    sold = t.invoices.where(~F.col("is_credit_note")).select("invoice_id", "customer_id", "invoice_date")
    purchases = t.invoice_lines.select("invoice_line_id", "invoice_id", "stock_item_id", "unit_price").join(sold, "invoice_id")
    keys = ["customer_id", "stock_item_id", "invoice_date"]
    days = purchases.groupBy(*keys).agg(
        F.max(F.when(F.col("unit_price").isNotNull(), F.struct("invoice_line_id", "unit_price"))).alias("last"))
    earlier = Window.partitionBy("customer_id", "stock_item_id").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("last").isNotNull(), F.struct("invoice_date", F.col("last.unit_price").alias("unit_price")))
    before = days.select(*keys, F.last(priced, ignorenulls=True).over(earlier).alias("previous")).where("previous is not null")
    return purchases.join(before, keys, "left").select(
        "invoice_line_id", "customer_id", "stock_item_id", "invoice_date", "unit_price",
        F.col("previous.invoice_date").alias("previous_date"), F.col("previous.unit_price").alias("previous_price"),
        (F.col("unit_price") - F.col("previous.unit_price")).cast("decimal(19,2)").alias("price_change"))


PRICE_CHANGES_SINCE_LAST_PURCHASE_SQL = """
WITH purchases AS (SELECT l.invoice_line_id AS id, i.customer_id, l.stock_item_id, i.invoice_date AS day, l.unit_price AS price
                   FROM invoice_lines l JOIN invoices i USING (invoice_id) WHERE NOT i.is_credit_note)
SELECT p.id, p.customer_id, p.stock_item_id, p.day, p.price, q.day, q.price, (p.price - q.price)::DECIMAL(19,2)
FROM purchases p LEFT JOIN LATERAL (
    SELECT day, price FROM purchases e WHERE e.customer_id = p.customer_id AND e.stock_item_id = p.stock_item_id
    AND e.day < p.day AND e.price IS NOT NULL ORDER BY e.day DESC, e.id DESC LIMIT 1) q ON true
"""


def negative_stock_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Unbroken periods in which an item's recorded stock was below zero, with its lowest point.

    Movements at one moment take effect together.  Stock is added up in blocks, so the
    movements of a bestseller are spread over many tasks.  Counting how often stock fell
    below zero so far then numbers the periods.
    """
    moves = distinct_entries(as_tables(spark, source).stock_item_transactions.select(
        "stock_item_transaction_id", "stock_item_id", "transaction_occurred_when", "quantity"), "stock_item_transactions")
    moments = moves.groupBy("stock_item_id", F.col("transaction_occurred_when").alias("moment")).agg(
        F.sum("quantity").cast("decimal(28,3)").alias("change"))
    keys, order = ["stock_item_id"], ["moment"]
    stock = running(moments, keys, order, totals={"stock": "change"}).withColumn("before", F.col("stock") - F.col("change"))
    below = stock.where("stock < 0 or before < 0").select(
        "stock_item_id", "moment", F.col("stock").cast("decimal(28,3)").alias("stock"),
        F.when((F.col("stock") < 0) & (F.col("before") >= 0), 1).otherwise(0).alias("falls"))
    numbered = running(below, keys, order, totals={"period": "falls"})
    is_below = F.col("stock") < 0
    return numbered.groupBy("stock_item_id", "period").agg(
        F.min(F.when(is_below, F.col("moment"))).alias("below_from"), F.min(F.when(~is_below, F.col("moment"))).alias("below_until"),
        F.min("stock").alias("lowest_quantity")).drop("period")


NEGATIVE_STOCK_PERIODS_SQL = """
WITH moments AS (SELECT stock_item_id AS item, transaction_occurred_when AS moment, sum(quantity) AS change
                 FROM (SELECT DISTINCT * FROM stock_item_transactions) GROUP BY 1, 2),
stock AS (SELECT item, moment, sum(change) OVER (PARTITION BY item ORDER BY moment) AS stock FROM moments),
falls AS (SELECT *, lag(stock, 1, 0) OVER (PARTITION BY item ORDER BY moment) AS before FROM stock)
SELECT f.item, f.moment, u.moment, (SELECT min(s.stock) FROM stock s WHERE s.item = f.item AND s.moment >= f.moment
                                    AND (u.moment IS NULL OR s.moment < u.moment))::DECIMAL(28,3)
FROM falls f LEFT JOIN LATERAL (SELECT min(moment) AS moment FROM stock s WHERE s.item = f.item AND s.moment > f.moment AND s.stock >= 0) u ON true
WHERE f.stock < 0 AND f.before >= 0
"""
