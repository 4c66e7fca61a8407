"""The reporting table of sold lines, replaced as a whole by every load.

Each load writes a new folder and then announces it in ``loads``, a small table of
the target.  Readers take the last load announced, so loaded and quarantined lines
change together, and a load that stops halfway is never seen.  Nothing is deleted;
folders of earlier loads may be, once no one reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import line_amount
from quayside.functions.money import AMOUNT_TOTAL
from quayside.session import checkpoint_root
from quayside.sources import Source, as_tables

LOADED = "loaded"
LOADS = "load_number long, folder string"
LINES = ("outcome string, invoice_line_id long, invoice_id long, customer_id long, delivery_city_id long, country_id long, "
         "stock_item_id long, salesperson_person_id long, invoice_date date, is_credit_note boolean, quantity int, "
         "unit_price decimal(18,2), customer_name string, country_name string, stock_item_name string, salesperson_name string, "
         "quarantined boolean")


def sold_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Every invoice line with its names, and as ``outcome`` the first link that is missing, or ``loaded``."""
    t = as_tables(spark, source)
    lines = t.invoice_lines.select("invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price")
    invoices = t.invoices.select("invoice_id", "customer_id", "salesperson_person_id", "invoice_date", "is_credit_note",
                                 F.lit(True).alias("has_invoice"))
    customers = t.customers.select("customer_id", "customer_name", "delivery_city_id", F.lit(True).alias("has_customer"))
    cities = t.cities.select(F.col("city_id").alias("delivery_city_id"), "country_id", "country_name", F.lit(True).alias("has_city"))
    items = t.stock_items.select("stock_item_id", "stock_item_name", F.lit(True).alias("has_item"))
    people = t.people.select(F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name"))
    joined = (lines.join(invoices, "invoice_id", "left").join(customers, "customer_id", "left")
              .join(cities, "delivery_city_id", "left").join(items, "stock_item_id", "left")
              .join(people, "salesperson_person_id", "left"))
    outcome = F.lit(LOADED)
    for link in ("item", "city", "customer", "invoice"):
        outcome = F.when(F.col(f"has_{link}").isNull(), f"missing_{link}").otherwise(outcome)
    return joined.withColumn("outcome", outcome)


def load_sales_mart(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Writes all lines under ``target``, loaded and quarantined ones apart, and returns them as read back."""
    loads, folder = f"{target.rstrip('/')}/loads", f"load-{uuid.uuid4().hex}"
    names = [field.split()[0] for field in LINES.split(", ")]
    lines = sold_lines(spark, source).withColumn("quarantined", F.col("outcome") != LOADED)
    spark.createDataFrame([], LOADS).write.mode("append").parquet(loads)
    lines.select(*names).write.partitionBy("quarantined").parquet(f"{target.rstrip('/')}/{folder}")
    last = spark.read.schema(LOADS).parquet(loads).agg(F.max("load_number")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder)], LOADS).coalesce(1).write.mode("append").parquet(loads)
    return read_sales_mart(spark, target)


def read_sales_mart(spark: SparkSession, target: str) -> DataFrame:
    """All lines of the last complete load; ``quarantined`` tells those with a broken link.

    A filter on ``quarantined`` reads only the lines that it keeps.
    """
    loads = spark.read.schema(LOADS).parquet(f"{target.rstrip('/')}/loads")
    last = loads.orderBy(F.desc("load_number"), "folder").first()
    if last is None:
        raise ValueError(f"no load was ever completed in {target}")
    return spark.read.schema(LINES).parquet(f"{target.rstrip('/')}/{last['folder']}")


def sales_mart_load(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Loads the reporting table and counts its lines and sales per invoice month and outcome.

    ``target`` defaults to ``sales-mart`` in the checkpoint folder.  Credit notes count
    negative, and lines without a price add nothing.
    """
    lines = load_sales_mart(spark, source, target or f"{checkpoint_root(spark)}/sales-mart")
    amount = line_amount("quantity", "unit_price")
    signed = F.when(F.col("is_credit_note"), -amount).otherwise(amount)
    return lines.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "outcome").agg(
        F.count("*").alias("line_count"), F.coalesce(F.sum(signed), F.lit(0)).cast(AMOUNT_TOTAL).alias("sales_amount"))


SALES_MART_LOAD_SQL = """
SELECT year(i.invoice_date)::INTEGER, month(i.invoice_date)::INTEGER,
       CASE WHEN i.invoice_id IS NULL THEN 'missing_invoice' WHEN c.customer_id IS NULL THEN 'missing_customer'
            WHEN t.city_id IS NULL THEN 'missing_city' WHEN s.stock_item_id IS NULL THEN 'missing_item' ELSE 'loaded' END AS outcome,
       count(*), coalesce(sum(CASE WHEN i.is_credit_note THEN -1 ELSE 1 END * l.quantity * l.unit_price), 0)::DECIMAL(38,2)
FROM invoice_lines l LEFT JOIN invoices i USING (invoice_id) LEFT JOIN customers c ON c.customer_id = i.customer_id
LEFT JOIN cities t ON t.city_id = c.delivery_city_id LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
GROUP BY 1, 2, 3
"""
