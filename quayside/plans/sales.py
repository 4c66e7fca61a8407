"""Invoice and order analytics: totals, picked values, rollups and monthly sales.

Invoice lines are always summed per invoice (and order lines per order)
before they meet their header table.  Those partial aggregates run in every
task, so the joins move one row per invoice or order instead of one per line,
and a customer or salesperson owning a large share of the lines adds no skew
to the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import ratio
from quayside.functions.money import AMOUNT_TOTAL
from quayside.operators import calendar_groups, calendar_rollup, year_month_order
from quayside.plans.common import invoice_amounts, invoice_line_totals, picked_order_totals
from quayside.sources import Source, as_tables


def invoice_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Every invoice that has lines, with its exact line total and line count."""
    t = as_tables(spark, source)
    return (t.invoices.select("invoice_id", "customer_id", "invoice_date")
            .join(invoice_line_totals(t), "invoice_id")
            .select("invoice_id", "customer_id", "invoice_date", "invoice_total", "line_count"))


INVOICE_TOTALS_SQL = """
SELECT i.invoice_id, i.customer_id, i.invoice_date, sum(l.quantity * l.unit_price) AS invoice_total,
       count(*) AS line_count
FROM invoices i JOIN invoice_lines l ON l.invoice_id = i.invoice_id
GROUP BY i.invoice_id, i.customer_id, i.invoice_date
"""


def invoice_picked_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Every invoice with the picked value of its order; NULL unless the order is picked
    and has priced lines."""
    t = as_tables(spark, source)
    return (t.invoices.select("invoice_id", "order_id")
            .join(picked_order_totals(t), "order_id", "left")
            .select("invoice_id", "order_id", "picked_total"))


def invoice_amount_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Invoice line value and line count by year, month and salesperson, every rollup level.

    Sorted by year, month and salesperson with NULL subtotals first.
    """
    t = as_tables(spark, source)
    return (calendar_rollup(invoice_amounts(t), "invoice_date",
                            [F.sum("amount").cast(AMOUNT_TOTAL).alias("amount"),
                             F.sum("lines").alias("line_count")],
                            extra_keys=["salesperson_person_id"])
            .orderBy(*year_month_order(), F.col("salesperson_person_id").asc_nulls_first()))


INVOICE_AMOUNT_ROLLUP_SQL = """
SELECT year(i.invoice_date)::INTEGER AS year, month(i.invoice_date)::INTEGER AS month,
       i.salesperson_person_id, sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS amount,
       count(*) AS line_count
FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id
GROUP BY ROLLUP (year(i.invoice_date), month(i.invoice_date), i.salesperson_person_id)
HAVING count(*) > 0
ORDER BY year NULLS FIRST, month NULLS FIRST, salesperson_person_id NULLS FIRST
"""


def sales_by_country_month(spark: SparkSession, source: Source) -> DataFrame:
    """Invoiced value and distinct invoice count per customer country and invoice month.

    Amounts are first reduced per customer and month, so the joins to
    customers and cities move one row per customer-month.
    """
    t = as_tables(spark, source)
    per_customer = calendar_groups(
        invoice_amounts(t), "invoice_date",
        [F.sum("amount").alias("amount"), F.count_distinct("invoice_id").alias("invoices")],
        extra_keys=["customer_id"])
    places = (t.customers.select("customer_id", F.col("delivery_city_id").alias("city_id"))
              .join(t.cities.select("city_id", "country_id"), "city_id"))
    return (per_customer.join(places, "customer_id")
            .groupBy("country_id", "year", "month")
            .agg(F.sum("amount").cast(AMOUNT_TOTAL).alias("sales_amount"),
                 F.sum("invoices").alias("invoice_count")))


SALES_BY_COUNTRY_MONTH_SQL = """
SELECT ci.country_id, year(i.invoice_date)::INTEGER AS year, month(i.invoice_date)::INTEGER AS month,
       sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS sales_amount,
       count(DISTINCT i.invoice_id) AS invoice_count
FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id
JOIN customers c ON c.customer_id = i.customer_id
JOIN cities ci ON ci.city_id = c.delivery_city_id
GROUP BY 1, 2, 3
"""


def salesperson_monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Invoiced value and invoice count per salesperson and month, with the name when known."""
    t = as_tables(spark, source)
    monthly = calendar_groups(
        invoice_amounts(t), "invoice_date",
        [F.sum("amount").cast(AMOUNT_TOTAL).alias("sales_amount"),
         F.count_distinct("invoice_id").alias("invoice_count")],
        extra_keys=["salesperson_person_id"])
    names = t.people.select(F.col("person_id").alias("salesperson_person_id"),
                            F.col("full_name").alias("salesperson_name"))
    return (monthly.join(names, "salesperson_person_id", "left")
            .select("salesperson_person_id", "salesperson_name", "year", "month",
                    "sales_amount", "invoice_count"))


SALESPERSON_MONTHLY_SALES_SQL = """
SELECT i.salesperson_person_id, p.full_name AS salesperson_name,
       year(i.invoice_date)::INTEGER AS year, month(i.invoice_date)::INTEGER AS month,
       sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS sales_amount,
       count(DISTINCT i.invoice_id) AS invoice_count
FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id
LEFT JOIN people p ON p.person_id = i.salesperson_person_id
GROUP BY 1, 2, 3, 4
"""


def monthly_pick_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Ordered against picked quantity of order lines per month of order date.

    ``unpicked_lines`` counts lines whose own picking time is NULL.
    """
    t = as_tables(spark, source)
    per_order = (t.order_lines.groupBy("order_id")
                 .agg(F.sum("quantity").alias("ordered"),
                      F.sum("picked_quantity").alias("picked"),
                      F.count(F.when(F.col("picking_completed_when").isNull(), F.lit(1)))
                      .alias("unpicked")))
    return (per_order.join(t.sales_orders.select("order_id", "order_date"), "order_id")
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.sum("ordered").alias("ordered_quantity"),
                 F.sum("picked").alias("picked_quantity"),
                 F.sum("unpicked").alias("unpicked_lines"))
            .select("year", "month", "ordered_quantity", "picked_quantity",
                    ratio(F.col("picked_quantity"), F.col("ordered_quantity")).alias("pick_rate"),
                    "unpicked_lines"))


MONTHLY_PICK_RATE_SQL = """
SELECT year(o.order_date)::INTEGER AS year, month(o.order_date)::INTEGER AS month,
       sum(l.quantity) AS ordered_quantity, sum(l.picked_quantity) AS picked_quantity,
       CASE WHEN sum(l.quantity) = 0 THEN NULL
            ELSE sum(l.picked_quantity)::DOUBLE / sum(l.quantity)::DOUBLE END AS pick_rate,
       count(CASE WHEN l.picking_completed_when IS NULL THEN 1 END) AS unpicked_lines
FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
GROUP BY 1, 2
"""


def invoice_order_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Invoices whose invoiced quantity differs from the quantity picked on their order."""
    t = as_tables(spark, source)
    invoiced = t.invoice_lines.groupBy("invoice_id").agg(F.sum("quantity").alias("inv_q"))
    picked = t.order_lines.groupBy("order_id").agg(F.sum("picked_quantity").alias("pick_q"))
    return (t.invoices.select("invoice_id", "order_id")
            .join(invoiced, "invoice_id", "left")
            .join(picked, "order_id", "left")
            .select("invoice_id", "order_id",
                    F.coalesce("inv_q", F.lit(0)).alias("invoiced_quantity"),
                    F.coalesce("pick_q", F.lit(0)).alias("picked_quantity"))
            .where(F.col("invoiced_quantity") != F.col("picked_quantity")))


INVOICE_ORDER_MISMATCHES_SQL = """
SELECT * FROM (
  SELECT i.invoice_id, i.order_id,
         coalesce((SELECT sum(quantity) FROM invoice_lines l WHERE l.invoice_id = i.invoice_id), 0)
           AS invoiced_quantity,
         coalesce((SELECT sum(picked_quantity) FROM order_lines o WHERE o.order_id = i.order_id), 0)
           AS picked_quantity
  FROM invoices i)
WHERE invoiced_quantity <> picked_quantity
"""


def bill_to_account_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Invoiced value and invoice count per billing account and month, with the account's name.

    Credit notes are taken off the value and not counted as invoices.  Chains are billed at their head office, so this is the view the credit
    and collections desk works from.  Lines are summed per invoice first.
    """
    t = as_tables(spark, source)
    credit = F.col("is_credit_note")
    monthly = calendar_groups(
        invoice_amounts(t), "invoice_date",
        [F.sum(F.when(credit, -F.col("amount")).otherwise(F.col("amount")))
         .cast(AMOUNT_TOTAL).alias("sales_amount"),
         F.count_distinct(F.when(~credit, F.col("invoice_id"))).alias("invoice_count")],
        extra_keys=["bill_to_customer_id"])
    names = t.customers.select(F.col("customer_id").alias("bill_to_customer_id"),
                               F.col("customer_name").alias("account_name"))
    return (monthly.join(names, "bill_to_customer_id", "left")
            .select("bill_to_customer_id", "account_name", "year", "month", "sales_amount",
                    "invoice_count"))


BILL_TO_ACCOUNT_SALES_SQL = """
SELECT i.bill_to_customer_id, c.customer_name AS account_name,
       year(i.invoice_date)::INTEGER AS year, month(i.invoice_date)::INTEGER AS month,
       sum(CASE WHEN i.is_credit_note THEN -1 ELSE 1 END * l.quantity * l.unit_price)::DECIMAL(38,2) AS sales_amount,
       count(DISTINCT CASE WHEN NOT i.is_credit_note THEN i.invoice_id END) AS invoice_count
FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id
LEFT JOIN customers c ON c.customer_id = i.bill_to_customer_id
GROUP BY 1, 2, 3, 4
"""


def item_margin_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Extended price, line profit and margin per stock item and invoice month.

    ``margin`` is profit over the price without tax as a double (NULL when that
    price is 0); the extended price itself includes tax.  Credit notes are taken
    off both, and ``line_count`` counts their lines too.  Lines are summed per invoice and item first, so the join to
    invoices moves one row per invoice and item.
    """
    t = as_tables(spark, source)
    per_invoice = (t.invoice_lines.groupBy("invoice_id", "stock_item_id")
                   .agg(F.sum("extended_price").alias("price"), F.sum("tax_amount").alias("tax"),
                        F.sum("line_profit").alias("profit"),
                        F.count(F.lit(1)).alias("lines")))
    joined = per_invoice.join(t.invoices.select("invoice_id", "invoice_date", "is_credit_note"), "invoice_id")

    def total(column: str):
        signed = F.when(F.col("is_credit_note"), -F.col(column)).otherwise(F.col(column))
        return F.sum(signed).cast("decimal(28,2)")

    return (calendar_groups(joined, "invoice_date",
                            [total("price").alias("extended_price"), total("profit").alias("line_profit"),
                             F.sum("lines").alias("line_count"), total("tax").alias("tax")],
                            extra_keys=["stock_item_id"])
            .withColumn("margin", ratio(F.col("line_profit"), F.col("extended_price") - F.col("tax")))
            .drop("tax"))


ITEM_MARGIN_BY_MONTH_SQL = """
SELECT stock_item_id, year, month, sum(sign * extended_price)::DECIMAL(28,2) AS extended_price,
       sum(sign * line_profit)::DECIMAL(28,2) AS line_profit, count(*) AS line_count,
       sum(sign * line_profit)::DOUBLE / nullif(sum(sign * (extended_price - tax_amount)), 0)::DOUBLE AS margin
FROM (SELECT l.*, year(i.invoice_date)::INTEGER AS year, month(i.invoice_date)::INTEGER AS month,
             CASE WHEN i.is_credit_note THEN -1 ELSE 1 END AS sign
      FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id)
GROUP BY 1, 2, 3
"""


def uninvoiced_picked_orders(spark: SparkSession, source: Source,
                             as_of: str = "2016-05-31") -> DataFrame:
    """Picked sales orders that no invoice refers to: the billing backlog.

    Each carries its customer's name (NULL if the customer is unknown) and the
    whole days from the end of picking to ``as_of``.  Invoiced order ids are
    de-duplicated inside each task before the anti-join.
    """
    t = as_tables(spark, source)
    day = dt.date.fromisoformat(as_of)
    invoiced = t.invoices.select("order_id").distinct()
    picked = (t.sales_orders.where(F.col("picking_completed_when").isNotNull())
              .select("order_id", "customer_id", "order_date", "picking_completed_when")
              .join(invoiced, "order_id", "left_anti"))
    return (picked.join(t.customers.select("customer_id", "customer_name"), "customer_id", "left")
            .select("order_id", "customer_id", "customer_name", "order_date",
                    "picking_completed_when",
                    F.datediff(F.lit(day), F.to_date("picking_completed_when"))
                    .alias("days_waiting")))


UNINVOICED_PICKED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, c.customer_name, o.order_date, o.picking_completed_when,
       (DATE '2016-05-31' - CAST(o.picking_completed_when AS DATE))::INTEGER AS days_waiting
FROM sales_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE o.picking_completed_when IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id)
"""


def invoices_of_unpicked_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Invoices whose order exists but has not completed picking: goods billed before packing."""
    t = as_tables(spark, source)
    unpicked = (t.sales_orders.where(F.col("picking_completed_when").isNull())
                .select("order_id", F.col("order_date")))
    return (t.invoices.select("invoice_id", "order_id", "customer_id", "invoice_date")
            .join(unpicked, "order_id")
            .select("invoice_id", "order_id", "customer_id", "invoice_date", "order_date"))


INVOICES_OF_UNPICKED_ORDERS_SQL = """
SELECT i.invoice_id, i.order_id, i.customer_id, i.invoice_date, o.order_date
FROM invoices i JOIN sales_orders o ON o.order_id = i.order_id
WHERE o.picking_completed_when IS NULL
"""
