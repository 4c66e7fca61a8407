"""Lookups, filters and dimension joins used across the sales office.

Small, single-purpose reports: find items, customers or purchase orders by
name, date or state; attach a dimension value to every fact row; find
entities with no matching facts.  Date filters are literal dates so they
reach the Parquet scan as pushed filters; "no match" questions are anti-joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import (dmy_text, line_amount, month_name, month_start_text, quarter,
                                text_contains, text_equals, text_in, year_third)
from quayside.operators import top_n, top_n_per_group
from quayside.plans.select_reports import AIR_METHODS
from quayside.sources import Source, as_tables


def item_name_equals(spark: SparkSession, source: Source,
                     text: str = "Toy animal farm") -> DataFrame:
    """Stock items named ``text``, ignoring case and trailing spaces (leading spaces count)."""
    si = as_tables(spark, source).stock_items
    return si.where(text_equals("stock_item_name", text)).select("stock_item_id", "stock_item_name")


ITEM_NAME_EQUALS_SQL = """
SELECT stock_item_id, stock_item_name FROM stock_items
WHERE lower(rtrim(stock_item_name)) = lower(rtrim('Toy animal farm'))
"""


def delivery_method_in_list(spark: SparkSession, source: Source,
                            methods: Sequence[str] = AIR_METHODS) -> DataFrame:
    """Purchase orders whose delivery method is one of ``methods``.

    Case and trailing spaces are ignored on both sides.
    """
    po = as_tables(spark, source).purchase_orders
    return (po.where(text_in("delivery_method_name", methods))
            .select("purchase_order_id", "delivery_method_id", "delivery_method_name"))


DELIVERY_METHOD_IN_LIST_SQL = """
SELECT purchase_order_id, delivery_method_id, delivery_method_name FROM purchase_orders
WHERE lower(rtrim(delivery_method_name)) IN (lower(rtrim('Air Freight')),
                                             lower(rtrim('Refrigerated Air Freight')))
"""


def customer_name_contains(spark: SparkSession, source: Source, text: str = "toys") -> DataFrame:
    """Customers whose name contains ``text`` anywhere, ignoring case; ``text`` is literal."""
    c = as_tables(spark, source).customers
    return c.where(text_contains("customer_name", text)).select("customer_id", "customer_name")


CUSTOMER_NAME_CONTAINS_SQL = """
SELECT customer_id, customer_name FROM customers
WHERE contains(lower(customer_name), lower('toys'))
"""


def orders_in_date_range(spark: SparkSession, source: Source, start: str = "2014-01-01",
                         end: str = "2014-03-31") -> DataFrame:
    """Sales orders dated from ``start`` to ``end`` inclusive (ISO dates)."""
    so = as_tables(spark, source).sales_orders
    return (so.where(F.col("order_date").between(dt.date.fromisoformat(start),
                                                 dt.date.fromisoformat(end)))
            .select("order_id", "customer_id", "order_date"))


ORDERS_IN_DATE_RANGE_SQL = """
SELECT order_id, customer_id, order_date FROM sales_orders
WHERE order_date BETWEEN DATE '2014-01-01' AND DATE '2014-03-31'
"""


def unpicked_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Sales orders whose picking has not completed."""
    so = as_tables(spark, source).sales_orders
    return (so.where(F.col("picking_completed_when").isNull())
            .select("order_id", "customer_id", "order_date", "expected_delivery_date"))


UNPICKED_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, expected_delivery_date FROM sales_orders
WHERE picking_completed_when IS NULL
"""


def order_calendar_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Calendar labels of every order date.

    Text date, month name, quarter, third of year, year, month and month start.
    """
    so = as_tables(spark, source).sales_orders
    d = F.col("order_date")
    return so.select("order_id",
                     dmy_text(d).alias("order_date_text"),
                     month_name(d).alias("month_name"),
                     quarter(d).alias("quarter"),
                     year_third(d).alias("year_third"),
                     F.year(d).alias("year"),
                     F.month(d).alias("month"),
                     month_start_text(d).alias("month_start_text"))


ORDER_CALENDAR_LABELS_SQL = """
SELECT order_id, strftime(order_date, '%d.%m.%Y') AS order_date_text,
       monthname(order_date) AS month_name, quarter(order_date)::INTEGER AS quarter,
       CASE WHEN month(order_date) <= 4 THEN 1 WHEN month(order_date) BETWEEN 5 AND 8 THEN 2
            ELSE 3 END AS year_third,
       year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       strftime(date_trunc('month', order_date), '%d.%m.%Y') AS month_start_text
FROM sales_orders
"""


def order_line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Exact quantity × price and picked quantity × price of every order line."""
    ol = as_tables(spark, source).order_lines
    return ol.select("order_line_id", "order_id",
                     line_amount("quantity", "unit_price").alias("line_amount"),
                     line_amount("picked_quantity", "unit_price").alias("picked_amount"))


ORDER_LINE_AMOUNTS_SQL = """
SELECT order_line_id, order_id, quantity * unit_price AS line_amount,
       picked_quantity * unit_price AS picked_amount
FROM order_lines
"""


def customers_without_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Customers never invoiced; being another customer's bill-to does not count.

    Invoiced customer ids are de-duplicated inside each task before the shuffle,
    so a customer holding a large share of the invoices cannot overload the
    anti-join (whose right side adaptive execution cannot split).
    """
    t = as_tables(spark, source)
    invoiced = t.invoices.select("customer_id").distinct()
    return (t.customers.select("customer_id", "customer_name")
            .join(invoiced, "customer_id", "left_anti"))


CUSTOMERS_WITHOUT_INVOICES_SQL = """
SELECT c.customer_id, c.customer_name FROM customers c
LEFT JOIN invoices i ON i.customer_id = c.customer_id
WHERE i.customer_id IS NULL
"""


def customers_without_invoice_in_month(spark: SparkSession, source: Source,
                                       month: str = "2015-07") -> DataFrame:
    """Customers with no invoice dated within calendar ``month`` (``yyyy-MM``)."""
    t = as_tables(spark, source)
    first = dt.date.fromisoformat(f"{month}-01")
    after = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_month = (t.invoices.where((F.col("invoice_date") >= first) & (F.col("invoice_date") < after))
                .select("customer_id").distinct())
    return (t.customers.select("customer_id", "customer_name")
            .join(in_month, "customer_id", "left_anti"))


CUSTOMERS_WITHOUT_INVOICE_IN_MONTH_SQL = """
SELECT c.customer_id, c.customer_name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = c.customer_id
                  AND i.invoice_date >= DATE '2015-07-01' AND i.invoice_date < DATE '2015-08-01')
"""


def top_items_per_supplier(spark: SparkSession, source: Source, n: int = 2) -> DataFrame:
    """Each supplier's ``n`` dearest stock items (NULL prices last, ties by item id)."""
    t = as_tables(spark, source)
    items = (t.stock_items.select("supplier_id", "stock_item_id", "stock_item_name", "unit_price")
             .join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id"))
    return (top_n_per_group(items, ["supplier_id"], n,
                            [F.col("unit_price").desc_nulls_last(), F.col("stock_item_id")])
            .select("supplier_id", "supplier_name", "stock_item_id", "stock_item_name",
                    "unit_price"))


TOP_ITEMS_PER_SUPPLIER_SQL = """
SELECT s.supplier_id, s.supplier_name, best.stock_item_id, best.stock_item_name, best.unit_price
FROM suppliers s
JOIN LATERAL (
  SELECT si.stock_item_id, si.stock_item_name, si.unit_price FROM stock_items si
  WHERE si.supplier_id = s.supplier_id
  ORDER BY si.unit_price DESC NULLS LAST, si.stock_item_id
  LIMIT 2) best ON true
"""


def invoice_salesperson_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Every invoice with its salesperson's name, NULL when the person is unknown."""
    t = as_tables(spark, source)
    names = t.people.select(F.col("person_id").alias("salesperson_person_id"),
                            F.col("full_name").alias("salesperson_name"))
    return (t.invoices.select("invoice_id", "salesperson_person_id")
            .join(names, "salesperson_person_id", "left")
            .select("invoice_id", "salesperson_person_id", "salesperson_name"))


INVOICE_SALESPERSON_LOOKUP_SQL = """
SELECT i.invoice_id, i.salesperson_person_id,
       (SELECT p.full_name FROM people p WHERE p.person_id = i.salesperson_person_id)
         AS salesperson_name
FROM invoices i
"""


def invoice_line_details(spark: SparkSession, source: Source) -> DataFrame:
    """Invoice lines with their invoice's date and customer; lines failing either link drop out."""
    t = as_tables(spark, source)
    return (t.invoice_lines.select("invoice_line_id", "invoice_id", "stock_item_id", "quantity",
                                   "unit_price")
            .join(t.invoices.select("invoice_id", "invoice_date", "customer_id"), "invoice_id")
            .join(t.customers.select("customer_id", "customer_name"), "customer_id")
            .select("invoice_line_id", "invoice_id", "invoice_date", "customer_id",
                    "customer_name", "stock_item_id", "quantity", "unit_price"))


INVOICE_LINE_DETAILS_SQL = """
SELECT l.invoice_line_id, l.invoice_id, i.invoice_date, i.customer_id, c.customer_name,
       l.stock_item_id, l.quantity, l.unit_price
FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id
JOIN customers c ON c.customer_id = i.customer_id
"""


def supplier_purchase_order_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Every supplier with its purchase order count and finalised count; 0 when none.

    Counts are aggregated per supplier before the outer join.
    """
    t = as_tables(spark, source)
    counts = (t.purchase_orders.groupBy("supplier_id")
              .agg(F.count(F.lit(1)).alias("purchase_order_count"),
                   F.count(F.when(F.col("is_order_finalized"), F.lit(1))).alias("finalised_count")))
    return (t.suppliers.select("supplier_id", "supplier_name")
            .join(counts, "supplier_id", "left")
            .select("supplier_id", "supplier_name",
                    F.coalesce("purchase_order_count", F.lit(0)).alias("purchase_order_count"),
                    F.coalesce("finalised_count", F.lit(0)).alias("finalised_count")))


SUPPLIER_PURCHASE_ORDER_COUNTS_SQL = """
SELECT s.supplier_id, s.supplier_name, count(p.purchase_order_id) AS purchase_order_count,
       count(CASE WHEN p.is_order_finalized THEN 1 END) AS finalised_count
FROM suppliers s LEFT JOIN purchase_orders p ON p.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.supplier_name
"""


def largest_invoice_lines(spark: SparkSession, source: Source, n: int = 100) -> DataFrame:
    """The ``n`` invoice lines with the highest extended price, ties by line id."""
    il = as_tables(spark, source).invoice_lines
    return top_n(il.select("invoice_line_id", "invoice_id", "stock_item_id", "extended_price"), n,
                 [F.col("extended_price").desc(), F.col("invoice_line_id")])


LARGEST_INVOICE_LINES_SQL = """
SELECT invoice_line_id, invoice_id, stock_item_id, extended_price FROM invoice_lines
ORDER BY extended_price DESC, invoice_line_id LIMIT 100
"""


def overdue_purchase_orders(spark: SparkSession, source: Source,
                            as_of: str = "2016-05-31") -> DataFrame:
    """Purchase orders not finalised whose expected delivery date is before ``as_of``.

    Each carries its supplier's name (NULL if the supplier is unknown) and the
    days it is overdue.  Orders without an expected date are not overdue.
    """
    t = as_tables(spark, source)
    day = dt.date.fromisoformat(as_of)
    late = (t.purchase_orders
            .where(~F.col("is_order_finalized") & (F.col("expected_delivery_date") < day))
            .select("purchase_order_id", "supplier_id", "order_date", "expected_delivery_date"))
    return (late.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
            .select("purchase_order_id", "supplier_id", "supplier_name", "order_date",
                    "expected_delivery_date",
                    F.datediff(F.lit(day), F.col("expected_delivery_date")).alias("days_overdue")))


OVERDUE_PURCHASE_ORDERS_SQL = """
SELECT p.purchase_order_id, p.supplier_id, s.supplier_name, p.order_date, p.expected_delivery_date,
       (DATE '2016-05-31' - p.expected_delivery_date)::INTEGER AS days_overdue
FROM purchase_orders p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE NOT p.is_order_finalized AND p.expected_delivery_date < DATE '2016-05-31'
"""
