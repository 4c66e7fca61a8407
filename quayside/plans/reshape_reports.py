"""Pivot, unpivot and per-customer top-N reports.

Pivots are conditional counts over a column list fixed by the caller, so the
output schema is known before any data is read and empty cells are 0.
Unpivots turn columns into rows and drop NULL values.  Per-customer top-N uses
a ``row_number`` window whose limit Spark applies inside each task before the
shuffle, so a customer with a third of all order lines costs ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import month_start_text, text_equals, text_starts_with, year_month_text
from quayside.operators import in_order, pivot_count, top_n_per_group, unpivot_values
from quayside.sources import Source, as_tables

# Output column label for each branch of the head-office chain, in column order.
BRANCH_LABELS: dict[str, str] = {
    "dunmore_qx": "Pellham Toys (Dunmore, QX)",
    "ashvale_rt": "Pellham Toys (Ashvale, RT)",
    "kiln_bay_mo": "Pellham Toys (Kiln Bay, MO)",
    "harrowgate_ln": "Pellham Toys (Harrowgate, LN)",
    "ostry_ve": "Pellham Toys (Ostry, VE)",
}

ADDRESS_COLUMNS = ("delivery_address_line1", "delivery_address_line2", "postal_address_line1",
                   "postal_address_line2")


def monthly_purchase_pivot(spark: SparkSession, source: Source, first_id: int = 2,
                           last_id: int = 6,
                           labels: Mapping[str, str] | None = None) -> DataFrame:
    """Invoice counts per month (``01.MM.yyyy``) with one column per named customer.

    Only customers with ids between ``first_id`` and ``last_id`` are read; the
    id range is applied to both tables so it reaches both Parquet scans.
    ``labels`` maps each output column, in order, to the customer name it
    counts (ignoring case and trailing spaces).  A month with invoices only of
    unlisted names in the range appears with zeros.
    """
    t = as_tables(spark, source)
    labels = BRANCH_LABELS if labels is None else labels
    in_range = F.col("customer_id").between(first_id, last_id)
    customers = t.customers.where(in_range).select("customer_id", "customer_name")
    invoices = t.invoices.where(in_range).select("customer_id", "invoice_id", "invoice_date")
    rows = invoices.join(customers, "customer_id")
    return pivot_count(rows, [month_start_text("invoice_date").alias("invoice_month")], labels,
                       lambda name: text_equals("customer_name", name), "invoice_id")


def purchase_order_method_pivot(spark: SparkSession, source: Source,
                                method_ids: range = range(1, 11)) -> DataFrame:
    """Purchase order counts per order month (``yyyy-MM``), one column per delivery method id.

    Orders with another method id still make their month appear.
    """
    po = as_tables(spark, source).purchase_orders
    labels = {f"method_{m}": m for m in method_ids}
    return pivot_count(po, [year_month_text("order_date").alias("order_month")], labels,
                       lambda m: F.col("delivery_method_id") == F.lit(m), "purchase_order_id")


PURCHASE_ORDER_METHOD_PIVOT_SQL = (
    "SELECT strftime(order_date, '%Y-%m') AS order_month, "
    + ", ".join(f"count(CASE WHEN delivery_method_id = {m} THEN purchase_order_id END)"
                f" AS method_{m}" for m in range(1, 11))
    + " FROM purchase_orders GROUP BY 1")


def customer_addresses(spark: SparkSession, source: Source,
                       prefix: str = "Pellham Toys") -> DataFrame:
    """Every address value of customers whose name starts with ``prefix`` (ignoring case).

    One row per non-NULL address column, in column order; equal values are kept.
    """
    c = as_tables(spark, source).customers
    chosen = c.where(text_starts_with("customer_name", prefix))
    return (unpivot_values(chosen.select("customer_name", *ADDRESS_COLUMNS), ["customer_name"],
                           ADDRESS_COLUMNS, "address_kind", "address_line")
            .select("customer_name", "address_line"))


def all_customer_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Every customer's non-NULL address columns as rows naming the source column."""
    c = as_tables(spark, source).customers
    return unpivot_values(c.select("customer_id", *ADDRESS_COLUMNS), ["customer_id"],
                          ADDRESS_COLUMNS, "address_kind", "address_line")


ALL_CUSTOMER_ADDRESSES_SQL = """
UNPIVOT (SELECT customer_id, delivery_address_line1, delivery_address_line2,
                postal_address_line1, postal_address_line2 FROM customers)
ON delivery_address_line1, delivery_address_line2, postal_address_line1, postal_address_line2
INTO NAME address_kind VALUE address_line
"""


def country_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Each country's letter code and numeric code (as plain digits) as text rows.

    Countries come from the country columns of cities; they are reduced to one
    row per country before the unpivot.  A NULL code gives no row.
    """
    cities = as_tables(spark, source).cities
    countries = cities.select("country_id", "country_name", "iso_alpha3_code",
                              "iso_numeric_code").distinct()
    return (unpivot_values(countries, ["country_id", "country_name"],
                           ["iso_alpha3_code", "iso_numeric_code"], "code_kind", "code",
                           as_text=True)
            .select("country_id", "country_name", "code")
            .distinct())


def stock_item_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Brand, size, unit price and retail price of every item as (attribute, text) rows.

    Money is written with exactly two decimals (``18.50``); NULL values give no row.
    """
    si = as_tables(spark, source).stock_items
    return unpivot_values(si.select("stock_item_id", "brand", "size", "unit_price",
                                    "recommended_retail_price"),
                          ["stock_item_id"],
                          ["brand", "size", "unit_price", "recommended_retail_price"],
                          "attribute", "value", as_text=True)


STOCK_ITEM_ATTRIBUTES_SQL = """
UNPIVOT (SELECT stock_item_id, brand, size, CAST(unit_price AS VARCHAR) AS unit_price,
                CAST(recommended_retail_price AS VARCHAR) AS recommended_retail_price
         FROM stock_items)
ON brand, size, unit_price, recommended_retail_price
INTO NAME attribute VALUE value
"""


def top_lines_per_customer(spark: SparkSession, source: Source, n: int = 2,
                           ordered: bool = True) -> DataFrame:
    """Each customer's ``n`` dearest order lines, sorted by customer name.

    Lines rank by unit price descending (NULL last), then order id.  Customers
    without lines give no rows.  The ranking runs over order lines alone and the
    customer names are joined to the at most ``n`` survivors per customer.
    """
    t = as_tables(spark, source)
    lines = (t.order_lines.select("order_id", "unit_price")
             .join(t.sales_orders.select("order_id", "customer_id", "order_date"), "order_id"))
    best = top_n_per_group(lines, ["customer_id"], n,
                           [F.col("unit_price").desc_nulls_last(), F.col("order_id")])
    rows = (best.join(t.customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name", "order_id", "unit_price", "order_date"))
    return in_order(rows, ["customer_name"], ordered)


def top_products_per_customer(spark: SparkSession, source: Source, n: int = 2) -> DataFrame:
    """Each customer's ``n`` dearest distinct stock items, with the latest date at that price.

    Price and order date are packed into one number, price first, so that its
    maximum per customer and item is the highest price with the latest date at
    that price; numbers aggregate by hashing, where structs would need a sort.
    The ranking per customer then runs over at most one row per item.
    """
    t = as_tables(spark, source)
    lines = (t.order_lines.where(F.col("unit_price").isNotNull())
             .select("order_id", "stock_item_id", "unit_price")
             .join(t.sales_orders.select("order_id", "customer_id", "order_date"), "order_id"))
    days, whole = 10_000_000, "decimal(38,0)"  # a day's place below the price in cents
    day = F.unix_date("order_date") + days // 2
    packed = (F.col("unit_price") * 100).cast(whole) * days + F.coalesce(day, F.lit(0))
    best = F.col("best")
    per_item = (lines.groupBy("customer_id", "stock_item_id").agg(F.max(packed.cast(whole)).alias("best"))
                .withColumn("day", F.pmod(best, F.lit(days)).cast("int"))
                .select("customer_id", "stock_item_id",
                        ((best - F.col("day")) / (100 * days)).cast("decimal(18,2)").alias("unit_price"),
                        F.when(F.col("day") > 0, F.date_from_unix_date(F.col("day") - days // 2)).alias("order_date")))
    best = top_n_per_group(per_item, ["customer_id"], n,
                           [F.col("unit_price").desc(), F.col("stock_item_id")])
    return (best.join(t.customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name", "stock_item_id", "unit_price", "order_date"))


TOP_PRODUCTS_PER_CUSTOMER_SQL = """
WITH per_item AS (
  SELECT o.customer_id, l.stock_item_id, max(l.unit_price) AS unit_price
  FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
  WHERE l.unit_price IS NOT NULL GROUP BY 1, 2),
dated AS (
  SELECT p.customer_id, p.stock_item_id, p.unit_price, max(o.order_date) AS order_date
  FROM per_item p
  JOIN sales_orders o ON o.customer_id = p.customer_id
  JOIN order_lines l ON l.order_id = o.order_id AND l.stock_item_id = p.stock_item_id
   AND l.unit_price = p.unit_price
  GROUP BY 1, 2, 3)
SELECT c.customer_id, c.customer_name, d.stock_item_id, d.unit_price, d.order_date
FROM customers c,
LATERAL (SELECT * FROM dated WHERE dated.customer_id = c.customer_id
         ORDER BY unit_price DESC, stock_item_id LIMIT 2) d
"""


def reshape_reports(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """The four pivot, unpivot and per-customer top-N reports, each as its own DataFrame."""
    t = as_tables(spark, source)
    return {
        "monthly_purchase_pivot": monthly_purchase_pivot(spark, t),
        "customer_addresses": customer_addresses(spark, t),
        "country_codes": country_codes(spark, t),
        "top_lines_per_customer": top_lines_per_customer(spark, t, ordered=False),
    }


def reshape_reports_batch(spark: SparkSession, source: Source) -> DataFrame:
    """All four result sets as one DataFrame of ``(report, row)``, each row as JSON."""
    from quayside.plans.batch import stack_results

    return stack_results(reshape_reports(spark, source))
