"""Sales questions answered straight from invoices and stock items.

Their companions elsewhere keep older, literal semantics: ``latest_sales`` pairs
ledger entries with all orders of a customer, ``slow_moving_items`` works from
ledger amounts, and ``top_item_supplier_cities`` from suppliers' contacts.  The
reports here use each invoice's own order, date, lines and customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import line_amount
from quayside.operators import top_n
from quayside.sources import Source, Tables, as_tables


def _sales(t: Tables) -> DataFrame:
    """Invoices that are no credit notes."""
    return t.invoices.where(~F.col("is_credit_note"))


def latest_invoice_sales(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The ``n`` latest sales with the customer and the salesperson of each sale's own order.

    Sales without a known customer, order or salesperson are passed over.
    """
    t = as_tables(spark, source)
    known = (_sales(t).select("invoice_id", "customer_id", "order_id", "invoice_date")
             .join(t.customers.select("customer_id", "customer_name"), "customer_id")
             .join(t.sales_orders.select("order_id", F.col("salesperson_person_id").alias("person_id")), "order_id")
             .join(t.people.select("person_id", "full_name"), "person_id"))
    return top_n(known.select("invoice_id", "customer_name", "full_name", "invoice_date"), n,
                 [F.col("invoice_date").desc(), F.col("invoice_id")])


def slow_selling_items(spark: SparkSession, source: Source, quantity_under: int = 50) -> DataFrame:
    """Items that sold fewer than ``quantity_under`` units in a month, by invoice date.

    Lines are summed per invoice and item first, so a bestseller costs one row
    per invoice.  Lines without a price count as 0.
    """
    t = as_tables(spark, source)
    lines = t.invoice_lines.groupBy("invoice_id", "stock_item_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(line_amount("quantity", "unit_price")).alias("amount"))
    monthly = (lines.join(_sales(t).select("invoice_id", "invoice_date"), "invoice_id")
               .groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "stock_item_id")
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_sales"),
                    F.min("invoice_date").alias("first_sale_date"), F.sum("quantity").alias("quantity"))
               .where(F.col("quantity") < quantity_under))
    return (monthly.join(t.stock_items.select("stock_item_id", "stock_item_name"), "stock_item_id", "left")
            .select("year", "month", "stock_item_id", "stock_item_name", "total_sales", "first_sale_date", "quantity"))


def top_item_delivery_cities(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """Cities to which the ``n`` dearest items were delivered, with who packed them.

    Only confirmed deliveries count, at the city of the invoice's own customer.
    """
    t = as_tables(spark, source)
    dearest = top_n(t.stock_items.select("stock_item_id", "unit_price"), n,
                    [F.col("unit_price").desc_nulls_last(), F.col("stock_item_id")])
    invoices = (t.invoice_lines.select("invoice_id", "stock_item_id")
                .join(F.broadcast(dearest.select("stock_item_id")), "stock_item_id", "left_semi")
                .select("invoice_id").distinct())
    packed = (_sales(t).where(F.col("confirmed_delivery_time").isNotNull())
              .select("invoice_id", "customer_id", "packed_by_person_id")
              .join(invoices, "invoice_id", "left_semi").select("customer_id", "packed_by_person_id").distinct())
    places = (packed.join(t.customers.select("customer_id", F.col("delivery_city_id").alias("city_id")), "customer_id")
              .join(t.cities.select("city_id", "city_name"), "city_id")
              .select("city_id", "city_name", "packed_by_person_id").distinct())
    packers = t.people.select(F.col("person_id").alias("packed_by_person_id"), F.col("full_name").alias("packed_by_name"))
    return (places.join(packers, "packed_by_person_id", "left")
            .select("city_id", "city_name", "packed_by_person_id", "packed_by_name"))


def lowest_price_items(spark: SparkSession, source: Source) -> DataFrame:
    """The stock items that have the lowest price of all, with every tie."""
    items = as_tables(spark, source).stock_items.select("stock_item_id", "stock_item_name", "unit_price")
    lowest = items.agg(F.min("unit_price").alias("unit_price"))
    return items.join(F.broadcast(lowest), "unit_price").select("stock_item_id", "stock_item_name", "unit_price")


def customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """How many of the customers first won in each month buy again in each later month.

    Every cohort has a row for each month up to the latest sale of all, also
    where nobody bought.  Sales collapse to one row per customer and month first.
    """
    bought = _sales(as_tables(spark, source)).select(
        "customer_id", F.trunc("invoice_date", "month").alias("month")).distinct()
    won = bought.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))

    def after(month):
        return F.months_between(month, F.col("cohort_month")).cast("int")

    active = (bought.join(won, "customer_id").groupBy("cohort_month", after(F.col("month")).alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    latest = bought.agg(F.max("month")).scalar()
    cohorts = won.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).select(
        "cohort_month", F.explode(F.sequence(F.lit(0), after(latest))).alias("months_after"), "cohort_size")
    customers = F.coalesce("active_customers", F.lit(0))
    return (cohorts.join(active, ["cohort_month", "months_after"], "left")
            .select("cohort_month", "months_after", "cohort_size", customers.alias("active_customers"),
                    (customers / F.col("cohort_size")).alias("retention")))


def supplier_delivery_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Finalised purchase orders per supplier and month, and the share delivered in time.

    An order in several deliveries is complete with the last one.  Orders without
    an expected date are not due, and finalised orders without a delivery are late.
    """
    t = as_tables(spark, source)
    complete = t.purchase_deliveries.groupBy("purchase_order_id").agg(F.max("delivered_date").alias("complete"))
    orders = (t.purchase_orders.where("is_order_finalized")
              .select("purchase_order_id", "supplier_id", "order_date", "expected_delivery_date")
              .join(complete, "purchase_order_id", "left"))
    due = F.count("expected_delivery_date")
    in_time = F.count_if(F.col("complete") <= F.col("expected_delivery_date"))
    monthly = orders.groupBy("supplier_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("finalised_orders"), due.alias("due_orders"), in_time.alias("on_time_orders"),
        F.try_divide(in_time, due).alias("on_time_share"))
    return (monthly.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
            .select("supplier_id", "supplier_name", "year", "month", "finalised_orders", "due_orders", "on_time_orders",
                    "on_time_share"))
