"""Reports at many levels of detail from one scan, by merging small sketches upwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import line_amount
from quayside.sources import Source, as_tables

#: Values that a quantile sketch keeps per level; ranks are then off by about 0.4%.
QUANTILE_SIZE = 800
#: A distinct-count sketch has 2 to this power registers; its standard error is then below 1%.
DISTINCT_PRECISION = 14


def order_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Order count, median, 90th and 99th percentile of order values per country and month, with subtotals.

    Subtotals per country and year, per country and overall describe the orders
    themselves: the months' quantile sketches are merged, not their percentiles.
    """
    t = as_tables(spark, source)
    values = t.order_lines.groupBy("order_id").agg(
        F.coalesce(F.sum(line_amount("quantity", "unit_price")), F.lit(0)).cast("double").alias("value"))
    countries = t.customers.select("customer_id", F.col("delivery_city_id").alias("city_id")).join(
        t.cities.select("city_id", "country_id"), "city_id").select("customer_id", "country_id")
    orders = t.sales_orders.select("order_id", "customer_id", "order_date").join(values, "order_id").join(countries, "customer_id")
    months = orders.groupBy("country_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count("*").alias("orders"), F.kll_sketch_agg_double("value", F.lit(QUANTILE_SIZE)).alias("sketch"))
    levels = months.rollup("country_id", "year", "month").agg(
        F.sum("orders").alias("order_count"), F.kll_merge_agg_double("sketch", F.lit(QUANTILE_SIZE)).alias("sketch"))

    def at(share: float) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(share))

    return levels.where("order_count > 0").select("country_id", "year", "month", "order_count", at(0.5).alias("median_value"),
                                                  at(0.9).alias("p90_value"), at(0.99).alias("p99_value"))


def distinct_buyers_by_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate distinct buyers for every combination of country, brand and salesperson, with all subtotals.

    ``by_country``, ``by_brand`` and ``by_salesperson`` tell a subtotal from a purchase
    that lacks the value.  Purchases are read once, into one sketch per full combination;
    all subtotals merge those.
    """
    t = as_tables(spark, source)
    sold = t.invoices.where(~F.col("is_credit_note")).select("invoice_id", "customer_id", "salesperson_person_id")
    countries = t.customers.select("customer_id", F.col("delivery_city_id").alias("city_id")).join(
        t.cities.select("city_id", "country_id"), "city_id").select("customer_id", "country_id")
    purchases = (t.invoice_lines.select("invoice_id", "stock_item_id").join(sold, "invoice_id")
                 .join(countries, "customer_id", "left").join(t.stock_items.select("stock_item_id", "brand"), "stock_item_id", "left"))
    names = {"country": "country_id", "brand": "brand", "salesperson": "salesperson_person_id"}
    finest = purchases.groupBy(*names.values()).agg(
        F.hll_sketch_agg("customer_id", F.lit(DISTINCT_PRECISION)).alias("sketch"))
    levels = finest.cube(*names.values()).agg(
        *((F.grouping(column) == 0).alias(f"by_{name}") for name, column in names.items()),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("buyers_estimate"))
    # A cube over no purchases still has its grand total.
    return levels.where("buyers_estimate > 0").select(*(f"by_{n}" for n in names), *names.values(), "buyers_estimate")
