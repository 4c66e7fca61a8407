"""How much customers will order of each stock item."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import Source, as_tables

#: How much a new month may weigh against all earlier ones.
WEIGHTS = (0.02, 0.05, 0.1, 0.2, 0.4)


def _smoothed(history: Column, weight: float) -> Column:
    """The level that exponential smoothing ends at, and its squared errors on the way, one month ahead."""
    def state(error: Column, level: Column) -> Column:
        return F.named_struct(F.lit("error"), error, F.lit("level"), level)

    def step(done: Column, quantity: Column) -> Column:
        miss = quantity - done["level"]
        return state(done["error"] + miss * miss, done["level"] + weight * miss)

    mean = F.aggregate(history, F.lit(0.0), lambda total, quantity: total + quantity) / F.size(history)
    return F.aggregate(history, state(F.lit(0.0), mean), step)


def item_demand_forecast(spark: SparkSession, source: Source, first_month: dt.date | str = "2016-03-01", months: int = 3) -> DataFrame:
    """Expected and actual ordered quantity per item for ``months`` months from ``first_month`` on.

    Each item has its own model, fitted on its monthly orders before ``first_month``,
    from the first month in which it was ordered: exponential smoothing, with that one of
    ``WEIGHTS`` which would have foretold the item's own past best.  Items without earlier
    orders are expected to sell nothing.  Orders are summed by item and month before they
    are brought together, so an item's history is at most one number a month.
    """
    t = as_tables(spark, source)
    first = F.lit(str(first_month)).cast("date")
    orders = t.sales_orders.select("order_id", "order_date")
    ahead = (F.year("order_date") - F.year(first)) * 12 + F.month("order_date") - F.month(first)
    demand = (t.order_lines.select("order_id", "stock_item_id", "quantity").join(orders, "order_id")
              .groupBy("stock_item_id", ahead.alias("ahead")).agg(F.sum("quantity").alias("quantity")).where(F.col("ahead") < months))
    by_item = demand.groupBy("stock_item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("ahead", "quantity"))).alias("months"),
        F.min("ahead").alias("oldest"))
    past = F.when(F.col("oldest") < 0, F.transform(
        F.sequence("oldest", F.lit(-1)), lambda m: F.coalesce(F.try_element_at("months", m), F.lit(0)).cast("double")))
    level = F.array_min(F.array(*(_smoothed(F.col("past"), w) for w in WEIGHTS)))["level"]
    known = orders.agg(F.max("order_date").alias("order_date")).select(ahead.alias("last")).scalar()
    month = F.add_months(F.trunc(first, "month"), F.col("ahead"))
    return (t.stock_items.select("stock_item_id").join(by_item.withColumn("past", past), "stock_item_id", "left")
            .select("stock_item_id", "months", F.greatest(F.coalesce(level, F.lit(0.0)), F.lit(0.0)).alias("forecast_quantity"),
                    F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"))
            .select("stock_item_id", F.year(month).alias("year"), F.month(month).alias("month"), "forecast_quantity",
                    F.when(F.col("ahead") <= known, F.coalesce(F.try_element_at("months", "ahead"), F.lit(0))).cast("long").alias("actual_quantity")))
