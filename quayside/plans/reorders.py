"""How likely each customer is to order again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import Source, as_tables

#: How many earlier windows the shares are learned from, and how far back a customer's habits are read.
WINDOWS = 12


def customer_order_chance(spark: SparkSession, source: Source, first_day: dt.date | str = "2016-04-01", days: int = 30) -> DataFrame:
    """Each earlier customer's chance to order within ``days`` days from ``first_day`` on, and whether it did.

    Time before ``first_day`` is cut into windows of the same length.  A customer's state is the
    number of windows since its last order and of those with orders among the last ``WINDOWS``.
    Its chance is the share of customers that ordered next when they were in that state before.
    """
    orders = as_tables(spark, source).sales_orders.select("customer_id", "order_date")
    first = F.lit(str(first_day)).cast("date")
    window = F.floor((F.date_diff(first, "order_date") - 1) / days).cast("int")
    past = orders.where(F.col("order_date") < first).groupBy("customer_id").agg(F.collect_set(window).alias("active"))
    at = F.col("at")
    seen = F.filter("active", lambda w: w >= at)
    states = past.withColumn("at", F.explode(F.sequence(F.lit(0), F.least(F.array_max("active"), F.lit(WINDOWS))))).select(
        "customer_id", "at", F.least(F.array_min(seen) - at, F.lit(WINDOWS)).alias("quiet"),
        F.size(F.filter(seen, lambda w: w < at + WINDOWS)).alias("busy"), F.array_contains("active", at - 1).cast("int").alias("again"))
    learned = states.where("at > 0").groupBy("quiet", "busy").agg(F.sum("again").alias("again"), F.count("*").alias("times"))
    usual = F.coalesce(learned.agg(F.sum("again") / F.sum("times")).scalar(), F.lit(0.5))
    shares = learned.select("quiet", "busy", ((F.col("again") + usual) / (F.col("times") + 1)).alias("share"))
    came = orders.where((F.col("order_date") >= first) & (F.col("order_date") < F.date_add(first, days))).select(
        "customer_id", F.lit(True).alias("came")).distinct()
    known = orders.agg(F.max("order_date")).scalar() >= F.date_add(first, days - 1)
    # There are at most WINDOWS + 1 values of either part of a state.
    return (states.where("at = 0").join(F.broadcast(shares), ["quiet", "busy"], "left").join(came, "customer_id", "left")
            .select("customer_id", F.coalesce("share", usual).alias("chance"), F.when(known, F.col("came").isNotNull()).alias("ordered")))
