"""Which stock items customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import Source, as_tables

#: An order's items meet in parts of about so many, each part in a task of its own.
PART_ITEMS = 500


def items_bought_together(spark: SparkSession, source: Source, part_items: int = PART_ITEMS) -> DataFrame:
    """Every pair of items found in one order, with its orders and how much they exceed chance.

    ``lift`` is 1 where two items meet as often as they would if ordered independently.
    Pairs are formed inside orders and counted in each task before they are shuffled.
    An order of very many items is cut into parts: each item is sent to every part once
    and meets only the part's own items there.
    """
    baskets = as_tables(spark, source).order_lines.select("order_id", "stock_item_id").distinct()
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / part_items).cast("int").alias("parts"))
    large = sizes.where("parts > 1")
    cut = baskets.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = cut.select("order_id", F.pmod(F.xxhash64("stock_item_id"), F.col("parts")).cast("int").alias("part"),
                     F.col("stock_item_id").alias("item_a_id"))
    other = cut.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                       F.col("stock_item_id").alias("item_b_id"))
    pairs = (one.join(other, ["order_id", "part"]).where("item_a_id < item_b_id")
             .groupBy("item_a_id", "item_b_id").agg(F.count("*").alias("pair_orders")))
    items = baskets.groupBy("stock_item_id").agg(F.count("*").alias("orders"))
    orders = sizes.agg(F.count("*").alias("orders")).scalar()
    for side in "ab":
        pairs = pairs.join(items.select(F.col("stock_item_id").alias(f"item_{side}_id"), F.col("orders").alias(f"item_{side}_orders")),
                           f"item_{side}_id")
    by_chance = F.col("item_a_orders").cast("double") * F.col("item_b_orders")
    return pairs.select("item_a_id", "item_b_id", "pair_orders", "item_a_orders", "item_b_orders",
                        (F.col("pair_orders").cast("double") * orders / by_chance).alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, stock_item_id AS item FROM order_lines),
items AS (SELECT item, count(*) AS orders FROM baskets GROUP BY item)
SELECT a.item, b.item, count(*), any_value(x.orders), any_value(y.orders),
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_lines) / (any_value(x.orders)::DOUBLE * any_value(y.orders))
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item < b.item
JOIN items x ON x.item = a.item JOIN items y ON y.item = b.item
GROUP BY a.item, b.item
"""
