"""Chances of another order, against what customers did."""

from pyspark.sql import functions as F

from quayside.plans.reorders import customer_order_chance
from quayside.sources import Tables


def test_chances_beat_repeating_the_last_window_and_ignore_later_orders(spark, folder_sf001):
    orders = Tables(spark, folder_sf001).sales_orders
    rows = customer_order_chance(spark, folder_sf001).collect()
    last = {r[0] for r in orders.where("order_date >= '2016-03-02' and order_date < '2016-04-01'").select("customer_id").collect()}
    assert len(rows) == orders.where("order_date < '2016-04-01'").select("customer_id").distinct().count()
    assert sum((r.chance - r.ordered) ** 2 for r in rows) <= sum(((r.customer_id in last) - r.ordered) ** 2 for r in rows)
    early = Tables.of(spark, sales_orders=orders.where(F.col("order_date") < "2016-04-01"))
    again = customer_order_chance(spark, early).collect()
    assert {r.customer_id: r.chance for r in again} == {r.customer_id: r.chance for r in rows}
    assert all(r.ordered is None for r in again)
