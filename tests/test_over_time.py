"""Running totals in blocks, and the reports that look along time, at pairs or at many levels.

All ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.operators.running import running
from quayside.plans import baskets, forecast, history, mart, settlement, sketches
from quayside.sources import Tables
from tests.conftest import rows_of

D, M = dt.date, Decimal
LEDGER = "customer_transaction_id long, customer_id long, transaction_date date, transaction_amount decimal(18,2)"


@pytest.fixture
def many_parts(spark):
    """Cuts running totals into many blocks, also small ones."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def test_running_totals_of_a_key_that_spans_blocks(spark, many_parts):
    draw = random.Random(1)
    rows = [(draw.choice((1, 1, 1, 2, None, 7)), k, draw.choice((None, draw.randint(-9, 9)))) for k in range(600)]
    df = spark.createDataFrame(rows, "key long, at int, value int")
    got = {r["at"]: (r["total"], r["known"]) for r in
           running(df, ["key"], ["at"], totals={"total": "value"}, latest={"known": "value"}).collect()}
    total, known = {}, {}
    for key, at, value in rows:
        if value is not None:
            total[key], known[key] = total.get(key, 0) + value, value
        assert got[at] == (total.get(key), known.get(key))


def test_payments_settle_the_oldest_charges(spark):
    ledger = spark.createDataFrame([
        (1, 5, D(2015, 1, 1), M(100)), (2, 5, D(2015, 1, 1), M(50)), (3, 5, D(2015, 1, 10), M(-120)), (3, 5, D(2015, 1, 10), M(-120)),
        (4, 5, D(2015, 2, 1), M(-30)), (5, 5, D(2015, 3, 1), M(40)), (6, 5, D(2015, 2, 2), M(-15)), (7, 6, D(2015, 1, 1), M(9)),
        (8, 7, D(2015, 1, 1), M(-9)), (9, 5, D(2015, 4, 1), M(0))], LEDGER)
    got = sorted(rows_of(settlement.payment_allocation(spark, Tables.of(spark, customer_transactions=ledger))))
    assert got == [
        (1, 5, D(2015, 1, 1), M(100), M(100), M(0), D(2015, 1, 10), 9),
        (2, 5, D(2015, 1, 1), M(50), M(50), M(0), D(2015, 2, 1), 31),
        (5, 5, D(2015, 3, 1), M(40), M(15), M(25), None, None),
        (7, 6, D(2015, 1, 1), M(9), M(0), M(9), None, None)]


def test_one_customer_with_a_third_of_the_ledger(spark, many_parts):
    draw = random.Random(2)
    rows = [(k, draw.choice((1, 1, *range(2, 6))), D(2015, 1, 1) + dt.timedelta(draw.randint(0, 40)), M(draw.randint(-60, 60)))
            for k in range(900)]
    got = {r[0]: r for r in settlement.payment_allocation(spark, Tables.of(
        spark, customer_transactions=spark.createDataFrame(rows, LEDGER))).collect()}
    for customer in range(1, 6):
        own = sorted((r for r in rows if r[1] == customer), key=lambda r: (r[2], r[0]))
        charges, credits = [r for r in own if r[3] > 0], [r for r in own if r[3] < 0]
        total, paid = M(0), M(0)
        for key, _, day, amount in charges:
            total += amount
            days = [d for _, _, d, _ in credits if -sum(c[3] for c in credits if c[2] <= d) >= total]
            assert got[key]["settled_date"] == (max(day, min(days)) if days else None)
            paid += got[key]["paid_amount"]
        assert paid == min(total, -sum(c[3] for c in credits))


@pytest.mark.parametrize("part_items", [1, 3, 500])
def test_pairs_in_baskets(spark, part_items):
    draw = random.Random(3)
    orders = {k: {draw.randint(1, 12) for _ in range(draw.choice((0, 1, 2, 5, 30)))} for k in range(40)}
    lines = [(k, item) for k, items in orders.items() for item in items] * 2
    tables = Tables.of(spark, order_lines=spark.createDataFrame(lines, "order_id long, stock_item_id long"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in baskets.items_bought_together(spark, tables, part_items).collect()}
    filled, want = [o for o in orders.values() if o], {}
    for a in range(1, 13):
        for b in range(a + 1, 13):
            both, one, two = (sum(s <= o for o in filled) for s in ({a, b}, {a}, {b}))
            if both:
                want[a, b] = (both, one, two, pytest.approx(both * len(filled) / (one * two)))
    assert got == want


def test_a_load_replaces_the_last_one_and_a_broken_one_is_never_seen(spark, folder_odd, tmp_path, monkeypatch):
    target = str(tmp_path / "mart")
    with pytest.raises(Exception):
        mart.read_sales_mart(spark, target)
    first = sorted(map(str, mart.sales_mart_load(spark, folder_odd, target).collect()))
    tables = Tables(spark, folder_odd)
    assert mart.read_sales_mart(spark, target).count() == tables.invoice_lines.count()

    few = Tables.of(spark, invoice_lines=tables.invoice_lines.limit(7), invoices=tables.invoices.limit(0), customers=tables.customers,
                    cities=tables.cities, stock_items=tables.stock_items, people=tables.people)
    with monkeypatch.context() as broken:  # the lines are written, but the load stops before it is announced
        broken.setattr(mart.F, "max", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mart.load_sales_mart(spark, few, target)
    assert mart.read_sales_mart(spark, target).count() == tables.invoice_lines.count()

    assert [tuple(r)[:4] for r in mart.sales_mart_load(spark, few, target).collect()] == [(None, None, "missing_invoice", 7)]
    assert sorted(map(str, mart.sales_mart_load(spark, folder_odd, target).collect())) == first
    lines = mart.read_sales_mart(spark, target)
    assert lines.where("not quarantined and (customer_name is null or country_name is null or stock_item_name is null)").isEmpty()
    assert lines.where("quarantined = (outcome = 'loaded')").isEmpty()


@pytest.mark.parametrize("first_month", ["2015-03-01", "2015-09-01", "2016-03-01"])
def test_forecasts_beat_last_month_and_know_nothing_later(spark, folder_tiny, folder_sf001, first_month):
    for folder in (folder_tiny, folder_sf001):
        rows = forecast.item_demand_forecast(spark, folder, first_month).toPandas()
        assert len(rows) == 3 * Tables(spark, folder).stock_items.count()
        assert rows["forecast_quantity"].min() >= 0
        t = Tables(spark, folder)
        last = (t.order_lines.join(t.sales_orders, "order_id").where(
            F.trunc("order_date", "month") == F.add_months(F.lit(first_month).cast("date"), -1))
            .groupBy("stock_item_id").agg(F.sum("quantity").alias("last")).toPandas())
        known = rows.merge(last, "left", "stock_item_id").dropna(subset=["actual_quantity"]).fillna({"last": 0})
        assert ((known.forecast_quantity - known.actual_quantity) ** 2).sum() <= ((known["last"] - known.actual_quantity) ** 2).sum()
    early = Tables.of(spark, stock_items=t.stock_items, order_lines=t.order_lines,
                      sales_orders=t.sales_orders.where(F.col("order_date") < first_month))
    again = forecast.item_demand_forecast(spark, early, first_month).toPandas()
    key = ["stock_item_id", "year", "month"]
    assert again.sort_values(key)["forecast_quantity"].tolist() == rows.sort_values(key)["forecast_quantity"].tolist()
    assert again["actual_quantity"].isna().all()


def test_stock_below_zero(spark, many_parts):
    at = [dt.datetime(2015, 1, day) for day in range(1, 10)]
    moves = [(1, 4, at[0], M(5)), (2, 4, at[1], M(-7)), (2, 4, at[1], M(-7)), (3, 4, at[2], M(-1)), (4, 4, at[3], M(3)),
             (5, 4, at[4], M(-4)), (6, 4, at[4], M(4)), (7, 4, at[5], M(-2)), (8, 5, at[0], M(-1)), (9, 5, at[1], M(1)), (10, 6, at[0], M(1))]
    tables = Tables.of(spark, stock_item_transactions=spark.createDataFrame(
        moves, "stock_item_transaction_id long, stock_item_id long, transaction_occurred_when timestamp_ntz, quantity decimal(18,3)"))
    assert sorted(rows_of(history.negative_stock_periods(spark, tables)), key=str) == [
        (4, at[1], at[3], M(-3)), (4, at[5], None, M(-2)), (5, at[0], at[1], M(-1))]


def test_previous_price_is_of_an_earlier_day(spark):
    invoices = [(k, 1, D(2015, 1, k), k == 4) for k in range(1, 7)] + [(7, 1, D(2015, 1, 6), False), (8, 2, D(2015, 1, 9), False)]
    lines = [(1, 1, 9, M(5)), (2, 2, 9, M(6)), (3, 2, 9, M(7)), (4, 3, 9, None), (5, 4, 9, M(1)), (6, 5, 9, M(4)), (7, 6, 9, M(3)),
             (8, 7, 9, M(2)), (9, 8, 9, M(8)), (10, 99, 9, M(8))]
    tables = Tables.of(spark, invoices=spark.createDataFrame(invoices, "invoice_id long, customer_id long, invoice_date date, is_credit_note boolean"),
                       invoice_lines=spark.createDataFrame(lines, "invoice_line_id long, invoice_id long, stock_item_id long, unit_price decimal(18,2)"))
    got = {r[0]: tuple(r)[5:] for r in history.price_changes_since_last_purchase(spark, tables).collect()}
    none, second, fifth = (None,) * 3, (D(2015, 1, 2), M(7)), (D(2015, 1, 5), M(4))
    assert got == {1: none, 2: (D(2015, 1, 1), M(5), M(1)), 3: (D(2015, 1, 1), M(5), M(2)), 4: (*second, None), 6: (*second, M(-3)),
                   7: (*fifth, M(-1)), 8: (*fifth, M(-2)), 9: none}


def test_percentiles_keep_their_rank_error(spark, folder_sf01):
    t = Tables(spark, folder_sf01)
    values = (t.order_lines.groupBy("order_id").agg(F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast("double").alias("value"))
              .join(t.sales_orders, "order_id").join(t.customers, "customer_id").join(t.cities, F.col("delivery_city_id") == F.col("city_id"))
              .select("country_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"), "value").toPandas())
    rows = sketches.order_value_percentiles(spark, folder_sf01).toPandas()
    assert rows.duplicated(["country_id", "year", "month"]).sum() == 0
    levels = [[], ["country_id"], ["country_id", "year"], ["country_id", "year", "month"]]
    groups = {(*key, *[None] * (3 - len(key))): own["value"].to_numpy() for keys in levels
              for key, own in (values.groupby(keys) if keys else [((), values)])}
    assert len(groups) == len(rows)
    for row in rows.astype(object).where(rows.notna(), None).itertuples(index=False):
        own = groups[row.country_id, row.year, row.month]
        assert row.order_count == len(own)
        for share, value in ((0.5, row.median_value), (0.9, row.p90_value), (0.99, row.p99_value)):
            assert (own < value).mean() <= share + 0.01 and (own <= value).mean() >= share - 0.01


def test_distinct_buyers_at_every_level(spark, folder_sf001):
    t = Tables(spark, folder_sf001)
    sold = (t.invoice_lines.join(t.invoices.where("not is_credit_note"), "invoice_id").join(t.customers.select("customer_id", "delivery_city_id"), "customer_id", "left")
            .join(t.cities, F.col("delivery_city_id") == F.col("city_id"), "left").join(t.stock_items.select("stock_item_id", "brand"), "stock_item_id", "left")
            .select("customer_id", "country_id", "brand", "salesperson_person_id").toPandas())
    rows = sketches.distinct_buyers_by_dimensions(spark, folder_sf001).collect()
    names, seen = ("country_id", "brand", "salesperson_person_id"), 0
    for mask in range(8):
        keys = [n for k, n in enumerate(names) if mask >> k & 1]
        exact = sold.groupby(keys, dropna=False)["customer_id"].nunique() if keys else None
        for row in (r for r in rows if [r["by_country"], r["by_brand"], r["by_salesperson"]] == [bool(mask >> k & 1) for k in range(3)]):
            seen += 1
            own = sold
            if exact is None:
                want = own["customer_id"].nunique()
            else:
                key = tuple(float("nan") if row[n] is None else row[n] for n in keys)
                want = exact.get(key[0] if len(keys) == 1 else key)
                if want is None:  # a missing value is no key that pandas finds
                    for n in keys:
                        own = own[own[n].isna() if row[n] is None else own[n] == row[n]]
                    want = own["customer_id"].nunique()
            assert abs(row["buyers_estimate"] - want) <= (1 if want < 20 else 0.05 * want)
    assert seen == len(rows)


def test_reports_over_empty_tables(spark, folder_tiny):
    empty = Tables.of(spark, **{n: getattr(Tables(spark, folder_tiny), n).limit(0) for n in (
        "customer_transactions", "order_lines", "sales_orders", "invoice_lines", "invoices", "customers", "cities", "stock_items",
        "people", "stock_item_transactions")})
    for report in (settlement.payment_allocation, baskets.items_bought_together, mart.sales_mart_load, forecast.item_demand_forecast,
                   history.price_changes_since_last_purchase, history.negative_stock_periods, sketches.order_value_percentiles,
                   sketches.distinct_buyers_by_dimensions):
        assert report(spark, empty).collect() == [], report.__name__
