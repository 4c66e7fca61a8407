"""Small hand-built tables for NULLs, ties, thresholds and empty input.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quayside.plans import reshape_reports as rsh
from quayside.sources import Tables

D = dt.date
TS = dt.datetime(2015, 1, 1, 10, 0)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def latest_sales_by_pairing(spark, t, n):
    ct = t.customer_transactions.toPandas()
    cu = t.customers.toPandas()[["customer_id", "customer_name"]]
    so = t.sales_orders.toPandas()[["customer_id", "salesperson_person_id"]]
    pe = t.people.toPandas()[["person_id", "full_name"]]
    pairs = (ct.merge(cu, on="customer_id").merge(so, on="customer_id")
             .merge(pe, left_on="salesperson_person_id", right_on="person_id"))
    pairs = pairs.sort_values(["transaction_date", "customer_id", "full_name"],
                              ascending=[False, True, True]).head(n)
    return [tuple(r) for r in pairs[["customer_name", "full_name", "transaction_date"]].itertuples(index=False)]


def test_pivot_counts_and_fills_zeros(spark):
    names = ["Pellham Toys (Dunmore, QX)", "Pellham Toys (Ashvale, RT)", "PELLHAM TOYS (Kiln Bay, MO)",
             "Pellham Toys (Harrowgate, LN) ", "Pellham Toys (Ostry, VE)"]
    customers = frame(spark, "customer_id long, customer_name string",
                      [(i + 2, n) for i, n in enumerate(names)] + [(9, "Outside range")])
    jan, feb, mar = [1, 0, 2, 5, 1], [2, 6, 0, 1, 3], [0, 4, 0, 0, 0]
    rows, k = [], 0
    for day, counts in ((D(2013, 1, 15), jan), (D(2013, 2, 15), feb), (D(2013, 3, 1), mar)):
        for cid, c in zip(range(2, 7), counts):
            for _ in range(c):
                k += 1
                rows.append((k, cid, day))
    rows.append((999, 9, D(2013, 4, 1)))
    inv = frame(spark, "invoice_id long, customer_id long, invoice_date date", rows)
    t = Tables.of(spark, customers=customers, invoices=inv)
    got = {r[0]: list(r[1:]) for r in rsh.monthly_purchase_pivot(spark, t).collect()}
    assert got == {"01.01.2013": jan, "01.02.2013": feb, "01.03.2013": mar}


def test_addresses_keep_equal_values_and_drop_nulls(spark):
    customers = frame(spark, "customer_id long, customer_name string, "
                             "delivery_address_line1 string, delivery_address_line2 string, "
                             "postal_address_line1 string, postal_address_line2 string",
                      [(1, "Pellham Toys (Head Office)", "Quay 4", None, "Locker 9", "Locker 9"),
                       (2, "Other", "x", "y", "z", "w")])
    t = Tables.of(spark, customers=customers)
    got = [tuple(r) for r in rsh.customer_addresses(spark, t).collect()]
    assert got == [("Pellham Toys (Head Office)", "Quay 4"), ("Pellham Toys (Head Office)", "Locker 9"),
                   ("Pellham Toys (Head Office)", "Locker 9")]


def test_country_codes_once_each_without_nulls(spark):
    cities = frame(spark, "city_id long, country_id long, country_name string, "
                          "iso_alpha3_code string, iso_numeric_code int",
                   [(1, 1, "Ostland", "OST", 7), (2, 1, "Ostland", "OST", 7),
                    (3, 3, "Merra", "MRR", 12), (4, 5, "Nowhere", None, None)])
    t = Tables.of(spark, cities=cities)
    got = sorted(tuple(r) for r in rsh.country_codes(spark, t).collect())
    assert got == [(1, "Ostland", "7"), (1, "Ostland", "OST"), (3, "Merra", "12"), (3, "Merra", "MRR")]


def test_top_lines_per_customer_counts(spark):
    customers = frame(spark, "customer_id long, customer_name string",
                      [(1, "No lines"), (2, "One line"), (3, "Three equal")])
    orders = frame(spark, "order_id long, customer_id long, order_date date",
                   [(10, 2, D(2015, 1, 1)), (11, 3, D(2015, 1, 2)), (12, 3, D(2015, 1, 3))])
    lines = frame(spark, "order_line_id long, order_id long, unit_price decimal(18,2)",
                  [(1, 10, None), (2, 11, Decimal("5.00")), (3, 12, Decimal("5.00")),
                   (4, 12, Decimal("5.00"))])
    t = Tables.of(spark, customers=customers, sales_orders=orders, order_lines=lines)
    rows = rsh.top_lines_per_customer(spark, t).collect()
    assert [r.customer_name for r in rows] == ["One line", "Three equal", "Three equal"]
    assert sorted((r.customer_id, r.order_id) for r in rows) == [(2, 10), (3, 11), (3, 12)]


def test_repeated_deliveries_flags_copies_that_differ(spark):
    from quayside.plans import quality

    ct = frame(spark, "customer_transaction_id long, customer_id long, "
                      "transaction_amount decimal(18,2)",
               [(1, 1, Decimal("5.00")), (1, 1, Decimal("5.00")), (2, 1, Decimal("5.00")),
                (2, 1, Decimal("6.00")), (2, 1, Decimal("6.00")), (3, 2, Decimal("1.00"))])
    sit = frame(spark, "stock_item_transaction_id long, stock_item_id long", [(9, 1)])
    t = Tables.of(spark, customer_transactions=ct, stock_item_transactions=sit)
    got = sorted(tuple(r) for r in quality.repeated_deliveries(spark, t).collect())
    assert got == [("customer_transactions", 1, 2, True), ("customer_transactions", 2, 3, False)]


def test_one_entry_copied_a_third_of_the_ledger_counts_once(spark):
    from pyspark.sql import functions as F

    from quayside.plans import ledger

    # generated rows: entry 7 is delivered 200,000 times, 400,000 other entries once
    copies = spark.range(200000).select(F.lit(7).cast("long").alias("customer_transaction_id"),
                                        F.lit(1).cast("long").alias("customer_id"))
    others = spark.range(400000).select((F.col("id") + 100).alias("customer_transaction_id"),
                                        (F.col("id") % 50 + 2).alias("customer_id"))
    ct = copies.unionByName(others).select(
        "*", F.lit(Decimal("2.50")).cast("decimal(18,2)").alias("transaction_amount"),
        F.lit(D(2015, 1, 1)).alias("transaction_date"), F.lit(True).alias("is_finalized"))
    t = Tables.of(spark, customer_transactions=ct)
    got = {r.customer_id: (r.entry_count, r.balance)
           for r in ledger.customer_balances(spark, t).collect()}
    assert got[1] == (1, Decimal("2.50"))
    assert sum(v[0] for v in got.values()) == 400001


def test_link_checks_count_orphans_and_ignore_null_references(spark):
    from quayside.plans import quality
    from quayside.sources import SCHEMAS

    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    frames["customers"] = frame(spark, "customer_id long, bill_to_customer_id long",
                                [(1, 1), (2, 1), (3, 9), (4, None)])
    frames["sales_orders"] = frame(spark, "order_id long, customer_id long",
                                   [(10, 1), (11, 7), (12, 7), (13, 8)])
    t = Tables.of(spark, **frames)
    got = {(r.table_name, r.column_name): (r.orphan_rows, r.orphan_keys)
           for r in quality.link_checks(spark, t).collect()}
    assert got[("customers", "bill_to_customer_id")] == (1, 1)
    assert got[("sales_orders", "customer_id")] == (3, 2)
    assert got[("invoices", "order_id")] == (0, 0)
    assert len(got) == 29
