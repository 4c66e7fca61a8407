"""Reports over one small trading world, with every expected row worked out by hand.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quayside.plans import ledger, warehouse
from quayside.sources import Tables
from tests.conftest import rows_of

D, M = dt.date, Decimal
TS = dt.datetime(2015, 1, 1, 10, 0)


@pytest.fixture(scope="module")
def world(spark):
    def frame(schema, rows):
        return spark.createDataFrame(rows, schema)

    return Tables.of(
        spark,
        stock_items=frame("stock_item_id long, stock_item_name string, supplier_id long, unit_price decimal(18,2)", [
            (1, "Tin boat", 1, M("9.00")), (2, "Oak crate", 1, M("2.00")), (3, "Oak crate", 2, M("2.00")),
            (4, "Brass bell", 2, M("30.00"))]),
        suppliers=frame("supplier_id long, supplier_name string", [(1, "Norr"), (2, "Wick"), (3, "Idle Ltd")]),
        purchase_orders=frame("purchase_order_id long, supplier_id long, order_date date, expected_delivery_date date, "
                              "is_order_finalized boolean", [
            (1, 1, D(2015, 1, 2), D(2015, 1, 9), True), (2, 1, D(2015, 1, 5), D(2015, 1, 9), True),
            (3, 2, D(2015, 2, 1), None, True), (4, 1, D(2015, 1, 6), D(2015, 1, 9), True),
            (5, 2, D(2015, 2, 1), D(2015, 2, 9), False)]),
        # order 1 came in time, order 2 in two parts of which one was late, order 4 never
        purchase_deliveries=frame("purchase_delivery_id long, purchase_order_id long, delivered_date date", [
            (1, 1, D(2015, 1, 9)), (2, 2, D(2015, 1, 8)), (3, 2, D(2015, 1, 10)), (4, 5, D(2015, 2, 2))]),
        customers=frame("customer_id long, customer_name string, bill_to_customer_id long, phone_number string, "
                        "delivery_city_id long", [(1, "Ames", 1, "11", 70), (2, "Berg", 1, "22", 71), (3, "Cole", 3, "33", 71)]),
        cities=frame("city_id long, city_name string, country_id long", [(70, "Arn", 1), (71, "Bel", 2)]),
        people=frame("person_id long, full_name string", [(5, "Una Sell"), (6, "Max Pack")]),
        sales_orders=frame("order_id long, customer_id long, salesperson_person_id long, order_date date, "
                           "picking_completed_when timestamp_ntz", [
            (10, 1, 5, D(2015, 1, 3), TS), (11, 2, 5, D(2015, 1, 9), TS), (12, 2, 99, D(2015, 2, 1), None)]),
        order_lines=frame("order_line_id long, order_id long, stock_item_id long, quantity int, picked_quantity int, "
                          "unit_price decimal(18,2), picking_completed_when timestamp_ntz", [
            (1, 10, 1, 10, 10, M("10.00"), TS), (2, 11, 4, 4, 3, M("30.00"), TS), (3, 12, 2, 6, 0, None, None)]),
        invoices=frame("invoice_id long, customer_id long, bill_to_customer_id long, order_id long, "
                       "salesperson_person_id long, packed_by_person_id long, invoice_date date, is_credit_note boolean, "
                       "confirmed_delivery_time timestamp_ntz", [
            (100, 1, 1, 10, 5, 6, D(2015, 1, 5), False, TS), (101, 2, 1, 11, 5, 8, D(2015, 1, 9), False, TS),
            (102, 2, 1, 11, 5, 6, D(2015, 1, 20), True, TS), (103, 2, 1, 12, 99, 6, D(2015, 2, 2), False, None)]),
        invoice_lines=frame("invoice_line_id long, invoice_id long, stock_item_id long, description string, quantity int, "
                            "unit_price decimal(18,2), tax_amount decimal(18,2), line_profit decimal(18,2), "
                            "extended_price decimal(18,2)", [
            (1, 100, 1, "boat", 10, M("10.00"), M("20.00"), M("50.00"), M("120.00")),
            (2, 101, 4, "bell", 3, M("30.00"), M("18.00"), M("45.00"), M("108.00")),
            (3, 102, 4, "bell", 1, M("30.00"), M("6.00"), M("15.00"), M("36.00")),
            (4, 103, 2, "crate", 60, M("2.00"), M("0.00"), M("0.00"), M("120.00"))]),
        customer_transactions=frame(
            "customer_transaction_id long, customer_id long, transaction_type string, invoice_id long, "
            "transaction_date date, transaction_amount decimal(18,2), outstanding_balance decimal(18,2), "
            "finalization_date date, is_finalized boolean", [
                (1, 1, "Customer Invoice", 100, D(2015, 1, 5), M("120.00"), M("0.00"), D(2015, 3, 1), True),
                (2, 1, "Customer Invoice", 101, D(2015, 1, 9), M("10500.00"), M("500.00"), None, False),
                (3, 1, "Customer Credit Note", 102, D(2015, 1, 20), M("-36.00"), M("-36.00"), None, False),
                (4, 1, "Customer Payment Received", None, D(2015, 3, 1), M("-120.00"), M("0.00"), D(2015, 3, 1), True)]),
        stock_item_transactions=frame(
            "stock_item_transaction_id long, stock_item_id long, transaction_type string, customer_id long, "
            "quantity decimal(18,3), transaction_occurred_when timestamp_ntz", [
                (1, 1, "Stock Issue", 1, M("-10"), TS), (2, 1, "Stock Issue", 1, M("-1"), TS),
                (2, 1, "Stock Issue", 1, M("-1"), TS), (3, 1, "Stock Issue", 9, M("-2"), TS),
                (4, 4, "Stock Issue", 2, M("-3"), TS), (5, 1, "Stock Receipt", None, M("40"), TS)]))


JAN, FEB = (2015, 1), (2015, 2)


def named(value):
    """Sketch estimates of small counts differ from whole numbers by rounding only."""
    return round(value, 4) if isinstance(value, float) else value


def test_invoices_open_on_a_past_day(spark, world):
    """Entry 1 was settled later and counts whole; the credit note is no open invoice."""
    assert rows_of(ledger.open_invoice_ageing(spark, world, as_of="2015-02-06")) == [
        (1, M("500.00"), M("120.00"), M("0.00"), M("0.00"), 2)]
    assert rows_of(ledger.open_invoice_ageing(spark, world, as_of="2015-03-01")) == [
        (1, M("0.00"), M("500.00"), M("0.00"), M("0.00"), 1)]


def test_sketches_hold_for_few_and_very_many_buyers(spark):
    """Generated movements: item k has ``sizes[k]`` buyers, each in two movements."""
    from pyspark.sql import functions as F

    sizes = {1: 1, 2: 19, 3: 37, 4: 1249, 5: 100_000, 6: 400_000}
    rows = None
    for item, size in sizes.items():
        own = spark.range(2 * size).select(F.lit(item).cast("long").alias("stock_item_id"),
                                           (F.col("id") % size * 7 + item).alias("customer_id"))
        rows = own if rows is None else rows.unionByName(own)
    found = dict(rows_of(warehouse.approx_distinct_buyers_per_item(spark, Tables.of(spark, stock_item_transactions=rows))))
    for item, size in sizes.items():
        assert abs(found[item] - size) <= (1 if size < 20 else 0.05 * size)
