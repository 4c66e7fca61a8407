"""Statements, reconciliation, linked accounts and batches, with rows worked out by hand.

All ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from quayside.plans import accounts, tracing
from quayside.sources import Tables
from tests.conftest import rows_of, run_oracle, same_rows
from tests.test_over_time import many_parts

D, M = dt.date, Decimal
LEDGER = ("customer_transaction_id long, customer_id long, invoice_id long, transaction_date date, "
          "transaction_amount decimal(18,2)")


def test_statements_carry_balances_over_quiet_months(spark):
    tables = Tables.of(spark, customers=spark.createDataFrame([(1, "Ames")], "customer_id long, customer_name string"),
                       customer_transactions=spark.createDataFrame([
                           (1, 1, None, D(2015, 1, 31), M(100)), (1, 1, None, D(2015, 1, 31), M(100)), (2, 1, None, D(2015, 1, 2), M(-30)),
                           (3, 1, None, D(2015, 3, 1), M(-70)), (4, 2, None, D(2015, 4, 9), M(0))], LEDGER))
    assert sorted(rows_of(accounts.customer_statements(spark, tables)), key=str) == [
        (1, "Ames", D(2015, 1, 1), M(0), M(100), M(-30), M(70), 2), (1, "Ames", D(2015, 2, 1), M(70), M(0), M(0), M(70), 0),
        (1, "Ames", D(2015, 3, 1), M(70), M(0), M(-70), M(0), 1), (1, "Ames", D(2015, 4, 1), M(0), M(0), M(0), M(0), 0),
        (2, None, D(2015, 4, 1), M(0), M(0), M(0), M(0), 1)]


def test_the_first_fault_of_an_invoice_is_named(spark):
    tables = Tables.of(
        spark, invoices=spark.createDataFrame([(k, 1, k == 2) for k in range(1, 6)], "invoice_id long, customer_id long, is_credit_note boolean"),
        invoice_lines=spark.createDataFrame([(1, M(5)), (1, M(6)), (2, M(4)), (3, M(9)), (4, M(1))], "invoice_id long, extended_price decimal(18,2)"),
        customer_transactions=spark.createDataFrame([
            (1, 1, 1, None, M(11)), (1, 1, 1, None, M(11)), (2, 1, 2, None, M(-4)), (3, 1, 3, None, M(8)), (4, 7, 4, None, M(3)),
            (5, 1, 9, None, M(2)), (6, 1, None, None, M(-2))], LEDGER))
    assert sorted(rows_of(accounts.invoice_ledger_reconciliation(spark, tables))) == [
        (1, M(11), M(11), 1, "matched"), (2, M(-4), M(-4), 1, "matched"), (3, M(9), M(8), 1, "amount_differs"),
        (4, M(1), M(3), 1, "wrong_customer"), (5, M(0), None, 0, "missing_entry"), (9, None, M(2), 1, "missing_invoice")]


def test_accounts_are_linked_by_chains_circles_and_unknown_payers(spark):
    """2, 3 and 4 form a circle; 5 and 6 share the unknown payer 1; 7 stands alone."""
    links = [(2, 3), (3, 4), (4, 2), (5, 1), (6, 1), (7, 7)]
    tables = Tables.of(spark, customers=spark.createDataFrame(links, "customer_id long, bill_to_customer_id long"),
                       customer_transactions=spark.createDataFrame([
                           (1, 3, None, None, M(10)), (1, 3, None, None, M(10)), (2, 4, None, None, M(-4)), (3, 6, None, None, M(1)),
                           (4, 1, None, None, M(99))], LEDGER))
    assert sorted(rows_of(accounts.linked_account_exposure(spark, tables))) == [
        (2, 2, 3, M(0), M(6)), (3, 2, 3, M(10), M(6)), (4, 2, 3, M(-4), M(6)),
        (5, 5, 2, M(0), M(1)), (6, 5, 2, M(1), M(1)), (7, 7, 1, M(0), M(0))]


def test_batches_equal_unit_by_unit_tracing_with_a_bestseller(spark, many_parts):
    draw, start = random.Random(4), dt.datetime(2015, 1, 1)
    rows = [(k, draw.choice((1, 1, 2, 3)), start + dt.timedelta(draw.randint(0, 50)), M(draw.choice((-3, -2, -1, 0, 1, 2, 5)))) for k in range(400)]
    tables = Tables.of(spark, stock_item_transactions=spark.createDataFrame(
        rows + rows[:20], "stock_item_transaction_id long, stock_item_id long, transaction_occurred_when timestamp_ntz, quantity decimal(18,3)"))
    want = defaultdict(int)
    for item in (1, 2, 3):
        own = sorted((r for r in rows if r[1] == item), key=lambda r: (r[2], r[0]))
        came = [r[0] for r in own for _ in range(int(max(r[3], 0)))]
        went = [r[0] for r in own for _ in range(int(max(-r[3], 0)))]
        for pair in zip(came, went):
            want[pair] += 1
    assert {(r[0], r[1]): r["quantity"] for r in tracing.stock_batch_tracing(spark, tables).collect()} == want


def test_odd_tables_agree_with_sql(spark, folder_odd):
    for report, sql in ((accounts.customer_statements, accounts.CUSTOMER_STATEMENTS_SQL),
                        (accounts.linked_account_exposure, accounts.LINKED_ACCOUNT_EXPOSURE_SQL)):
        same_rows(rows_of(report(spark, folder_odd)), run_oracle(sql, folder_odd), ordered=False)
