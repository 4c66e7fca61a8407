"""Streaming totals: repeated and late deliveries count once, and a restart resumes exactly."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from quayside.plans import warehouse
from quayside.sources import Tables
from quayside.streaming import streaming_monthly_totals, streaming_stock_on_hand
from tests.conftest import rows_of, run_oracle, same_rows
from quayside.streaming.ledger import STREAMING_MONTHLY_TOTALS_SQL
from quayside.streaming.orders import STREAMING_UNINVOICED_ORDERS_SQL, streaming_uninvoiced_orders


def _land(folder, table, part, arrow_table):
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    pq.write_table(arrow_table, os.path.join(target, f"part-{part:03d}.parquet"))


def _chunks(source_folder, table):
    """The table cut in three, the last part repeating rows of the first and
    holding the oldest rows, so they arrive late."""
    data = pq.read_table(os.path.join(source_folder, f"{table}.parquet"))
    date_col = "transaction_date" if table == "customer_transactions" else "transaction_occurred_when"
    data = data.sort_by([(date_col, "descending")])
    n = data.num_rows
    first, second, late = data.slice(0, n // 3), data.slice(n // 3, n // 3), data.slice(2 * (n // 3))
    repeats = first.slice(0, 50)
    return [first, second, late, repeats]


def test_ledger_stream_restarts_without_loss_or_double_count(spark, folder_sf001, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first, second, late, repeats = _chunks(folder_sf001, "customer_transactions")
    _land(landing, "customer_transactions", 0, first)
    _land(landing, "customer_transactions", 1, second)
    partial = streaming_monthly_totals(spark, landing, state_dir=state, max_files_per_trigger=1)
    assert partial.count() > 0
    _land(landing, "customer_transactions", 2, late)
    _land(landing, "customer_transactions", 3, repeats)
    final = streaming_monthly_totals(spark, landing, state_dir=state, max_files_per_trigger=1)
    same_rows(rows_of(final), run_oracle(STREAMING_MONTHLY_TOTALS_SQL, folder_sf001))
    state_files = [f for _, _, files in os.walk(os.path.join(state, "checkpoint", "state"))
                   for f in files]
    assert any(f.endswith(".sst") for f in state_files), "dedupe state is kept in RocksDB"


def test_stock_stream_equals_batch_stock_on_hand(spark, folder_odd, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first, second, late, repeats = _chunks(folder_odd, "stock_item_transactions")
    for i, part in enumerate([first, repeats, second]):
        _land(landing, "stock_item_transactions", i, part)
    streaming_stock_on_hand(spark, landing, state_dir=state)
    _land(landing, "stock_item_transactions", 3, late)
    final = streaming_stock_on_hand(spark, landing, state_dir=state, max_files_per_trigger=2)
    same_rows(rows_of(final), rows_of(warehouse.stock_on_hand(spark, folder_odd)))


def test_stream_reads_a_single_file_table(spark, folder_tiny):
    got = rows_of(streaming_monthly_totals(spark, folder_tiny))
    same_rows(got, run_oracle(STREAMING_MONTHLY_TOTALS_SQL, folder_tiny))


def test_stream_reads_the_path_that_the_catalog_names(spark, folder_tiny, folder_sf001):
    tables = Tables(spark, folder_tiny, paths={"customer_transactions": f"{folder_sf001}/customer_transactions.parquet"})
    same_rows(rows_of(streaming_monthly_totals(spark, tables)), run_oracle(STREAMING_MONTHLY_TOTALS_SQL, folder_sf001))
    with pytest.raises(ValueError, match="DataFrame"):
        streaming_monthly_totals(spark, Tables.of(spark, customer_transactions=tables.customer_transactions))


@pytest.mark.parametrize("ahead", ["sales_orders", "invoices"])
def test_orders_and_invoices_may_run_ahead_of_each_other(spark, folder_sf001, tmp_path, ahead):
    """One stream arrives whole and with repeats before a restart, the other in parts after it."""
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    behind = {"sales_orders": "invoices", "invoices": "sales_orders"}[ahead]
    whole, late = (pq.read_table(os.path.join(folder_sf001, f"{t}.parquet")) for t in (ahead, behind))
    _land(landing, ahead, 0, whole)
    _land(landing, ahead, 1, whole.slice(0, 40))
    _land(landing, behind, 0, late.slice(len(late) // 2))
    streaming_uninvoiced_orders(spark, landing, state_dir=state, max_files_per_trigger=1)
    _land(landing, behind, 1, late.slice(0, len(late) // 2))
    final = streaming_uninvoiced_orders(spark, landing, state_dir=state, max_files_per_trigger=1)
    same_rows(rows_of(final), run_oracle(STREAMING_UNINVOICED_ORDERS_SQL, folder_sf001))
