"""Structured Streaming jobs over append-only tables."""

from quayside.streaming.ledger import (read_table_stream, run_complete, streaming_monthly_totals,
                                       streaming_stock_on_hand)
from quayside.streaming.orders import run_updates, streaming_uninvoiced_orders

__all__ = ["read_table_stream", "run_complete", "run_updates", "streaming_monthly_totals",
           "streaming_stock_on_hand", "streaming_uninvoiced_orders"]
