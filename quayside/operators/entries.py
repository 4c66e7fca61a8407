"""Ledger entries delivered at least once.

The customer ledger and the stock movements arrive with repeated deliveries:
rows sharing an entry id are identical copies.  ``distinct_entries`` keeps one
row per id.  Spark turns this into an aggregate with a partial step in every
task, so even a group of copies holding a third of the table collapses to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.sources.schemas import ENTRY_KEYS


def distinct_entries(df: DataFrame, table: str) -> DataFrame:
    """One row per entry id of a ledger-like ``table``."""
    return df.dropDuplicates([ENTRY_KEYS[table]])
