"""Bounded samples of rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import functions as F

#: Rows are told apart by a hash of their id with so many values.
STEPS = 1 << 20


def share_filter(column: str, share: float):
    """Keeps about ``share`` of the ids, the same ones in every table."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(STEPS)) < int(STEPS * min(1.0, share))
