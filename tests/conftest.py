"""Shared fixtures: one local Spark session and a DuckDB oracle over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from quayside.sources import TABLE_NAMES


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("quayside-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def folder_sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def folder_sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def folder_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def folder_odd() -> str:
    return os.path.join(data_root(), "odd")


def run_oracle(sql: str, folder: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over views named after the tables in ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalise(value):
    """A comparable form of one cell: exact decimals, rounded floats."""
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.0001"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    got_n = [tuple(normalise(v) for v in r) for r in got]
    want_n = [tuple(normalise(v) for v in r) for r in want]
    if not ordered:
        key = lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)
        got_n, want_n = sorted(got_n, key=key), sorted(want_n, key=key)
    assert len(got_n) == len(want_n), f"{len(got_n)} rows, expected {len(want_n)}"
    for i, (g, w) in enumerate(zip(got_n, want_n)):
        assert g == w, f"row {i}: {g} != {w}"
