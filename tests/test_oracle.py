"""Every report that SQL can state is compared with DuckDB on the same files.

The SQL is written in the declarative form (outer join with IS NULL,
correlated subqueries, lateral joins, line-by-line pairing), so it checks the
Spark rewrites -- anti-joins, pre-aggregation, bounded expansion -- independently.
"""

from __future__ import annotations

import pytest

from quayside.registry import ORACLE_SQL, ORDERED, REPORTS
from tests.conftest import rows_of, run_oracle, same_rows

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_sf001(spark, folder_sf001, name):
    got = rows_of(REPORTS[name](spark, folder_sf001))
    want = run_oracle(ORACLE_SQL[name], folder_sf001)
    same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_odd(spark, folder_odd, name):
    got = rows_of(REPORTS[name](spark, folder_odd))
    want = run_oracle(ORACLE_SQL[name], folder_odd)
    same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_sf01(spark, folder_sf01, name):
    got = rows_of(REPORTS[name](spark, folder_sf01))
    want = run_oracle(ORACLE_SQL[name], folder_sf01)
    same_rows(got, want, ordered=name in ORDERED)
