"""Wholesale trade analytics on Spark.

Reports over the sales, purchasing and warehouse tables of a wholesale
business: text and date filters, joins and anti-joins, correlated lookups,
calendar rollups, top-N per group, paging, pivot and unpivot, ledger
de-duplication and streaming balances.  Every report is a lazy Spark
DataFrame built from built-in operators, so Catalyst can push filters and
column pruning into the Parquet scans and pick join strategies from sizes.
"""

__version__ = "0.1.0"
