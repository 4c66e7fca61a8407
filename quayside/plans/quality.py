"""Data-quality checks over every wholesale table.

``table_checks`` reads each table with its declared schema and reports, per
table: the row count, how many rows repeat an identifying key, how many rows
repeat another row in every column, and the NULL count of each column that
must never be NULL.  Every check is reported; a non-zero count is a finding
for the data team, not a failure of the job.

Each table costs one scan.  Rows are counted per key and fingerprint, a hash of
all their columns, so two rows with one key and one fingerprint are identical
and no wide row is ever shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import ENTRY_KEYS, LINKS, REQUIRED, Source, TABLE_NAMES, as_tables
from quayside.sources.schemas import key_column


def _check_rows(table: str, parts: list[tuple[str, Column]], frame: DataFrame) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(name).alias("check_name"),
                                 F.coalesce(value, F.lit(0)).cast("bigint").alias("value"))
                        for name, value in parts])
    return (frame.select(F.lit(table).alias("table_name"), F.explode(entries).alias("c"))
            .select("table_name", "c.check_name", "c.value"))


def _fingerprint(df: DataFrame) -> Column:
    """A hash of a whole row, NULLs included."""
    return F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)


def _copies(df: DataFrame, key: str, *sums: Column) -> DataFrame:
    """Row counts per key and fingerprint, with further sums over those rows."""
    return (df.select("*", _fingerprint(df).alias("fingerprint")).groupBy(key, "fingerprint")
            .agg(F.count(F.lit(1)).alias("copies"), *sums))


def checks_of(df: DataFrame, table: str) -> DataFrame:
    """The checks ``(table_name, check_name, value)`` of one table."""
    key, required = key_column(table), REQUIRED[table]
    nulls = [f"null_{i}" for i in range(len(required))]
    per_key = (_copies(df, key, *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(n)
                                  for c, n in zip(required, nulls)])
               .groupBy(key).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("variants"),
                                 *[F.sum(n).alias(n) for n in nulls]))
    totals = per_key.agg(F.sum("copies").alias("rows"),
                         F.sum(F.col("copies") - 1).alias("repeated_key"),
                         F.sum(F.col("copies") - F.col("variants")).alias("repeated_rows"),
                         *[F.sum(n).alias(n) for n in nulls])
    named = [(n, F.col(n)) for n in ("rows", "repeated_key", "repeated_rows")]
    return _check_rows(table, named + [(f"null:{c}", F.col(n)) for c, n in zip(required, nulls)], totals)


def table_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Row counts, repeated keys, repeated rows and required-column NULLs of all twelve tables."""
    t = as_tables(spark, source)
    return reduce(DataFrame.unionAll, [checks_of(t.table(name), name) for name in TABLE_NAMES])


def repeated_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Ledger entries and stock movements delivered more than once, with their copy counts.

    One row per (table, entry id) whose id appears on more than one row, with
    ``copies`` and whether all copies are identical in every column.  Rows are
    counted by id and fingerprint; identical copies share one fingerprint.
    """
    t = as_tables(spark, source)
    return reduce(DataFrame.unionAll, [
        _copies(t.table(table), key).groupBy(F.col(key).alias("entry_id"))
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
        .select(F.lit(table).alias("table_name"), "entry_id", "copies", (F.col("variants") == 1).alias("identical"))
        for table, key in ENTRY_KEYS.items()])


REPEATED_DELIVERIES_SQL = """
SELECT 'customer_transactions' AS table_name, customer_transaction_id AS entry_id,
       count(*) AS copies, count(DISTINCT customer_transactions) = 1 AS identical
FROM customer_transactions GROUP BY customer_transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'stock_item_transactions', stock_item_transaction_id, count(*),
       count(DISTINCT stock_item_transactions) = 1
FROM stock_item_transactions GROUP BY stock_item_transaction_id HAVING count(*) > 1
"""


def link_checks(spark: SparkSession, source: Source) -> DataFrame:
    """For every link between tables, the rows whose non-NULL reference finds no row.

    One row per link: ``orphan_rows`` counts referencing rows and
    ``orphan_keys`` distinct missing values; both are 0 for a sound link.
    All links share one plan.  Each table is scanned once and emits one
    reference per link column, tagged with the link's number; references are
    counted per value in one aggregate (a value used by a third of a table costs
    one row per task), then meet the keys of the parent tables in one anti-join.
    """
    t = as_tables(spark, source)
    links = spark.createDataFrame([(n, *link[:3]) for n, link in enumerate(LINKS)],
                                  "link int, table_name string, column_name string, parent_table string")
    parents = sorted({(parent, key) for _, _, parent, key in LINKS})
    by_table: dict[str, list[Column]] = {}
    for n, (table, column, parent, key) in enumerate(LINKS):
        by_table.setdefault(table, []).append(F.struct(
            F.lit(n).alias("link"), F.lit(parents.index((parent, key))).alias("parent"), F.col(column).alias("ref")))
    refs = reduce(DataFrame.unionAll, [
        t.table(table).select(F.explode(F.array(*found)).alias("found")).select("found.*").where("ref is not null")
        for table, found in by_table.items()])
    keys = reduce(DataFrame.unionAll, [
        t.table(parent).select(F.lit(n).alias("parent"), F.col(key).alias("ref"))
        for n, (parent, key) in enumerate(parents)]).distinct()
    missing = (refs.groupBy("link", "parent", "ref").agg(F.count(F.lit(1)).alias("uses"))
               .join(keys, ["parent", "ref"], "left_anti")
               .groupBy("link")
               .agg(F.sum("uses").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys")))
    return (links.join(missing, "link", "left")
            .select("table_name", "column_name", "parent_table",
                    F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys")))


LINK_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT c.{column}) AS orphan_keys "
    f"FROM {table} c WHERE c.{column} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column})"
    for table, column, parent, parent_key in LINKS)
