"""A lazy catalog of the wholesale tables.

``Tables`` resolves a table name to a DataFrame.  Over a folder it reads
``<folder>/<name>.parquet`` with the declared schema, so only the columns a
report selects are read and its filters reach the Parquet scan.  A table may
be a single file, a folder of part files, or a Hive-style folder partitioned
by one of its columns (say ``order_date=2014-01-31/``); filters on that column
then prune whole partitions.  Tables kept in different places can be named
one by one with ``paths``.  Tests and
callers holding DataFrames already can build one with ``Tables.of``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.schemas import SCHEMAS


class Tables:
    """Resolve wholesale table names to DataFrames, reading each at most once per catalog."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, suffix: str = ".parquet",
                 paths: Mapping[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.suffix = suffix
        self.paths = dict(paths or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = frozenset(self._frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        """A catalog over DataFrames already in hand, cast to the declared schemas."""
        return cls(spark, frames={name: conform(df, name) for name, df in frames.items()})

    def path(self, name: str) -> str:
        """Where ``name`` is read from: its own path if given, else ``<folder>/<name><suffix>``."""
        if name in self.paths:
            return self.paths[name]
        if self.folder is None:
            raise KeyError(f"table {name!r} was not given and no folder is set")
        return f"{self.folder}/{name}{self.suffix}"

    def holds_frame(self, name: str) -> bool:
        """Whether ``name`` was given as a DataFrame, and so has no path of its own."""
        return name in self._given

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        if name not in self._frames:
            schema = SCHEMAS[name]
            # Hive-style partition columns come back last; restore the declared order.
            self._frames[name] = (self.spark.read.schema(schema).parquet(self.path(name))
                                  .select(*[f.name for f in schema.fields]))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a DataFrame's columns to the declared schema of ``name``.

    Columns the frame lacks become typed NULLs, which lets small tests build a
    table from just the columns a report reads.
    """
    from pyspark.sql import functions as F

    have = set(df.columns)
    cols = []
    for field in SCHEMAS[name].fields:
        col = F.col(field.name) if field.name in have else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


Source = str | Tables
"""Where a report reads its tables: a folder of Parquet tables or a ``Tables`` catalog."""


def as_tables(spark: SparkSession, source: Source) -> Tables:
    """Accept either a folder of Parquet tables or a ready catalog."""
    return source if isinstance(source, Tables) else Tables(spark, source)
