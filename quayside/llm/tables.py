"""Reading corpus tables, and cutting lineage through written tables."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import checkpoint_root


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, with the columns it has."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read again.

    Later steps neither repeat its work nor depend on the executors that did it,
    and read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/quayside-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most: int = 200_000) -> DataFrame:
    """A table of sums, written; every worker gets it if it has ``most`` rows at most, else joins shuffle it."""
    held = written(df)
    return F.broadcast(held) if held.count() <= most else held


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(column), F.lit(""))


def fold(column: str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1``: CRC-32 of the value as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def shared(spark: SparkSession, thing: Any) -> Callable[[], Any]:
    """A function that gives Python workers their own copy of ``thing``.

    A worker keeps its copy, with whatever it has learned, from task to task.
    """
    held = spark.sparkContext.broadcast([cloudpickle.dumps(thing)])

    def own() -> Any:
        kept = held.value
        if isinstance(kept[0], bytes):
            kept[0] = pickle.loads(kept[0])
        return kept[0]

    return own
