"""Connected components of a graph of any size, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import written


def _least(pairs: DataFrame) -> DataFrame:
    """Per node ``a`` the least of itself and its partners ``b``."""
    return pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Per node with an edge, except the least of each component, a row (a, b): ``b`` is that least one.

    Large-star and small-star steps alternate until nothing changes: each hangs
    nodes on the least partner known, so the number of rounds grows with the
    logarithm of the longest path.  Partners are never gathered in a list.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").distinct())
        hung = large.join(_least(large), "a")
        small = (hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(hung.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        edges, before = written(small), mark
        mark = _mark(edges)
        if mark == before:
            return edges
