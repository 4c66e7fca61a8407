"""Nearest neighbours by inner product, through an index of binary codes.

Multi-index hashing: vectors become codes of ``BITS`` bits, the signs of the
vector under rotations learned so that few vectors lie near a sign change.  Codes
are cut into bytes, and each byte position has its own index.  By the pigeonhole
principle, a code within a radius r of the query's has a byte within r divided by
the number of bytes; so probing each index for all bytes that close finds every
code within the radius.  Those are ranked by the exact inner product.

Rotations and radius come from a bounded sample; the index holds every vector.
Queries and vectors meet in blocks of bounded size, never pair by pair.

Vectors that are NULL or zero, have NULL or non-finite components, or another
length than most take no part.  Rows that repeat an id count once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.samples import share_filter
from quayside.llm.tables import corpus_table, shared

BITS = 256
PARTS = BITS // 8
NEIGHBOURS = 20
#: About how many vectors rotations and radius are learned from, at most.
SAMPLE = 4000
#: The share of near neighbours in the sample that the radius takes in.
COVERED = 0.99
VECTOR_BLOCK, QUERY_BLOCK = 16384, 2048


@dataclass
class BinaryCoder:
    """Rotations of vectors lengthened to one norm, and the radius to search."""

    longest: float
    rotations: np.ndarray
    radius: int = BITS

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """The bytes of each vector's code.

        Vectors get one more component that makes all norms equal, and queries a
        zero there, so that the largest inner product is the smallest angle.
        """
        more = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.packbits(np.column_stack([vectors, more]) @ self.rotations > 0, axis=1)[:, :PARTS]


def learn_coder(vectors: np.ndarray, longest: float, count: int, k: int = NEIGHBOURS, seed: int = 7) -> BinaryCoder:
    """Fits rotations by turns of signs and best rotation onto them, then the radius for ``count`` vectors."""
    random, more = np.random.default_rng(seed), np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    whole, found = np.column_stack([vectors, more]), []
    while sum(r.shape[1] for r in found) < BITS:
        rotation = np.linalg.qr(random.normal(size=(whole.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(whole.T @ np.where(whole @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        found.append(rotation)
    coder = BinaryCoder(longest, np.concatenate(found, axis=1)[:, :BITS])
    near = min(len(vectors) - 1, -(-k * len(vectors) // max(1, count)) + 2)
    if near > 0:
        some = vectors[: 500]
        products = some @ vectors.T
        products[np.arange(len(some)), np.arange(len(some))] = -np.inf
        best = np.argpartition(-products, near - 1, axis=1)[:, :near]
        apart = np.bitwise_count(coder.codes(some, query=True)[:, None] ^ coder.codes(vectors)[best]).sum(2)
        coder.radius = int(np.quantile(apart, COVERED, method="higher"))
    return coder


class ByteIndex:
    """For each byte position and value, a bit set of the codes with a byte close to that value."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        values = np.arange(256, dtype=np.uint8)
        close = np.bitwise_count(values[:, None] ^ values) <= radius // PARTS
        self.sets = np.empty((PARTS, 256, -(-len(codes) // 8)), np.uint8)
        for part in range(PARTS):
            buckets = np.packbits(codes[:, part] == values[:, None], axis=1)
            for value in range(256):
                self.sets[part, value] = np.bitwise_or.reduce(buckets[close[value]])

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """All codes within the radius, and at least the ``least`` nearest ones."""
        probed = np.bitwise_or.reduce(self.sets[np.arange(PARTS), code])
        found = np.flatnonzero(np.unpackbits(probed, count=len(self.codes)))
        found = found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= self.radius]
        if len(found) < min(least, len(self.codes)):
            apart = np.bitwise_count(self.codes ^ code).sum(1)
            found = np.flatnonzero(apart <= np.partition(apart, min(least, len(apart)) - 1)[min(least, len(apart)) - 1])
        return found


def _usable(column: str) -> Column:
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(column).isNotNull() & F.coalesce(whole, F.lit(False)) & F.exists(column, lambda x: x != 0)


def _arrays(table: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors in double precision, each id once."""
    ids = table[key].to_numpy()
    vectors = np.array(table["vector"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[:3], ids)) if len(ids) else np.empty(0, np.int64)
    ids, first = np.unique(ids[order], return_index=True)
    return ids, vectors[order][first]


def _search(coder: Callable[[], BinaryCoder], k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the ``k`` nearest in one block of vectors for one block of queries."""

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        (ids, vectors), (queries, wanted) = _arrays(base, "vec_id"), _arrays(asked, "query_id")
        out = []
        if len(ids) and len(queries):
            index = ByteIndex(coder().codes(vectors), coder().radius)
            for query, vector, code in zip(queries, wanted, coder().codes(wanted, query=True)):
                found = index.within(code, k + 1)
                found = found[ids[found] != query]
                scores = (vectors[found] * vector).sum(1)
                best = np.lexsort((ids[found], -scores))[:k]
                out.append((np.full(len(best), query), ids[found][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
            vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each query its ``k`` nearest vectors of other ids.

    Ties go to the smaller id.  A query without any other vector has no rows.
    """
    spark = vectors.sparkSession

    def held(df: DataFrame, name: str) -> DataFrame:
        return df.where(_usable(embedding)).select(F.col(vec_id).cast("long").alias(name),
                                                   F.col(embedding).cast("array<double>").alias("vector"))

    base = held(vectors, "vec_id").where("vec_id is not null")
    lengths = base.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("count"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
    usual = lengths.orderBy(F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count, right = usual["count"], F.size("vector") == usual["length"]
    base, asked = base.where(right), held(queries, "query_id").where(right & F.col("query_id").isNotNull())
    sample = _arrays(base.where(share_filter("vec_id", SAMPLE / count)).toArrow(), "vec_id")[1]
    if not len(sample):
        sample = _arrays(base.limit(1).toArrow(), "vec_id")[1]
    coder = shared(spark, learn_coder(sample, usual["square"] ** 0.5, count, k))
    blocks, turns = -(-count // VECTOR_BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))

    def cells(df: DataFrame, own: str, number: int, other: str, others: int, key: str) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(number))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    found = (cells(base, "block", blocks, "turn", turns, "vec_id").groupBy("block", "turn")
             .cogroup(cells(asked, "turn", turns, "block", blocks, "query_id").groupBy("block", "turn"))
             .applyInArrow(_search(coder, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every id divisible by 20."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
