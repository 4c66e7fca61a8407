"""Dealing documents into shards of nearly equal size, equal texts together.

Longest processing time first: groups of equal texts, largest first, each go to
the shard with the least load, which a heap finds.  Only groups above a small
share of a shard are placed one by one, at most ``shards * fine`` of them; the
rest are first gathered into at most as many bundles by the hash of their text.
So what the heap handles has a fixed bound, and the last thing placed is small
against a shard, whatever the table's size.

A group stays whole even if it is larger than a shard's fair part; the other
shards then share the rest evenly.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import corpus_table, whole_text, written

SHARDS = 16
FINE = 1024


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each (key, size): largest first, always to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS, fine: int = FINE,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its size (UTF-8 bytes and one more), the text's CRC-32, shard and slot.

    Slots count from 0 without gaps in each shard.  NULL texts count as empty,
    so they form one group with the empty ones.  An empty table gives no rows.
    """
    spark, body = docs.sparkSession, whole_text(text)
    rows = written(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("group")))
    bundles = shards * fine
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * bundles >= total
    placed_alone = [(r["group"], r["size"]) for r in groups.where(large).collect()]
    bundle = F.pmod("group", F.lit(bundles))
    gathered = [(r["bundle"], r["size"]) for r in
                groups.where(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()]
    shard_of = longest_first([(("g", k), s) for k, s in placed_alone] + [(("b", k), s) for k, s in gathered], shards)

    def table(kind: str, key: str) -> DataFrame:
        found = [(k, s) for (what, k), s in shard_of.items() if what == kind]
        return F.broadcast(spark.createDataFrame(found, f"{key} long, {key}_shard int"))

    dealt = (rows.join(table("g", "group"), "group", "left").withColumn("bundle", bundle)
             .join(table("b", "bundle"), "bundle", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("group_shard", "bundle_shard").alias("shard")))
    return _with_slots(dealt)


def _with_slots(dealt: DataFrame) -> DataFrame:
    """Numbers rows within each shard: counts per chunk first, then places within chunks."""
    chunks = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = dealt.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (chunked.groupBy("shard", "chunk").count()
              .select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size"))
    return (chunked.withColumn("place", within).join(starts, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose bytes are nearly equal."""
    dealt = shard_documents(corpus_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
