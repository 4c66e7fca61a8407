"""Fingerprints of documents that tell how much of their text runs in the same order.

Order MinHash: every run of ``SIZE`` characters is numbered by how often it has
occurred before, and hashed.  Each of ``BINS`` parts of the hash range keeps its
``TUPLE`` smallest runs, puts them back into text order and hashes them as one.
Two texts share a bin's hash only if they hold the same runs in the same order,
so moved passages count as changes, as they do in edit distance.

A text too short for any run is one run itself, and the empty text has empty
bins only.  NULL texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import corpus_table, whole_text
from quayside.llm.words import mixed

SIZE = 8
BINS = 64
TUPLE = 2


def _ordered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys in order, by their leading bits, and the place that each came from."""
    bits = np.uint64(max(1, len(keys).bit_length()))
    packed = np.sort((keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64))
    return packed >> bits, (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def fingerprint(text: str) -> np.ndarray:
    """One 32-bit hash per bin; 0 marks an empty bin."""
    signs = np.zeros(BINS, np.uint32)
    if not text:
        return signs
    runs = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    step = 1
    while step < SIZE:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * step)
        runs = runs[:-step] * factor + runs[step:] if len(runs) > step else mixed(runs[:1] * factor + runs[-1:])
        step *= 2
    runs = mixed(runs)
    same, place = _ordered(runs)
    index = np.arange(len(same))
    begins = np.concatenate(([True], same[1:] != same[:-1]))
    number = index - np.maximum.accumulate(np.where(begins, index, 0))
    element = np.empty_like(runs)
    element[place] = mixed(runs[place] * np.uint64(0xD6E8FEB86659FD93) + number.astype(np.uint64))
    least, place = _ordered(element)
    span = np.uint64(64 - max(1, len(runs).bit_length()) - (BINS - 1).bit_length())
    first = np.searchsorted(least >> span, np.arange(BINS + 1, dtype=np.uint64))
    picked = first[:-1, None] + np.arange(TUPLE)
    missing = picked >= first[1:, None]
    at = np.where(missing, len(runs), place[np.minimum(picked, len(runs) - 1)])
    at.sort(axis=1)
    chosen = np.append(element, np.uint64(0))[at]
    hashed = np.zeros(BINS, np.uint64)
    for k in range(TUPLE):
        hashed = mixed(hashed * np.uint64(0x9E3779B97F4A7C15) + chosen[:, k] + np.uint64(1))
    full = first[1:] > first[:-1]
    signs[full] = (hashed[full] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return signs


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal bins among those that either text fills; 1 for two empty texts."""
    filled = (one > 0) | (other > 0)
    return float((one == other)[filled].mean()) if filled.any() else 1.0


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deals documents into ranges of ids, each followed by a copy of the one after it.

    Partitions hold rows (doc_id, text, range, guest) in order of id, then text
    hash.  A ``guest`` row is the first of the following range, for the range's
    last document to look at; after the last range comes the first.  Texts are
    shuffled once, and the driver sees one id per range.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    cuts = rows.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10 * ranges)
                    ).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array().cast("array<long>")
    own = F.size(F.filter(bounds, lambda bound: bound < F.col("doc_id")))
    rows = rows.withColumn("range", own).withColumn("hash", F.xxhash64("text"))
    firsts = sorted((r["range"], r["first"]["doc_id"], r["first"]["hash"]) for r in
                    rows.groupBy("range").agg(F.min(F.struct("doc_id", "hash")).alias("first")).collect())
    before = spark.createDataFrame(
        [(part, first, sign, firsts[k - 1][0]) for k, (part, first, sign) in enumerate(firsts)],
        f"range int, first_id {docs.schema[doc_id].dataType.simpleString()}, first_hash long, before int")
    leads = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash"))
    stay = F.struct(F.col("range"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("before").alias("range"), F.lit(True).alias("guest"))
    return (rows.join(F.broadcast(before), "range")
            .select("doc_id", "text", "hash", F.explode(F.when(leads, F.array(stay, visit)).otherwise(F.array(stay)))
                    .alias("seat"))
            .select("doc_id", "text", "hash", "seat.range", "seat.guest")
            .repartitionById(len(cuts) + 1, F.col("range"))
            .sortWithinPartitions("range", "guest", "doc_id", "hash").drop("hash"))


def _edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following one's begin."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _hex(signs: np.ndarray) -> str:
    return signs.astype(">u4").tobytes().hex()


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness.

    The edited text ends in the begin of the next document by id.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out: list[tuple] = []
            for key, text, part, guest in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "range", "guest"))):
                signs = fingerprint(text)
                if last is not None and last[2] == part:
                    edited = _edited(last[1], text)
                    edited_signs = fingerprint(edited)
                    out.append((last[0], len(last[1]), hashlib.sha256(edited.encode()).hexdigest(), _hex(last[3]),
                                _hex(edited_signs), likeness(last[3], edited_signs), likeness(last[3], signs)))
                last = None if guest else (key, text, part, signs)
            columns = list(zip(*out)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", pa.int64() if kind.simpleString() == "bigint" else pa.string()),
                        ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next(docs).mapInArrow(
        compare, f"doc_id {kind.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it takes to an edit of the text's second half."""
    return compare_neighbours(corpus_table(spark, folder, "documents").select("doc_id", "text"))
