"""Exact similarity join of texts by the five-word shingles they share.

Two texts link when their sets of shingles have a Jaccard similarity of 0.8 or
more, and every text learns which others it is linked with, directly or through
others.  No link is left to chance:

1. Texts that agree in some pair of minimal hashes are compared at once, in groups.
   That joins most similar texts cheaply.  Texts joined so far form the groups of
   the next step, cut into parts where they are large.
2. A token-group matrix notes which shingles the texts of each group hold.  Two
   similar texts must share one of the first fifth of their shingles, in any order
   that is the same for all texts, and another with each one more.  So rare shingles
   stand first, and only those that different groups hold are looked up.  That gives
   each text, the query, the few groups that may hold a partner.
3. The union of a group's shingles bounds what a query can share with any of its
   texts.  Only groups that reach 0.8 of the query's own shingles are opened and
   compared text by text.

Equal sets are handled once.  NULL texts and those without words have no shingles
and are linked with nothing; a text of fewer words is one shingle.  Repeated rows
each get their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import broadcast_if_small, corpus_table, shared, whole_text, written
from quayside.llm.words import code_words, mixed, spelled, text_slices, word_keys
from quayside.operators.components import components

SHINGLE = 5
#: Texts link when 100 times what they share reaches this many times what they hold together.
PERCENT = 80
#: A text must share one more of its first shingles with a partner for every so many that it has.
SHARED_EVERY = 40
#: Pairs of minimal hashes by which texts first meet.
MEETINGS = 3
#: Shingles are kept as numbers of 40 bits, and counted by the lowest 20 of them.
BITS, COUNTED_BITS, BLOCKS = 40, 20, 16
#: A part of a group holds about so many shingles; each text weighs ``TEXT_WEIGHT`` more than it has.
PART_WEIGHT, TEXT_WEIGHT = 1 << 20, 1024
#: Rows of a lookup table that every worker may hold.
MOST_HELD = 1_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the hashes of its distinct shingles in order; letters A-Z count as small ones."""
    coded = code_words(pc.ascii_lower(texts))
    keys = word_keys(*spelled(coded.words))[coded.numbers]
    padded = np.concatenate([keys, np.zeros(SHINGLE, np.uint64)])
    runs, out = np.full(len(keys), SHINGLE, np.uint64), []
    for k in range(SHINGLE):
        runs = runs * _FACTOR + padded[k : k + len(keys)]
    runs = mixed(runs)
    for begin, end in zip(coded.begins[:-1].tolist(), coded.begins[1:].tolist()):
        if end - begin >= SHINGLE:
            out.append(np.unique(runs[begin : end - SHINGLE + 1]))
            continue
        whole = np.array([end - begin], np.uint64)
        for k in range(begin, end):
            whole = whole * _FACTOR + keys[k]
        out.append(mixed(whole)[: end - begin])
    return out


def _pack(hashes: np.ndarray) -> bytes:
    kept = hashes >> np.uint64(64 - BITS)
    return (kept >> np.uint64(8)).astype("<u4").tobytes() + kept.astype(np.uint8).tobytes()


def _unpack(held: bytes) -> np.ndarray:
    count = len(held) * 8 // BITS
    return (np.frombuffer(held, "<u4", count).astype(np.int64) << 8) | np.frombuffer(held, np.uint8, count, 4 * count)


def _meeting_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Per text without an empty set, MEETINGS hashes of two minimal hashes each."""
    begins = np.cumsum([0, *map(len, sets[:-1])])
    flat, out = np.concatenate(sets), []
    for k in range(MEETINGS):
        one, two = (np.minimum.reduceat(mixed(flat ^ np.uint64(seed)), begins) for seed in (2 * k + 1, 2 * k + 2))
        out.append(mixed(one * _FACTOR + two + np.uint64(k)))
    return np.stack(out, 1).view(np.int64)


def _sets(docs: DataFrame) -> DataFrame:
    """Per document the key and size of its set; once per set and partition also meeting keys and shingles."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for run in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(*run))
                keys = [int(mixed(np.array([len(s)], np.uint64) + mixed(s).sum()).view(np.int64)[0]) for s in sets]
                new = []
                for k, (key, own) in enumerate(zip(keys, sets)):
                    if len(own) and key not in seen:
                        seen.add(key)
                        new.append(k)
                meetings, held = [None] * len(sets), [None] * len(sets)
                for k, own in zip(new, _meeting_keys([sets[k] for k in new]) if new else ()):
                    meetings[k], held[k] = own, _pack(sets[k])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(*run), pa.array(keys, pa.int64()), pa.array(map(len, sets), pa.int64()),
                     pa.array(meetings, pa.list_(pa.int64())), pa.array(held, pa.binary())],
                    ["doc_id", "key", "size", "meetings", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, key long, size long, meetings array<long>, shingles binary")


def link_group(sets: list[np.ndarray], classes: np.ndarray, asking: np.ndarray, listed: np.ndarray) -> list[tuple[int, int]]:
    """Links (query, text) that join every asking set with all similar listed ones.

    Sets of one class belong together already, and one link joins two classes.  A
    query whose shingles the listed sets' union cannot cover far enough is put aside
    at once.
    """
    own, members = np.unique(classes, return_inverse=True)[1], np.flatnonzero(listed)
    union, local = np.unique(np.concatenate([sets[k] for k in members]), return_inverse=True)
    sizes = np.array([len(sets[k]) for k in members])
    begins, mark = np.cumsum(sizes) - sizes, np.zeros(len(union), np.uint8)
    waiting, links = asking.copy(), []
    while len(left := np.flatnonzero(waiting & (own != np.bincount(own[members]).argmax()))):
        k = int(left[0])
        waiting[k] = False
        at = np.minimum(np.searchsorted(union, sets[k]), len(union) - 1)
        at = at[union[at] == sets[k]]
        if 100 * len(at) < PERCENT * len(sets[k]):
            continue
        mark[at] = 1
        both = np.add.reduceat(mark[local], begins, dtype=np.int64)
        mark[at] = 0
        near = 100 * both >= PERCENT * (len(sets[k]) + sizes - both)
        for other in members[near].tolist():
            if own[other] != own[k]:
                links.append((k, other))
                own[own == own[other]] = own[k]
    return links


def _linked(texts: DataFrame, visits: DataFrame) -> DataFrame:
    """Links (a, b) between keys, found in the groups of ``visits`` (key, group, class, asking, listed)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, {}

        def done() -> pa.RecordBatch:
            keys, rows = list(held), list(held.values())
            found = link_group([r[0] for r in rows], *(np.array([r[k] for r in rows]) for k in (1, 2, 3)))
            return pa.RecordBatch.from_arrays([pa.array([keys[pair[k]] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("group", "key", "class", "asking", "listed", "shingles"))):
                if row[0] != group:
                    if held:
                        yield done()
                    group, held = row[0], {}
                if row[1] not in held:  # equal sets from several partitions count once
                    held[row[1]] = (_unpack(row[5]), *row[2:5])
        if held:
            yield done()

    return written(texts.select("key", "shingles").join(broadcast_if_small(visits, MOST_HELD), "key")
                   .repartition("group").sortWithinPartitions("group", "key").mapInArrow(link, "a long, b long"))


def _parts() -> Column:
    """Into how many parts a group of rows with a ``size`` is cut."""
    return F.ceil(F.sum(F.col("size") + TEXT_WEIGHT) / PART_WEIGHT).cast("int")


def _part(key: str, parts: Column, *salt: Column) -> Column:
    return F.pmod(F.xxhash64(key, *salt), parts).cast("int")


def _first_links(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts that share a meeting key."""
    members = sets.select("key", "size", F.explode("meetings").alias("meeting"))
    met = members.groupBy("meeting").agg(F.count("*").alias("rows"), _parts().alias("parts")).where("rows > 1")
    return _linked(texts, members.join(met, "meeting").select(
        "key", F.xxhash64("meeting", _part("key", F.col("parts"), F.col("meeting"))).alias("group"),
        F.col("key").alias("class"), F.lit(True).alias("asking"), F.lit(True).alias("listed")))


def _counted(texts: DataFrame) -> np.ndarray:
    """About how many sets hold the shingles with each value of their lowest bits.

    Each task counts up to 255, which tells frequent shingles from rare ones in a byte.
    """
    size = (1 << COUNTED_BITS) // BLOCKS

    def rows(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array(
            [counts.tobytes() for counts in blocks.values()], pa.binary())], ["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for held in batch["shingles"].to_pylist():
                np.add.at(counts, _unpack(held) & ((1 << COUNTED_BITS) - 1), 1)
        yield rows(dict(enumerate(counts.clip(0, 255).astype(np.uint8).reshape(BLOCKS, size))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, held in zip(*(batch[c].to_pylist() for c in ("block", "counts"))):
                total[block] = total.get(block, 0) + np.frombuffer(held, np.uint8).astype("<i8")
        yield rows(total)

    parts = texts.select("shingles").mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(
        add, "block int, counts binary").orderBy("block").collect()
    return np.concatenate([np.frombuffer(held, "<i8") for _, held in parts] or [np.zeros(1 << COUNTED_BITS, np.int64)])


def _first_shingles(texts: DataFrame, counts: Callable[[], np.ndarray]) -> DataFrame:
    """Rows (shingle, key, class, size, short) of each set's first shingles, rare ones first.

    A similar set must hold 1 + size / SHARED_EVERY of them, by the smaller size.  One
    that is no larger must hold them among its own ``short`` ones.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counts()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some, found, sizes, shorts = batch.slice(start, 1000), [], [], []
                for held in some["shingles"].to_pylist():
                    own = _unpack(held)
                    size, more = len(own), 1 + len(own) // SHARED_EVERY
                    sizes.append(size - -(-PERCENT * size // 100) + more)
                    shorts.append(size - -(-2 * PERCENT * size // (100 + PERCENT)) + more)
                    rank = often[own & ((1 << COUNTED_BITS) - 1)] << BITS | own
                    rank.partition(sizes[-1] - 1)
                    found.append(np.sort(rank[: sizes[-1]]))
                text = np.repeat(np.arange(len(found)), sizes)
                place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found) & ((1 << BITS) - 1)), *(some[c].take(pa.array(text)) for c in ("key", "class", "size")),
                     pa.array(place < np.array(shorts)[text])], ["shingle", "key", "class", "size", "short"])

    return texts.select("key", "class", "size", "shingles").mapInArrow(
        cut, "shingle long, key long, class long, size long, short boolean")


def _other_links(texts: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Links between texts that ``links`` does not join, however they are found."""
    roots = written(components(links).select(F.col("a").alias("key"), F.col("b").alias("root")))
    classed = texts.join(broadcast_if_small(roots, MOST_HELD), "key", "left").withColumn("class", F.coalesce("root", "key"))
    most = (1 << 63 - BITS) - 1
    counts = shared(texts.sparkSession, _counted(texts).clip(0, most))
    first = _first_shingles(classed, counts)
    common = first.groupBy("shingle").agg(F.min("class").alias("one"), F.max("class").alias("other"), F.max("short").alias("short")).where(
        "one != other and short").select("shingle")
    rows = written(first.join(broadcast_if_small(common, MOST_HELD), "shingle").distinct())

    grouped = sets.join(roots, "key", "left").select("key", "size", F.coalesce("root", "key").alias("class"))
    parts = grouped.groupBy("class").agg(_parts().alias("parts"))
    grouped = written(grouped.join(parts, "class").select(
        "key", "size", "class", F.xxhash64("class", _part("key", F.col("parts"))).alias("group")))

    matrix = rows.where("short").join(grouped.select("key", "group"), "key").groupBy("shingle", "group").agg(
        F.min("class").alias("held"), F.min("size").alias("least"), F.max("size").alias("most"))
    asked = written(rows.join(matrix, "shingle").where(
        f"class != held and size >= least and {PERCENT} * size <= 100 * most").groupBy("key", "class", "size", "group").count()
        .where(f"count > {PERCENT} * size div 100 div {SHARED_EVERY}"))
    turns = asked.groupBy("group").agg(_parts().alias("turns"))
    queries = asked.join(turns, "group").select(
        "key", F.xxhash64("group", _part("key", F.col("turns"))).alias("group"), "class",
        F.lit(True).alias("asking"), F.lit(False).alias("listed"))
    listed = grouped.join(turns, "group").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).select(
        "key", F.xxhash64("group", F.col("turn")).alias("group"), "class", F.lit(False).alias("asking"), F.lit(True).alias("listed"))
    return _linked(texts, queries.unionByName(listed))


def link_similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (doc_id, n_shingles, component_id): the least id it is linked with, itself included."""
    rows = written(_sets(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), whole_text(f"`{text}`").alias("text"))))
    texts = rows.where(F.col("shingles").isNotNull())
    sets = written(texts.groupBy("key").agg(F.first("size").alias("size"), F.first("meetings").alias("meetings")))
    links = _first_links(texts, sets)
    links = links.unionByName(_other_links(texts, sets, links))
    roots = components(links).select(F.col("a").alias("key"), F.col("b").alias("root"))
    rooted = rows.select("doc_id", "key", "size").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = rooted.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of similar texts that it belongs to."""
    return link_similar_texts(corpus_table(spark, folder, "documents"))
