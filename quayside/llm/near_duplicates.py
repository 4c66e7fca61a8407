"""Classes of nearly equal texts: at least 0.8 of their five-word shingles in common.

1. ProbMinHash gives each text a signature.  Every shingle sends arrivals to
   random places of the signature, as a Poisson process; each place keeps the
   earliest, and a shingle stops once its next arrival comes too late for all.
   All distinct shingles weigh the same, as they do in the exact comparison.
2. Texts that agree in a whole band of their signatures become candidates.  Each
   is tied only to the least text of the band's bucket, so buckets of any size
   give one row per text; connected candidates form a cluster.
3. Inside a cluster, texts are compared exactly by their sets of shingles, every
   two that do not belong together yet: a class needs no link twice.  Clusters of
   more than ``CHUNK`` texts are first handled in chunks, whose classes go on with
   some members each and meet again.  That joins most texts cheaply; then whatever
   lies outside a cluster's largest class meets all its texts, chunk by chunk.

Equal texts are compared once.  NULL texts count as empty, and all texts without
words that are equal form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import broadcast_if_small, corpus_table, whole_text, written
from quayside.llm.words import code_words, mixed, spelled, text_slices, word_keys
from quayside.operators.components import components

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 8
PLACES = BANDS * ROWS
CHUNK = 2048
#: Members of a class that go on to meet those of other chunks, before the rest is compared.
LEADERS = 64
#: Shingles are first compared by this many of their highest bits.
COARSE = 20


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the hashes of its distinct shingles in order.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    coded = code_words(texts)
    keys = word_keys(*spelled(coded.words))[coded.numbers]
    padded = np.concatenate([keys, np.zeros(SHINGLE, np.uint64)])
    runs = np.zeros(len(keys), np.uint64)
    for k in range(SHINGLE):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + padded[k : k + len(keys)]
    runs, out = mixed(runs), []
    for begin, end in zip(coded.begins[:-1], coded.begins[1:]):
        if end - begin >= SHINGLE:
            found = runs[begin : end - SHINGLE + 1]
        else:
            found = mixed(keys[begin:end].cumsum()[-1:] * np.uint64(end - begin + 1))
        out.append(np.unique(found))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """ProbMinHash signatures, one row of PLACES shingle marks per set; a set without shingles has zeros."""
    sizes = np.array([len(keys) for keys in sets], np.int64)
    text = np.repeat(np.arange(len(sets)), sizes)
    keys = np.concatenate(sets or [np.empty(0, np.uint64)])
    first = np.full((len(sets), PLACES), np.iinfo(np.uint64).max)
    flat, time, turn = first.reshape(-1), np.zeros(len(keys)), 0
    while len(keys):
        turn += 1
        drawn = mixed(keys + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        place = text * PLACES + (mixed(drawn) % np.uint64(PLACES)).astype(np.int64)
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(flat, place, arrival | (keys & np.uint64(0xFFFFFFFF)))
        own, back = np.unique(text, return_inverse=True)
        latest = (first[own].max(1) >> np.uint64(32))[back]
        early = (arrival >> np.uint64(32)) < latest
        keys, text, time = keys[early], text[early], time[early]
    return np.where(sizes[:, None] > 0, first & np.uint64(0xFFFFFFFF), 0).astype(np.uint32)


def _bands(signs: np.ndarray) -> np.ndarray:
    """One hash per band of each signature."""
    parts = signs.reshape(-1, BANDS, ROWS).astype(np.uint64)
    hashed = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signs), 1))
    for k in range(ROWS):
        hashed = mixed(hashed * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k] + np.uint64(1))
    return hashed.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """Per document its text's key; once per text and partition also bands and shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch["key"].to_numpy()
            new = np.zeros(len(keys), bool)
            for k, key in enumerate(keys.tolist()):
                new[k] = key not in seen
                seen.add(key)
            for start, count in text_slices(batch["text"]):
                own = new[start : start + count]
                sets = shingle_sets(batch["text"].slice(start, count).filter(pa.array(own)))
                rows = [(None, None)] * count
                for k, band, shingles in zip(np.flatnonzero(own).tolist(), _bands(signatures(sets)), sets):
                    rows[k] = (band if len(shingles) else None, (shingles >> np.uint64(32)).astype("<u4").tobytes())
                bands, held = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, count), batch["key"].slice(start, count),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(held, pa.binary())],
                    ["doc_id", "key", "bands", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, key long, bands array<long>, shingles binary")


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard similarity of two ordered sets."""
    if len(one) > len(other):
        one, other = other, one
    if len(one) < SIMILARITY * len(other):
        return 0.0
    both = (other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum()
    return both / (len(one) + len(other) - both)


def link_texts(sets: list[np.ndarray], classes: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between places in ``sets`` that join all similar texts, and the classes they then form.

    Texts of one class in ``classes`` belong together already.  Each text outside
    the largest class is compared with all others, so no two texts stay apart
    uncompared.  Equal highest bits of shingles bound what two texts can share;
    only where that reaches far enough are the shingles themselves compared.
    """
    names, own = np.unique(classes, return_inverse=True)
    sizes = np.array([len(s) for s in sets], np.int64)
    coarse = np.concatenate(sets) >> np.uint32(32 - COARSE)
    begins, mark = np.cumsum(sizes) - sizes, np.zeros(1 << COARSE, np.uint8)
    waiting, links = np.ones(len(sets), bool), []
    while len(left := np.flatnonzero(waiting & (own != np.bincount(own).argmax()))):
        k = left[0]
        waiting[k] = False
        mine = coarse[begins[k] : begins[k] + sizes[k]]
        mark[mine] = 1
        most = np.add.reduceat(mark[coarse], begins, dtype=np.int64)
        mark[mine] = 0
        near = (most >= SIMILARITY * np.maximum(sizes, sizes[k]) - 1e-6) & (own != own[k])
        for other in np.flatnonzero(near).tolist():
            if own[other] != own[k] and similarity(sets[k], sets[other]) >= SIMILARITY:
                links.append((k, other))
                own[own == own[other]] = own[k]
    return links, names[own]


def _linked(groups: DataFrame) -> DataFrame:
    """Rows (cluster, a, b) for links inside groups, and (cluster, a, NULL, class) for members that stand for a class."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def done() -> pa.RecordBatch:
            group = {row[1]: row for row in held}
            keys = np.array(list(group), np.int64)
            links, classes = link_texts([np.frombuffer(r[2], "<u4") for r in group.values()],
                                        np.array([r[3] for r in group.values()], np.int64))
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            order = np.argsort(classes, kind="stable")
            _, first, sizes = np.unique(classes[order], return_index=True, return_counts=True)
            stand = order[np.arange(len(order)) - np.repeat(first, sizes) < LEADERS]
            return pa.RecordBatch.from_arrays(
                [pa.array([held[0][4]] * (len(a) + len(stand)), pa.int64()), pa.array(np.append(keys[a], keys[stand])),
                 pa.array([*keys[b].tolist(), *[None] * len(stand)], pa.int64()),
                 pa.array([*[None] * len(a), *classes[stand].tolist()], pa.int64())], ["cluster", "a", "b", "class"])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("group", "key", "shingles", "class", "cluster"))):
                if held and row[0] != held[0][0]:
                    yield done()
                    held.clear()
                held.append(row)
        if held:
            yield done()

    return (groups.repartition("group").sortWithinPartitions("group", "key")
            .mapInArrow(link, "cluster long, a long, b long, class long"))


def _candidate_clusters(texts: DataFrame) -> DataFrame:
    """Rows (key, cluster) of all texts that share a band with another text."""
    bands = texts.where(F.col("bands").isNotNull()).select("key", F.explode("bands").alias("band"))
    buckets = (bands.groupBy("band").agg(F.min("key").alias("least"), F.max("key").alias("most"))
               .where("least != most").select("band", "least"))
    ties = bands.join(buckets, "band").where("key != least").select(F.col("key").alias("a"), F.col("least").alias("b"))
    hung = components(ties)
    return written(hung.select(F.col("a").alias("key"), F.col("b").alias("cluster"))
                   .unionByName(hung.select(F.col("b").alias("key"), F.col("b").alias("cluster")).distinct()))


def _chunks(count: str) -> Column:
    return F.ceil(F.col(count) / CHUNK).cast("int")


def _links(texts: DataFrame) -> DataFrame:
    """Links (a, b) between keys of similar texts, enough to join every class."""
    payload = texts.where(F.col("shingles").isNotNull()).select("key", "shingles")
    every = _candidate_clusters(texts)
    members, links, turn, left = every.withColumn("class", F.col("key")), None, 0, None
    while True:
        turn += 1
        sizes = members.groupBy("cluster").count().select("cluster", _chunks("count").alias("chunks"))
        if turn == 1:
            large = written(sizes.where("chunks > 1").select("cluster"))
        rows = members.join(sizes, "cluster").withColumn(
            "group", F.xxhash64("cluster", F.pmod(F.xxhash64("key", F.lit(turn)), F.col("chunks"))))
        waiting = rows.where("chunks > 1").count()
        found = written(_linked(payload.join(broadcast_if_small(rows.select("cluster", "key", "class", "group")), "key")))
        new = found.where("b is not null").select("a", "b")
        links = new if links is None else links.unionByName(new)
        if not waiting or left is not None and waiting > 0.8 * left:
            break
        members = written(found.where("b is null").select(F.col("a").alias("key"), "cluster", "class")
                          .join(sizes.where("chunks > 1").select("cluster"), "cluster", "left_semi"))
        left = waiting
    if large.isEmpty():
        return links
    meeting = _apart(every.join(large, "cluster", "left_semi"), links)
    return links.unionByName(written(_linked(payload.join(broadcast_if_small(meeting), "key")))
                             .where("b is not null").select("a", "b"))


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Groups in which every two members of a cluster meet, unless both are in its largest class."""
    roots = components(links).select(F.col("a").alias("key"), F.col("b").alias("root"))
    rows = written(members.join(roots, "key", "left").select("cluster", "key", F.coalesce("root", "key").alias("class")))
    classes = rows.groupBy("cluster", "class").count()
    sizes = classes.groupBy("cluster").agg(F.max(F.struct("count", "class")).alias("most"), F.sum("count").alias("all")).select(
        "cluster", F.col("most.class").alias("largest"), F.col("most.count").alias("inside"),
        (F.col("all") - F.col("most.count")).alias("outside")).where("outside > 0")
    inside, outside = F.col("class") == F.col("largest"), _chunks("outside")
    own = F.pmod(F.xxhash64("key"), F.when(inside, _chunks("inside")).otherwise(outside)).cast("int")
    met = F.when(inside, outside).otherwise(outside + _chunks("inside"))
    return (rows.join(sizes, "cluster")
            .withColumn("chunk", own + F.when(inside, outside).otherwise(0))
            .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
            .select("cluster", "key", "class",
                    F.xxhash64("cluster", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("group")))


def _rooted(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document (doc_id, key, root): its text's key, and one key per class."""
    body = whole_text(text)
    texts = written(_signed(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("key"), body.alias("text"))))
    roots = components(_links(texts)).select(F.col("a").alias("key"), F.col("b").alias("root"))
    return texts.select("doc_id", "key").join(roots, "key", "left").select(
        "doc_id", "key", F.coalesce("root", "key").alias("root"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (doc_id, class_id, class_size): the least id of its class, and the class's documents.

    A document like no other is its own class.
    """
    rows = _rooted(docs, doc_id, text)
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "root").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` per class, the first by id, with all its columns.

    Only the rows that leave are looked up, so texts are shuffled only where
    very many do.  Of rows that repeat an id and its text, any one stays.
    """
    rows = _rooted(docs, doc_id, text).groupBy("root", "doc_id", "key").agg(F.count("*").alias("rows"))
    first = rows.groupBy("root").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    stays = F.struct("doc_id", "key").eqNullSafe(F.col("first"))
    free = "gone" + "_" * max(map(len, docs.columns))
    leaving = broadcast_if_small(rows.join(first, "root").where(~stays | (F.col("rows") > 1)).select(
        F.col("doc_id").alias(free + "id"), F.col("key").alias(free + "key"), stays.alias(free + "but_one")))
    same = F.col(f"`{doc_id}`").eqNullSafe(F.col(free + "id")) & (F.xxhash64(whole_text(text)) == F.col(free + "key"))
    single = docs.join(leaving.where(F.col(free + "but_one")), same).dropDuplicates([free + "id", free + "key"])
    return docs.join(leaving, same, "left_anti").unionByName(single.select(*(F.col(f"`{c}`") for c in docs.columns)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of nearly equal texts."""
    return near_duplicate_classes(corpus_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")
