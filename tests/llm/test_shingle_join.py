"""Components compared with those of a plain comparison of all pairs."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from quayside.llm import shingle_join
from quayside.llm.shingle_join import link_similar_texts, linked_documents
from tests.llm.conftest import sentence


def plain_components(rows: list[tuple]) -> dict:
    """(number of shingles, least linked id) per id, by comparing all pairs."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()
    least, keys = {k: k for k in sets}, sorted(sets)
    where: dict = {}
    for key in keys:
        for shingle in sets[key]:
            where.setdefault(shingle, []).append(key)

    def top(key):
        while least[key] != key:
            key = least[key]
        return key

    for key in keys:
        met: dict = {}
        for shingle in sets[key]:
            for other in where[shingle]:
                met[other] = met.get(other, 0) + 1
        for other, both in met.items():
            if 100 * both >= 80 * (len(sets[key]) + len(sets[other]) - both):
                one, two = sorted((top(key), top(other)))
                least[two] = one
    return {k: (len(sets[k]), top(k)) for k in keys}


def result(df) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_border_cases_and_odd_texts(documents):
    words = sentence("en", 200, 1).split()
    rows = [(1, None), (2, ""), (3, "a b c"), (4, "A b  c"), (5, "c b a"), (6, "\n"), (7, "a"), (8, " ".join(words))]
    for k in range(60):  # cut off at either end until too little is shared
        rows += [(100 + k, " ".join(words[k:])), (200 + k, " ".join([*words, *sentence("de", k, k).split()]))]
    docs = documents(rows)
    assert result(link_similar_texts(docs.withColumn("key", docs.lang))) == plain_components(rows)
    assert link_similar_texts(docs.limit(0)).collect() == []
    twice = link_similar_texts(docs.unionByName(docs))
    assert twice.count() == 2 * len(rows) and result(twice) == plain_components(rows)


def edited(words: list[str], edits: int, draw: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def test_copies_that_only_resemble_their_original(documents, monkeypatch):
    """Made-up edits put each copy near the original but far from other copies, in groups cut very small."""
    monkeypatch.setattr(shingle_join, "PART_WEIGHT", 20_000)
    draw = random.Random(2)
    first, second = (sentence("en", 300, seed).split() for seed in (5, 6))
    rows = [(1000, " ".join(first)), (2000, " ".join(second))]
    rows += [(k, edited(first, 6, draw)) for k in range(150)] + [(k, edited(second, 7, draw)) for k in range(300, 400)]
    rows += [(k, " ".join(first[:60]) + " " + sentence("en", draw.randint(5, 90), k)) for k in range(500, 560)]
    assert result(link_similar_texts(documents(rows))) == plain_components(rows)


def test_no_link_is_left_to_chance(documents, monkeypatch):
    """Without any first meeting, the matrix alone finds the same links."""
    draw = random.Random(3)
    texts = [sentence("en", draw.choice((3, 20, 150)), k).split() for k in range(30)]
    rows = [(k, edited(texts[k % 30], draw.choice((0, 0, 1, 2, 3)), draw)) for k in range(150)]
    monkeypatch.setattr(shingle_join, "_meeting_keys", lambda sets: np.random.default_rng().integers(1 << 62, size=(len(sets), 1)))
    assert result(link_similar_texts(documents(rows))) == plain_components(rows)


def test_documents_of_folders(spark, folder_odd, folder_sf001):
    for folder in (folder_odd, folder_sf001):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("doc_id is not null")
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        if len({r[0] for r in rows}) == len(rows):
            assert result(linked_documents(spark, folder)) == plain_components(rows)
