"""Classes of near duplicates against all pairs of made-up texts."""

import random

import pyarrow as pa
import pytest

from quayside.llm import near_duplicates
from quayside.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from quayside.operators.components import components
from tests.llm.conftest import sentence


def shingles(text) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def classes(rows) -> set:
    """Classes by comparing every pair."""
    root = dict(enumerate(range(len(rows))))

    def find(k):
        return k if root[k] == k else find(root[k])

    sets = [shingles(text) for _, text in rows]
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if (rows[a][1] or "") == (rows[b][1] or "") or both and both / len(sets[a] | sets[b]) >= 0.8:
                root[find(a)] = find(b)
    found = {}
    for k, (doc_id, _) in enumerate(rows):
        found.setdefault(find(k), []).append(doc_id)
    return {tuple(sorted(ids)) for ids in found.values()}


def made_up_texts() -> list:
    draw, rows = random.Random(3), []
    for family in range(12):
        words = sentence("en", 150, family).split()
        for _ in range(family):
            copy = list(words)
            for _ in range(draw.choice((0, 1, 2, 12))):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    return rows + [(900, None), (901, ""), (902, "  "), (903, "one two"), (904, "one two"), (905, "one  two")]


@pytest.mark.parametrize("chunk", [2048, 4])
def test_classes_equal_all_pairs(documents, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    rows, found = made_up_texts(), {}
    for row in near_duplicate_classes(documents(rows)).collect():
        found.setdefault(row.class_id, []).append(row.doc_id)
        assert row.class_id <= row.doc_id
    assert {tuple(sorted(ids)) for ids in found.values()} == classes(rows)


@pytest.mark.parametrize("chunk", [2048, 50])
def test_an_original_joins_hundreds_of_copies_that_differ_from_each_other(documents, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    words, copies = [f"word{k}" for k in range(500)], []
    for copy in range(300):
        draw = random.Random(copy)
        changed = set(draw.sample(range(5, 495, 10), 10))
        copies.append((copy, " ".join(f"new{copy}" if k in changed else w for k, w in enumerate(words))))
    rows = near_duplicate_classes(documents([*copies, (300, " ".join(words))])).collect()
    assert {(r.class_id, r.class_size) for r in rows} == {(0, 301)}


def test_repeated_passages_do_not_part_texts_with_the_same_shingles():
    words = [f"word{k}" for k in range(40)]
    plain, repeated = near_duplicates.signatures(near_duplicates.shingle_sets(
        pa.array([" ".join(words * 2), " ".join(words * 150)])))
    assert (plain == repeated).all()


def test_one_row_per_class_stays(documents):
    text = sentence("en", 100, 1)
    rows = [(1, text), (1, text), (2, text + " more"), (3, "x"), (3, "y"), (None, None), (None, "")]
    kept = drop_near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:1]) for r in kept) == [(0, ""), (1, text[0]), (3, "x"), (3, "y")]
    assert drop_near_duplicates(documents(rows).limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60) if k != 30] + [(5, 5)], "a long, b long")
    assert {(r.a, r.b) for r in components(edges).collect()} == {(k, 0 if k <= 30 else 31) for k in range(1, 61) if k != 31}
