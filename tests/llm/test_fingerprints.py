"""Fingerprints of made-up documents and their neighbours by id."""

import hashlib

from quayside.llm.fingerprints import compare_neighbours, fingerprint, likeness
from tests.llm.conftest import sentence


def test_order_counts():
    one, two = sentence("en", 200, 1), sentence("en", 200, 2)
    both = fingerprint(one + " " + two)
    assert likeness(both, fingerprint(one + " " + two)) == 1
    assert likeness(both, fingerprint(one + " " + two[:-20])) > 0.7
    assert 0 < likeness(both, fingerprint(two + " " + one)) < 0.75
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0


def test_each_document_meets_the_next_one(documents):
    texts = {k * 3: sentence("en", 20 + k, k) for k in range(60)} | {500: None, 501: "é", 502: "", 503: "abcdefghij" * 5000}
    found = {r.doc_id: r for r in compare_neighbours(documents(list(texts.items()))).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for key, following in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[key] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[key].n_chars == len(text)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[key].near_next == likeness(fingerprint(text), fingerprint(other))


def test_repeated_single_and_missing_rows(documents):
    rows = compare_neighbours(documents([(1, "same text"), (1, "same text"), (None, "x")])).collect()
    assert len(rows) == 3 and len({r.fingerprint for r in rows}) == 2
    assert compare_neighbours(documents([(7, "only one")])).first().near_next == 1
    assert compare_neighbours(documents([(7, "none")]).limit(0)).count() == 0
