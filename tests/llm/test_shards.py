"""Shards of made-up documents."""

from collections import defaultdict

from quayside.llm.shards import longest_first, shard_documents


def test_largest_go_first_to_the_least_loaded():
    assert longest_first([(1, 7), (2, 5), (3, 4), (4, 3), (5, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_bytes_are_level_and_equal_texts_stay_together(documents):
    rows = [(k, "x" * (k * 37 % 400)) for k in range(2000)] + [(5000 + k, "same é") for k in range(50)]
    rows += [(9000, None), (9001, ""), (9002, None), (9002, None)]
    for fine in (1024, 2):  # nearly all groups alone, or most of them in bundles
        found = shard_documents(documents(rows), shards=4, fine=fine).collect()
        assert sorted(r.doc_id for r in found) == sorted(k for k, _ in rows)
        load, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
        text = dict(rows)
        for r in found:
            assert r.size == len((text[r.doc_id] or "").encode()) + 1
            load[r.shard] += r.size
            slots[r.shard].append(r.slot)
            homes[text[r.doc_id] or ""].add(r.shard)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(h) == 1 for h in homes.values())
        assert fine == 2 or max(load.values()) <= 1.02 * min(load.values())


def test_an_empty_table_has_no_shards(documents):
    assert shard_documents(documents([(1, "a")]).limit(0)).count() == 0
