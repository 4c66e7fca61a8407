"""Word counts and byte model over made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import scoring
from quayside.llm.scoring import score_texts
from tests.llm.conftest import sentence


def lower(text) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text) -> list:
    return [w for w in re.split("[ \t-\r]+", lower(text)) if w] + [None]


def steps(text):
    """Each byte of a text and its end, with the bytes before it."""
    row = scoring.GAP + lower(text).encode() + scoring.GAP[:1]
    return [(row[k - scoring.ORDER : k], row[k]) for k in range(scoring.ORDER, len(row))]


def plain_model(texts):
    """The same model with dictionaries, one byte at a time."""
    followed = defaultdict(Counter)
    for text in texts:
        for context, byte in steps(text):
            for size in range(scoring.ORDER + 1):
                followed[context[scoring.ORDER - size :]][byte] += 1

    def chance(context, byte):
        result, out = 1.0, set()
        for size in range(scoring.ORDER, -1, -1):
            left = {b: n for b, n in followed.get(context[scoring.ORDER - size :], {}).items() if b not in out}
            if byte in left:
                return result * (left[byte] - scoring.DISCOUNT) / sum(left.values())
            if left:
                result *= scoring.DISCOUNT * len(left) / sum(left.values())
            out |= set(left)
        return result / (scoring.SYMBOLS - len(out))

    return chance


TEXTS = [sentence("en" if k % 2 else "de", 80, k) for k in range(200)]


@pytest.mark.parametrize("frequent, block", [(20, 1000), (1 << 20, 1 << 21)])
def test_scores_equal_a_plain_model(documents, monkeypatch, frequent, block):
    monkeypatch.setattr(scoring, "MOST_FREQUENT_WORDS", frequent)  # if few, most words and runs go through the join
    monkeypatch.setattr(scoring, "MOST_FREQUENT_RUNS", frequent)
    monkeypatch.setattr(scoring, "BLOCK", block)
    texts = [*TEXTS, None, "", "The\tthe É é\x0bend", "x" * 5_000, "\0\0\0\0\0\0\0", TEXTS[3], " \n "]
    docs = documents(list(enumerate(texts))).withColumn("trained", F.col("doc_id") % 10 != 0)
    rows = {r.doc_id: r for r in score_texts(docs.withColumn("text", F.coalesce("text", F.lit("")))).collect()}
    counts = Counter(w for k, t in enumerate(texts) if k % 10 for w in words(t))
    total, chance = sum(counts.values()), plain_model([t for k, t in enumerate(texts) if k % 10])
    for key, text in enumerate(texts):
        own, row = words(text), rows[key]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-6)
        assert row.score == pytest.approx(sum(math.log10(chance(*step)) for step in steps(text)), rel=1e-5)
    held = [rows[k] for k in range(0, 200, 10)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_words_in_order_score_higher_than_shuffled(documents):
    draw = random.Random(1)
    # made-up texts in which the same words always follow each other
    phrases = [sentence("en", 6, k) for k in range(30)]
    texts = [" ".join(draw.choices(phrases, k=12)) for _ in range(100)]
    shuffled = [" ".join(draw.sample(text.split(), len(text.split()))) for text in texts[:10]]
    docs = documents(list(enumerate(texts + shuffled))).withColumn("trained", F.col("doc_id").between(10, 99))
    rows = {r.doc_id: r for r in score_texts(docs).collect()}
    for k in range(10):
        assert rows[k].score > rows[100 + k].score
        assert rows[k].base_score == pytest.approx(rows[100 + k].base_score)


def test_chances_of_all_next_symbols_add_up_to_one():
    runs = [run for _, run in scoring.lay_out(pa.array(["abc abd", "abca", "", "b"])).runs()]
    runs, counts = np.unique(np.concatenate(runs), return_counts=True)
    levels = []
    for size in range(scoring.ORDER + 1):
        levels.insert(0, scoring.count_contexts(size, runs, counts, levels[0] if levels else None))
    for context in (0xFFFFFFFFFF, 0xFFFFFF6162, 0x6162632061, 0x7A7A7A7A7A):
        after = np.arange(256, dtype=np.uint64) + np.uint64(context << 8)
        assert (2.0 ** -scoring.code_lengths(after, levels)).sum() == pytest.approx(1)


def test_no_rows_and_no_training(documents):
    docs = documents([(1, "a b")]).withColumn("trained", F.lit(False))
    row = score_texts(docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert row.score == pytest.approx(4 * math.log10(1 / 256))
    assert score_texts(docs.limit(0)).count() == 0
