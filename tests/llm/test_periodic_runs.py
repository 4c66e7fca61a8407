"""Runs compared with a search that tries every start and period."""

from __future__ import annotations

import random

import pytest

from quayside.llm.periodic_runs import SHORTEST, TIMES, periodic_runs, run_report


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // TIMES + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(SHORTEST, TIMES * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start) + 1
    return sorted((s, length, period) for (s, length), period in found.items())


def plain_rest(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, length, period in runs for i in range(s + period, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_text(draw: random.Random) -> list[str]:
    """Made-up words with passages repeated once to eight times, some of them within others."""
    words: list[str] = []
    for _ in range(draw.randint(0, 6)):
        letters = draw.choice(("ab", "abcdefghijklmnop"))
        part = [draw.choice(letters) for _ in range(draw.choice((1, 2, 5, 8, 9, 13, 14, 20, 21, 40, 75)))]
        if draw.random() < 0.3:
            part = part * 3 + [draw.choice("xyz")]
        words += (part * draw.randint(1, 8))[: draw.randint(1, 700)]
    return words


def test_runs_equal_those_of_a_plain_search(documents):
    draw = random.Random(5)
    texts = {k: made_text(draw) for k in range(150)}
    rows = periodic_runs(documents([(k, draw.choice((" ", "\n", " \t "))
                                     .join(words)) for k, words in texts.items()])).collect()
    assert len(rows) == len(texts)
    total = 0
    for row in rows:
        want = plain_runs(texts[row["doc_id"]])
        total += len(want)
        assert [tuple(r) for r in row["runs"]] == want
        assert row["collapsed"] == plain_rest(texts[row["doc_id"]], want)
    assert total > 100


@pytest.mark.parametrize("period", [*range(1, 30), 100, 333, 1000])
def test_every_period_is_found_at_its_shortest_length(documents, period):
    line = [f"w{k}" for k in range(period)]
    length = max(SHORTEST, TIMES * period)
    words = (line * length)[:length]
    rows = periodic_runs(documents([(1, " ".join(["a", *words, "b"])), (2, " ".join(words[1:] + ["b"]))])).collect()
    runs = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in rows}
    assert runs == {1: [(1, length, period)], 2: []}


def test_odd_texts(documents):
    long = " ".join(f"word{k % 40_000}" for k in range(130_000))
    docs = documents([(1, None), (2, ""), (3, " \n "), (4, "a"), (5, long), (5, long)])
    rows = {r["doc_id"]: r for r in run_report(docs.withColumn("runs", docs.lang)).collect()}
    assert [rows[k]["n_runs"] for k in (1, 2, 3, 4)] == [0] * 4
    assert [rows[1][c] for c in ("start", "length", "period", "exponent_milli")] == [None] * 4
    assert rows[1]["collapsed_sha256"] == rows[3]["collapsed_sha256"] == rows[1]["runs_sha256"]
    assert tuple(rows[5])[1:6] == (1, 0, 130_000, 40_000, 3250)
    assert run_report(docs.limit(0)).collect() == []


def test_strongest_run_is_the_first_of_equals(documents):
    one, two = "a b c d e f g h ", "p q r s t u v w "
    row = run_report(documents([(1, one * 3 + "x " + two * 4 + "y " + one * 4)])).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 25, 32, 8, 4000)
