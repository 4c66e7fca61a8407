"""Passages of a text that repeat one after another, such as a line said five times.

A run is a stretch of words with smallest period q, at least ``TIMES`` periods and
``SHORTEST`` words long, that neither neighbour continues.  Periods below
``SHORTEST / TIMES`` are found by comparing the text with itself q words on.

Longer periods are found by minimizers, one scale for each range from ``low`` to
1.5 times that.  A scale hashes all k words in a row, k being its longest period,
and keeps the least hash of every window of about ``low / 2`` places.  A run is long
enough to hold some window together with its copy one period on, so both keep the
same place of the period; and k words are too many to occur twice within one
period.  So the next place with an equal hash lies exactly one period on, and such
a pair is the seed from which the run is followed, word by word, both ways.

Many texts are searched at once, with a mark between them that equals nothing.
NULL and empty texts have no runs.  A text's length is bounded by its task's memory
alone, some 100 bytes for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import whole_text
from quayside.llm.words import code_words, mixed, text_slices

SHORTEST = 24
TIMES = 3
RUNS = "array<struct<start:long,length:long,period:long>>"


def _reach(words: np.ndarray, place: int, period: int, step: int) -> int:
    """How many words from ``place`` on, in steps of 1 or -1, equal those one period on."""
    done, size = 0, 32
    while True:
        a = place + done * step
        most = min(size, len(words) - period - a if step > 0 else a + 1)
        if most <= 0:
            return done
        own = slice(a, a + most) if step > 0 else slice(a - most + 1, a + 1)
        same = (words[own] == words[own.start + period : own.stop + period])[::step]
        if not same.all():
            return done + int(same.argmin())
        done, size = done + most, size * 4


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of stretches with the periods that have no scale."""
    for period in range(1, SHORTEST // TIMES + 1):
        at = np.flatnonzero(words[period:] == words[:-period])
        breaks = np.flatnonzero(np.diff(at) != 1)
        first, last = at[np.append(0, breaks + 1)] if len(at) else at, at[np.append(breaks, -1)] if len(at) else at
        long = last - first + 1 + period >= SHORTEST
        yield from zip(first[long].tolist(), (last - first + 1 + period)[long].tolist(), [period] * int(long.sum()))


def _window_minima(keys: np.ndarray, size: int) -> np.ndarray:
    """The places that hold the least key of some window of ``size`` places, in order."""
    bits = np.uint64(len(keys).bit_length())
    marked = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    done, least = 1, marked
    while done < size:  # the least of twice as many places is the lesser of two leasts
        step = min(done, size - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    found = least & np.uint64((1 << int(bits)) - 1)
    return np.unique(found[np.append(True, found[1:] != found[:-1])]).astype(np.int64)


def _seeds(keys: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """(place, period) of neighbouring minimizers with equal hashes, by period."""
    places = _window_minima(keys, 2 * low - high + 1)
    places = places[np.argsort(keys[places], kind="stable")]
    apart, same = np.diff(places), np.diff(keys[places]) == 0
    pairs = np.flatnonzero(same & (apart >= low) & (apart <= high))
    order = np.lexsort((places[pairs], apart[pairs]))
    return zip(places[pairs][order].tolist(), apart[pairs][order].tolist())


def find_runs(words: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in numbered words, ordered by start and period.

    Text k is ``words[begins[k]:begins[k + 1]]``; its last word must be a mark that occurs once.
    """
    found = list(_short_periods(words)) if len(words) > SHORTEST else []
    low, width = SHORTEST // TIMES + 1, 1
    keys = mixed(words.astype(np.uint64) + np.uint64(1))
    sizes, places = np.diff(begins), np.arange(len(words))
    while len(words) > TIMES * low:
        high = low * 3 // 2
        while 2 * width <= high:  # hashes of ``width`` words give those of twice as many
            keys, width = mixed(keys[:-width] * np.uint64(0x9E3779B97F4A7C15) + keys[width:]), 2 * width
        rest = high - width
        whole = mixed(keys[: len(keys) - rest] * np.uint64(0x9E3779B97F4A7C15) + keys[rest:] + np.uint64(1)) if rest else keys
        known = (0, 0)
        for place, period in _seeds(whole, low, high):
            if (period, place) < known:
                continue
            before = _reach(words, place - 1, period, -1) if place else 0
            after = _reach(words, place, period, 1)
            known = (period, place + after)
            if before + after + period >= max(SHORTEST, TIMES * period):
                found.append((int(places[place - before]), before + after + period, period))
        low = high + 1
        long = sizes > TIMES * low  # shorter texts have no runs left to find
        if long.sum() < len(sizes):
            kept = np.repeat(long, sizes)
            words, places, keys = words[kept], places[kept], keys[kept[: len(keys)]]
            sizes = sizes[long]
    least = {}
    for start, length, period in found:  # a run also has the multiples of its period
        least[start, length] = min(period, least.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in least.items())


def runs_and_rest(texts: pa.Array) -> tuple[list[list[tuple[int, int, int]]], pa.Array]:
    """Per text its runs, and its words joined by spaces with one period left of each run."""
    coded = code_words(texts)
    count = len(coded.begins) - 1
    begins = coded.begins + np.arange(count + 1)
    words = np.empty(begins[-1], np.int64)
    marks = begins[1:] - 1
    kept = np.ones(len(words), bool)
    kept[marks] = False
    words[kept], words[marks] = coded.numbers, len(coded.words) + np.arange(count)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    for start, length, period in find_runs(words, begins):
        text = int(np.searchsorted(begins, start, "right")) - 1
        runs[text].append((start - int(begins[text]), length, period))
        kept[start + period : start + length] = False
    left = np.concatenate(([0], np.cumsum(kept)))[begins].astype(np.int32)
    kept[marks] = False
    rest = coded.words.take(pa.array(words[kept]))
    return runs, pc.binary_join(pa.ListArray.from_arrays(pa.array(left), rest), " ")


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (doc_id, runs, collapsed): its runs by start and period, and its text without their repeats.

    ``collapsed`` has one space between words and keeps the first period of each run.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            for run in text_slices(batch["text"]):
                runs, rest = runs_and_rest(batch["text"].slice(*run))
                named = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(*run), pa.array(named, kind), rest],
                                                 ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), whole_text(f"`{text}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs {RUNS}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with most periods, the first of those with equally many; NULL without runs."""
    ranked = F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))
    return F.array_min(ranked)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    top = F.col("top")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *(r[n].cast("string") for n in ("start", "length", "period"))), F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("top", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"),
        top["period"].alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
