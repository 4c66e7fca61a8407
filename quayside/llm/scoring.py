"""Scoring texts by how well a byte model of the whole corpus predicts them.

Prediction by partial matching: a tree holds, for every run of ``ORDER`` bytes of a
text, which bytes followed it and how often, and the same for all shorter runs.  A
byte is coded in the longest known context; where it never occurred there, the model
pays for an escape and goes on with a context one byte shorter, in which the bytes
already ruled out no longer count.  Contexts run on across words, so a text scores
higher than its words in another order.  A text's end is coded as one more symbol.

What a byte costs depends on the run before it alone.  So the corpus is first counted
into a table of runs, each distinct run is costed once, and texts add up their runs:
frequent ones from a table that every worker holds, all others by a join.  No run is
dropped, however many there are.  Words for the plain base score go the same way.

Each task costs all runs that share the last ``SHARED`` bytes of their contexts.  These
are at most 256 ** 3 runs, as only three of their bytes differ, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import corpus_table, fold, shared, whole_text, written
from quayside.llm.words import CodedTexts, code_words, spelled, text_slices, word_keys

#: Bytes before a byte that the longest contexts hold, and how many of them a task's runs share.
ORDER, SHARED = 5, 3
#: No UTF-8 text holds this byte: it fills the contexts of a text's first bytes, and ends the text.
END = 0xFF
GAP = bytes([END]) * ORDER
SYMBOLS = 256
#: What each symbol seen in a context gives up for those not seen there.
DISCOUNT = 0.5
#: Runs and words that every worker holds, the most frequent ones; joins look up the rest.
MOST_FREQUENT_RUNS, MOST_FREQUENT_WORDS = 1 << 20, 1 << 17
#: Places handled at once, and sums that a task holds before it passes them on.
BLOCK, MOST_HELD = 1 << 21, 1 << 21


@dataclass
class LaidOutTexts:
    """The bytes of texts in one row with gaps between them, and where each text begins."""

    row: bytes
    begins: np.ndarray
    #: Marks all bytes of texts, and the end of each.
    coded: np.ndarray

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """In blocks, the coded places and at each the packed run of ORDER bytes before it and its own."""
        for start in range(ORDER, len(self.coded) - ORDER + 1, BLOCK):
            stop = min(start + BLOCK, len(self.coded) - ORDER + 1)
            packed = np.ndarray(stop - start, ">u8", self.row, start - ORDER, 1)
            places = np.flatnonzero(self.coded[start:stop])
            yield places + start, packed[places].astype(np.uint64) >> np.uint64(8 * (7 - ORDER))


def lay_out(texts: pa.Array) -> LaidOutTexts:
    """Texts in one row.  An empty text has its end alone."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    row = GAP + GAP.join(texts.cast(pa.binary()).to_pylist()) + GAP + GAP
    begins = ORDER + np.concatenate(([0], np.cumsum(sizes + ORDER)))[:-1]
    coded = np.frombuffer(row, np.uint8) != END
    coded[begins + sizes] = True
    return LaidOutTexts(row, begins, coded)


def _at(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _shortened(runs: np.ndarray, size: int) -> np.ndarray:
    """Packed runs with only the last ``size`` bytes of their context."""
    return runs & np.uint64((1 << 8 * (size + 1)) - 1)


@dataclass
class Contexts:
    """What followed the contexts of one size."""

    size: int
    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    #: Per context: all that followed it, how many symbols that is, and how often
    #: these symbols followed the context one byte shorter.
    total: np.ndarray
    kinds: np.ndarray
    passed: np.ndarray


def count_contexts(size: int, runs: np.ndarray, counts: np.ndarray, shorter: Contexts | None) -> Contexts:
    """Contexts of ``size`` bytes, from counted runs with contexts of that size or more."""
    runs, counts = _summed(_shortened(runs[counts > 0], size), counts[counts > 0])
    contexts, context = np.unique(runs >> np.uint64(8), return_inverse=True)
    lower = shorter.counts[_at(shorter.runs, _shortened(runs, size - 1))] if shorter and len(runs) else counts
    return Contexts(size, runs, counts, contexts, *(np.bincount(context, weights, len(contexts))
                                                    for weights in (counts, None, lower)))


def code_lengths(runs: np.ndarray, levels: list[Contexts]) -> np.ndarray:
    """Bits for the last byte of each run; ``levels`` go from the longest contexts to the empty one."""
    chance, coded = np.ones(len(runs)), np.zeros(len(runs), bool)
    # what a context one byte longer rules out: its symbols' counts here, and their number
    passed, ruled = np.zeros(len(runs)), np.zeros(len(runs))
    for level in levels:
        mine = np.flatnonzero(~coded)
        own = _shortened(runs[mine], level.size)
        context = _at(level.contexts, own >> np.uint64(8))
        mine, own, context = mine[context >= 0], own[context >= 0], context[context >= 0]
        if not len(mine):
            continue
        found = _at(level.runs, own)
        left = level.total[context] - passed[mine]
        escape = DISCOUNT * (level.kinds[context] - ruled[mine])
        share = np.where(found >= 0, level.counts[found] - DISCOUNT, escape)
        chance[mine] *= np.where(left > 0, share / np.maximum(left, DISCOUNT), 1)
        coded[mine] = found >= 0
        passed[mine], ruled[mine] = level.passed[context], level.kinds[context]
    chance[~coded] /= np.maximum(SYMBOLS - ruled[~coded], 1)
    return -np.log2(chance)


class RunCosts:
    """Looks up the bits of frequent runs: nearly all in the one slot where a run can be."""

    SLOTS = 22

    def __init__(self, runs: np.ndarray, bits: np.ndarray, counts: np.ndarray):
        order = np.argsort(counts, kind="stable")  # the most frequent run of a slot is written last and stays
        runs, bits = runs[order], bits[order]
        slots = self._slots(runs)
        self.runs, self.bits = np.full(1 << self.SLOTS, ~np.uint64(0)), np.zeros(1 << self.SLOTS, np.float32)
        self.runs[slots], self.bits[slots] = runs, bits
        others = np.flatnonzero(self.runs[slots] != runs)
        others = others[np.argsort(runs[others])]
        self.other_runs, self.other_bits = runs[others], bits[others]

    def _slots(self, runs: np.ndarray) -> np.ndarray:
        return (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.SLOTS)).astype(np.int64)

    def look_up(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits of each run, 0 if it isn't held, and which runs aren't."""
        slots = self._slots(runs)
        bits, missing = self.bits[slots], np.flatnonzero(self.runs[slots] != runs)
        other = _at(self.other_runs, runs[missing])
        bits[missing] = np.where(other >= 0, self.other_bits[other] if len(self.other_bits) else 0, 0)
        return bits, missing[other < 0]


def _run_keys(runs: np.ndarray) -> np.ndarray:
    """Keys of runs in the table of counts, all below 0."""
    return -1 - runs.astype(np.int64)


def _word_keys(words: pa.StringArray) -> np.ndarray:
    """Keys of words in the table of counts, none below 0.  The empty word stands for a text's end."""
    return (word_keys(*spelled(words)) >> np.uint64(1)).astype(np.int64)


def _counted_words(coded: CodedTexts, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    read = np.bincount(coded.numbers, np.repeat(trained, np.diff(coded.begins)), len(coded.words))
    words = pa.concat_arrays([coded.words, pa.array([""])])
    return _word_keys(words), np.append(read, trained.sum()).astype(np.int64)


def count_corpus(docs: DataFrame) -> DataFrame:
    """Rows (key, count) for every word and every run of bytes in ``docs``, counted in training texts."""

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for run in text_slices(batch["text"]):
            texts, trained = pc.ascii_lower(batch["text"].slice(*run)), batch["trained"].slice(*run)
            yield _counted_words(code_words(texts), trained.to_numpy(zero_copy_only=False).astype(np.int64))
            for counts, chosen in ((1, trained), (0, pc.invert(trained))):
                for _, runs in lay_out(texts.filter(chosen)).runs():
                    own, times = np.unique(runs, return_counts=True)
                    yield _run_keys(own), times * counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for piece in (piece for batch in batches for piece in pieces(batch)):
            held.append(piece)
            size += len(piece[0])
            if size > MOST_HELD:
                held = [_summed(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > MOST_HELD // 2:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], ["key", "count"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(*map(np.concatenate, zip(*held))))], ["key", "count"])

    return (docs.select("text", "trained").mapInArrow(count, "key long, count long")
            .groupBy("key").agg(F.sum("count").alias("count")))


def _whole_groups(batches: Iterator[pa.RecordBatch], most: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``ending`` in stretches of about ``most``, never parting equal endings."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        endings = batch["ending"]
        last = pc.index(endings, endings[-1]).as_py() if len(endings) else 0
        if sum(map(len, held)) + last >= most and (last or (held and held[-1]["ending"][-1] != endings[0])):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        if len(batch):
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def cost_runs(counted: DataFrame) -> DataFrame:
    """Rows (key, count, bits) for all runs of a table of counts."""
    run = -1 - F.col("key")
    runs = counted.where("key < 0").select("key", "count", run.alias("run"))
    short = (runs.where("count > 0").groupBy(F.col("run").bitwiseAND(F.lit((1 << 8 * SHARED) - 1)).alias("run"))
             .agg(F.sum("count").alias("count")).toArrow())
    levels: list[Contexts] = []
    for size in range(SHARED):
        levels.insert(0, count_contexts(size, short["run"].to_numpy().astype(np.uint64), short["count"].to_numpy(),
                                        levels[0] if levels else None))
    low = shared(counted.sparkSession, levels)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            own, counts, levels = group["run"].to_numpy().astype(np.uint64), group["count"].to_numpy(), low()
            for size in range(SHARED, ORDER + 1):
                levels = [count_contexts(size, own, counts, levels[0]), *levels]
            bits = code_lengths(own, levels).astype(np.float32)
            yield pa.RecordBatch.from_arrays([group["key"], group["count"], pa.array(bits)], ["key", "count", "bits"])

    ending = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return (runs.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending")
            .mapInArrow(measure, "key long, count long, bits float"))


def _most_frequent(rows: DataFrame, most: int) -> DataFrame:
    """The rows with the largest counts, ``most`` of them at most."""
    step = F.floor(F.log2("count") * 16)
    rows = rows.where("count > 0")
    steps = sorted(((r["step"], r["count"]) for r in rows.groupBy(step.alias("step")).count().collect()), reverse=True)
    total, least = 0, None
    for value, number in steps:
        total += number
        if total > most:
            break
        least = value
    return rows.where(step >= least if least is not None else F.lit(False))


def _lists(values: np.ndarray, texts: np.ndarray, size: int) -> pa.ListArray:
    """One list per text of the values that belong to it; ``texts`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(texts, np.arange(size + 1)).astype(np.int32)), pa.array(values))


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, trained) by the words and bytes of the trained texts.

    Gives doc_id, trained, n_tokens, n_known, train_tokens, ``base_score`` (log10
    probability by word counts, each raised by 0.1) and ``score`` (log10 probability of
    the text's bytes, white space and end included, by the byte model).  An empty text
    has one token, its end.  Repeated rows are each counted and scored.  Without
    trained texts all bytes are equally likely, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    counted = written(count_corpus(docs))
    words = counted.where("key >= 0").withColumn("bits", F.lit(0).cast("float"))
    entries = written(cost_runs(counted).unionByName(words))
    words, runs = entries.where("key >= 0"), entries.where("key < 0")
    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    whole = np.log10(tokens + 0.1 * (kinds + 1))
    end = int(_word_keys(pa.array([""]))[0])
    ends = sum(r["count"] for r in words.where(F.col("key") == end).collect())
    head, often = _most_frequent(words, MOST_FREQUENT_WORDS).toArrow().sort_by("key"), _most_frequent(
        runs, MOST_FREQUENT_RUNS).toArrow()
    table = shared(spark, (head["key"].to_numpy(), head["count"].to_numpy(), RunCosts(
        (-1 - often["key"].to_numpy()).astype(np.uint64), often["bits"].to_numpy(), often["count"].to_numpy())))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, costs = table()
        logs = np.log10(np.append(counts, 0) + 0.1)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for run in text_slices(batch["text"]):
                texts = pc.ascii_lower(batch["text"].slice(*run))
                coded, size = code_words(texts), len(texts)
                own = _word_keys(coded.words)
                at = _at(keys, own)
                known = coded.sums((at >= 0).astype(np.int64)) + (ends > 0)
                base = coded.sums(np.where(at >= 0, logs[at], 0)) + np.log10(ends + 0.1)
                rare = np.flatnonzero((at < 0)[coded.numbers])
                rare_words = _lists(own[coded.numbers[rare]], np.searchsorted(coded.begins, rare, "right") - 1, size)
                laid, bits, places, missed = lay_out(texts), np.zeros(size), [], []
                for place, runs_here in laid.runs():
                    cost, missing = costs.look_up(runs_here)
                    first = np.searchsorted(laid.begins, place[:1], "right")[0] - 1 if len(place) else 0
                    cuts = np.searchsorted(place, laid.begins[first + 1 :])
                    cuts = np.concatenate(([0], cuts[cuts < len(place)]))
                    if len(place):
                        bits[first : first + len(cuts)] += np.add.reduceat(cost, cuts, dtype=np.float64)
                    places.append(place[missing])
                    missed.append(_run_keys(runs_here[missing]))
                rare_runs = _lists(np.concatenate(missed), np.searchsorted(
                    laid.begins, np.concatenate(places), "right") - 1, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + size)), batch["doc_id"].slice(*run), batch["trained"].slice(*run),
                     pa.array(np.diff(coded.begins).astype(np.int64) + 1), pa.array(known.round().astype(np.int64)),
                     pa.array(base), pa.array(bits), rare_words, rare_runs],
                    ["row", "doc_id", "trained", "n_tokens", "known", "base", "bits", "rare_words", "rare_runs"])
                row += size

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = written(docs.select("doc_id", "text", "trained").mapInArrow(
        add_up, f"row long, doc_id {kind}, trained boolean, n_tokens long, known long, base double, bits double, "
                "rare_words array<long>, rare_runs array<long>"))
    word = F.col("key") >= 0
    rare = (texts.select("row", F.explode(F.concat("rare_words", "rare_runs")).alias("key")).join(entries, "key")
            .groupBy("row").agg(F.count_if(word & (F.col("count") > 0)).alias("more_known"),
                                F.sum(F.when(word, F.log10(F.col("count") + 0.1))).alias("more_base"),
                                F.sum("bits").alias("more_bits")))

    def both(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    return texts.drop("rare_words", "rare_runs").join(rare, "row", "left").select(
        "doc_id", "trained", "n_tokens", both("known").alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * float(whole)).alias("base_score"),
        (both("bits") * -float(np.log10(2))).alias("score"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; a tenth of the ids is held out from counting."""
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id", whole_text().alias("text"), (fold("doc_id", 10) != 0).alias("trained"))
    return score_texts(docs).select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
