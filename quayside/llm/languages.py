"""Naming the language of texts with one character model per language.

Each language has an interpolated Kneser-Ney model over the letters of single
words, up to ``ORDER`` at a time.  The models of all languages share sorted
arrays of hashed letter runs, with one column of probabilities per language, so
one binary search serves them all.  A text gets the language with the lowest
cross-entropy per letter.  It is rejected where even that is higher than the
language's own texts reach, by limits found on texts kept apart from fitting.

NULL texts and texts without a letter, if only of accents, are ``und``, with score 0
and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.samples import STEPS
from quayside.llm.tables import corpus_table, fold
from quayside.llm.words import BEGIN, CodedTexts, code_words, grams, spelled, text_slices

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
#: About how many bytes of labelled text each language's model is fitted on, at most.
SAMPLE_BYTES = 1 << 20
#: The share of a language's texts whose entropy sets its limit; the others may be mislabelled or garbled.
USUAL = 0.9
#: Where a language has more text than that, texts over one part in so many are left to ``FEWEST``.
SAMPLE_PARTS = 64
#: About so many documents of any length are fitted on in each language, at least.
FEWEST = 5


def _letters(texts: pa.Array) -> CodedTexts:
    """The texts' words in lower case, without anything that is no letter."""
    return code_words(pc.replace_substring_regex(
        pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), r"[^\pL\pM]+", " "))


def _runs(row: np.ndarray, word: np.ndarray) -> list[np.ndarray]:
    """For each size up to ORDER, the hash of the run that ends at each place; 0 where none fits."""
    ending = []
    for size in range(1, ORDER + 1):
        keys = np.zeros(len(row), np.uint64)
        found, at = grams(row, word, size)
        keys[at + size - 1] = found | np.uint64(1)
        ending.append(keys)
    return ending


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands in the sorted ``keys``; -1 where it does not."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class LanguageModels:
    """Sorted runs per size, and what each language makes of them."""

    names: list[str]
    keys: list[np.ndarray]
    chance: list[np.ndarray]
    #: By place of a context: the share of its chance left to shorter contexts.
    rest: list[np.ndarray]
    unseen: float
    limits: np.ndarray = field(default_factory=lambda: np.empty(0))
    spread: np.ndarray = field(default_factory=lambda: np.empty(0))
    sharpness: float = 1.0

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter in each language, and the number of letters and word ends."""
        coded = _letters(texts)
        row, word = spelled(coded.words)
        ending = _runs(row, word)
        chance = np.full((len(row), len(self.names)), self.unseen, np.float32)
        before = None
        for size, keys in enumerate(ending):
            at = _places(self.keys[size], keys)
            if size:
                context = np.concatenate(([-1], before[:-1]))
                shorter = (at < 0) & (context >= 0) & (keys > 0)
                chance[shorter] *= self.rest[size][context[shorter]]
            chance[at >= 0] = self.chance[size][at[at >= 0]]
            before = at
        bits = -np.log2(chance)
        bits[row == BEGIN] = 0
        count = len(coded.words)
        letters = coded.sums(np.bincount(word, row != BEGIN, count))
        total = np.stack([coded.sums(np.bincount(word, bits[:, k], count)) for k in range(len(self.names))], 1)
        return total / np.maximum(letters, 1)[:, None], letters

    def named(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and whether the text is rejected."""
        parts = [self._named(texts.slice(*run)) for run in text_slices(texts)]
        return tuple(np.concatenate([p[i] for p in parts]) if parts else np.empty(0, t)
                     for i, t in enumerate((object, float, bool)))

    def _named(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.names:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.ones(len(texts), bool)
        bits, letters = self.entropies(texts)
        best, none = bits.argmin(1), letters == 0
        lowest = bits.min(1)
        score = 1 / np.exp(self.sharpness * (lowest[:, None] - bits)).sum(1)
        odd = lowest > self.limits[best] + 4 * self.spread[best] / np.sqrt(np.maximum(letters, 1))
        none |= ~pc.fill_null(pc.match_substring_regex(texts.cast(pa.string()), r"\pL"), False).to_numpy(zero_copy_only=False)
        names = np.array(self.names, object)[best]
        names[none] = UNKNOWN
        return names, np.where(none, 0.0, score), none | odd


def _counts(texts: pa.Array) -> list[tuple[np.ndarray, ...]]:
    """Per size: distinct runs with their context, their shorter run, and how often each counts.

    The longest runs and those at a word's begin count as read; the others count
    the different letters found before them.
    """
    coded = _letters(texts)
    row, word = spelled(coded.words)
    read = np.where(row == BEGIN, 0, np.bincount(coded.numbers, minlength=len(coded.words))[word])
    ending, out = _runs(row, word), []
    for size, keys in enumerate(ending, 1):
        full = keys > 0
        own, first, back = np.unique(keys[full], return_index=True, return_inverse=True)
        place = np.flatnonzero(full)[first]
        times = np.bincount(back, read[full], len(own))
        if size < ORDER:
            longer = ending[size][full]
            pairs = np.unique(np.stack([back[longer > 0].astype(np.uint64), longer[longer > 0]]), axis=1)[0]
            before = np.bincount(pairs.astype(np.int64), minlength=len(own))
            times = np.where(before > 0, before, times)
        context = ending[size - 2][place - 1] if size > 1 else np.zeros(len(own), np.uint64)
        shorter = ending[size - 2][place] if size > 1 else np.zeros(len(own), np.uint64)
        out.append((own, context, shorter, times))
    return out


def fit_languages(samples: dict[str, pa.Array]) -> LanguageModels:
    """Models fitted on four fifths of each language's texts, and limits found on the rest."""
    names = sorted(samples)
    kept = {n: np.arange(len(samples[n])) % 5 == 4 for n in names}
    counts = [_counts(samples[n].filter(pa.array(~kept[n]))) for n in names]
    symbols = reduce(np.union1d, [c[0][0] for c in counts], np.empty(0, np.uint64))
    models = LanguageModels(names, [], [], [], 1 / (len(symbols) + 1))
    if not names:
        return models
    contexts = np.empty(0, np.uint64)
    for size in range(ORDER):
        own, first = np.unique(np.concatenate([c[size][0] for c in counts]), return_index=True)
        context, shorter = (np.concatenate([c[size][i] for c in counts])[first] for i in (1, 2))
        chance = np.empty((len(own), len(names)), np.float32)
        rest = np.ones((max(1, len(contexts)), len(names)), np.float32)
        at = _places(contexts, context) if size else np.zeros(len(own), np.int64)
        lower = models.chance[-1][_places(models.keys[-1], shorter)] if size else models.unseen
        for k, count in enumerate(counts):
            times = np.zeros(len(own))
            times[np.searchsorted(own, count[size][0])] = count[size][3]
            total = np.bincount(at, times, len(rest))
            kinds = np.bincount(at, times > 0, len(rest))
            seen = total > 0
            rest[seen, k] = DISCOUNT * kinds[seen] / total[seen]
            chance[:, k] = np.maximum(times - DISCOUNT, 0) / np.maximum(total, 1)[at]
        chance += rest[at] * lower
        models.keys.append(own)
        models.chance.append(chance)
        models.rest.append(rest)
        contexts = own
    _calibrate(models, {n: samples[n].filter(pa.array(kept[n])) for n in names})
    return models


def _calibrate(models: LanguageModels, texts: dict[str, pa.Array]) -> None:
    """Sets each language's highest usual entropy, its spread, and how sharply scores fall."""
    found = [models.entropies(texts[n]) for n in models.names]
    own = [bits[letters > 0, k] for k, (bits, letters) in enumerate(found)]
    sizes = [letters[letters > 0] for _, letters in found]
    models.spread = np.array([np.median(np.abs(b - np.median(b)) * np.sqrt(n)) * 1.5 if len(b) else 8.0
                              for b, n in zip(own, sizes)])
    models.limits = np.array([
        np.quantile((b - 4 * s / np.sqrt(n)).clip(np.median(b)), USUAL, method="lower") + 1.0 if len(b) else 32.0
        for b, n, s in zip(own, sizes, models.spread)])

    def surprise(sharpness: float) -> float:
        return sum(np.log(np.exp(sharpness * (bits[:, k : k + 1] - bits)).sum(1)).sum()
                   for k, (bits, _) in enumerate(found))

    models.sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=surprise)


def language_models(docs: DataFrame, most_bytes: int = SAMPLE_BYTES) -> LanguageModels:
    """Models of every ``lang`` value, fitted on a bounded sample outside the held-out quarter of ids.

    Texts are always whole.  Where a language has more text than it needs, its documents
    are taken by the hash of their id: short ones up to ``most_bytes``, so that a few very
    long texts cannot take the place of all others, and a few of any length.
    """
    known = docs.select("doc_id", "lang", "text").where(
        (fold("doc_id", 4) != 2) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    size, step = F.octet_length("text"), F.pmod(F.xxhash64("doc_id"), F.lit(STEPS))
    short = size <= max(1, most_bytes // SAMPLE_PARTS)
    sizes = known.groupBy("lang").agg(F.sum(size).alias("whole"), F.sum(F.when(short, size).otherwise(0)).alias("short"),
                                      F.count("*").alias("texts"), F.min(step).alias("least")).collect()
    chosen = F.lit(False)
    for lang, whole, in_short, texts, least in sizes:
        own = F.col("lang") == lang
        if whole > most_bytes:
            own &= (short & (step < int(STEPS * min(1.0, most_bytes / max(1, in_short))))) | (
                step < max(STEPS * FEWEST // texts, least + 1))
        chosen |= own
    rows = known.where(chosen).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    return fit_languages({lang: pa.concat_arrays(rows.filter(pc.equal(rows["lang"], lang))["text"].chunks
                                                 or [pa.array([], pa.string())]) for lang, *_ in sizes})


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Rows (doc_id, held_out, lang_pred, score, rejected) of ``docs`` (doc_id, held_out, text)."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = models.named(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(names, pa.string()), pa.array(scores),
                 pa.array(rejected)], ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        name, f"doc_id {kind}, held_out boolean, lang_pred string, score double, rejected boolean")


def keep_known_languages(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in one of the models' languages, with all their columns."""
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~models.named(batch.column(place))[2]))

    return docs.mapInArrow(keep, docs.schema)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the ids is held out from fitting."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "lang", "text")
    models = language_models(docs)
    return with_language(docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text"), models)
