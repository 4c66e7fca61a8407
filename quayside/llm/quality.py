"""Scoring how fit texts are for training, with learned subword embeddings.

Every word, every run of 3 to 5 characters in it and every word that repeats
the one before it has a learned vector, found by hashing.  A document is the
mean of its vectors; a softmax over that mean gives the chance of good quality.
The model is fitted by stochastic gradient descent on the driver, over a bounded
sample of labelled documents.  As the softmax of a mean is linear below the
exponential, a fitted model needs one number per hash bucket to score texts.

NULL and empty texts have no vectors and get the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.samples import share_filter
from quayside.llm.tables import corpus_table, fold
from quayside.llm.words import CodedTexts, code_words, grams, spelled, text_slices, word_keys

BUCKETS = 1 << 18
#: The bucket of words that repeat the word before.
AGAIN = BUCKETS
GRAM_SIZES = (3, 4, 5)
#: About how many labelled documents the model is fitted on, at most.
SAMPLE_DOCS = 3000
#: Bytes of text whose features are worked out together while fitting.
FIT_BYTES = 1 << 19


def _features(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the word of each feature, ordered by word."""
    row, word = spelled(words)
    found = [grams(row, word, size) for size in GRAM_SIZES]
    keys = np.concatenate([word_keys(row, word), *(keys for keys, _ in found)])
    of = np.concatenate([np.arange(len(words)), *(word[at] for _, at in found)])
    order = np.argsort(of, kind="stable")
    return (keys[order] % np.uint64(BUCKETS)).astype(np.int64), of[order]


def _repeats(coded: CodedTexts) -> np.ndarray:
    """Marks the words read that equal the one before them in the same text."""
    again = np.zeros(len(coded.numbers))
    again[1:] = coded.numbers[1:] == coded.numbers[:-1]
    again[coded.begins[:-1][coded.begins[:-1] < len(again)]] = 0
    return again


@dataclass
class QualityModel:
    """What scoring needs: a number per bucket, and the bias."""

    margins: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of good quality of each whole text."""
        parts = [self._scores(texts.slice(*run)) for run in text_slices(texts)]
        return np.concatenate(parts) if parts else np.empty(0)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        coded = code_words(texts)
        buckets, word = _features(coded.words)
        count = len(coded.words)
        total = coded.sums(np.bincount(word, self.margins[buckets], count))
        features = coded.sums(np.bincount(word, minlength=count))
        again = coded.sums_read(_repeats(coded))
        mean = (total + again * self.margins[AGAIN]) / np.maximum(1, features + again)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -50, 50)))


def _documents(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, its distinct buckets and their shares of all its features."""
    coded = code_words(texts)
    buckets, word = _features(coded.words)
    starts = np.searchsorted(word, np.arange(len(coded.words) + 1))
    again = coded.sums_read(_repeats(coded))
    for k, repeated in enumerate(again):
        own, times = np.unique(coded.numbers[coded.begins[k] : coded.begins[k + 1]], return_counts=True)
        sizes = starts[own + 1] - starts[own]
        first = np.repeat(starts[own] - np.cumsum(sizes) + sizes, sizes)
        found = np.append(buckets[first + np.arange(sizes.sum())], AGAIN)
        distinct, back = np.unique(found, return_inverse=True)
        weights = np.bincount(back, np.append(np.repeat(times, sizes), repeated))
        yield distinct.astype(np.int32), (weights / max(1, weights.sum())).astype(np.float32)


def _held_documents(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """All of ``_documents``, read slice by slice and held in few large arrays, which leave no gaps in memory."""
    held = []
    for run in text_slices(texts, FIT_BYTES):
        buckets, shares = zip(*_documents(texts.slice(*run)))
        ends = np.cumsum([len(own) for own in buckets])[:-1]
        held += zip(np.split(np.concatenate(buckets), ends), np.split(np.concatenate(shares), ends))
    return held


def fit_quality(texts: pa.Array, good: np.ndarray, size: int = 8, passes: int = 12,
                rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Fits vectors and softmax by gradient descent, one document at a time.

    ``good`` holds 1 or 0 per text.  Without any text every score is one half.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS + 1, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    documents = _held_documents(texts)
    steps, step = passes * len(documents), 0
    for _ in range(passes):
        for k in random.permutation(len(documents)):
            buckets, shares = documents[k]
            pace = rate * (1 - step / steps)
            mean = shares @ vectors[buckets]
            raised = np.exp((raw := mean @ output + bias) - raw.max())
            error = raised / raised.sum()
            error[int(good[k])] -= 1
            back = output @ error
            output -= pace * np.outer(mean, error)
            bias -= pace * 0.1 * error
            vectors[buckets] -= (pace * len(buckets) ** 0.5) * np.outer(shares, back)
            step += 1
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and labels of at most about ``most`` documents, chosen by a hash of their id."""
    labels = labels.select("doc_id", "quality").where(F.col("quality").isNotNull())
    share = most / max(1, labels.count())
    rows = (docs.select("doc_id", "text").where(share_filter("doc_id", share))
            .join(labels.where(share_filter("doc_id", share)), "doc_id").select("doc_id", "text", "quality").toArrow())
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    return pa.concat_arrays(rows["text"].chunks or [pa.array([], pa.string())]), rows["quality"].to_numpy()


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted) of ``docs`` (doc_id, held_out, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(place)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model fitted on labelled documents outside the held-out third of ids."""
    return fit_quality(*labelled_sample(docs.where(fold("doc_id", 3) != 1), labels))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of good quality; a third of the ids is held out from fitting."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(docs, corpus_table(spark, folder, "labels"))
    return with_quality(docs.withColumn("held_out", fold("doc_id", 3) == 1), model)
