"""The quality model on made-up texts: plain ones are good, noisy ones are not."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm.quality import fit_quality, keep_good, quality_model, with_quality
from tests.llm.conftest import sentence


def texts(first: int, count: int) -> list:
    return [sentence("en", 60, k) if k % 2 else sentence("en", 60, k).replace(" ", "### ") for k in range(first, first + count)]


def test_held_out_texts_are_told_apart(documents):
    docs = documents(list(enumerate(texts(0, 300))))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = with_quality(docs.withColumn("held_out", F.lit(True)), quality_model(docs, labels)).collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in scored]) > 0.95


def test_repeated_words_are_noticed():
    calm = [sentence("en", 40, k) for k in range(120)]
    stuck = [" ".join(w for w in t.split()[:10] for _ in range(4)) for t in calm]
    model = fit_quality(pa.array(calm[:100] + stuck[:100]), np.repeat([1, 0], 100))
    assert (model.scores(pa.array(calm[100:])) > 0.5).mean() > 0.9 and (model.scores(pa.array(stuck[100:])) < 0.5).all()


def test_odd_rows_get_a_score_and_keep_their_columns(documents):
    model = fit_quality(pa.array(texts(0, 100)), np.arange(100) % 2)
    odd = documents([(1, None), (2, ""), (3, "x"), (3, "x"), (4, "long " * 200_000)]).withColumnRenamed("lang", "score")
    scored = with_quality(odd.withColumn("held_out", F.lit(False)), model).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    kept = keep_good(odd, model, least=0.0)
    assert kept.columns == odd.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd.collect()))
    assert keep_good(odd.limit(0), model).count() == 0
    assert fit_quality(pa.array([], pa.string()), np.empty(0)).scores(pa.array(["a"])).tolist() == [0.5]
