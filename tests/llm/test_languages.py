"""Language names for texts in two made-up languages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm.languages import fit_languages, keep_known_languages, language_models, with_language
from tests.llm.conftest import sentence


def test_held_out_texts_are_named(documents):
    docs = documents([(k, sentence("en" if k % 2 else "de", 30, k), "en" if k % 2 else "de", "a") for k in range(400)])
    named = with_language(docs.withColumn("held_out", F.lit(True)), language_models(docs)).collect()
    assert np.mean([r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in named]) > 0.98
    assert all(0 <= r.score <= 1 for r in named) and np.mean([r.rejected for r in named]) < 0.02


def test_a_very_long_text_does_not_keep_its_language_from_being_learned(documents):
    rows = [(k, sentence("en", 30, k), "en", "a") for k in range(100)] + [(k, sentence("de", 30, k), "de", "a") for k in range(100, 120)]
    docs = documents([*rows, (122, sentence("de", 1000, 122) * 1000, "de", "a")])
    models = language_models(docs, most_bytes=20_000)
    bits, _ = models.entropies(pa.array([sentence("de", 30, k) for k in range(500, 520)]))
    assert (bits[:, models.names.index("de")] < -np.log2(models.unseen) - 0.5).all()  # letters are not all alike


def test_odd_rows_are_undetermined_or_rejected(documents):
    models = fit_languages({lang: pa.array([sentence(lang, 40, k) for k in range(100)]) for lang in ("en", "de")})
    docs = documents([(1, None), (2, ""), (3, "123 ?!"), (6, "\u0301\u0308 \u0301"), (5, sentence("en", 40, 999)), (4, "щука жыла " * 40), (5, sentence("en", 40, 999))])
    named = {r.doc_id: r for r in with_language(docs.withColumn("held_out", F.lit(True)), models).collect()}
    assert [named[k].lang_pred for k in (1, 2, 3, 6)] == ["und"] * 4
    assert [named[k].rejected for k in (1, 2, 3, 4, 5)] == [True] * 4 + [False]
    kept = keep_known_languages(docs.withColumnRenamed("source", "rejected"), models)
    assert [r.doc_id for r in kept.collect()] == [5, 5] and kept.columns[3] == "rejected"


def test_a_few_mislabelled_texts_do_not_lift_the_limit():
    texts = [sentence("en", 40, k) for k in range(200)]
    for k in (4, 59, 104):  # made up for the test: texts in another script that are labelled "en"
        texts[k] = "щука жыла " * 40
    _, _, rejected = fit_languages({"en": pa.array(texts)}).named(pa.array(["рыба плыла " * 40, sentence("en", 40, 999)]))
    assert rejected.tolist() == [True, False]


def test_without_labels_nothing_is_named(documents):
    docs = documents([(1, "text", None, "a")])
    assert with_language(docs.withColumn("held_out", F.lit(True)), language_models(docs)).first().lang_pred == "und"
