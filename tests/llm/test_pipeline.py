"""The whole pipeline over a made-up folder."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.conftest import sentence


def test_stages_keep_clean_documents(spark, documents, tmp_path):
    rows = [(k, sentence("en" if k % 2 else "de", 80, k), "en" if k % 2 else "de", "a") for k in range(200)]
    noisy = [(k, sentence("en", 80, k).replace(" ", "### "), "en", "b") for k in range(200, 300)]
    copies = [(k, rows[k - 300][1] + " end", "en", "a") for k in range(300, 320)]
    made_up_secret = (400, sentence("en", 80, 400) + " token=" + "0f" * 12, "en", "a")
    docs = documents([*rows, *noisy, *copies, made_up_secret, (500, None, "en", "a")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", (F.col("source") == "a").cast("int").alias("quality")).where("doc_id < 300").write.parquet(
        str(tmp_path / "labels.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not packed & set(range(200, 320)) and 500 not in packed
    assert len(packed & {*range(200), 400}) >= 198


def test_an_empty_table_passes_all_stages(spark, documents, tmp_path):
    docs = documents([(1, "a")]).limit(0)
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
