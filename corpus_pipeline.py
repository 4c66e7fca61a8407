"""Turns a table of documents into packed training sequences, in five stages.

Documents of poor quality go, then those in no known language, then all but one
of each class of near duplicates.  Credentials are masked in what is left, and
the texts are tokenized and packed into sequences of 4096 tokens.

Each stage is a function of (spark, docs, folder), where ``folder`` also holds the
``labels`` that the quality model learns from.  All stages but the last return
documents with the columns that came in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.languages import keep_known_languages, language_models
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.packing import VOCABULARY, load_word_tokenizer, pack_documents
from quayside.llm.quality import keep_good, quality_model
from quayside.llm.secrets import mask_secrets
from quayside.llm.tables import corpus_table, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality model finds fit for training."""
    return keep_good(docs, quality_model(docs, corpus_table(spark, folder, "labels")))


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in one of the languages that ``lang`` names."""
    return keep_known_languages(docs, language_models(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked."""
    return mask_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in the sequences.

    The tokenizer's vocabulary comes from the folder that TOKENIZER_DIR names.
    """
    return pack_documents(docs, load_word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_known_languages),
    ("near_duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next one reads it."""
    docs = corpus_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
