"""Made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the an ing ed er on re st".split(), "de": "der ung ein sch ich keit zu ver".split()}


def sentence(lang: str, words: int, seed: int) -> str:
    """Invented words of two or three syllables."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.choice((2, 3)))) for _ in range(words))


@pytest.fixture
def documents(spark):
    """A function that makes a table of documents from (doc_id, text) or (doc_id, text, lang, source)."""

    def make(rows: list[tuple]):
        full = [(*row, *("en", "a")[len(row) - 2 :]) if len(row) < 4 else row for row in rows]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in full], COLUMNS)

    return make
