"""Packed sequences hold every token of made-up documents once, in an even mixture."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.packing import SEQUENCE, VOCABULARY, load_word_tokenizer, pack_documents
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_pieces_rebuild_all_documents(documents, path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    texts = [None, "", "Ünï\tcode <|endoftext|> don't <|EndOfText|>", "x" * 30_000, *(sentence("de", 300, k) for k in range(60))]
    rows = [(k, t, "de", None if k % 7 == 0 else "ab"[k % 2]) for k, t in enumerate(texts)]
    found = pack_documents(documents(rows), load_word_tokenizer(path)).collect()
    pieces = defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
    for key, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[key], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    lines = defaultdict(list)
    for r in found:
        lines[r.sequence_id].append((r.offset, r.length))
    for number, line in lines.items():
        ends = np.cumsum([n for _, n in sorted(line)])
        assert [o for o, _ in sorted(line)] == [0, *ends[:-1]]
        assert ends[-1] == SEQUENCE or number == max(lines)


def shares(rows) -> list[float]:
    """Per full sequence, the share of tokens from documents whose id 4 divides."""
    own = defaultdict(lambda: defaultdict(int))
    for r in rows:
        own[r.sequence_id][r.doc_id % 4 == 0] += r.length
    return [own[k][True] / SEQUENCE for k in sorted(own) if sum(own[k].values()) == SEQUENCE]


def test_every_sequence_has_the_target_mixture(documents, path):
    docs = documents([(k, sentence("en", 40, k), "en", "a" if k % 4 else "b") for k in range(1200)])
    even = shares(pack_documents(docs, load_word_tokenizer(path)).collect())
    assert len(even) > 15 and all(abs(x - 0.25) < 0.06 for x in even)
    asked = shares(pack_documents(docs, load_word_tokenizer(path), targets={"a": 0.5, "b": 0.5}).collect())
    half = len(even) // 2 - 1  # source b is used up then, and a fills the rest
    assert all(abs(x - 0.5) < 0.06 for x in asked[:half]) and asked[half + 2 :] == [0.0] * (len(asked) - half - 2)


def test_repeated_rows_are_each_packed(documents, path):
    rows = pack_documents(documents([(1, "a b"), (1, "a b"), (2, None)]), load_word_tokenizer(path)).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == [(1, 3), (1, 3), (2, 1)]


def test_words_of_all_kinds_equal_the_library(path):
    """Made-up texts that mix what the automaton and the library encode."""
    from tokenizers import Tokenizer
    library, own, draw = Tokenizer.from_file(path), load_word_tokenizer(path), random.Random(4)
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 80))) for letters in (
        "ab 'sdtlrevm1-.IXé", "aeinrst ohüßÿ", "aÉ ñ́n\u0301o\u2029\u0085\x1cİΣς日", "the <|endoftext|>A ") for _ in range(500)]
    for some in (texts[:1500], texts):
        for text, ids in zip(some, own.encode_texts(pa.array(some), 2)):
            assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], text


def test_an_empty_table_has_no_pieces(documents, path):
    assert pack_documents(documents([(1, "a")]).limit(0), load_word_tokenizer(path)).count() == 0
