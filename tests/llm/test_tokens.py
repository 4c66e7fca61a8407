"""The merge automaton against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest

from quayside.llm.tokens import VOCABULARY, encode_and_decode, load_automaton

ODD = ["", " ", "  a", "a  \n b\t\tc ", "a" * 1001, "x  <|endoftext|> <|endoftext|>y", "é   x   　z",
       "1234567 don't we'll I'M", "\r\n\x1c x", "日本語のテキスト 🙂🙂", "=" * 300, "\u0085 a", "an" * 20_000, "日本" * 3000]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_ids_and_texts_equal_the_library(path):
    from tokenizers import Tokenizer
    library, automaton, draw = Tokenizer.from_file(path), load_automaton(path), random.Random(5)
    texts = ODD + ["".join(draw.choices(letters, k=draw.randint(1, 60)))
                   for letters in ("ab \n'éß1-.Ġ🙂the", "aeinrst oh") for _ in range(1500)]
    for text, ids in zip(texts, automaton.encode_texts(pa.array(texts))):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert automaton.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_null_texts_have_no_tokens(documents, path):
    rows = encode_and_decode(documents([(1, None), (2, ""), (3, "a b"), (3, "a b")]), load_automaton(path)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(1, 0), (2, 0), (3, 2), (3, 2)]
    assert encode_and_decode(documents([(1, "a")]).limit(0), load_automaton(path)).count() == 0
