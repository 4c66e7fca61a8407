"""Byte-pair encoding by a deterministic automaton, and decoding by its arc labels.

The automaton reads tokens and accepts exactly the sequences that applying the
merges in order would leave.  It starts with one state that every byte leads back
to.  Each merge of ``u`` and ``v`` then adds one gadget: the state that ``u``
leads to is copied without its arc ``v``, ``u`` leads to the copy from now on, and
an arc for the merged token starts wherever ``u`` does and ends where ``v`` ends.
Copies share what they have in common, so 50,000 merges take 50,000 small
entries; looking up an arc walks back through the copies it came from, and is then
kept in a table.

Any text has exactly one accepted sequence, so each word is encoded in a single
pass over its bytes, without ever looking at merge ranks.  All distinct words of
many texts take that pass together, one byte at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.tables import corpus_table, shared, whole_text
from quayside.llm.words import text_slices

#: How byte-level tokenizers split a text into words before encoding.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.json"
#: Pieces of letters that all versions of Unicode know as such; they are one word.
SINGLE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
#: A table of 2 to this power entries keeps whether tokens may follow each other.
KNOWN_BITS = 21
#: Words are encoded together up to about so many symbols, which bounds the memory that takes.
SYMBOLS_TOGETHER = 1 << 16
#: First bytes of white-space characters outside ASCII.
_WIDE_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class MergeAutomaton:
    """Tokens as arcs between states, built from a vocabulary and its ordered merges.

    Where a vocabulary marks the ends of words by a ``suffix``, a word's last byte is a
    symbol of its own, 256 higher.  Where the words to come hold only some bytes, ``reads``
    names them and keeps the tables small.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int],
                 suffix: str = "", reads: bytes = bytes(range(256))):
        """Adds the gadgets of all merges, and the tree of the tokens' symbols by which words are read."""
        letters, self.special = byte_letters(), special
        size = max([*vocabulary.values(), *special.values()], default=-1) + 1
        self.labels, spelled = [b""] * size, {}
        for token, number in vocabulary.items():
            ends = bool(suffix) and token.endswith(suffix)
            own = [letters[c] for c in (token[: -len(suffix)] if ends else token)]
            self.labels[number] = bytes(own)
            spelled[number] = [*own[:-1], own[-1] + 256] if ends and own else own
        for token, number in special.items():
            self.labels[number] = token.encode()
        self.born, self.left, self.right, self.sizes = np.zeros((4, size), np.int64)
        for number, own in spelled.items():
            self.sizes[number] = len(own)
        used = [vocabulary[c + end] for c in letters for end in {"", suffix} if c + end in vocabulary]
        cut = np.empty((len(merges), 2), np.int64)
        for time, (u, v) in enumerate(merges, 1):
            one, two, merged = vocabulary[u], vocabulary[v], vocabulary[u + v]
            self.born[merged], self.left[merged], self.right[merged] = time, one, two
            cut[time - 1] = one * size + two, time
            used.append(merged)
        self.cut, self.cut_at = cut[np.argsort(cut[:, 0])].T
        self._read_by([(spelled[token], token) for token in used if set(self.labels[token]) <= set(reads)])
        self.steps = None

    def _read_by(self, tokens: list[tuple[list[int], int]]) -> None:
        """Lists the steps (node, symbol, next node) of the tree of all tokens, and the token that each node spells."""
        tree: dict[tuple[int, int], int] = {}
        ends = [-1]
        for symbols, token in tokens:
            node = 0
            for symbol in symbols:
                if (node, symbol) not in tree:
                    tree[node, symbol] = len(ends)
                    ends.append(-1)
                node = tree[node, symbol]
            ends[node] = token
        origins, symbols = np.array(list(tree), np.int64).reshape(-1, 2).T
        inner = np.bincount(origins, minlength=len(ends)) > 0
        order = np.argsort(~inner, kind="stable")  # nodes that go on stand first, and only they need a row
        number = np.empty(len(ends), np.int32)
        number[order] = np.arange(len(ends))
        self.token_at = np.array(ends)[order]
        self.known_symbols, column = np.unique(symbols, return_inverse=True)
        self.tree = number[origins], column.astype(np.int32) + 1, number[np.fromiter(tree.values(), np.int64, len(tree))]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"steps": None, "pairs": None, "answers": None}

    def build(self) -> None:
        """Makes the large tables, which do not travel with the automaton."""
        if self.steps is not None:
            return
        self.column = np.zeros(512, np.int32)  # symbols that no token has lead nowhere
        self.column[self.known_symbols] = np.arange(len(self.known_symbols)) + 1
        self.steps = np.zeros((int(self.tree[0].max(initial=0)) + 1, len(self.known_symbols) + 1), np.int32)
        self.steps[self.tree[0], self.tree[1]] = self.tree[2]
        self.pairs, self.answers = np.full(1 << KNOWN_BITS, -1, np.int64), np.zeros(1 << KNOWN_BITS, bool)

    def _follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Per pair of tokens, whether the state that ``a`` leads to has an arc ``b``."""
        found, at = np.zeros(len(a), bool), np.arange(len(a))
        before = np.full(len(a), len(self.cut) + 1)
        while len(at):
            pair = a * len(self.born) + b
            place = np.minimum(np.searchsorted(self.cut, pair), len(self.cut) - 1) if len(self.cut) else None
            uncut = (self.cut[place] != pair) | (self.cut_at[place] >= before) if len(self.cut) else np.ones(len(at), bool)
            free = uncut & (self.born[a] == 0) & (self.born[b] == 0)
            found[at[free]] = True
            more = uncut & ~free
            a, b, at = a[more], b[more], at[more]
            at_a, at_b = self.born[a], self.born[b]
            # a leads where its right part led just before the merge; b starts where its left part starts, after the cut
            before = np.where(at_a >= at_b, at_a, at_b + 1)
            a, b = np.where(at_a >= at_b, self.right[a], a), np.where(at_a > at_b, b, self.left[b])
        return found

    def follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """As ``_follows``, from a table of pairs seen lately."""
        pair = a * len(self.born) + b
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - KNOWN_BITS)).astype(np.int64)
        found, new = self.answers[slot], np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            own, first, back = np.unique(pair[new], return_index=True, return_inverse=True)
            answers = self._follows(own // len(self.born), own % len(self.born))
            found[new] = answers[back]
            at = slot[new[first]]
            _, kept = np.unique(at, return_index=True)  # of pairs that share a slot, one stays
            self.pairs[at[kept]], self.answers[at[kept]] = own[kept], answers[kept]
        return found

    def encode_words(self, symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The accepted tokens of all words together, and where each word's tokens begin among them.

        Word k is ``symbols[begins[k]:begins[k + 1]]``.
        """
        self.build()
        tokens, places, at, done = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], 0, 0
        while at < len(begins) - 1:
            stop = max(at + 1, int(np.searchsorted(begins, begins[at] + SYMBOLS_TOGETHER, "right")) - 1)
            own, begin = self._encode_some(symbols[begins[at] : begins[stop]], begins[at : stop + 1] - begins[at])
            tokens.append(own.astype(np.int32))
            places.append(begin[1:] + done)
            at, done = stop, done + len(own)
        return np.concatenate(tokens), np.concatenate(places)

    def _encode_some(self, symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns, word = self.column[symbols], np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        ends, at, node, found = begins[1:][word], np.arange(len(symbols)), np.zeros(len(symbols), np.int32), []
        depth = 0
        while len(at):  # every token that starts anywhere, one symbol longer each time
            node = self.steps[node, columns[at + depth]]
            token = self.token_at[node]
            whole = (node > 0) & (token >= 0)
            found.append((at[whole], at[whole] + depth, token[whole]))
            depth += 1
            more = (node > 0) & (node < len(self.steps)) & (at + depth < ends[at])
            at, node = at[more], node[more]
        if not found:
            return np.empty(0, np.int64), np.zeros(len(begins), np.int64)
        start, stop, token = map(np.concatenate, zip(*found))
        place = start - begins[word[start]]
        order = np.argsort(place.astype(np.min_scalar_type(place.max())), kind="stable")  # small numbers sort fastest
        start, stop, token = start[order], stop[order], token[order]
        bounds = np.concatenate(([0], np.cumsum(np.bincount(place)))).tolist()
        last = np.full(len(symbols), -1)  # the token that ends at each place, if the word ended there
        for k, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = np.arange(low, high)
            if k:
                own = own[self.follows(last[start[own] - 1], token[own])]
            last[stop[own]] = token[own]
        used, filled = np.zeros(len(symbols), bool), np.diff(begins) > 0
        at, first = begins[1:][filled] - 1, begins[:-1][filled]
        while len(at):
            used[at] = True
            at = at - self.sizes[last[at]]
            at, first = at[at >= first], first[at >= first]
        return last[used], np.concatenate(([0], np.cumsum(used)))[begins]

    def _encode_plain(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of texts without special tokens, and where each text's begin."""
        pieces, begins = _pieces(texts)
        coded = pieces.dictionary_encode()
        kinds = coded.dictionary
        single = pc.match_substring_regex(kinds, SINGLE_WORD)
        others = [WORDS.findall(p) for p in kinds.filter(pc.invert(single)).to_pylist()]
        words = pa.concat_arrays([kinds.filter(single), pa.array([w for own in others for w in own], pa.string())])
        single = single.to_numpy(zero_copy_only=False)
        sizes = np.ones(len(kinds), np.int64)
        sizes[~single] = np.fromiter(map(len, others), np.int64, len(others))
        first = np.empty(len(kinds), np.int64)
        first[single] = np.arange(single.sum())
        first[~single] = single.sum() + np.cumsum(sizes[~single]) - sizes[~single]
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset).astype(np.int64)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        tokens, at = self.encode_words(data, offsets - offsets[0])
        counts, numbers = at[first + sizes] - at[first], coded.indices.to_numpy()
        return (tokens[spread(at[first], counts, numbers)].astype(np.uint32),
                np.concatenate(([0], np.cumsum(counts[numbers])))[begins])

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each whole text, special tokens included where the text spells them."""
        plain = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
        spelled = np.zeros(len(plain), bool)
        for token in self.special:
            spelled |= pc.match_substring(plain, token).to_numpy(zero_copy_only=False)
        tokens, begins = self._encode_plain(plain)
        out = [tokens[a:b] for a, b in zip(begins[:-1], begins[1:])]
        for k in np.flatnonzero(spelled):
            out[k] = self._with_special(plain[int(k)].as_py())
        return out

    def _with_special(self, text: str) -> np.ndarray:
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        tokens, begins = self._encode_plain(pa.array(["" if part in self.special else part for part in parts], pa.string()))
        return np.concatenate([np.array([self.special[part]], np.uint32) if part in self.special else tokens[a:b]
                               for part, a, b in zip(parts, begins[:-1], begins[1:])])

    def decode(self, tokens: np.ndarray) -> str:
        """The text whose bytes the tokens' arcs are labelled with; broken characters become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, tokens.tolist())).decode("utf-8", "replace")


def spread(starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Indices of all elements of the picked runs, one run after another."""
    own = sizes[picks]
    return np.repeat(starts[picks] - np.cumsum(own) + own, own) + np.arange(own.sum())


def _pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Cuts texts before every space that a visible character follows, where words always part."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    if not len(data):
        return texts.slice(0, 0), np.zeros(len(texts) + 1, np.int64)
    seen = ~np.isin(data, np.array([*range(9, 14), *range(28, 33), *_WIDE_SPACE], np.uint8))
    marked = np.zeros(len(data) + 1, bool)
    marked[:-2] = (data[:-1] == 32) & seen[1:]
    marked[: offsets[0]] = False
    marked[offsets] = True
    places = np.flatnonzero(marked).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), texts.buffers()[2])
    return pieces, np.searchsorted(places, offsets)


def load_automaton(path: str) -> MergeAutomaton:
    """The automaton of a byte-level vocabulary file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in held["model"]["merges"]]
    return MergeAutomaton(held["model"]["vocab"], merges, {t["content"]: t["id"] for t in held["added_tokens"]})


def encode_and_decode(docs: DataFrame, automaton: MergeAutomaton) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded from them."""
    held = shared(docs.sparkSession, automaton)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held()
        for batch in batches:
            for run in text_slices(batch["text"]):
                tokens = own.encode_texts(batch["text"].slice(*run))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(*run), pa.array([len(t) for t in tokens], pa.int64()),
                     pa.array([hashlib.sha256(t.astype("<u4").tobytes()).hexdigest() for t in tokens], pa.string()),
                     pa.array([hashlib.sha256(own.decode(t).encode()).hexdigest() for t in tokens], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents encoded and decoded with the 50k byte-level vocabulary.

    ``tokenizers`` is the folder of vocabulary files; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_and_decode(corpus_table(spark, folder, "documents"), load_automaton(path))
