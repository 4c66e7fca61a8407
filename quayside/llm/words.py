"""Vectorised work on the words of Arrow batches: each distinct word is handled once.

A batch's words are split and numbered inside Arrow; a value per distinct word
then gives sums per text by numpy alone.  No Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Marks of a word's begin and end among its code points; both are no characters.
BEGIN, END = 0x110000, 0x110001
SLICE_BYTES = 2 << 20


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of texts with about ``most`` bytes each, at least one text.

    After the last run, memory that Arrow holds in reserve goes back to the system,
    as workers live on from stage to stage.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, stop - start
        start = stop
    pa.default_memory_pool().release_unused()


@dataclass
class CodedTexts:
    """Distinct words, the number of each word read, and where each text's words begin."""

    words: pa.StringArray
    numbers: np.ndarray
    begins: np.ndarray

    def sums(self, value: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given per distinct word."""
        return self.sums_read(value[self.numbers])

    def sums_read(self, value: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given per word read."""
        total = np.concatenate(([0], np.cumsum(value, dtype=np.float64)))
        return total[self.begins[1:]] - total[self.begins[:-1]]


def code_words(texts: pa.Array) -> CodedTexts:
    """Splits at ASCII white space.  NULL texts have no words, and no word is empty."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    flat = lists.flatten()
    begins = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    begins = np.concatenate(([0], np.cumsum(full)))[begins]
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return CodedTexts(coded.dictionary.cast(pa.string()), coded.indices.to_numpy(), begins)


def spelled(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All words' code points in one row, each word between BEGIN and END, and the word of each place."""
    packed = pa.concat_arrays([words])
    if not len(packed):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    raw = packed.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0])) if packed.buffers()[2] else b""
    data = np.frombuffer(raw, np.uint8)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets - offsets[0]]
    lengths = np.diff(at)
    word = np.repeat(np.arange(len(packed)), lengths + 2)
    row = np.empty(len(word), np.uint32)
    row[np.arange(len(points)) + 2 * np.repeat(np.arange(len(packed)), lengths) + 1] = points
    row[at[:-1] + 2 * np.arange(len(packed))] = BEGIN
    row[at[1:] + 2 * np.arange(len(packed)) + 1] = END
    return row, word


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit keys with all bits mixed, one to one."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys = keys ^ (keys >> np.uint64(27))
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def grams(row: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` code points inside words, and where each run begins."""
    count = len(row) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys = np.full(count, size, np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + row[k : k + count].astype(np.uint64) + np.uint64(1)
    at = np.flatnonzero(word[:count] == word[size - 1 :])
    return mixed(keys[at]), at


def word_keys(row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash per word, of all its code points and their places."""
    if not len(row):
        return np.empty(0, np.uint64)
    starts = np.flatnonzero(row == BEGIN)
    place = (np.arange(len(row)) - starts[word]).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(row.astype(np.uint64) + (place << np.uint64(21))), starts))
