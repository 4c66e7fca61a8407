"""Packing tokenized documents into full sequences that mix their sources to a target.

The sources' documents queue up and take turns, as in deficit round robin.  Every
sequence grants each source its target share of tokens; a source starts documents
while its grant lasts, and what the last one takes too much is missing from its next
grants.  So a document's turn follows from the tokens that wait before it in its
queue, divided by the source's share.  That needs only sums per source and partition:
deficits carry over sequences and partitions without any task reading more than its
own part.

The targets are the sources' shares of all tokens, so every queue ends with the last
sequence, unless others are asked for: then queues end at different times, and those
left fill the rest in proportion.  A sequence is off its target by no more than the
documents that it cuts.  All are cut from one line of tokens; only the last is not full.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import broadcast_if_small, corpus_table, shared, whole_text, written
from quayside.llm.tokens import MergeAutomaton, spread
from quayside.llm.words import code_words, text_slices

SEQUENCE = 4096
END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k.json"
#: Odd words after which their table starts anew.
MOST_KEPT = 400_000
#: Small letters that normalization leaves as they are; a word of them is not split.
SINGLE_WORD = "^[a-zß-öø-ÿ]+$"
#: All bytes of such words and of ASCII words in small letters.
READS = bytes([*range(65), *range(91, 128), *"".join(map(chr, range(0xDF, 0x100))).encode()])


class WordTokenizer:
    """A tokenizer that drops white space, so that each distinct word is encoded once.

    Words of plain letters and other ASCII words are encoded together by the automaton of
    the vocabulary's merges.  Others, which normalization may change, and vocabularies of
    another make go through the tokenizers library.
    """

    def __init__(self, text: str):
        self.text, self.tokenizer, self.automaton, self.parts = text, None, None, None
        held = json.loads(text)
        model, splits = held["model"], (held.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        steps = [n["type"] for n in (held.get("normalizer") or {}).get("normalizers", [])]
        if model.get("end_of_word_suffix") and steps == ["NFC", "Replace", "Lowercase"] and splits[0].get("behavior") == "Removed":
            merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
            self.parts = splits[0]["pattern"]["Regex"]
            self.automaton = MergeAutomaton(model["vocab"], merges, {}, model["end_of_word_suffix"], READS)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tokenizer": None, "known": None}

    def _build(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(self.text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}  # ids of 4 bytes each

    def _learn(self, words: list[str], together: int = 5000) -> None:
        """Encodes new words, many in one call, and parts the tokens by where they begin."""
        for k in range(0, len(words), together):
            some = words[k : k + together]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in some])
            word = np.searchsorted(ends, [begin for begin, _ in found.offsets], "right")
            cuts = np.searchsorted(word, np.arange(len(some) + 1)).tolist()
            ids = np.array(found.ids, np.uint32).tobytes()
            self.known.update(zip(some, (ids[4 * a : 4 * b] for a, b in zip(cuts[:-1], cuts[1:]))))

    def _by_library(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, and how many each has."""
        words = words.to_pylist()
        if len(self.known) > MOST_KEPT:
            self.known.clear()
        self._learn([w for w in words if w not in self.known])
        tokens = [self.known[w] for w in words]
        return np.frombuffer(b"".join(tokens), np.uint32), np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4

    def _by_automaton(self, single: pa.StringArray, others: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of plain letters, and then other ASCII words."""
        split = regex.compile(self.parts)
        parts = [split.findall(w) for w in pc.ascii_lower(others).to_pylist()]
        words = pa.concat_arrays([single, pa.array([p for own in parts for p in own], pa.string())])
        if not len(words):
            return np.empty(0, np.uint32), np.zeros(len(others), np.int64)
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset).astype(np.int64)
        symbols = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.int64)
        offsets -= offsets[0]
        symbols[offsets[1:] - 1] += 256
        tokens, begins = self.automaton.encode_words(symbols, offsets)
        lasts = len(single) + np.cumsum([0, *map(len, parts)])
        return tokens.astype(np.uint32), np.concatenate([np.diff(begins[: len(single) + 1]), np.diff(begins[lasts])])

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of all words in some order, where each word's begin, and how many it has."""
        if self.automaton is None:
            tokens, sizes = self._by_library(words)
            return tokens, np.cumsum(sizes) - sizes, sizes
        single = pc.match_substring_regex(words, SINGLE_WORD).to_numpy(zero_copy_only=False)
        plain = pc.and_(pc.string_is_ascii(words), pc.invert(pc.match_substring(words, "<|"))).to_numpy(zero_copy_only=False) & ~single
        rest = ~single & ~plain
        found = [self._by_automaton(*(words.filter(pa.array(m)) for m in (single, plain))), self._by_library(words.filter(pa.array(rest)))]
        own, sizes = np.concatenate([f[1] for f in found]), np.empty(len(words), np.int64)
        begins, order = np.empty(len(words), np.int64), np.concatenate([np.flatnonzero(m) for m in (single, plain, rest)])
        sizes[order], begins[order] = own, np.cumsum(own) - own
        return np.concatenate([f[0] for f in found]), begins, sizes

    def encode_texts(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """The ids of each whole text, followed by ``end``."""
        if self.tokenizer is None:
            self._build()
        if self.automaton and not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # fewer distinct words; special tokens are spelled as they are
        coded = code_words(texts)
        tokens, begins, sizes = self._encode_words(coded.words)
        every = tokens[spread(begins, sizes, coded.numbers)]
        ends = np.concatenate(([0], np.cumsum(sizes[coded.numbers])))[coded.begins]
        return [np.append(every[a:b], np.uint32(end)) for a, b in zip(ends[:-1], ends[1:])]


def load_word_tokenizer(path: str) -> WordTokenizer:
    """A vocabulary file in the JSON format of the tokenizers library, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return WordTokenizer(file.read())


def _tokenized(docs: DataFrame, tokenizer: WordTokenizer, end: int) -> DataFrame:
    """Per document its ids, their number, and how many ids of its source precede it in its partition."""
    own = shared(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting = TaskContext.get().partitionId(), {}
        for batch in batches:
            for run in text_slices(batch["text"]):
                tokens = own().encode_texts(batch["text"].slice(*run), end)
                source, before = batch["source"].slice(*run), []
                for name, ids in zip(source.to_pylist(), tokens):
                    before.append(waiting.get(name, 0))
                    waiting[name] = before[-1] + len(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(*run), source, pa.array([part] * len(tokens), pa.int32()),
                     pa.array(before, pa.int64()), pa.array([len(t) for t in tokens], pa.int64()),
                     pa.array([t.astype("<u2" if t.max() < 1 << 16 else "<u4").tobytes() for t in tokens],
                              pa.binary())], ["doc_id", "source", "part", "before", "count", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, source string, part int, before long, count long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: WordTokenizer, end: int = END_OF_DOCUMENT,
                   doc_id: str = "doc_id", text: str = "text", source: str = "source",
                   targets: dict[str, float] | None = None) -> DataFrame:
    """Pieces of all documents and their places in sequences of ``SEQUENCE`` tokens.

    ``targets`` are shares of tokens by source; a source without one has its share of all tokens.
    NULL texts count as empty and take one token, the end mark; documents with
    no source form one of their own.  An empty table gives no pieces.
    """
    spark = docs.sparkSession
    rows = written(_tokenized(docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"),
                                          F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")),
                              tokenizer, end))
    parts = rows.groupBy("source", "part").agg(F.sum("count").alias("own"))
    total = parts.agg(F.sum("own")).first()[0] or 0
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queued = F.sum("own").over(Window.partitionBy("source"))
    share = F.coalesce(*(F.when(F.col("source") == name, F.lit(float(part))) for name, part in (targets or {}).items()),
                       queued / F.lit(float(max(1, total))))
    queues = broadcast_if_small(parts.select("source", "part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("first"),
                                             share.alias("share"), (queued / share).alias("ends")))
    spans, last = int(spark.conf.get("spark.sql.shuffle.partitions")), queues.agg(F.max("ends")).first()[0] or 1.0
    turned = rows.join(queues, ["source", "part"]).withColumn("turn", (F.col("first") + F.col("before")) / F.col("share"))
    turned = turned.withColumn("span", F.least(F.floor(F.col("turn") * F.lit(spans / last)), F.lit(spans - 1)).cast("int"))
    sizes = sorted((r["span"], r["own"]) for r in
                   turned.groupBy("span").agg(F.sum("count").alias("own")).collect())
    starts = dict(zip([s for s, _ in sizes], np.cumsum([0, *(own for _, own in sizes)]).tolist()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span, at = None, 0
        for batch in batches:
            pieces = []
            for key, part, count, held in zip(*(batch[c].to_pylist() for c in ("doc_id", "span", "count", "ids"))):
                if part != span:
                    span, at = part, starts[part]
                ids = np.frombuffer(held, f"<u{len(held) // count}").astype("<u4")
                begin = 0
                while begin < count:
                    size = min(count - begin, SEQUENCE - at % SEQUENCE)
                    pieces.append((key, begin, size, zlib.crc32(ids[begin : begin + size].tobytes()), count,
                                   at // SEQUENCE, at % SEQUENCE))
                    begin, at = begin + size, at + size
            columns = list(zip(*pieces)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch["doc_id"].type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (turned.select("doc_id", "span", "turn", "source", "part", "before", "count", "ids")
            .repartitionById(spans, F.col("span"))
            .sortWithinPartitions("span", "turn", "source", "part", "before")
            .select("doc_id", "span", "count", "ids")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                             "sequence_id long, offset long"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens of the 49k word vocabulary.

    ``tokenizers`` is the folder of vocabulary files; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(corpus_table(spark, folder, "documents"), load_word_tokenizer(path))
