"""Packing documents into training sequences next to the documents most like them.

A long document fills windows of its own. What is left of each document, less
than a window, is packed by lexical retrieval: the leftovers form a BM25 index
cut into shards of similar ones; a seed opens a window, the index returns its
best neighbours that are still unused, and they fill the window one after the
other. A neighbour that doesn't fit is cut, and its rest is the next seed. So
every window is full but the last of a task, and that one is cut into
sequences whose lengths are powers of two, which need no padding.

Index terms are vocabulary ids. Their document frequencies are counted over
all leftovers and are as many as the vocabulary has entries, whatever the size
of the corpus. A task holds one shard at a time.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import mix, read_table, stored

WINDOW = 1024
#: Leftovers in one shard of the index.
SHARD = 2048
#: The id that ends every document.
END = 0
# The usual BM25 constants: saturation of repeated terms, and weight of the length.
K1, B = 1.2, 0.75
# The vocabulary cuts a text into contractions, words, numbers, other runs and white space before it merges.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=2)
def byte_vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level vocabulary of a rank file's content, built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens={_SPECIAL: len(merges)})


def _tokenize(batches: Iterator[pa.RecordBatch], ranks: bytes, window: int) -> Iterator[pa.RecordBatch]:
    """Per text: its number of ids, a checksum for each whole window, the ids left over and a sketch of these."""
    vocabulary = byte_vocabulary(ranks)
    term_hashes = (mix(np.arange(vocabulary.n_vocab, dtype=np.uint64)) >> np.uint64(49)).astype(">u2")
    for batch in batches:
        totals, sums, rests, sketches = [], [], [], []
        for text in batch.column("text").to_pylist():
            encoded = vocabulary.encode_to_numpy(text or "", allowed_special="all")
            ids = np.full(len(encoded) + 1, END, "<u4")
            ids[:-1] = encoded
            whole = len(ids) // window * window
            totals.append(len(ids))
            sums.append([zlib.crc32(ids[i : i + window]) for i in range(0, whole, window)])
            rests.append(ids[whole:].view(np.int32))
            # The four smallest term hashes in order: texts that share terms are likely to begin alike.
            least = np.unique(term_hashes[rests[-1]])[:4]
            sketches.append(int.from_bytes(least.tobytes().ljust(8, b"\0"), "big"))
        ends = np.cumsum([0] + [len(r) for r in rests], dtype=np.int32)
        rest = pa.ListArray.from_arrays(ends, np.concatenate(rests or [np.zeros(0, np.int32)]))
        columns = [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(sums, pa.list_(pa.int64())), rest]
        names = ["doc_id", "doc_tokens", "windows", "rest", "sketch"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sketches, pa.int64())], names)


class Index:
    """An inverted index over one shard, with the BM25 weight of every posting.

    A term in many documents has a row of weights for all of them instead of
    a posting list, since whole rows add up faster.
    """

    def __init__(self, ids: np.ndarray, ends: np.ndarray, rarity: np.ndarray, mean: float):
        lengths = np.diff(ends)
        self.size = len(lengths)
        keys = np.repeat(np.arange(self.size), lengths) + ids.astype(np.int64) * self.size
        keys, often = np.unique(keys[rarity[ids] > 0], return_counts=True)
        terms, docs = np.divmod(keys, self.size)
        weights = rarity[terms] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[docs] / mean))
        held = np.bincount(terms, minlength=len(rarity))
        common = np.flatnonzero(held > self.size / 32)
        self._row = np.full(len(rarity), -1)
        self._row[common] = np.arange(len(common))
        self._rows = np.zeros((len(common), self.size), np.float32)
        dense = self._row[terms] >= 0
        self._rows[self._row[terms[dense]], docs[dense]] = weights[dense]
        held[common] = 0
        self._docs, self._weights = docs[~dense], weights[~dense]
        self._first = np.concatenate(([0], np.cumsum(held)))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The score of every document for the distinct ``terms``."""
        first = self._first[terms]
        sizes = self._first[terms + 1] - first
        postings = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        rows = self._row[terms]
        listed = np.bincount(self._docs[postings], self._weights[postings], minlength=self.size)
        return listed + self._rows[rows[rows >= 0]].sum(axis=0)


class Windows:
    """Orders leftovers so that each window holds a seed and its neighbours, and cuts them there."""

    def __init__(self, window: int):
        self.window = window
        self.filled = 0
        self._seed: np.ndarray | None = None
        self._open: list[tuple] = []
        self._sequences = 0

    def order(self, ids: np.ndarray, ends: np.ndarray, index: Index) -> Iterator[int]:
        """Every document of the shard once, in packing order; an open window goes on filling."""
        unused = np.ones(index.size, bool)
        scores, first = None, 0
        for _ in range(index.size):
            if self._seed is None:
                while not unused[first]:
                    first += 1
                best = first
            else:
                if scores is None:
                    scores = np.where(unused, index.scores(self._seed), -1.0)
                best = int(scores.argmax())
                scores[best] = -1.0
            unused[best] = False
            before = self.filled
            self.filled = (before + int(ends[best + 1] - ends[best])) % self.window
            if self.filled == 0:
                self._seed, scores = None, None
            elif self.filled < before or self._seed is None:
                self._seed, scores = np.unique(ids[ends[best] : ends[best + 1]]), None
            yield best

    def lay(self, doc_id, start: int, ids: np.ndarray, total: int) -> Iterator[tuple]:
        """Adds one leftover; returns the pieces of the window that it closes, if any."""
        held = sum(len(piece[2]) for piece in self._open)
        self._open.append((doc_id, start, ids, total))
        if held + len(ids) >= self.window:
            yield from self._cut(self.window)

    def close(self) -> Iterator[tuple]:
        """The pieces of the last window, in sequences whose lengths are powers of two."""
        held = sum(len(piece[2]) for piece in self._open)
        for bit in reversed(range(held.bit_length())):
            if held >> bit & 1:
                yield from self._cut(1 << bit)

    def _cut(self, length: int) -> Iterator[tuple]:
        offset = 0
        while offset < length:
            doc_id, start, ids, total = self._open.pop(0)
            piece = ids[: length - offset]
            yield doc_id, start, len(piece), zlib.crc32(piece), total, self._sequences, offset
            offset += len(piece)
            if len(piece) < len(ids):
                self._open.insert(0, (doc_id, start + len(piece), ids[len(piece) :], total))
        self._sequences += 1


def _pack(batches: Iterator[pa.RecordBatch], schema: pa.Schema, rarity: np.ndarray, mean: float, window: int, shard: int):
    windows = Windows(window)
    base = TaskContext.get().partitionId() << 33

    def table(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces)) or [()] * len(schema)
        # Odd numbers; documents that fill windows of their own have the even ones.
        columns[5] = [2 * (base + n) + 1 for n in columns[5]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for row in range(0, batch.num_rows, shard):
            part = batch.slice(row, shard)
            rest, names, totals = part.column("rest"), part.column("doc_id").to_pylist(), part.column("doc_tokens").to_pylist()
            ids = rest.flatten().to_numpy().astype("<u4")
            ends = rest.offsets.to_numpy().astype(np.int64)
            ends -= ends[0]
            pieces = []
            for i in windows.order(ids, ends, Index(ids, ends, rarity, mean)):
                own = ids[ends[i] : ends[i + 1]]
                pieces.extend(windows.lay(names[i], totals[i] - len(own), own, totals[i]))
            yield table(pieces)
    yield table(list(windows.close()))


def pack_documents(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, shard: int = SHARD
) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most ``window`` ids.

    Columns: ``doc_id``, ``start`` and ``length`` of the piece within its
    document, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    A document is the ids of its text under the byte-level vocabulary at
    ``ranks_path``, then the id 0; null and empty texts are that id alone.
    Special strings inside texts become their special id. Rows repeated under
    one id, or without an id, are packed each by itself. Sequences are as long
    as ``window`` or as a power of two, so none needs padding.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, doc_tokens bigint, windows array<bigint>, rest array<int>, sketch bigint"
    tokens = stored(rows.mapInArrow(lambda batches: _tokenize(batches, ranks, window), schema), "packing-tokens")

    whole = tokens.filter(F.size("windows") > 0).select("doc_id", "doc_tokens", F.posexplode("windows").alias("_n", "ids_crc32"))
    whole = whole.select(
        "doc_id",
        (F.col("_n").cast("bigint") * window).alias("start"),
        F.lit(window).cast("bigint").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (F.monotonically_increasing_id() * 2).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )

    rests = tokens.filter(F.size("rest") > 0).select("doc_id", "doc_tokens", "rest", "sketch")
    count, mean = rests.agg(F.count(F.lit(1)), F.avg(F.size("rest"))).first()
    # At most as many rows as the vocabulary has entries reach the driver.
    held = rests.select(F.explode(F.array_distinct("rest")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    frequency = np.zeros(byte_vocabulary(ranks).n_vocab)
    for term, n in held.collect():
        frequency[term] = n
    # Terms that every other leftover holds say nothing about likeness and have no postings.
    rarity = np.maximum(np.log((count - frequency + 0.5) / (frequency + 0.5)), 0.0)
    # Similar leftovers are neighbours in this order; the ids split groups of equal sketches.
    near = rests.repartitionByRange("sketch", "doc_id").sortWithinPartitions("sketch", "doc_id", "doc_tokens")
    arrow = pa.schema([("doc_id", _arrow_type(rows))] + [(name, pa.int64()) for name in whole.columns[1:]])
    packed = near.mapInArrow(lambda batches: _pack(batches, arrow, rarity, mean or 1.0, window, shard), whole.schema)
    return whole.unionByName(stored(packed, "packed-pieces"))


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["doc_id"].dataType)


def document_sequences(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 ids."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, base_dir, "documents"), ranks_path)
