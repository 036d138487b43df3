"""Benchmark items that leaked into documents, found by latent semantic retrieval.

Passages of all documents and of the benchmark are TF-IDF vectors over the
benchmark's words. A randomised singular value decomposition of all passages
maps them to a few latent dimensions, where every passage is compared with
every benchmark passage by its cosine. Candidates
count as leaks if the item's words stand in the document in order, up to small
changes, and so do the words of its answer if it has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import Words, byte_slices, read_table, stored, without

#: A passage is two neighbouring blocks of this many words.
BLOCK = 16
DIMENSIONS = 128
COSINE = 0.6
#: Share of an item's words that a leak holds in order; short items must be nearly complete.
COVERED, COVERED_SHORT, SHORT_WORDS = 0.6, 0.9, 12
ANSWER_COVERED = 0.5
#: Benchmark items searched for at once; more are searched in turns.
ITEMS = 1_000


def hashed_words(texts: list[str]) -> list[np.ndarray]:
    """The word hashes of each text."""
    found = []
    for _, data, offsets in byte_slices(pa.array(texts, pa.string())):
        words = Words(data, offsets)
        found += np.split(words.hashes(), words.first[1:-1])
    return found


class Item:
    """A benchmark item that can be looked for in a sequence of words."""

    def __init__(self, key, words: np.ndarray, answer: np.ndarray):
        self.key, self.words = key, words
        self.size = len(words)
        self._item, self._answer = self._places(words), self._places(answer)
        self.answer_size = len(answer)
        self.least = COVERED if self.size >= SHORT_WORDS else COVERED_SHORT

    @staticmethod
    def _places(words: np.ndarray) -> dict[int, int]:
        places: dict[int, int] = {}
        for i, w in enumerate(words.tolist()):
            places[w] = places.get(w, 0) | 1 << i
        return places

    @staticmethod
    def _common(places: dict[int, int], size: int, words: list[int]) -> int:
        """Length of the longest common subsequence; a bit per word of the item."""
        every = (1 << size) - 1
        free = every
        for w in words:
            if hit := free & places.get(w, 0):
                free = ((free + hit) | (free - hit)) & every
        return size - free.bit_count()

    def covered(self, words: list[int]) -> float:
        """The share of the item found in ``words``; 0 if it is no leak."""
        share = self._common(self._item, self.size, words) / self.size
        if share < self.least:
            return 0.0
        answer = self._common(self._answer, self.answer_size, words)
        return share if answer >= ANSWER_COVERED * self.answer_size else 0.0


class Passages:
    """Neighbouring blocks as rows of vocabulary columns; a passage begins at each of ``size`` blocks from ``skip``."""

    def __init__(self, grid: np.ndarray, begin: np.ndarray, text: np.ndarray, skip: int, size: int):
        self.grid, self.skip, self.size = grid, skip, size
        self.begin, self.text = begin[skip : skip + size], text[skip : skip + size]
        self._follows = np.append(text[1:] == text[:-1], False)[skip : skip + size]

    def sums(self, table: np.ndarray) -> np.ndarray:
        """The sum of the ``table`` rows of each passage's words."""
        grid = self.grid[self.skip : self.skip + self.size + 1]
        blocks = np.zeros((self.size + 1, table.shape[1]), table.dtype)
        for column in grid.T:
            blocks[: len(grid)] += table[column]
        return blocks[:-1] + blocks[1:] * self._follows[:, None]

    def near(self, vocabulary: int, margin: int) -> np.ndarray:
        """A bit per vocabulary word: whether it stands in a passage or ``margin`` blocks around it."""
        held = np.zeros((len(self.grid), vocabulary + 1), bool)
        held[np.arange(len(held))[:, None], self.grid] = True
        bits = np.packbits(held[:, :vocabulary], axis=1)
        around = np.zeros((self.size, bits.shape[1]), np.uint8)
        for shift in range(self.skip - margin, self.skip + margin + 2):
            low = max(0, -shift)
            high = max(low, min(self.size, len(bits) - shift))
            around[low:high] |= bits[low + shift : high + shift]
        return around


class Search:
    """The benchmark's words, their weights, and its passages in latent space."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.vocabulary = np.unique(np.concatenate([i.words for i in items]))
        self.weights = np.ones(len(self.vocabulary))
        #: A leak reaches at most this many blocks beyond the passage that finds it.
        self.margin = -(-max(i.size for i in items) // BLOCK)
        held = np.zeros((len(items), len(self.vocabulary)), bool)
        for row, item in zip(held, items):
            row[self.columns(item.words)] = True
        self.bits = np.packbits(held, axis=1)
        #: Distinct words that an item cannot do without, however they are ordered.
        self.needed = np.array([i.least * i.size - i.size for i in items]) + held.sum(axis=1)

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary's column of each word; one past the last for other words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def passages(self, columns: np.ndarray, first: np.ndarray) -> Iterator[Passages]:
        """The passages of texts, some at a time, each with ``margin`` blocks on either side.

        ``first`` has the begin of each text's words and the end of the last.
        """
        blocks = -(-np.diff(first) // BLOCK)
        text = np.repeat(np.arange(len(blocks)), blocks)
        begin = first[text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        for at in range(0, len(begin), 1000):
            low, high = max(0, at - self.margin), min(len(begin), at + 1000 + self.margin)
            words = begin[low:high, None] + np.arange(BLOCK)
            inside = words < first[text[low:high] + 1][:, None]
            grid = np.where(inside, columns[np.minimum(words, len(columns) - 1)], len(self.vocabulary))
            yield Passages(grid, begin[low:high], text[low:high], at - low, min(1000, len(begin) - at))

    def fit(self, sketch: np.ndarray, test: np.ndarray) -> None:
        """Latent dimensions from ``sketch``, the passages' co-occurrence matrix times ``test``."""
        shift = 1e-6 * np.linalg.norm(sketch)
        sketch = sketch + shift * test
        core = test.T @ sketch
        values, axes = np.linalg.eigh((core + core.T) / 2)
        good = values > values.max() * 1e-9
        basis = np.linalg.svd(sketch @ (axes[:, good] / np.sqrt(values[good])), full_matrices=False)[0]
        self.latent = np.vstack([self.weights[:, None] * basis, np.zeros(basis.shape[1])]).astype(np.float32)
        queries, owner = [], []
        for i, item in enumerate(self.items):
            for passages in self.passages(self.columns(item.words), np.array([0, item.size])):
                sums = passages.sums(self.latent)
                queries.append(sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9))
                owner += [i] * len(sums)
        self.queries, self.owner = np.vstack(queries).T, np.array(owner)

    @staticmethod
    def _near(hashes: np.ndarray, first: np.ndarray, text: int, begin: int, size: int) -> list[int]:
        """The words of a passage and ``size`` words on either side, within its text."""
        return hashes[max(first[text], begin - size) : min(first[text + 1], begin + 2 * BLOCK + size)].tolist()

    def find(self, hashes: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], float]:
        """The leaks in a run of texts: ``(text, item)`` with the share of the item."""
        found: dict[tuple[int, int], float] = {}
        for passages in self.passages(self.columns(hashes), first):
            sums = passages.sums(self.latent)
            close = sums @ self.queries >= COSINE * np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
            rows, queries = np.nonzero(close)
            if not len(rows):
                continue
            rows, items = np.divmod(np.unique(rows * len(self.items) + self.owner[queries]), len(self.items))
            # Words missing around a passage rule most items out before any order is compared.
            near = passages.near(len(self.vocabulary), self.margin)
            held = np.bitwise_count(near[rows] & self.bits[items]).sum(axis=1, dtype=np.int64)
            possible = held >= self.needed[items] - 1e-9
            for row, i in zip(rows[possible].tolist(), items[possible].tolist()):
                t, item = int(passages.text[row]), self.items[i]
                if (t, i) not in found:
                    if share := item.covered(self._near(hashes, first, t, passages.begin[row], item.size)):
                        found[t, i] = share
        return found


def _runs(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for row, data, offsets in byte_slices(batch.column("text")):
            words = Words(data, offsets)
            yield batch.column("id").slice(row, len(offsets) - 1), words.hashes(), words.first, words.texts()


def prepare(rows: DataFrame, items: list[Item]) -> Search:
    """Word weights and latent dimensions from all documents."""
    search = Search(items)
    size = len(search.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 1, np.int64)
        for _, hashes, first, texts in _runs(batches):
            held += np.bincount(np.unique(texts * (size + 1) + search.columns(hashes)) % (size + 1), minlength=size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(held[:size])], ["word", "n"])

    table = rows.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(size)
    held[table["word"].to_numpy()] = table["n"].to_numpy()
    total = rows.count()
    search.weights = np.log((total + 1) / (held + 1)) + 0.01

    rank = min(DIMENSIONS, size)
    test = np.random.default_rng(0).standard_normal((size, rank))
    table = np.vstack([search.weights[:, None] * test, np.zeros(rank)]).astype(np.float32)

    def multiply(hashes: np.ndarray, first: np.ndarray, out: np.ndarray) -> int:
        """Adds the passages' co-occurrences times ``test`` to ``out``; returns their number."""
        columns = search.columns(hashes)
        found = [(p.begin, p.text, p.sums(table)) for p in search.passages(columns, first)]
        if not found:
            return 0
        begin, text, sums = (np.concatenate(part) for part in zip(*found))
        block = np.searchsorted(begin, np.arange(len(hashes)), side="right") - 1
        # A word is in the passage that its block begins and in the one before.
        sums[1:] += np.where((text[1:] == text[:-1])[:, None], sums[:-1].copy(), 0)
        held = np.flatnonzero(columns < size)
        held = held[np.argsort(columns[held], kind="stable")]
        for some in np.array_split(held, len(held) // 10_000 + 1) if len(held) else []:
            word, at = np.unique(columns[some], return_index=True)
            out[word] += search.weights[word, None] * np.add.reduceat(sums[block[some]], at, axis=0)
        return len(begin)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, passages = np.zeros((size, rank)), 0
        for _, hashes, first, _ in _runs(batches):
            passages += multiply(hashes, first, out)
        cells = np.concatenate((out.ravel(), [passages]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    cells = rows.mapInArrow(sketch, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(size * rank + 1)
    sums[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    # The benchmark's own passages weigh as much as the documents', so their words stay apart.
    own = np.zeros((size, rank))
    count_own = sum(multiply(item.words, np.array([0, item.size]), own) for item in items)
    search.fit(sums[:-1].reshape(size, rank) / max(1.0, sums[-1]) + own / count_own, test)
    return search


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``(doc_id, item_id, covered)``: the benchmark items found in each document.

    ``covered`` is the share of the item's words that stand in the document in
    order. ``benchmark`` has the item's id and ``text``, and may have an
    ``answer``, which a leak then holds as well. Items
    without words are not searched for, and null texts hold none. Items are
    taken in turns of at most ``ITEMS``, so their number is not bounded.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    known = benchmark.select(F.col(item_col).cast("bigint").alias("item"), "text", answer.alias("answer")).distinct()
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id bigint, covered double"
    turns = -(-known.count() // ITEMS)
    # Rows made by the driver, even none, would start more Python workers in every executor.
    none = [F.col("id").alias("doc_id"), F.lit(0).cast("bigint").alias("item_id"), F.lit(0.0).alias("covered")]
    found = rows.filter(F.lit(False)).select(*none)
    for turn in range(turns):
        part = known.filter(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn).orderBy("item", "text").collect()
        words = hashed_words([r.text or "" for r in part])
        answers = hashed_words([r.answer or "" for r in part])
        items = [Item(r.item, w, a) for r, w, a in zip(part, words, answers) if len(w)]
        if not items:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(prepare(rows, items))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for ids, hashes, first, _ in _runs(batches):
                leaks = shared.value.find(hashes, first) if len(hashes) else {}
                if leaks:
                    texts, keys = zip(*leaks)
                    columns = [ids.take(pa.array(texts)), pa.array([shared.value.items[k].key for k in keys], pa.int64())]
                    names = ["doc_id", "item_id", "covered"]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(list(leaks.values()))], names)

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay as they are."""
    leaks = find_leaks(docs, benchmark, id_col, text_col)
    return without(docs, stored(leaks.select("doc_id").distinct(), "contaminated-documents"), id_col)


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
