"""Passages that repeat across documents, found with suffix arrays.

A passage repeats if ``LENGTH`` bytes of it also stand in another document.
Comparing every suffix of a large collection with every other would move each
byte many times, so the work is dealt out by content: of all 24-byte strings
in a stretch of ``LENGTH`` bytes, the one with the smallest hash is its
anchor. Equal stretches have equal anchors and meet in one task. Stretches
whose anchor stands in one document only are dropped beforehand.

Each task sorts the suffixes of its stretches in two stages: suffixes smaller
than their successor are sorted directly, the others follow from them by one
scan over the buckets of first bytes. Neighbours in that order whose common
prefix has ``LENGTH`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import BROADCAST_IDS, byte_slices, hash_filter, may_hold, mix, read_table, stored, without

LENGTH = 50
GRAM = 24
#: Bytes of stretches whose suffixes are sorted at once.
SORT_BYTES = 1 << 21


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, highest byte first; zeros follow the end."""
    words = np.concatenate((data, np.zeros(7, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        words = (words[:-step] << np.uint64(8 * step)) | words[step:]
    return words


def suffix_order(data: np.ndarray, depth: int = LENGTH, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes there, by ``depth`` bytes at least.

    With ``wanted``, a mask over ``data``, only those positions are returned,
    and besides them only the suffixes from which they follow are sorted.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    at = np.arange(n)
    differs = np.concatenate((data[1:] != data[:-1], [True]))
    change = np.minimum.accumulate(np.where(differs, at, n)[::-1])[::-1]
    smaller = np.where(change < n - 1, data[change] < data[np.minimum(change + 1, n - 1)], False)

    needed = np.ones(n, bool)
    if wanted is not None:
        # A suffix follows from its successors up to the first one that is sorted directly.
        stop = np.minimum.accumulate(np.where(smaller, at, n - 1)[::-1])[::-1]
        needed = np.maximum.accumulate(np.where(wanted, stop, -1)) >= at
    induced = needed & ~smaller

    direct = np.flatnonzero(needed & smaller)
    words = np.concatenate((_words(data), np.zeros(depth + 8, np.uint64)))
    direct = direct[np.lexsort([words[direct + i] for i in range(0, depth, 8)][::-1])]

    counts = np.bincount(data[needed], minlength=256)
    ends = np.cumsum(counts)
    head = ends - counts
    own = np.bincount(data[direct], minlength=256)
    order = np.empty(ends[-1], np.int64)
    done = np.cumsum(own) - own
    for c in np.flatnonzero(own):
        order[ends[c] - own[c] : ends[c]] = direct[done[c] : done[c] + own[c]]

    def induce(placed: np.ndarray) -> None:
        before = placed[placed > 0] - 1
        before = before[induced[before]]
        if len(before):
            first = data[before]
            turn = np.argsort(first, kind="stable")
            added = np.bincount(first, minlength=256)
            begins = np.cumsum(added) - added
            first = first[turn]
            order[head[first] + np.arange(len(first)) - begins[first]] = before[turn]
            head[:] += added

    scanned = head.copy()
    if needed[-1]:
        # The last suffix follows from the end of the data.
        order[head[data[-1]]] = n - 1
        head[data[-1]] += 1
    for c in np.flatnonzero(counts):
        while scanned[c] < head[c]:
            begin, scanned[c] = scanned[c], head[c]
            induce(order[begin : scanned[c]])
        induce(order[ends[c] - own[c] : ends[c]])
    return order if wanted is None else order[wanted[order]]


def _gram_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on; it works in place, as it runs over every byte."""
    factor, n = np.uint64(0xD6E8FEB86659FD93), len(words) - GRAM + 1
    hashes = words[:n] * factor
    for i in range(8, GRAM, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[i : i + n]
        hashes *= factor
    return mix(hashes)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``LENGTH``-byte strings with one anchor, for a run of texts.

    Returns the text, the first and the last begin of a string, and the hash
    of the anchor.
    """
    none = np.zeros(0, np.int64)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return none, none, none, none.astype(np.uint64)
    hashes = _gram_hashes(_words(data))
    # The smallest hash and, among equals, the leftmost; both in one number.
    low = hashes & np.uint64(0xFFFFFFFF00000000)
    low |= np.arange(len(hashes), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    inside = np.arange(LENGTH, n + LENGTH) <= np.repeat(offsets[1:], np.diff(offsets))[:n]
    # Strings of different texts are never neighbours, as none begins in the last bytes of a text.
    edge = np.concatenate(([False], inside, [False]))
    new = np.concatenate(([True], low[1:] != low[:-1], [True]))
    first = np.flatnonzero(inside & (new[:-1] | ~edge[:-2]))
    last = np.flatnonzero(inside & (new[1:] | ~edge[2:]))
    text = np.searchsorted(offsets, first, side="right") - 1
    return text, first, last, hashes[(low[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]


def _rows_of(batches: Iterator[pa.RecordBatch]):
    """Per run of texts: ids, versions, bytes, offsets, and stretches whose anchors hold the texts' scope."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        versions = batch.column("version").to_numpy()
        scopes = batch.column("scope").to_numpy().view(np.uint64)
        for row, data, offsets in byte_slices(batch.column("text")):
            text, first, last, gram = stretches(data, offsets)
            yield ids[row + text], versions[row + text], data, offsets[text], first, last, mix(gram ^ scopes[row + text])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, *_, gram in _rows_of(batches):
        yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(ids)], ["gram", "id"])


def _shared_stretches(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, versions, data, start, first, last, gram in _rows_of(batches):
        chosen = np.flatnonzero(may_hold(bitmap, gram))
        first, size = first[chosen], last[chosen] + LENGTH - first[chosen]
        ends = np.concatenate(([0], np.cumsum(size)))
        take = np.repeat(first - ends[:-1], size) + np.arange(ends[-1])
        strings = pa.Array.from_buffers(
            pa.binary(), len(chosen), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[take])]
        )
        places = [pa.array(c) for c in (ids[chosen], versions[chosen], (first - start[chosen]).astype(np.int32))]
        columns = [pa.array(gram[chosen].view(np.int64)), strings, *places]
        yield pa.RecordBatch.from_arrays(columns, ["gram", "stretch", "id", "version", "at"])


def _distinct_stretches(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shared stretches of each run of texts once, with the first and the last document there."""
    for batch in _shared_stretches(batches, bitmap):
        found = pa.Table.from_batches([batch.select(["gram", "stretch", "id"])]).group_by(["gram", "stretch"], use_threads=False)
        found = found.aggregate([("id", "min"), ("id", "max")]).select(["gram", "stretch", "id_min", "id_max"])
        yield from found.rename_columns(["gram", "stretch", "low", "high"]).combine_chunks().to_batches()


REPEAT_SCHEMA = "stretch_key bigint, first_begin int, last_begin int, low bigint, high bigint"


def _repeats(group: pa.Table) -> pa.RecordBatch:
    """Which strings of a group of stretches stand in several documents, and in which first and last."""
    stretch = group["stretch"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(stretch.buffers()[1], np.int64)[stretch.offset : stretch.offset + len(stretch) + 1]
    data = np.frombuffer(stretch.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    low, high = group["low"].to_numpy(), group["high"].to_numpy()
    owner = np.repeat(np.arange(len(stretch)), np.diff(offsets))
    order = suffix_order(data, wanted=np.arange(LENGTH, len(data) + LENGTH) <= np.repeat(offsets[1:], np.diff(offsets)))
    words = _words(data)
    same = np.ones(len(order) - 1, bool)
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        part = words[order + i]
        same &= part[1:] == part[:-1]
    begin = np.flatnonzero(np.concatenate(([True], ~same)))
    size = np.diff(np.concatenate((begin, [len(order)])))
    lowest, highest = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(low[owner[order]], begin), size)
    highest[order] = np.repeat(np.maximum.reduceat(high[owner[order]], begin), size)
    # Neighbouring strings with the same first and last document make one row.
    at = np.sort(order)
    at = at[lowest[at] < highest[at]]
    new = np.ones(len(at), bool)
    new[1:] = (
        (at[1:] != at[:-1] + 1)
        | (owner[at[1:]] != owner[at[:-1]])
        | (lowest[at[1:]] != lowest[at[:-1]])
        | (highest[at[1:]] != highest[at[:-1]])
    )
    first = at[new]
    last = at[np.concatenate((np.flatnonzero(new)[1:], [len(at)])) - 1] if len(at) else at
    row = owner[first]
    columns = [
        group["stretch_key"].to_numpy()[row],
        (first - offsets[row]).astype(np.int32),
        (last - offsets[row]).astype(np.int32),
        lowest[first],
        highest[first],
    ]
    names = ["stretch_key", "first_begin", "last_begin", "low", "high"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of whole anchors' stretches, about ``SORT_BYTES`` at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        if sum(b.column("stretch").nbytes for b in waiting) < SORT_BYTES:
            continue
        table = pa.Table.from_batches(waiting)
        grams = table["gram"].to_numpy()
        whole = int(np.searchsorted(grams, grams[-1]))
        if whole:
            yield _repeats(table.slice(0, whole))
            waiting = table.slice(whole).combine_chunks().to_batches()
    if waiting:
        yield _repeats(pa.Table.from_batches(waiting))


def text_version(text: Column) -> Column:
    """A hash that tells the texts of one id apart."""
    return F.hash(text)


def repeated_spans(texts: DataFrame, keep_first: bool = True) -> DataFrame:
    """``(id, version, spans)``: the byte ranges of each text that also stand in another one.

    ``texts`` has ``id`` (bigint), ``text`` and ``scope`` (bigint); only texts
    of one scope are compared. With ``keep_first`` a string is no repeat in
    the text of the smallest id that holds it. Spans may overlap. Rows without
    an id take no part. Different texts of one id are told apart by
    ``version``, their ``text_version``; they are not repeats of each other.
    """
    spark = texts.sparkSession
    texts = texts.filter(F.col("id").isNotNull()).select("id", text_version(F.col("text")).alias("version"), "scope", "text")
    grams = texts.mapInArrow(_anchors, "gram bigint, id bigint").groupBy("gram").agg(F.min("id").alias("a"), F.max("id").alias("b"))
    shared = spark.sparkContext.broadcast(hash_filter(grams.filter("a < b").select("gram")))

    found = texts.mapInArrow(
        lambda batches: _shared_stretches(batches, shared.value), "gram bigint, stretch binary, id bigint, version int, at int"
    )
    stretch_key = F.xxhash64("gram", "stretch").alias("stretch_key")
    # Copies of a stretch shrink before they are moved. They are then grouped where their anchor is, so bytes move once.
    distinct = texts.mapInArrow(
        lambda batches: _distinct_stretches(batches, shared.value), "gram bigint, stretch binary, low bigint, high bigint"
    )
    distinct = distinct.repartition("gram").groupBy("gram", "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    repeats = distinct.select("*", stretch_key).sortWithinPartitions("gram").mapInArrow(_sort_groups, REPEAT_SCHEMA)
    repeats = stored(repeats, "repeated-strings")
    spans = found.select(stretch_key, "id", "version", "at").join(repeats, "stretch_key")
    if keep_first:
        spans = spans.filter("low < id")
    begin, end = F.col("at") + F.col("first_begin"), F.col("at") + F.col("last_begin") + LENGTH
    spans = spans.select("id", "version", F.struct(begin.cast("int").alias("begin"), end.cast("int").alias("end")).alias("span"))
    return stored(spans.groupBy("id", "version").agg(F.collect_set("span").alias("spans")), "repeated-spans")


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 200):
            part = batch.slice(row, 200)
            kept, removed, runs = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans")):
                data = np.frombuffer((text or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid and len(spans.values):
                    np.add.at(depth, spans.values.field("begin").to_numpy(), 1)
                    np.add.at(depth, spans.values.field("end").to_numpy(), -1)
                covered = np.cumsum(depth)[:-1] > 0
                kept.append(data[~covered].tobytes())
                removed.append(int(covered.sum()))
                runs.append(int(np.count_nonzero(covered & ~np.concatenate(([False], covered[:-1])))) if len(data) else 0)
            columns = [part.column("id"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row.

    Removed is each byte within a ``LENGTH``-byte string that also begins in
    the text of a smaller id. ``kept`` is the rest as bytes, ``n_spans`` the
    number of separate stretches removed. A null text counts as empty. Texts
    without an id are neither compared nor changed; texts that share an
    id are each compared with those of smaller ids only.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"))
    size = F.octet_length("text").cast("bigint")
    # Whole copies need no search: all of a later copy stands in the first one.
    digests = rows.filter("id IS NOT NULL").select("id", F.sha2("text", 256).alias("digest"), (size >= LENGTH).alias("long"))
    copied = digests.filter("long").groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("_last")).filter("first < _last")
    copied = stored(copied.select("digest", "first"), "copied-texts")
    later = digests.join(copied, "digest").filter("first < id").select("id").distinct()
    # Where an id has several texts, a copy among them says nothing about the others.
    several = digests.groupBy("id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a < b")
    later = stored(later.join(several, "id", "left_anti"), "later-copies")
    spans = repeated_spans(without(rows, later, "id").withColumn("scope", F.lit(0).cast("bigint")))

    changed = stored(spans.select("id").distinct().union(later), "changed-texts")
    whole = without(rows, changed, "id").select(
        "id", size.alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"),
        F.col("text").cast("binary").alias("kept"),
    )

    def only(ids: DataFrame) -> DataFrame:
        ids = ids.select(F.col("id").alias("_id")).distinct()
        return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, F.col("id") == F.col("_id"), "left_semi")

    copies = only(later).select(
        "id", size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"),
        F.lit(b"").alias("kept"),
    )
    cut = only(spans).withColumn("version", text_version(F.col("text"))).join(spans, ["id", "version"], "left").mapInArrow(_cut_spans, "id bigint, n_removed bigint, n_spans bigint, kept binary")
    cut = cut.select("id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept")
    return whole.unionByName(copies).unionByName(cut).withColumnRenamed("id", "doc_id")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    found = remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
