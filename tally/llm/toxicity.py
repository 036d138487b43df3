"""Toxicity scores from class-conditional language models.

Two Kneser-Ney models, one of toxic and one of ordinary documents, give each
word a likelihood after the word before it. A pair of words that a class has
seldom or never seen backs off to the number of different words that the
class has seen before this one, that to the same number for all words with
its beginning, and that to counts which both classes share. A document's
evidence is the difference of the two log-likelihoods per word, over the whole
text and over its most toxic passages; a logistic model turns it into a score
between 0 and 1.

The counts are Spark tables keyed by 64-bit hashes, and grow with the labelled
documents. A small model is sent to every worker. Of a larger one the most
common expressions are; the rare ones are joined with the texts that hold them,
which gives the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import BROADCAST_IDS, Words, byte_slices, hash_filter, may_hold, mix, read_table, stored, without

#: Bytes of a word that make its beginning.
BEGINNING = 6
#: The key of a word has this many bits of its own; those above them are its beginning's.
OWN_BITS = 28
#: Expressions that fewer labelled texts hold back off: so few texts may share a word by chance.
LEAST_TEXTS = 5
#: Lengths in words of the passages of which the most toxic one counts.
PASSAGES = (1, 4, 16)
N_FEATURES = 1 + len(PASSAGES)
#: The logistic model is fitted on at most this many labelled documents kept from the counts.
CALIBRATION_ROWS = 20_000
#: Up to this many expressions (48 MB) of a model are sent to every worker.
BROADCAST_EXPRESSIONS = 4_000_000

COUNT_SCHEMA = "history bigint, word bigint, ordinary bigint, toxic bigint, texts bigint"
CLASSES = ("ordinary", "toxic")


def _expressions(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of what precedes each word, of the word, and of its beginning; the first two XORed are the pair's key."""
    beginning = words.hashes(BEGINNING) >> np.uint64(OWN_BITS) << np.uint64(OWN_BITS)
    word = beginning | (words.hashes() >> np.uint64(64 - OWN_BITS)) | np.uint64(1)
    before = np.concatenate((np.zeros(1, np.uint64), word[:-1]))[: len(word)]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    return mix(before + np.uint64(1)), word, beginning


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of either class that hold each pair of words, by run of texts.

    ``texts`` counts those where the pair has the first occurrence of its
    second word, so over all pairs of a word it sums to the texts with the word.
    """
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for row, data, offsets in byte_slices(batch.column("text")):
            words = Words(data, offsets)
            if not len(words):
                continue
            history, word, _ = _expressions(words)
            texts = words.texts()
            order = np.lexsort((word, texts))
            opens = np.zeros(len(words), np.int64)
            opens[order] = np.concatenate(([True], (word[order][1:] != word[order][:-1]) | (texts[order][1:] != texts[order][:-1])))
            # Rows with one history stand together, which compresses them well on their way.
            order = np.lexsort((texts, word, history))
            history, word, texts = history[order], word[order], texts[order]
            new = np.concatenate(([True], (history[1:] != history[:-1]) | (word[1:] != word[:-1])))
            label = toxic[row + texts]
            once = new | np.concatenate(([True], texts[1:] != texts[:-1]))
            first = np.flatnonzero(new)
            counts = [np.add.reduceat((once & (label == c)).astype(np.int64), first) for c in (0, 1)]
            counts.append(np.add.reduceat(opens[order], first))
            keys = [k[first].view(np.int64) for k in (history, word)]
            names = ["history", "word", *CLASSES, "texts"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*keys, *counts)], names)


def _discounts(counts: DataFrame) -> dict[str, float]:
    """The Kneser-Ney discount of each class: the share of single counts among single and, doubly weighted, double ones."""
    seen = counts.agg(*[F.count_if(F.col(c) == n).alias(f"{c}{n}") for c in CLASSES for n in (1, 2)]).first()
    return {c: (seen[f"{c}1"] + 0.5) / (seen[f"{c}1"] + 2 * seen[f"{c}2"] + 1) for c in CLASSES}


def expression_ratios(labelled: DataFrame) -> tuple[DataFrame, float] | None:
    """``(key, ratio, n)``: log-likelihood ratios of the toxic to the ordinary model, and that of unknown words.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). A pair's ratio stands for
    itself. Without one, the ratios of the history and the word are added; a
    word without one has that of its beginning. The more texts hold an
    expression, the larger is ``n``. None if a class has no words.
    """
    counted = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_count_pairs, COUNT_SCHEMA)
    sums = [F.sum(c).alias(c) for c in (*CLASSES, "texts")]
    pairs = counted.groupBy("history", "word").agg(*sums)
    pairs = stored(pairs, "toxicity-pairs")

    def follows(c: str) -> Column:
        return F.count_if(F.col(c) > 0).alias(c)

    words = pairs.groupBy("word").agg(*map(follows, CLASSES), sums[-1])
    beginning = F.col("word").bitwiseAND(F.lit(-(1 << OWN_BITS)))
    words = stored(words.withColumn("beginning", beginning), "toxicity-words")
    starts = words.groupBy("beginning").agg(*sums)
    total = words.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CLASSES]).first().asDict()
    if not all(total.values()):
        return None

    # Each level's likelihood is its discounted count plus what the discounts set aside, dealt out by the level below.
    def seen(c: str, off: dict[str, float]) -> Column:
        return F.greatest(F.col(c) - off[c], F.lit(0.0))

    def ratio(likelihood: Callable[[str], Column]) -> Column:
        return F.log(likelihood("toxic")) - F.log(likelihood("ordinary"))

    def aside(counts: DataFrame, off: dict[str, float]) -> dict[str, float]:
        kinds = counts.agg(*map(follows, CLASSES)).first()
        return {c: off[c] * kinds[c] / total[c] for c in CLASSES}

    off = _discounts(starts)
    rest = aside(starts, off)
    both = F.col("ordinary") + F.col("toxic")
    starts = starts.select(
        "beginning",
        F.col("texts").alias("_texts"),
        both.alias("_both"),
        *[(seen(c, off) / total[c] + rest[c] * both / sum(total.values())).alias(f"_{c}") for c in CLASSES],
    )
    unknown = float(np.log(rest["toxic"] / rest["ordinary"]))

    off = _discounts(words)
    rest = aside(words, off)
    unknown_word = float(np.log(rest["toxic"] / rest["ordinary"]))
    words = words.join(starts, "beginning").select(
        "word",
        "texts",
        *[(seen(c, off) / total[c] + rest[c] * F.col(f"_{c}") * both / F.col("_both")).alias(f"_{c}") for c in CLASSES],
    )

    off = _discounts(pairs)
    histories = pairs.groupBy("history").agg(
        *[F.sum(c).alias(f"{c}_all") for c in CLASSES],
        *[F.coalesce(off[c] * F.count_if(F.col(c) > 0) / F.nullif(F.sum(c), F.lit(0)), F.lit(1.0)).alias(f"{c}_rest") for c in CLASSES],
        F.sum(both).alias("_seen"),
    )
    known = pairs.filter(both >= LEAST_TEXTS).drop("texts").join(histories, "history").join(words, "word")
    table = [
        known.select(
            F.col("history").bitwiseXOR(F.col("word")).alias("key"),
            ratio(lambda c: seen(c, off) / F.greatest(f"{c}_all", F.lit(1)) + F.col(f"{c}_rest") * F.col(f"_{c}")).alias("ratio"),
            both.alias("n"),
        ),
        histories.filter(F.col("_seen") >= LEAST_TEXTS).select("history", ratio(lambda c: F.col(f"{c}_rest")), "_seen"),
        words.filter(F.col("texts") >= LEAST_TEXTS).select("word", ratio(lambda c: F.col(f"_{c}")), "texts"),
        starts.filter(F.col("_texts") >= LEAST_TEXTS).select("beginning", ratio(lambda c: F.col(f"_{c}")) + unknown_word, "_texts"),
    ]
    table = table[0].union(table[1]).union(table[2]).union(table[3])
    return stored(table.select("key", F.col("ratio").cast("float").alias("ratio"), "n"), "toxicity-model"), unknown + unknown_word


Table = tuple[np.ndarray, np.ndarray]


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stands in the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    distinct, place = np.unique(wanted, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
    return at[place], (keys[at] == distinct)[place]


def _word_ratios(tables: list[Table], unknown: float, words: Words) -> np.ndarray:
    """The log-likelihood ratio of every word, from tables in order of their keys."""

    def look_up(wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        found = np.broadcast_to(np.asarray(otherwise, np.float32), len(wanted))
        for keys, ratios in tables:
            if len(keys):
                at, held = _places(keys, wanted)
                found = np.where(held, ratios[at], found)
        return found

    history, word, beginning = _expressions(words)
    return look_up(history ^ word, look_up(history, 0.0) + look_up(word, look_up(beginning, unknown)))


def text_evidence(ratios_of: Callable[[int, Words], np.ndarray], column: pa.Array) -> np.ndarray:
    """A row of features per text: the mean ratio of its words, and the highest mean ratio of a passage."""
    out = np.zeros((len(column), N_FEATURES))
    for row, data, offsets in byte_slices(column):
        words = Words(data, offsets)
        if not len(words):
            continue
        first, texts = words.first[:-1], words.texts()
        filled = np.flatnonzero(np.diff(words.first))
        begin, end = first[texts], words.first[1:][texts]
        sums = np.concatenate(([0.0], np.cumsum(ratios_of(row, words), dtype=np.float64)))
        out[row + filled, 0] = (sums[words.first[1:]] - sums[first])[filled] / np.diff(words.first)[filled]
        for at, length in enumerate(PASSAGES, 1):
            stop = np.minimum(np.arange(len(words)) + length, end)
            start = np.maximum(stop - length, begin)
            out[row + filled, at] = np.maximum.reduceat((sums[stop] - sums[start]) / length, first[filled])
    return out


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model by Newton steps; the first one is the intercept."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fold(id_col: str) -> Column:
    """One of five equal parts, by the id's text alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5


def _sorted_model(table: DataFrame) -> Table:
    """Keys, compared as unsigned numbers, and their ratios."""
    model = table.select("key", "ratio").toArrow()
    keys = model["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], model["ratio"].to_numpy()[order]


def _joined_ratios(rows: DataFrame, rare: DataFrame, common: Broadcast[Table]) -> DataFrame:
    """``rows`` with the expressions of ``rare`` that each text needs, as ``found``.

    A text is known by its hash. Should two texts share one, both get the
    expressions of either, which changes no ratio. Only expressions that may
    be in ``rare`` are moved.
    """
    known = rows.sparkSession.sparkContext.broadcast(hash_filter(rare.select("key")))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("digest").to_numpy()
            for row, data, offsets in byte_slices(batch.column("text")):
                words = Words(data, offsets)
                texts = row + words.texts()
                history, word, beginning = _expressions(words)
                # A pair with a ratio of its own needs no other.
                open_ = ~_places(common.value[0], history ^ word)[1]
                history, word, beginning, texts = history[open_], word[open_], beginning[open_], texts[open_]
                keys, texts = np.concatenate((history ^ word, history, word, beginning)), np.tile(texts, 4)
                chosen = may_hold(known.value, keys)
                keys, texts = keys[chosen], texts[chosen]
                chosen = ~_places(common.value[0], keys)[1]
                columns = [pa.array(digests[texts[chosen]]), pa.array(keys[chosen].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "key"])

    rows = rows.withColumn("digest", F.xxhash64("text"))
    wanted = rows.select("digest", "text").mapInArrow(needed, "digest bigint, key bigint").distinct()
    found = wanted.join(rare, "key").groupBy("digest").agg(F.collect_list(F.struct("key", "ratio")).alias("found"))
    return rows.join(found, "digest", "left").drop("digest")


def _evidence(rows: DataFrame, table: DataFrame, unknown: float, most_broadcast: int) -> DataFrame:
    """``(doc_id, evidence)`` for every row."""
    size = table.count()
    small = size <= most_broadcast
    if small:
        shared = rows.sparkSession.sparkContext.broadcast(_sorted_model(table))
    else:
        often = table.approxQuantile("n", [1 - most_broadcast / size], 0.001)[0]
        shared = rows.sparkSession.sparkContext.broadcast(_sorted_model(table.filter(F.col("n") > often)))
        rows = _joined_ratios(rows, table.filter(F.col("n") <= often).select("key", "ratio"), shared)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:

            def ratios_of(row: int, words: Words) -> np.ndarray:
                if small:
                    return _word_ratios([shared.value], unknown, words)
                found = batch.column("found").slice(row, len(words.first) - 1).flatten()
                keys, first = np.unique(found.field("key").to_numpy().view(np.uint64), return_index=True)
                return _word_ratios([shared.value, (keys, found.field("ratio").to_numpy()[first])], unknown, words)

            found = text_evidence(ratios_of, batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists.cast(pa.list_(pa.float64()))], ["doc_id", "evidence"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInArrow(add, f"doc_id {id_type}, evidence array<double>"), "toxicity-evidence")


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    calibration_rows: int = CALIBRATION_ROWS,
    most_broadcast: int = BROADCAST_EXPRESSIONS,
) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    ``labels`` has the id and ``toxic`` (0, 1 or null). Labels of the fifth of
    the ids that ``held_out`` marks are never used; another fifth fits the
    logistic model, the rest the counts. A null text counts as empty. Where
    one of the classes has no labelled words, every score is the share of
    toxic labels, 0 if there are none. Of a model of more than
    ``most_broadcast`` expressions, the rarer ones are joined with the texts.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = (
        labels.filter(F.col("toxic").isin(0, 1) & (fold(id_col) != 0))
        .groupBy(F.col(id_col).alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    known = stored(known, "toxicity-labels")
    # Hashing the labels' side spares sorting whole texts; few labels spare moving the texts at all.
    side = F.broadcast(known) if known.count() <= BROADCAST_IDS else known.hint("shuffle_hash")
    model = expression_ratios(rows.filter(fold("doc_id") > 1).join(side, "doc_id"))
    held_out = (F.coalesce(fold("doc_id"), F.lit(1)) == 0).alias("held_out")
    if model is None:
        share = known.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        score = F.lit(float(share))
        return rows.select("doc_id", held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))

    evidence = _evidence(rows, *model, most_broadcast)
    sample = (
        evidence.filter(fold("doc_id") == 1).join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(calibration_rows)
    ).toArrow()
    features = np.array(sample["evidence"].to_pylist()).reshape(-1, N_FEATURES)
    weights = fit_logistic(features, sample["toxic"].to_numpy()) if len(features) else np.array([-2.0, *[1.0] * N_FEATURES])
    total = sum((F.col("evidence")[i] * float(w) for i, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    score = 1 / (1 + F.exp(-total))
    return evidence.select("doc_id", held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows predicted to be toxic; all columns stay as they are."""
    scores = toxicity_scores(docs, labels, id_col, text_col)
    rejected = stored(scores.filter("predicted = 1").select("doc_id").distinct(), "toxic-documents")
    return without(docs, rejected, id_col)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
