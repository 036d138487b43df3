"""Near-duplicate documents by weighted MinHash with darts.

A document is a bag of five-word shingles; the weight of a shingle is the
number of times it occurs. Every unit of weight is a region in which hashed
darts land one after the other, at the same places in every document. Each
dart falls on one coordinate of the signature, and the earliest dart of a
coordinate is its value, so two documents agree in a coordinate with a
probability equal to their weighted Jaccard similarity. Rare darts suffice for
a long document, which makes signatures cheap.

Signatures are joined by bands. In each group of documents that share a band
all are compared with three leaders: the most central document, and two that
the group's other bands mostly choose as well. Each is also compared with the
next two in the order of the bands that follow, where documents that agree in
more than one band lie side by side. The comparisons grow with the members of
a group, not with their pairs, and a document has a chance in each of its
bands. Every link is checked on the whole bags of shingles, and classes are
the connected components of the links.

Links between the classes found so far are then searched for exactly. Two
similar bags share a shingle among the first few of any common order; with the
rarest first, few other bags share it. Only documents that have enough shingles
in common with other classes take part. The pairs can grow with the square of a
group of documents that are nearly similar enough, so most of them are ruled
out by small sketches before any bags are moved: each shingle flips one bit of
its bag's sketch, and bags differ in at least as many shingles as their sketches
in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.texts import BROADCAST_IDS, Words, byte_slices, mix, read_table, stored, without
from tally.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
#: Expected darts per document: enough that few of the coordinates stay empty.
DARTS = BANDS * ROWS * (np.log(BANDS * ROWS) + 2)

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Units of shingle weight of a run of texts: ``(text, unit)``, sorted by text.

    The second occurrence of a shingle in a text is a unit of its own, equal
    in all texts. A text of fewer than five words has one shingle.
    """
    hashes = np.concatenate((words.hashes(), np.zeros(SHINGLE, np.uint64)))
    texts = words.texts()
    n, end = len(words), words.first[1:][texts]
    at = np.arange(n)
    shingles = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        shingles = shingles * _STEP + np.where(at + i < end, hashes[i : n + i], np.uint64(0))
    whole = (at + SHINGLE <= end) | (at == words.first[:-1][texts])
    # One sort by text and shingle: 16 bits hold the text's position in the run.
    keys = np.sort((texts[whole].astype(np.uint64) << np.uint64(48)) | (mix(shingles[whole]) >> np.uint64(16)))
    new = np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
    place = np.arange(len(keys))
    copy = (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)
    unit = keys & np.uint64((1 << 48) - 1)
    return (keys >> np.uint64(48)).astype(np.int64), mix(unit + copy * _STEP)


def signatures(texts: np.ndarray, units: np.ndarray, n_texts: int) -> np.ndarray:
    """Band hashes, one row per text; texts without units get zeros."""
    size = BANDS * ROWS
    weight = np.bincount(texts, minlength=n_texts)
    horizon = (DARTS / np.maximum(weight, 1))[texts]
    first = np.full(n_texts * size, np.inf)
    time = np.zeros(len(units))
    thrown = []
    dart = units
    while len(dart):
        # Darts arrive in each unit of weight like a Poisson process.
        dart = mix(dart + _STEP)
        time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        inside = time < horizon
        texts, dart, time, horizon = texts[inside], dart[inside], time[inside], horizon[inside]
        slot = texts * size + (mix(dart) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        thrown.append((slot, time, dart))
    values = np.zeros(n_texts * size, np.uint64)
    for slot, time, dart in thrown:
        earliest = first[slot] == time
        values[slot[earliest]] = dart[earliest]
    values = values.reshape(n_texts, BANDS, ROWS)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n_texts, BANDS)).copy()
    for i in range(ROWS):
        bands = mix(bands * _STEP + values[:, :, i])
    bands[weight == 0] = 0
    return bands


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content, weights, signs = [], [], []
        for _, data, offsets in byte_slices(batch.column("text")):
            texts, units = weighted_shingles(Words(data, offsets))
            n = len(offsets) - 1
            weight = np.bincount(texts, minlength=n)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(units)))
            ends = np.cumsum(weight)
            content.append(mix(sums[ends] - sums[ends - weight] + weight.astype(np.uint64)))
            weights.append(weight)
            signs.append(signatures(texts, units, n))
        if not signs:
            continue
        bands = np.concatenate(signs).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
        columns = [batch.column("id"), pa.array(np.concatenate(content).view(np.int64)), pa.array(np.concatenate(weights)), lists]
        yield pa.RecordBatch.from_arrays(columns, ["id", "content", "weight", "bands"])


def sketches(texts: np.ndarray, units: np.ndarray, weight: np.ndarray) -> pa.ListArray:
    """The parity of the units that fall on each bit, with at least four bits per unit; the length is a power of two."""
    size = 1 << np.ceil(np.log2(np.maximum(weight, 16) / 16)).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(size)))
    place = units & (64 * size[texts] - 1).astype(np.uint64)
    bits = np.zeros(ends[-1], np.uint64)
    np.bitwise_xor.at(bits, ends[texts] + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return pa.ListArray.from_arrays(ends.astype(np.int32), bits.view(np.int64))


def _differing_bits(a: str, b: str) -> Column:
    """The bits in which two sketches differ; one of twice the length is folded first."""
    size = F.least(F.size(a), F.size(b))

    def folded(sketch: str) -> Column:
        halves = F.zip_with(F.slice(sketch, F.lit(1), size), F.slice(sketch, size + 1, size), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > size, halves).otherwise(F.col(sketch))

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, m: n + m)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in byte_slices(batch.column("text")):
            texts, units = weighted_shingles(Words(data, offsets))
            weight = np.bincount(texts, minlength=len(offsets) - 1)
            ends = np.concatenate(([0], np.cumsum(weight))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, units.view(np.int64)), sketches(texts, units, weight)]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(offsets) - 1), *lists], ["id", "bag", "sketch"])


def _bags_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The bags ``(id, bag, sketch)`` of the documents in ``ids``, a table with one column; stored."""
    wanted = stored(ids.distinct().toDF("_wanted"), "near-candidate-ids")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    chosen = rows.join(wanted, F.col("id") == F.col("_wanted"), "left_semi")
    return stored(chosen.mapInArrow(_bags, "id bigint, bag array<bigint>, sketch array<bigint>").dropDuplicates(["id"]), "shingle-bags")


def _links(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` whose documents ``a`` and ``b`` have similar enough bags; stored."""
    bags = bags.select("id", "bag")
    both = pairs.join(bags.toDF("b", "_b"), "b").join(bags.toDF("a", "_a"), "a")
    shared = F.size(F.array_intersect("_a", "_b"))
    alike = shared >= similarity * (F.size("_a") + F.size("_b") - shared)
    return stored(both.filter(alike).select(pairs.columns), "near-links")


def _neighbours(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs of each row with the next two of the same band, if their sizes allow the similarity."""
    before = None
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("band", "id", "weight")])
        if before is not None:
            rows = np.concatenate((before, rows), axis=1)
        before = rows[:, -2:]
        pairs = []
        for step in (1, 2):
            (band, one, size), (other_band, other, other_size) = rows[:, :-step], rows[:, step:]
            chosen = (band == other_band) & (np.minimum(size, other_size) >= similarity * np.maximum(size, other_size))
            pairs.append(np.stack((one, other))[:, chosen])
        found = np.concatenate(pairs, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(found.min(axis=0)), pa.array(found.max(axis=0))], ["b", "a"])


def _first_units(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The smallest units of each bag: a similar bag has at least a tenth as many of them as it has units."""
    for batch in batches:
        ids, classes = batch.column("id").to_numpy(), batch.column("class").to_numpy()
        for row, data, offsets in byte_slices(batch.column("text")):
            texts, units = weighted_shingles(Words(data, offsets))
            weight = np.bincount(texts, minlength=len(offsets) - 1)
            keys = np.sort((texts.astype(np.uint64) << np.uint64(48)) | (units >> np.uint64(16)))
            rank = np.arange(len(keys)) - (np.cumsum(weight) - weight)[texts]
            size = weight - np.ceil(similarity * weight - 1e-9) + np.maximum(1, weight // 10)
            chosen = rank < size[texts]
            unit, text = (keys[chosen] & np.uint64((1 << 48) - 1)).view(np.int64), row + texts[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (unit, ids[text], classes[text])], ["unit", "id", "class"])


def _sharing_rare_units(bags: DataFrame, classed: DataFrame, similarity: float) -> DataFrame:
    """Pairs of bags of different classes that may be similar: ``(a, b, class_a, class_b, _both)``, ``a`` the smaller.

    Of what two similar bags share, none comes before their first common unit, so each bag still has that many
    units left there. The units left bound the size of a similar bag: the ``reach`` of a bag at a unit.
    """
    units = bags.join(classed, "id").select("id", "weight", "class", F.explode("bag").alias("unit"))
    common = units.groupBy("unit").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("_low"), F.max("class").alias("_high"))
    common = units.join(common.filter("_low < _high").select("unit", "n"), "unit")
    left = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), F.desc("unit")))
    reach = F.floor(left * ((1 + similarity) / similarity) - F.col("weight") + 1e-6)
    ranked = common.select("unit", "class", "id", "weight", reach.alias("reach"))
    rare = stored(ranked.filter(F.col("reach") >= similarity * F.col("weight") - 1e-6), "rare-shingles")

    # Each bag meets the classes that hold larger ones within its reach, then their members; its own class never.
    smaller = rare.filter("reach >= weight").toDF("unit", "class_a", "a", "_a", "_reach_a")
    heads = rare.groupBy("unit", F.col("class").alias("class_b")).agg(
        F.min("weight").alias("_least"), F.max(F.least("weight", "reach")).alias("_most")
    )
    fits = (F.col("_a") <= F.col("_most")) & (F.greatest("_a", "_least") <= F.least("_reach_a", F.col("_a") / similarity + 1e-6))
    meet = smaller.join(heads, "unit").filter((F.col("class_a") != F.col("class_b")) & fits).drop("_least", "_most")
    larger = rare.toDF("unit", "class_b", "b", "_b", "_reach_b")
    near_size = F.expr("_a < _b OR (_a = _b AND a < b)") & (F.col("_a") >= similarity * F.col("_b") - 1e-6)
    near = meet.join(larger, ["unit", "class_b"]).filter(near_size & F.expr("_b <= _reach_a AND _a <= _reach_b"))
    return near.select("a", "b", "class_a", "class_b", (F.col("_a") + F.col("_b")).alias("_both")).distinct()


def _links_between(rows: DataFrame, classed: DataFrame, similarity: float) -> DataFrame:
    """All links between different classes, as ``(a, b, class_a, class_b)``; stored.

    ``classed`` has the ``id``, ``weight`` and ``class`` of one document for each distinct bag.
    """
    least = F.ceil(similarity * F.col("weight") - 1e-9)
    known = classed.select(F.col("id").alias("_id"), "class")
    if classed.count() <= BROADCAST_IDS:
        known = F.broadcast(known)
    texts = rows.join(known, F.col("id") == F.col("_id")).select("id", "class", "text")
    first = texts.mapInArrow(lambda batches: _first_units(batches, similarity), "unit bigint, id bigint, class bigint")
    # A unit held by one class only links nothing, so such units may come first in the common order.
    holders = Window.partitionBy("unit")
    ends = first.withColumns({"_low": F.min("class").over(holders), "_high": F.max("class").over(holders)})
    met = ends.filter("_low < _high").groupBy("id").agg(F.count(F.lit(1)).alias("met"))
    # The smallest similar bag bounds how many of the first units are shared.
    enough = F.col("met") >= F.greatest(F.lit(1), F.floor(least / 10))
    bags = _bags_of(rows, met.join(classed, "id").filter(enough).select("id"))

    pairs = _sharing_rare_units(bags, classed, similarity)
    sketched = bags.select("id", "sketch")
    pairs = pairs.join(sketched.toDF("b", "_b"), "b").join(sketched.toDF("a", "_a"), "a")
    alike = _differing_bits("_a", "_b") <= F.col("_both") * ((1 - similarity) / (1 + similarity)) + 1e-6
    return _links(stored(pairs.filter(alike).select("a", "b", "class_a", "class_b"), "near-candidates"), bags, similarity)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, exact: bool = True
) -> DataFrame:
    """``(doc_id, class_id)`` for every row; ``class_id`` is the smallest id of its class.

    Documents are in one class if a chain of pairs of at least ``similarity``
    joins them. Texts without words, null ones among them, and rows without an
    id are classes of their own. Rows repeated under one id share their class.
    Every link is found. Without ``exact`` each is found with high
    probability only, at a fraction of the work.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(rows.mapInArrow(_sign, "id bigint, content bigint, weight bigint, bands array<bigint>"), "signatures")
    # Texts with the same bag of shingles need one member only; hot groups shrink within each task.
    same = (
        signed.filter("weight > 0 AND id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("id").alias("id"), F.min("weight").alias("weight"), F.min("bands").alias("bands"))
    )
    same = stored(same, "distinct-bags")
    # With each band its two successors, by which a group is put in order.
    runs = F.transform(
        F.col("bands"),
        lambda band, i: F.struct(band.alias("band"), *[F.get("bands", (i + n) % BANDS).alias(f"next{n}") for n in (1, 2)]),
    )
    banded = same.select("id", "weight", F.inline(runs))
    sizes = stored(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "band-sizes")
    shared = stored(banded.join(sizes, "band"), "shared-bands")
    # A document that meets many others stands in the middle of its group.
    central = shared.groupBy("id").agg(F.sum("n").alias("met"))
    members = stored(shared.join(central, "id").select("band", "id", "weight", "met"), "band-members")
    # The other leaders are those first by a hash of the id, so bands of one group mostly agree on them.
    leader = F.struct("id", "weight")
    leaders = members.groupBy("band").agg(
        F.max_by(leader, F.struct("met", "id")).alias("_0"),
        F.min_by(leader, F.xxhash64("id")).alias("_1"),
        F.max_by(leader, F.xxhash64("id")).alias("_2"),
    )
    leaders = stored(leaders.select("band", F.explode(F.array_distinct(F.array("_0", "_1", "_2"))).alias("leader")), "band-leaders")
    size, other = F.col("weight"), F.col("leader.weight")
    near_size = F.least(size, other) >= similarity * F.greatest(size, other)
    stars = members.join(leaders, "band").filter((F.col("id") != F.col("leader.id")) & near_size)
    stars = stars.select(F.least("id", "leader.id").alias("b"), F.greatest("id", "leader.id").alias("a"))
    order = ["band", "next1", "next2", "id"]
    lined = shared.repartition("band").sortWithinPartitions(*order).select("band", "id", "weight")
    beside = lined.mapInArrow(lambda batches: _neighbours(batches, similarity), "b bigint, a bigint")
    pairs = stored(stars.unionByName(beside).distinct(), "near-candidates")
    links = _links(pairs, _bags_of(rows, pairs.select("a").union(pairs.select("b"))), similarity)
    classes = connected_components(links, "a", "b").select("node", "component")
    classed = same.join(classes, F.col("id") == F.col("node"), "left").select(
        "content", "id", "weight", F.coalesce("component", "id").alias("class")
    )
    if not exact:
        return _members(signed, classed.withColumnRenamed("class", "class_id"))
    classed = stored(classed, "bag-classes")
    joined = connected_components(_links_between(rows, classed.drop("content"), similarity), "class_a", "class_b")
    joined = joined.select("node", "component")
    members_of = classed.join(joined, F.col("class") == F.col("node"), "left").select(
        "content", F.coalesce("component", "class").alias("class_id")
    )
    return _members(signed, members_of)


def _members(signed: DataFrame, classed: DataFrame) -> DataFrame:
    """The class of every row, from that of its bag."""
    members_of = stored(classed.select("content", "class_id"), "joined-classes")
    return signed.join(members_of, "content", "left").select(
        F.col("id").alias("doc_id"),
        F.when((F.col("weight") > 0) & F.col("id").isNotNull(), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each class; all columns stay."""
    classes = near_duplicates(docs, id_col, text_col)
    dropped = stored(classes.filter("doc_id != class_id").select("doc_id").distinct(), "near-copies")
    return without(docs, dropped, id_col)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
