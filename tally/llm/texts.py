"""Helpers shared by the text operators: stored intermediate tables and word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.checkpoints import require_checkpoint_dir

#: Texts are hashed in slices of about this many bytes, so scratch arrays stay small.
SLICE_BYTES = 1 << 20
#: A slice has fewer texts than this, so their positions fit into 16 bits.
SLICE_ROWS = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


#: While a table is stored, Python workers get texts in batches of about this many bytes.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back.

    This cuts the lineage: an executor lost later costs only the tasks it was
    running. Small batches keep the memory of an executor apart from its heap
    low. The files are removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


#: Up to this many ids (8 MB) are sent to every executor; more are matched by a shuffle.
BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``, a stored table with one column.

    Rows without an id stay.
    """
    ids = ids.toDF("_dropped")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, F.col(id_col) == F.col("_dropped"), "left_anti")


#: Hashes are looked up in a bitmap of 2^27 bits (16 MB).
FILTER_BITS = 27


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the 64-bit hashes in a table with one column; see ``may_hold``."""
    hashes = hashes.toDF("hash")
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int"))
    bits = hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the bitmap."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    """A random code per byte; 0 for separators, one code for both cases of an ASCII letter."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    for b in range(128):
        if not chr(b).isalnum():
            codes[b] = 0
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()


def byte_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of rows: ``(first row, bytes, row offsets)``.

    A run holds about ``SLICE_BYTES``, or one longer text. Null reads as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        stop = min(stop, row + SLICE_ROWS)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


class Words:
    """The words of a run of texts, as array positions, with hashes of any part of them.

    A word is a run of letters, digits and non-ASCII bytes; ASCII case is
    ignored. ``first[i]`` is the number of words before text ``i``. A hash is
    a difference of prefix sums of a polynomial over the bytes, so a whole
    run is hashed by a few array operations.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        codes = _CODES[data]
        inside = np.concatenate(([False], codes != 0, [False]))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        powers = np.full(len(data), _BASE)
        powers[:1] = 1
        np.multiply.accumulate(powers, out=powers)
        codes *= powers
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes)))
        powers.fill(_BASE_INVERSE)
        powers[:1] = 1
        np.multiply.accumulate(powers, out=powers)
        self._scale = powers[self.starts]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash per word, of its first ``longest`` bytes if given."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._scale)

    def texts(self) -> np.ndarray:
        """For each word, the position of its text in the run."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
