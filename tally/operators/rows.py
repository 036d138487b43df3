"""Generic row operators: counted filters, ranked top-k and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.checkpoints import RoundFiles


def split_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """One row ``(selected, discarded)`` counting the rows a filter keeps and drops.

    Both counters come out of one pass with partial aggregation. A null
    predicate counts as discarded, so the two always sum to the input size,
    and an empty input still gives one row ``(0, 0)``.
    """
    keep = F.coalesce(predicate, F.lit(False))
    return df.agg(
        F.count_if(keep).cast("bigint").alias("selected"),
        F.count_if(~keep).cast("bigint").alias("discarded"),
    )


def observed_filter(df: DataFrame, predicate: Column, name: str = "filter_counts"):
    """Filters ``df`` and counts kept and dropped rows in the same pass.

    Returns ``(kept_rows, observation)``. The counters become readable through
    ``observation.get`` once an action on ``kept_rows`` has finished, as job
    counters do. The filter runs after the observation point, so it is not
    pushed into the scan: dropped rows must be seen to be counted.
    """
    from pyspark.sql import Observation

    keep = F.coalesce(predicate, F.lit(False))
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count_if(keep).cast("bigint").alias("selected"),
        F.count_if(~keep).cast("bigint").alias("discarded"),
    )
    return observed.filter(keep), obs


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` plus ``pos``, their rank from 1.

    ``orderBy(...).limit(k)`` plans a ``TakeOrderedAndProject``: every task
    keeps its own best ``k`` and only those reach the final merge, so there is
    no full sort or shuffle of the input. ``pos`` is numbered over those at
    most ``k`` rows. Fewer than ``k`` rows returns them all.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    best = df.orderBy(*order).limit(k)
    return best.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def ranked(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """All rows in ``order`` with ``pos``, their position from 1.

    A window ordered over the whole input would pull every row into one task.
    Instead the rows are range-partitioned and sorted, each row takes its
    index inside its sorted partition from ``monotonically_increasing_id``
    (partition number in the upper bits, index in the lower 33), and a
    partition's offset is the number of rows in the partitions before it.
    The sorted rows are stored once under the checkpoint folder: a second
    evaluation of the sort could cut the partitions elsewhere, and rows would
    get wrong positions or none. The offsets table has one row per partition,
    so broadcasting it is bounded by the partition count, not by the data.
    """
    low_bits = (1 << 33) - 1
    s = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    s = s.withColumn("_part", F.shiftright("_rid", 33)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit(low_bits))
    )
    s = RoundFiles(df.sparkSession, "ranked").save(s, "rows")
    sizes = s.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        s.join(F.broadcast(offsets), "_part")
        .withColumn("pos", (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_rid", "_part", "_local", "_offset")
    )


def first_rows(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` for a repeatable preview."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def drop_header(lines: DataFrame, rule: str, value: str, col: str = "line", sep: str = ",", field: int = 0) -> DataFrame:
    """Drops header rows anywhere in the input, by one of three rules.

    * ``rule='equals'``: the whole line equals ``value``.
    * ``rule='field'``: field ``field`` (split at ``sep``) equals ``value``, ignoring case.
    * ``rule='contains'``: the line contains ``value``. This also drops data
      rows that happen to contain it, so prefer the other two.
    """
    line = F.col(col)
    if rule == "equals":
        is_header = line == F.lit(value)
    elif rule == "field":
        is_header = F.lower(F.get(F.split(line, _literal_pattern(sep), -1), field)) == F.lit(value.lower())
    elif rule == "contains":
        is_header = line.contains(value)
    else:
        raise ValueError(f"unknown header rule {rule!r}")
    return lines.filter(~F.coalesce(is_header, F.lit(False)))


def _literal_pattern(sep: str) -> str:
    import re

    return re.escape(sep)


def project_fields(lines: DataFrame, sep: str, fields: dict[str, int], col: str = "line") -> DataFrame:
    """Picks, reorders and names fields by position, splitting at every ``sep`` and ignoring quotes.

    A missing field is null.
    """
    parts = F.split(F.col(col), _literal_pattern(sep), -1)
    return lines.select(*[F.get(parts, i).alias(name) for name, i in fields.items()])
