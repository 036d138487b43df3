"""Writers for plain-text outputs.

Every writer emits unquoted text lines with ``write.text`` (the CSV writer
would quote a term holding a double quote), separated by LF, and fails when
the output folder already exists, so a job never mixes its files with an
earlier run's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _write(lines: Column, df: DataFrame, path: str) -> None:
    df.select(lines.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def key_value_line(keys: Sequence[str], value: str) -> Column:
    """``k1,k2,…<TAB>value``: a composite key joined by commas, then a tab; null is empty."""
    key = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
    return F.concat(key, F.lit("\t"), F.coalesce(F.col(value).cast("string"), F.lit("")))


def write_key_values(df: DataFrame, path: str, keys: Sequence[str], value: str) -> None:
    """Writes ``key<TAB>value`` part files."""
    _write(key_value_line(keys, value), df, path)


#: How a null is written in tab-separated records.
NULL = r"\N"


def write_records(df: DataFrame, path: str) -> None:
    """Writes all columns as tab-separated text; ``read_records`` reads them back."""
    _write(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL)) for c in df.columns]), df, path)


def write_lines(df: DataFrame, path: str, col: str) -> None:
    """Writes one value of ``col`` per line."""
    _write(F.col(col).cast("string"), df, path)


def write_item_lists(df: DataFrame, path: str, owner: str = "user_id", items: str = "items") -> None:
    """Writes ``owner<TAB>item,item,…`` lines."""
    _write(F.concat(F.col(owner), F.lit("\t"), F.array_join(items, ",")), df, path)


def write_ordered(df: DataFrame, path: str, line: Column, order: str, single_file: bool = False) -> None:
    """Writes lines in ascending ``order``.

    By default the output is globally sorted by a range-partitioned sort, so
    part files read in name order give the lines in order and every task
    writes only its own range. ``single_file`` gathers the lines into one
    file, for outputs that must be one document and are bounded in size.
    """
    out = df.select(line.alias("value"), F.col(order).alias("_o"))
    out = out.repartition(1).sortWithinPartitions("_o") if single_file else out.orderBy("_o")
    out.select("value").write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_document(lines: DataFrame, path: str, line_no: str = "line_no", line: str = "line") -> None:
    """Writes ``(line_no, line)`` rows as one text file in line order."""
    write_ordered(lines, path, F.col(line), line_no, single_file=True)
