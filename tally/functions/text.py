"""Column expressions for raw text lines and term-frequency records.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never starts a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tokens: space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# A bigram is kept only when both of its tokens are entirely ASCII lower-case
# letters and digits, joined by one space.
BIGRAM_PATTERN = r"\A[a-z0-9]+ [a-z0-9]+\z"

# A frequency value is an optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(line: Column | str) -> Column:
    """Lower-cases a line and splits it on runs of white space.

    Empty tokens (from leading or trailing blanks) are dropped; punctuation,
    digits and accents stay part of the token.
    """
    return F.array_remove(F.split(F.lower(_col(line)), WHITESPACE_RUN), F.lit(""))


def bigram_terms(tokens: Column | str) -> Column:
    """Adjacent token pairs of one line, as ``'a b'`` strings.

    Pairs overlap (``x x x`` gives ``x x`` twice). A pair survives only when
    both tokens match ``[a-z0-9]+`` entirely, so a token with punctuation is
    neither stripped nor bridged: ``a b, c d`` yields just ``c d``.
    ``zip_with`` pads the last pair with null, which ``concat`` propagates and
    the pattern test removes.
    """
    t = _col(tokens)
    pairs = F.zip_with(t, F.slice(t, 2, F.size(t)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda p: p.rlike(BIGRAM_PATTERN))


def strip_trailing_cr(line: Column | str) -> Column:
    """Removes one carriage return at the very end of a line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_first_tab(line: Column | str) -> tuple[Column, Column, Column]:
    """Splits a record at its first tab.

    Returns ``(key, value, has_tab)``. Later tabs stay inside the value; a
    line without a tab gives the whole line as key and ``''`` as value.
    """
    parts = F.split(_col(line), "\t", 2)
    key = F.get(parts, 0)
    value = F.coalesce(F.get(parts, 1), F.lit(""))
    has_tab = F.size(parts) == 2
    return key, value, has_tab


def parse_integer(text: Column | str) -> Column:
    """Strict 64-bit integer parse: optional sign and ASCII digits, else null.

    ``try_cast`` alone would accept a padded ``' 7'``; the pattern rejects it,
    and ``try_cast`` turns an overflowing value into null.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def frequency_bucket(freq: Column | str, width: int = 100, buckets: int = 6) -> Column:
    """Histogram label ``Group k``.

    ``k = floor(freq / width)`` for ``0 <= freq < width * (buckets - 1)``;
    every other value, negatives included, falls in the last group.
    """
    f = _col(freq)
    last = buckets - 1
    k = F.when((f >= 0) & (f < width * last), F.floor(f / F.lit(width))).otherwise(F.lit(last))
    return F.concat(F.lit("Group "), k.cast("bigint").cast("string"))


def split_words(term: Column | str) -> Column:
    """Pieces of a term split at single spaces (empty pieces kept)."""
    return F.split(_col(term), " ", -1)


def has_word(term: Column | str, word: str) -> Column:
    """True when the first or second piece of a term equals ``word``.

    Exact and case-sensitive; a term with fewer than two pieces never matches,
    not even when it equals the word. ``like like`` matches once.
    """
    pieces = split_words(term)
    first = F.get(pieces, 0)
    second = F.get(pieces, 1)
    return (F.size(pieces) >= 2) & ((first == F.lit(word)) | (second == F.lit(word)))
