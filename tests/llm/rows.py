"""Small tables of odd documents for the text operators' tests."""

from __future__ import annotations

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, keep_id string, kind string"


def documents(spark, texts, start: int = 0):
    """Documents with ids from ``start``; two extra columns carry names that operators use inside."""
    rows = [(start + i, t, "en", "s", len(t or ""), "k", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found
