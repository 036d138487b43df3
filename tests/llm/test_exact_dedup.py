from __future__ import annotations

import hashlib
import re

import duckdb
from llm.rows import DOCS, by_id, documents
from tally.llm import exact_dedup

ODD = ["a b", "a  b", "a\t\n b", "", None, "  ", " ", "a b ", "x" * 300 + "1", "x" * 300 + "2", "x" * 300 + "1", "A b", "a b"]


def test_matches_brute_force(spark):
    texts = ODD + ["hot copy"] * 40
    found = by_id(exact_dedup.exact_copies(documents(spark, texts, start=5)))
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts, start=5):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert found[i]["keep_id"] == ids[0] and found[i]["group_size"] == len(ids)
            assert found[i]["kept"] == (i == ids[0])
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_drop_copies_keeps_all_columns_and_repeated_rows(spark):
    docs = documents(spark, ["a", "b", "a", None, ""])
    kept = exact_dedup.drop_copies(docs.unionByName(docs.limit(1)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, 1, 3]


def test_rows_without_an_id_and_empty_tables(spark):
    rows = exact_dedup.exact_copies(spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (None, "b")], "doc_id bigint, text string"))
    assert sorted((r.doc_id is None, r.kept, r.group_size) for r in rows.collect()) == [
        (False, True, 3), (True, False, 3), (True, False, 3), (True, True, 1)]
    assert exact_dedup.exact_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_matches_sql(spark, sf001):
    with duckdb.connect() as db:
        db.read_parquet(f"{sf001}/documents.parquet").create_view("documents")
        want = db.sql(exact_dedup.COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.document_copies(spark, sf001).collect())) == sorted(want)
