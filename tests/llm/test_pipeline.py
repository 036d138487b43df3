from __future__ import annotations

import corpus_pipeline
from llm.rows import by_id
from tally.llm.texts import read_table


def test_every_stage_narrows_the_corpus(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        left = {r.doc_id for r in result.select("doc_id").collect()}
        assert left <= kept
        if name == "encoding":
            assert left == kept
        else:
            assert result.columns == docs.columns and len(left) > 0.5 * len(kept)
            docs, kept = result, left
    assert set(by_id(corpus_pipeline.run(spark, sf001))) == kept
