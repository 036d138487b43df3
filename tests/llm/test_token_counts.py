from __future__ import annotations

import os
import random

import sentencepiece
from llm.rows import by_id, documents
from pyspark.sql import functions as F
from tally.llm.token_counts import document_token_counts, token_count

PARTS = [" ", "  ", "\n", "\t", "▁", "the", "é", "ﬁ", "　", "\r", "<s>", "<0x0A>", "日本", "😀", "‍", "\x00", "İ", "---", "00", "qzx"]


def test_counts_are_those_of_the_library(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(3)
    texts = [None, "", " ", "\n", "w" * 5000, "ab cd " * 4000]
    texts += ["".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(3000)]
    docs = documents(spark, texts)
    found = by_id(docs.select("doc_id", token_count(F.col("text"), path).alias("n")))
    assert [found[i]["n"] for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]

    stored = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for i, row in by_id(document_token_counts(spark, sf001, path)).items():
        assert row["n_tokens"] == len(library.encode(stored[i] or ""))
        assert row["n_bytes"] == len((stored[i] or "").encode()) and row["over_limit"] == (row["n_tokens"] > 4096)
