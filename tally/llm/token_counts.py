"""Token counts of whole texts under a piece vocabulary.

Most words of a text are single tokens. Which vocabulary strings encode alone
as one token is proven once; a word among them counts as one without any
merging, and only the other words go through the encoder, each once per
worker while it is remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.pieces import LONGEST_KEPT, vocabulary
from tally.llm.texts import read_table

#: Words remembered by a worker before it starts anew.
MEMORY = 1_000_000


class PartCounts(dict):
    """Tokens per part of a text; what is not known yet is encoded."""

    def __init__(self, model: bytes):
        self.vocabulary = vocabulary(model)
        self.whole = dict.fromkeys(self.vocabulary.whole_tokens(), 1)
        super().__init__(self.whole)

    def __missing__(self, part: str) -> int:
        n = len(self.vocabulary.encode_part(part))
        if len(part) <= LONGEST_KEPT:
            if len(self) > MEMORY:
                self.clear()
                self.update(self.whole)
            self[part] = n
        return n


_counts: dict[bytes, PartCounts] = {}


def token_count(text: Column, model_path: str) -> Column:
    """The number of tokens of ``text`` under the model file at ``model_path``.

    Begin and end tokens are not counted; null and empty texts have none. The
    file is read here, so executors need no copy of it.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _counts.get(model)
        if known is None:
            known = _counts[model] = PartCounts(model)
        for texts in batches:
            yield pd.Series([sum(map(known.__getitem__, known.vocabulary.parts(t))) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(
    spark: SparkSession, base_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), model_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
