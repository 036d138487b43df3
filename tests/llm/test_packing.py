from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from llm.rows import documents
from tally.llm.packing import Index, document_sequences, pack_documents
from tokenizers import Tokenizer

# Made-up fragments, among them contractions, odd white space and a special string.
PARTS = [" ", "  ", "\n", "\t", "'", "'s", "'ll", "the", "é", "ﬁ", "　", "\r", "<|endoftext|>", "<|", "日本", "😀", "\x00", "²", "\x1c", "_", "ǅ"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def check(rows, texts: dict, library, window: int = 1024):
    """Every id lies in one piece, and every sequence is gapless and needs no padding."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, found in pieces.items():
        ids = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(found, key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == window or at & (at - 1) == 0 and at < window
    return sequences


def test_pieces_hold_the_ids_of_the_library(spark, library, ranks):
    pick = random.Random(3)
    texts = [None, "", " ", "w" * 9000, "ab cd " * 4000, "x y " * 511 + "x"]
    texts += ["".join(pick.choices(PARTS, k=pick.randint(1, 300))) for _ in range(600)]
    docs = documents(spark, texts)
    check(pack_documents(docs, ranks).collect(), dict(enumerate(texts)), library)
    check(pack_documents(docs, ranks, window=64, shard=10).collect(), dict(enumerate(texts)), library, 64)


def test_all_documents_of_a_table(spark, sf001, library, ranks):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sequences = check(document_sequences(spark, sf001, ranks).collect(), texts, library)
    assert sum(sum(r.length for r in s) < 1024 for s in sequences.values()) < 0.05 * len(sequences)


def test_windows_hold_similar_documents(spark, ranks):
    # Forty subjects with words of their own, their documents in mixed order.
    pick = random.Random(5)
    subjects = [["".join(pick.choices("abcdefghij", k=6)) for _ in range(30)] for _ in range(40)]
    texts = [" ".join(pick.choices(subjects[i % 40], k=60)) for i in range(1200)]
    rows = pack_documents(documents(spark, texts), ranks).collect()
    windows = defaultdict(set)
    for r in rows:
        windows[r.sequence_id].add(r.doc_id)
    same = [a % 40 == b % 40 for docs in windows.values() for a in docs for b in docs if a < b]
    assert sum(same) > 0.6 * len(same)


def test_index_scores_are_those_of_the_formula():
    docs = [[1, 2, 2, 3], [3, 3, 4], [5], [2, 4, 4, 4, 4, 1]]
    rarity = np.array([0.0, 1.5, 0.7, 0.2, 2.0, 3.0])
    mean = 3.5
    ends = np.cumsum([0] + [len(d) for d in docs])
    found = Index(np.concatenate(docs), ends, rarity, mean).scores(np.array([2, 4]))
    want = [
        sum(rarity[t] * d.count(t) * 2.2 / (d.count(t) + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t in (2, 4) if t in d) for d in docs
    ]
    assert np.allclose(found, want)


def test_odd_rows(spark, library, ranks):
    assert pack_documents(documents(spark, []), ranks).collect() == []
    # The same row twice, and two rows without an id.
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "length long, offset string")
    rows = pack_documents(docs, ranks, "length", "offset").collect()
    assert sum(r.length for r in rows) == 9
    assert {(r.doc_id is None, r.doc_tokens) for r in rows} == {(False, 3), (True, 1), (True, 2)}
