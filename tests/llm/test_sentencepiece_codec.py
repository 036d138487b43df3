from __future__ import annotations

import os
import random

import sentencepiece
from llm.rows import DOCS, by_id, documents
from tally.llm import sentencepiece_codec as codec
from tally.llm.pieces import SPACE

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "   ", "\n", "▁", "the", "ing", "tion", "é", "ﬁ", "<s>", "日本", "😀", "aaaa", "00", "---", "qz", "er"]


def test_chunks_join_to_the_library_encoding():
    with open(PATH, "rb") as f:
        encoder = codec.Encoder(f.read())
    library, pick = encoder.vocabulary.library, random.Random(7)
    for _ in range(1500):
        text = "".join(pick.choices(PARTS if pick.random() < 0.5 else PARTS[4:], k=pick.randint(1, 25)))
        want = library.encode(text)
        assert encoder.encode(encoder.vocabulary.parts(text)) == codec.packed(want)
        chunks = [codec.Chunk(encoder, *c) for c in codec.cut(encoder, text, pick.choice([1, 2, 5, 20]))]
        chosen = codec.join_chunks([c.matrix() for c in chunks])
        assert b"".join(c.path(*ends) for c, ends in zip(chunks, chosen)) == codec.packed(want), text


def test_round_trip_of_odd_and_giant_texts(spark, sf001):
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    texts = [None, "", " ", "\n", "x", "a▁b", "w" * 3000, "ab cd\n" * 900, "日本語" * 700, "no end" * 600]
    encoded = codec.encode_texts(documents(spark, texts), PATH, chunk_chars=1000)
    found = by_id(codec.decode_ids(encoded, PATH))
    for i, text in enumerate(texts):
        assert found[i]["ids"] == library.encode(text or "")
        assert found[i]["text"] == (text or "").replace(SPACE, " ")
    stored = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = by_id(codec.document_pieces(spark, sf001))
    assert all(rows[i]["ids"] == library.encode(text) for i, text in stored.items())
    assert codec.encode_texts(spark.createDataFrame([], DOCS), PATH).count() == 0
