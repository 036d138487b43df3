"""Encoding texts into the ids of a merge-ranked piece model, and back.

A sequence of pieces is the encoding of a text exactly if each neighbouring
pair is: merging the pair's characters gives the pair again. So encoding is a
best-path search in which a step scores 0 if it is allowed and minus infinity
if not, and maximum and sum combine the scores of longer stretches.

A giant document is cut into chunks that are searched independently. A chunk
yields a matrix: which piece over its first cut can be followed by which piece
over its second cut. The matrices of a document are multiplied, which settles
the pieces over all cuts, and every chunk then reads off its own path.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.pieces import LONGEST_KEPT, SPACE, Vocabulary, vocabulary
from tally.llm.texts import read_table, stored

#: Texts above this number of characters are cut into chunks of that length.
CHUNK_CHARS = 32_768
#: Parts that a worker remembers; once there are more, those not seen since the last time are forgotten.
#: Parts have at most 64 characters and mostly far fewer, so this is some 40 MB with their encodings.
MEMORY = 100_000

WORD_BEGIN = re.compile("(?<=[^ ]) ")

#: A piece over a cut: its begin relative to the cut, its end, and its id. None stands for either end of the text.
State = tuple[int, int, int] | None


def packed(ids: Iterable[int]) -> bytes:
    """Ids as 32-bit numbers side by side: small to remember and quick to join."""
    return array("i", ids).tobytes()


def last_id(encoded: bytes) -> int:
    return int.from_bytes(encoded[-4:], sys.byteorder)


def byte_pieces(pieces: Vocabulary) -> list[int]:
    """The ids that stand for single bytes."""
    return [pieces.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


class Encoder(dict):
    """Packed ids by part of a text; unknown parts are searched and remembered."""

    def __init__(self, model: bytes):
        super().__init__()
        self.vocabulary = vocabulary(model)
        whole = self.vocabulary.whole_tokens()
        self.ids = {p: i for p, i in self.vocabulary.ids.items() if p in whole}
        self.longest = max(map(len, self.ids))
        # Every ending of a piece; -1 if it is no piece itself.
        self.endings = {p[i:]: -1 for p in self.ids for i in range(len(p))} | self.ids
        self.fits: dict[int, bool] = {}
        self.older: dict[str, bytes] = {}
        self.bytes = byte_pieces(self.vocabulary)
        self.spelling = frozenset(self.bytes)

    def allowed(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``."""
        pair = left << 32 | right
        known = self.fits.get(pair)
        if known is None:
            pieces = self.vocabulary.pieces
            known = left in self.spelling or self.vocabulary.encode_part(pieces[left] + pieces[right]) == [left, right]
            if len(self.fits) > MEMORY:
                self.fits.clear()
            self.fits[pair] = known
        return known

    def spell(self, char: str) -> list[int]:
        """The byte pieces of a character that the vocabulary lacks."""
        return [self.bytes[b] for b in char.encode()]

    def last_piece(self, part: str, end: int, last: Callable[[int], int]) -> tuple[int, tuple[int, ...]]:
        """Where the last piece of the encoding of ``part[:end]`` begins, and its id.

        A character without a piece has the ids of its bytes. Every beginning
        of a part has one encoding, and only its last id matters for what may
        follow; ``last`` gives it by the beginning's length.
        """
        begin, endings = end - 1, self.endings
        found = []
        while begin >= 0 and (piece := endings.get(part[begin:end])) is not None:
            if piece >= 0:
                found.append((begin, piece))
            begin -= 1
        # Only one of them fits; mostly it is the longest.
        while found:
            begin, piece = found.pop()
            if not begin or self.allowed(last(begin), piece):
                return begin, (piece,)
        return end - 1, tuple(self.spell(part[end - 1]))

    def encode_long(self, part: str) -> bytes:
        """The ids of a part of any length, searched from its begin."""
        steps = [(0, ())]
        for end in range(1, len(part) + 1):
            steps.append(self.last_piece(part, end, lambda begin: steps[begin][1][-1]))
        path = []
        end = len(part)
        while end:
            end, ids = steps[end]
            path.append(ids)
        return packed(chain.from_iterable(reversed(path)))

    def __missing__(self, part: str) -> bytes:
        if len(part) > LONGEST_KEPT:
            return self.encode_long(part)
        encoded = self.older.get(part)
        if encoded is None:
            # Beginnings are remembered like parts, since many words share them.
            begin, ids = self.last_piece(part, len(part), lambda begin: last_id(self[part[:begin]]))
            encoded = self[part[:begin]] + packed(ids) if begin else packed(ids)
        if len(self) >= MEMORY:
            self.older = dict(self)
            self.clear()
        self[part] = encoded
        return encoded

    def encode(self, parts: list[str]) -> bytes:
        """The packed ids of a text's parts in turn."""
        return b"".join(map(self.__getitem__, parts))


class Chunk:
    """A stretch of a text between two cuts, with the characters around it.

    ``text`` covers ``before`` characters left of the first cut and ``after``
    right of the second; both are 0 at the ends of the whole text.
    """

    def __init__(self, encoder: Encoder, text: str, before: int, after: int):
        self.encoder, self.text = encoder, text
        self.first, self.second = before, len(text) - after
        self.enters, self.leaves = before > 0, after > 0

    def over(self, cut: int) -> list[tuple[int, int, int]]:
        """All pieces that hold the character before ``cut``, as ``(begin, end, id)``."""
        found = []
        for begin in range(max(0, cut - self.encoder.longest), cut):
            for end in range(cut, min(len(self.text), begin + self.encoder.longest) + 1):
                piece = self.encoder.ids.get(self.text[begin:end])
                if piece is not None:
                    found.append((begin, end, piece))
        if self.text[cut - 1] not in self.encoder.ids:
            found.append((cut - 1, cut, -1))
        return found

    def search(self, starts: list[tuple[int, int, int]]) -> dict[int, dict[tuple[int, int], tuple[int, list]]]:
        """For each end, the pieces reached, each with the set of starts (as bits) and its predecessors."""
        encoder, text = self.encoder, self.text
        reached: dict[int, dict] = {}
        for bit, (begin, end, piece) in enumerate(starts):
            reached.setdefault(end, {})[begin, piece] = (1 << bit, [])
        if not starts:
            reached[0] = {(0, -1): (1, [])}
        for at in range(min(reached), self.second):
            here = reached.get(at)
            if not here:
                continue
            steps = [
                (end, piece)
                for end in range(at + 1, min(len(text), at + encoder.longest) + 1)
                if (piece := encoder.ids.get(text[at:end])) is not None
            ]
            if text[at] not in encoder.ids:
                steps.append((at + 1, -1))
            for end, piece in steps:
                bits, before = 0, []
                for (begin, left), (sources, _) in here.items():
                    if left < 0 or piece < 0 or encoder.allowed(left, piece):
                        bits |= sources
                        before.append((at, begin, left))
                if bits:
                    reached.setdefault(end, {})[at, piece] = (bits, before)
        return reached

    def halves(self) -> tuple[Chunk, str, Chunk] | None:
        """The chunk up to its first word's end, the words between, and the rest.

        No piece crosses the begin of a word, so only the ends depend on the
        neighbouring chunks. None if the chunk holds no such place.
        """
        first = WORD_BEGIN.search(self.text, self.first)
        last = self.text.rfind(" ", self.first, self.second)
        while last > 0 and self.text[last - 1] == " ":
            last -= 1
        if first is None or last < first.start():
            return None
        head = Chunk(self.encoder, self.text[: first.start()], self.first, 0)
        tail = Chunk(self.encoder, self.text[last:], 0, len(self.text) - self.second)
        return head, self.text[first.start() : last], tail

    def matrix(self) -> list[tuple[State, State]]:
        """The pairs of pieces over the two cuts that a path joins."""
        split = self.halves()
        if split:
            head, _, tail = split
            return [(enter, leave) for enter, _ in head.matrix() for _, leave in tail.matrix()]
        starts = self.over(self.first) if self.enters else []
        pairs = []
        for end, found in self.search(starts).items():
            for (begin, piece), (bits, _) in found.items():
                if end < self.second or begin >= self.second:
                    continue
                leave = (begin - self.second, end - self.second, piece) if self.leaves else None
                if not starts:
                    pairs.append((None, leave))
                for bit, (b, e, p) in enumerate(starts):
                    if bits >> bit & 1:
                        pairs.append(((b - self.first, e - self.first, p), leave))
        return pairs

    def path(self, enter: State, leave: State) -> bytes:
        """Packed ids of the pieces after ``enter`` up to and with ``leave``."""
        split = self.halves()
        if split:
            head, words, tail = split
            between = self.encoder.encode(self.encoder.vocabulary.part.findall(words))
            return head.path(enter, None) + between + tail.path(None, leave)
        reached = self.search([(enter[0] + self.first, enter[1] + self.first, enter[2])] if enter else [])
        if leave is None:
            end = self.second
            begin, piece = next(iter(reached[end]))
        else:
            begin, end, piece = leave[0] + self.second, leave[1] + self.second, leave[2]
        found: list[int] = []
        before = reached[end][begin, piece][1]
        while before:
            found += [piece] if piece >= 0 else reversed(self.encoder.spell(self.text[begin]))
            end, begin, piece = before[0]
            before = reached[end][begin, piece][1]
        return packed(found[::-1])


_encoders: dict[bytes, Encoder] = {}


def _encoder(model: bytes) -> Encoder:
    """The worker's encoder for a model, with all it has remembered."""
    if model not in _encoders:
        _encoders[model] = Encoder(model)
    return _encoders[model]


def cut(encoder: Encoder, text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Chunks of ``size`` characters with their surroundings, as ``(text, before, after)``."""
    text = " " + text.replace(SPACE, " ")
    for at in range(0, len(text), size):
        begin, end = max(0, at - encoder.longest), min(len(text), at + size + encoder.longest)
        yield text[begin:end], at - begin, end - min(len(text), at + size)


def join_chunks(matrices: list[list[tuple[State, State]]]) -> list[tuple[State, State]]:
    """The pieces over all cuts of a text, from the matrices of its chunks in order."""
    reachable = [{None}]
    for pairs in matrices:
        reachable.append({leave for enter, leave in pairs if enter in reachable[-1]})
    chosen: list[tuple[State, State]] = []
    leave = None
    for pairs, enters in zip(reversed(matrices), reversed(reachable[:-1])):
        enter = next(e for e, l in pairs if l == leave and e in enters)
        chosen.append((enter, leave))
        leave = enter
    return chosen[::-1]


def _as_list(state: State) -> list[int]:
    return list(state) if state else []


def _as_state(values) -> State:
    return tuple(int(v) for v in values) if len(values) else None


def _id_lists(found: list[bytes]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(ids) // 4 for ids in found]))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32))


def encode_texts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """``(doc_id, ids)`` for every row: the piece ids of its whole text.

    The ids are those of the model's own library, without begin and end
    pieces. Null and empty texts have none. Texts of more than ``chunk_chars``
    characters are spread over tasks chunk by chunk.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    giant = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [encoder.encode(encoder.vocabulary.parts(t)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _id_lists(found)], ["doc_id", "ids"])

    def chunks_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text in zip(frame["row"], frame["text"]):
                chunks = pd.DataFrame(cut(_encoder(model), text, chunk_chars), columns=["text", "before", "after"])
                yield chunks.assign(row=row, chunk=range(len(chunks)))

    def matrices_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [Chunk(_encoder(model), *c).matrix() for c in zip(frame["text"], frame["before"], frame["after"])]
            enters = [[_as_list(e) for e, _ in pairs] for pairs in found]
            leaves = [[_as_list(l) for _, l in pairs] for pairs in found]
            yield frame[["row", "chunk"]].assign(enters=enters, leaves=leaves)

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        pairs = [
            [(_as_state(e), _as_state(l)) for e, l in zip(enters, leaves)]
            for enters, leaves in zip(frame["enters"], frame["leaves"])
        ]
        chosen = join_chunks(pairs)
        return frame[["row", "chunk"]].assign(
            enter=[_as_list(e) for e, _ in chosen], leave=[_as_list(l) for _, l in chosen]
        )

    def paths_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                np.frombuffer(Chunk(_encoder(model), text, before, after).path(_as_state(enter), _as_state(leave)), np.int32)
                for text, before, after, enter, leave in frame[["text", "before", "after", "enter", "leave"]].itertuples(index=False)
            ]
            yield frame[["row", "chunk"]].assign(ids=found)

    # Rows get a number of their own, since ids may repeat.
    long_rows = stored(rows.filter(giant).withColumn("row", F.monotonically_increasing_id()), "giant-texts")
    chunks = long_rows.select("row", "text").mapInPandas(chunks_of, "text string, before int, after int, row bigint, chunk int")
    chunks = stored(chunks.repartition("row", "chunk"), "text-chunks")
    matrices = chunks.mapInPandas(matrices_of, "row bigint, chunk int, enters array<array<int>>, leaves array<array<int>>")
    settled = matrices.groupBy("row").applyInPandas(settle, "row bigint, chunk int, enter array<int>, leave array<int>")
    paths = chunks.join(settled, ["row", "chunk"]).mapInPandas(paths_of, "row bigint, chunk int, ids array<int>")
    # Storing them also keeps the batches of long chunks small.
    paths = stored(paths, "chunk-paths")
    whole = paths.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("chunks"))
    long_ids = whole.join(long_rows.select("row", "doc_id"), "row").select("doc_id", F.flatten("chunks.ids").alias("ids"))
    return rows.filter(~giant).mapInArrow(encode, f"doc_id {id_type}, ids array<int>").unionByName(long_ids)


def _spell_out(lists: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The text of each list of ids; ``spelled`` has the bytes of every piece."""
    ends = lists.offsets.to_numpy()
    pieces = spelled.take(lists.values.slice(ends[0], ends[-1] - ends[0]))
    # The pieces' bytes lie one after the other, so a text is a stretch of them.
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1][ends - ends[0]]
    texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), pieces.buffers()[2]])
    texts = pc.binary_replace_slice(texts, 0, 1, b"")
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
    return pc.if_else(lists.is_valid(), texts, None) if lists.null_count else texts


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for.

    A text comes back as it was, but for the vocabulary's own space character,
    which reads as a space. Bytes that are no valid text decode to U+FFFD.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = vocabulary(model)
        spelled = [p.encode() for p in pieces.pieces]
        for b, piece in enumerate(byte_pieces(pieces)):
            spelled[piece] = bytes([b])
        spelled = pa.array(spelled, pa.large_binary())
        for batch in batches:
            texts = [_spell_out(batch.slice(at, 500), spelled) for at in range(0, len(batch), 500)]
            yield pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return encoded.withColumn("text", decode("ids"))


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids, text_sha256)``; the digest is that of the text decoded again."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Stored in between, so that an executor never runs workers for both directions at once.
    decoded = decode_ids(stored(encode_texts(docs, model_path), "piece-ids"), model_path)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("text", 256).alias("text_sha256"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as piece ids, with the digest of the decoded text."""
    return encode_documents(read_table(spark, base_dir, "documents"))
