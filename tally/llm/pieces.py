"""Cutting a text into parts that a piece vocabulary encodes independently.

Spaces become part of the following word, and no piece of the vocabulary
joins a character to a later space, nor holds a line break. Few characters of
words, if any, share a piece with a punctuation mark after them. Merging
therefore never crosses those places, and a text's pieces are those of its
parts in turn.
"""

from __future__ import annotations

import re
from functools import lru_cache

import sentencepiece

#: The character that stands for a space in a vocabulary.
SPACE = "▁"
#: Parts above this length are never remembered.
LONGEST_KEPT = 64


class Vocabulary:
    """A piece model whose parts can be encoded on their own."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i).replace(SPACE, " ") for i in range(n)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(n)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        joined = next((p for p in self.ids if "\n" in p or re.search("[^ ] ", p)), None)
        if joined is not None:
            raise ValueError(f"the vocabulary joins words: {joined!r}")
        self._break = len(self.library.encode("\n"))
        # Characters of words that some piece joins to a following character of another kind.
        joining = re.escape("".join(sorted({c for p in self.ids for c in re.findall(r"\w(?=\W)", p)})))
        word = rf"[^\W{joining}]++" + (f"(?![{joining}])" if joining else "")
        #: A word with the spaces before it, a run with other characters, spaces at the end of a line, or a line break.
        self.part = re.compile(rf" *{word}| *[^ \n]+| +|\n")

    def parts(self, text: str | None) -> list[str]:
        """The independent parts of ``text``, which the encoder begins with a space."""
        return self.part.findall(" " + text.replace(SPACE, " ")) if text else []

    def encode_part(self, part: str) -> list[int]:
        """The library's ids of one part, without the space it puts before a text."""
        if part == " ":
            return [self.ids[" "]]
        if part[0] == " ":
            return self.library.encode(part[1:])
        return self.library.encode("\n" + part)[self._break :]

    def whole_tokens(self) -> set[str]:
        """The vocabulary strings proven to encode alone as one token."""
        return {p for p, i in self.ids.items() if self.encode_part(p) == [i]}


@lru_cache(maxsize=4)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's bytes, built once per Python worker."""
    return Vocabulary(model)
