"""Encoding texts word by word, each distinct word once."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod

import pyarrow as pa

# Texts that are looked up together.
SLICE = 256

# Text of Latin letters, digits, ASCII marks and white space splits into words by this rule
# alone. An apostrophe can begin a contraction and <| a special token.
SIMPLE = re.compile(r"[0-9A-Za-zÀ-ÖØ-öø-ÿ!-&(-/:-@\[-`{-~\x20\t-\r]*")
WORD = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ\x20\t-\r]+")

# Words that normalising leaves as they are and splitting leaves whole.
PLAIN = re.compile("[a-zß-öø-ÿ]+")

# How byte-level vocabularies write bytes: visible Latin-1 characters stand for themselves,
# the others follow from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - _VISIBLE)) if b != 32}


def byte_names(word: str) -> str:
    """A word in the alphabet of byte-level vocabularies."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_NAMES)


def words_of(text: str) -> list[str]:
    """A text as parts that can be encoded one by one: words, or more where SIMPLE does not hold."""
    if SIMPLE.fullmatch(text) and "<|" not in text:
        return WORD.findall(text.lower())
    pieces = [piece.decode() for piece in text.encode().split()]
    return [word for piece in pieces
            for word in (words_of(piece) if SIMPLE.fullmatch(piece) and "<|" not in piece else [piece])]


class WordEncoder(ABC):
    """For tokenizers that drop white space and case and split words as WORD does.

    A word is encoded when it first occurs and looked up from then on.
    """

    # Encoded words that a worker remembers; beyond that it starts afresh.
    most_known = 150_000

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of texts without ASCII white space, as little-endian unsigned 32-bit numbers."""

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text, in the same form; null counts as empty."""
        split = [words_of(text or "") for text in texts]
        if len(self.known) > self.most_known:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        slices = (texts.slice(at, SLICE).to_pylist() for at in range(0, len(texts), SLICE))
        return [ids for part in slices for ids in self.encode(part)]


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
