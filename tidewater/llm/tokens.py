"""Token ids of words, from a ``tokenizers`` file and a cache of words seen.

White space never joins tokens in the supported tokenizers, so the ids of a
text are those of its words in turn. Each word is encoded once and then looked
up.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Python's str.split() also splits on these four, which tokenizers take as characters.
_NOT_WHITE_SPACE = re.compile("[\x1c-\x1f]")
_CACHED_WORDS = 1_000_000


def vocabulary(file: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return source.read()


def shared_vocabulary(spark: SparkSession, content: str):
    """The tokenizer file for every executor (a few MB, independent of the data)."""
    return spark.sparkContext.broadcast(content)


class WordIds(dict):
    """``word -> ids`` as little-endian 32-bit bytes; unseen words are encoded on first use.

    ``encode`` gives exactly what the library's ``encode(text,
    add_special_tokens=False)`` does. Latin-script words skip the library's
    normaliser, which takes most of its time, and go straight to its BPE model.
    """

    def __init__(self, content: str):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_str(content)
        self._model = self._whole.model
        self._pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
        self._piece_ids: dict[str, bytes] = {}
        # Byte-level BPE writes each byte as one character: printable Latin-1 as itself, the rest from U+0100 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in set(shown)]
        self._letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}

    def _library(self, text: str) -> bytes:
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        found = self._piece_ids.get(piece)
        if found is None:
            shown = piece if piece.isascii() else "".join(map(self._letters.__getitem__, piece.encode()))
            found = array("I", [token.id for token in self._model.tokenize(shown)]).tobytes()
            self._piece_ids[piece] = found
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) > _CACHED_WORDS:
            self.clear()
            self._piece_ids.clear()
        if max(word) < "ɐ" and word.isprintable() and "<|" not in word:
            lowered = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
            ids = b"".join(map(self._piece, self._pieces(lowered)))
        else:
            ids = self._library(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _NOT_WHITE_SPACE.search(text):
            return self._library(text)
        return b"".join(map(self.__getitem__, text.split()))

    def lengths(self, words: Iterable[str]) -> int:
        return sum(len(self[word]) for word in words) // 4
