"""Token ids of whole texts, encoded piece by piece with a cache.

A byte-pair tokenizer never joins a character that is not white space with
white space after it, so a text can be cut there and the ids of the pieces put
together. Most pieces are words seen before, which makes a dictionary lookup
out of most of the encoding.
"""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from contextlib import suppress
from functools import lru_cache

# A run of white space with the word after it, or white space at the end.
PIECES = re.compile(r"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")

# A plain word: letters alone, perhaps after a line end and with a few marks
# after it. Byte-pair tokenizers split it exactly at these borders.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(rf"(\n?)( ?[{LETTERS}]+)([!-&(-/:;=?@|*]{{0,3}})")


class UnsafeCut(Exception):
    """A piece ends in white space, so the text can't be cut after it."""


class PieceEncoder(dict):
    """Encode texts with a ``tokenizers`` file; the result equals encoding each text whole.

    The dictionary maps pieces seen to their ids. ``cache_chars`` bounds the
    characters it holds; when full it is emptied.
    """

    def __init__(self, path: str, cache_chars: int = 8_000_000):
        super().__init__({"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cache_chars = cache_chars
        self.held = 0
        self.marks: dict[str, bytes] = {"": b""}
        # How the model spells each letter, and a space before a word.
        letters = [c for c in map(chr, range(256)) if re.fullmatch(f"[{LETTERS}]", c)]
        self.spelling = {ord(c): self._spelt(c) for c in letters}
        self.spelling[32] = self._spelt(" a").removesuffix(self._spelt("a"))

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for NULL or empty text."""
        if not text:
            return b""
        if self.held > self.cache_chars:
            self.clear()
            self[""], self.held = b"", 0
        if "\0" not in text:
            try:
                pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
                return b"".join(map(self.__getitem__, pieces))
            except UnsafeCut:
                pass
        *pieces, last = PIECES.findall(text)
        try:
            return b"".join(map(self.__getitem__, pieces)) + self._whole(last)
        except UnsafeCut:
            return self._whole(text)

    def __missing__(self, piece: str) -> bytes:
        """Encode a piece that is not in the cache; plain words go straight to the byte-pair model."""
        if piece[-1].isspace():
            raise UnsafeCut
        plain = PLAIN.fullmatch(piece)
        if plain is None:
            ids = self._whole(piece)
        else:
            line, word, marks = plain.groups()
            ids = self.get(word) if line or marks else None
            if ids is None:
                ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.spelling))]).tobytes()
            if line or marks:
                ids = self._mark(line) + ids + self._mark(marks)
        self[piece] = ids
        self.held += len(piece)
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _mark(self, mark: str) -> bytes:
        if mark not in self.marks:
            self.marks[mark] = self._whole(mark)
        return self.marks[mark]

    def _spelt(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))


@lru_cache(maxsize=2)
def encoder(path: str, cache_chars: int = 8_000_000) -> PieceEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker.

    Workers live on from job to job and share the executor's memory, so what earlier jobs freed goes back to the system first.
    """
    with suppress(OSError, AttributeError):
        ctypes.CDLL(None).malloc_trim(0)
    return PieceEncoder(path, cache_chars)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
