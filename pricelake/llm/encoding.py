"""Exact and fast token ids for whole texts, from a tokenizer file of the ``tokenizers`` library.

Most of a corpus repeats the same words, and the supported tokenizers never merge across a space.
A text is therefore cut at its spaces, and the ids of each chunk are remembered; only new chunks go
through the tokenizer.  The result equals ``Tokenizer.encode(text, add_special_tokens=False).ids``.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers cut text into words when their file states no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Chunks remembered per Python worker (about 100 MB).  Beyond it a new memory starts, and the one before
#: stays to be looked up until the new one is full.
CHUNKS_REMEMBERED = 1 << 19
#: Below this character every Unicode version agrees on letters, case and composition.
LATIN_END = "ɐ"


def _byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write each byte as one printable character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


BYTE_LETTERS = _byte_letters()


class _SpaceMatters(Exception):
    """A chunk starts with white space, so its spaces can't be cut off."""


class TextEncoder(dict):
    """Maps texts to ids, as bytes of little-endian unsigned 32-bit integers.

    Handles byte-level tokenizers whose words carry the space before them, and tokenizers that drop
    white space.  ``piece_ids`` replaces the file's own merge model for single words.
    """

    def __init__(self, tokenizer_json: str, piece_ids: Callable[[str], Sequence[int]] | None = None):
        super().__init__()
        config = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        model = self.library.model
        self.piece_ids = piece_ids or (lambda piece: [t.id for t in model.tokenize(piece)])
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        split = config["pre_tokenizer"]
        self.keeps_space = split["type"] == "ByteLevel"
        if self.keeps_space:
            pattern = BYTE_LEVEL_PATTERN
        else:
            first = split["pretokenizers"][0]
            if first["behavior"] != "Removed" or not first["invert"]:
                raise ValueError("the tokenizer must be byte-level, or drop what its pattern doesn't match")
            pattern = first["pattern"]["Regex"]
        # Contractions apart, the first thing that the pattern takes is a run of letters.
        self.letters_are_word = next((p for p in pattern.split("|") if not p.startswith("'")), "") in (r"\p{L}+", r"[\p{L}]+")
        self.lower = config["normalizer"] is not None
        self.words = regex.compile(pattern).findall
        self.of_piece: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        if not text:
            return b""
        chunks = text.split(" ")
        if not self.keeps_space:
            return b"".join(map(self.__getitem__, chunks))
        try:
            return self._ids(chunks[0]) + b"".join(map(self.__getitem__, chunks[1:]))
        except _SpaceMatters:
            return self._ids(text)

    def __missing__(self, chunk: str) -> bytes:
        ids = self.before.get(chunk)
        if ids is None:
            if self.keeps_space and (not chunk or chunk[0].isspace()):
                raise _SpaceMatters
            ids = self._ids(" " + chunk if self.keeps_space else chunk)
        if len(self) >= CHUNKS_REMEMBERED:
            self.before = dict(self)
            self.clear()
        self[chunk] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        if not text:
            return b""
        plain = text.isascii()
        if plain and self.letters_are_word and text.isalpha():
            word = text.lower() if self.lower else text
            return self.of_piece.get(word) or self._new_piece(word)
        if (plain or max(text) < LATIN_END) and not (self.special and "<" in text):
            words = self.words(text.lower() if self.lower else text)
            return b"".join([self.of_piece.get(w) or self._new_piece(w) for w in words])
        return b"".join(self._by_library(text))

    def _new_piece(self, word: str) -> bytes:
        # Letters and digits of ASCII are written as themselves.
        letters = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self._pack(self.piece_ids(letters))
        if len(self.of_piece) >= CHUNKS_REMEMBERED:
            self.of_piece.clear()
        self.of_piece[word] = ids
        return ids

    def _by_library(self, text: str) -> Iterator[bytes]:
        """Any text: the library finds special tokens' strings, normalises and cuts into words."""
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                yield self._pack([self.special[part]])
            elif part:
                if self.library.normalizer is not None:
                    part = self.library.normalizer.normalize_str(part)
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(part):
                    yield self._pack(self.piece_ids(piece))

    @staticmethod
    def _pack(ids: Sequence[int]) -> bytes:
        return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python worker, kept from task to task."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; it travels to the executors with the job, so they need no copy."""
    with open(path, encoding="utf-8") as f:
        return f.read()
