"""Byte-pair encoding by backtracking, and decoding by an offset table.

Encoding a word: an Aho-Corasick automaton finds every vocabulary token in it in one pass.  From left
to right the longest token is taken whose pair with the token before it is *compatible*: no merge
across their border would have come before the merges that built the two.  Where no token fits, the
last one gives way to a shorter one.  A sequence of pairwise compatible tokens is exactly what merging
by rank yields, and each position is given up at most once, so the time is linear in the word.

Decoding looks up each id's start and length in one string of all tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricelake.llm.encoding import TextEncoder

_NEVER = 1 << 60
#: Last letters of a word, which count as symbols of their own, are moved up by this much.
_WORD_END = 0x1000


class BacktrackingEncoder:
    """Ids of single words under a tokenizer file's merge list."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        vocab = {self._symbols(token): i for token, i in model["vocab"].items()}
        self.text_of = {i: token for token, i in vocab.items()}
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right = vocab[self._symbols(a)], vocab[self._symbols(b)]
            whole = vocab[self._symbols(a) + self._symbols(b)]
            self.merged[left, right] = rank
            self.parts.setdefault(whole, (rank, left, right))
        reachable = {t: i for t, i in vocab.items() if len(t) == 1 or i in self.parts}
        self.automaton = ahocorasick.Automaton()
        for token, i in reachable.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def _symbols(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            return self._ended(token[: -len(self.suffix)])
        return token

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _WORD_END) if self.suffix else word

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that stood at a token's edge, each with the rank of the merge that ended it."""
        ended, out = _NEVER, []
        while True:
            out.append((token, ended))
            if token not in self.parts:
                return out
            ended, token = self.parts[token][0], self.parts[token][side]

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging the joined text of both leaves the border between them.

        Of equal merges the left one comes first: it beats the merge that ends the right symbol, and
        loses to the one that ends the left symbol.
        """
        if (known := self.compatible.get((a, b))) is not None:
            return known
        right = self._edge(b, 1)
        found = any(
            (rank := self.merged.get((x, y), _NEVER)) < x_ends and rank <= y_ends and rank < _NEVER
            for x, x_ends in self._edge(a, 2)
            for y, y_ends in right
        )
        if len(self.compatible) >= 1 << 20:
            self.compatible.clear()
        self.compatible[a, b] = not found
        return not found

    def __call__(self, word: str) -> list[int]:
        word = self._ended(word)
        size = len(word)
        at: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, (length, token) in self.automaton.iter(word):
            at[end - length + 1].append((length, token))
        # Matches reach a start in order of length, so the last one is the longest.
        path: list[int] = []
        start = 0
        dead = bytearray(size + 1)
        while start < size:
            choices = at[start]
            while choices:
                length, token = choices[-1]
                if not dead[start + length] and (not path or self._fits(path[-1], token)):
                    path.append(token)
                    start += length
                    break
                choices.pop()
            else:
                if not path:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                dead[start] = 1
                start -= len(self.text_of[path.pop()])
                at[start].pop()
        return path


class OffsetDecoder:
    """Texts from ids, as ``Tokenizer.decode(ids, skip_special_tokens=False)`` of a file without decoder.

    Such a file's tokens are joined by spaces.  ``blob`` holds every token with a space after it and
    ``start`` where each one begins.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if config["decoder"] is not None:
            raise ValueError("only tokenizer files without a decoder are supported")
        tokens = config["model"]["vocab"] | {t["content"]: t["id"] for t in config["added_tokens"]}
        encoded = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            encoded[i] = token.encode() + b" "
        self.blob = np.frombuffer(b"".join(encoded), np.uint8)
        self.length = np.array([len(t) for t in encoded], np.int64)
        self.start = np.concatenate(([0], np.cumsum(self.length)[:-1]))

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of an id array."""
        if not len(ids):
            return b""
        length = self.length[ids]
        ends = np.cumsum(length)
        source = np.arange(ends[-1]) + np.repeat(self.start[ids] - ends + length, length)
        return self.blob[source].tobytes()[:-1]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json, BacktrackingEncoder(tokenizer_json))


@lru_cache(maxsize=2)
def _decoder(tokenizer_json: str) -> OffsetDecoder:
    return OffsetDecoder(tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``ids`` (array of int) and ``decoded`` (string), one row per row of ``docs``.

    Null and empty texts give an empty array and an empty string; repeated rows and null keys stay as
    they are; other columns of ``docs`` aren't read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(tokenizer_json), _decoder(tokenizer_json)
        for batch in batches:
            for part in small_batches(batch):
                ids = [np.frombuffer(encoder.encode(t), np.uint32) for t in part.column(1).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                values = pa.array(np.concatenate(ids).view(np.int32), pa.int32())
                decoded = pa.array([decoder.decode(x) for x in ids], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values), decoded],
                    ["key", "ids", "decoded"],
                )

    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
        ]
    )
    return docs.select(docs[key], docs[text]).mapInArrow(run, schema).withColumnRenamed("key", key)


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that what is made from them stays small."""
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)
