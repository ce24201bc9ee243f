"""Sets of word shingles of whole texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_FACTOR, _STEP = U64(0x9E3779B97F4A7C15), U64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the output."""
    h = (h ^ (h >> U64(32))) * _STEP
    h = (h ^ (h >> U64(29))) * _FACTOR
    return h ^ (h >> U64(32))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(max(1, n), _FACTOR, U64))


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted.

    A-Z count as lower case; words end at space, tab, line feed, vertical tab, form feed and carriage
    return.  A text with fewer than ``words`` words has its whole sequence as one shingle; null texts and texts without
    words have none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    raw = raw + ((raw - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    inside = (raw != 32) & ((raw - np.uint8(9)) >= 5)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    if len(starts):
        place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))[: len(raw)] if starts[0] == 0 else None
        if place is None:
            place = np.arange(len(raw)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts)), append=len(raw)))
        terms = (raw.astype(U64) + U64(1)) * _powers(int(place.max()) + 1)[place]
        terms[~inside] = 0
        word = mixed(np.add.reduceat(terms, starts))
    else:
        word = np.zeros(0, U64)
    run = np.zeros(max(0, len(word) - words + 1), U64)
    for k in range(words):
        run = run * _STEP + word[k : k + len(run)]
    run = mixed(run)
    bounds = np.searchsorted(starts, offsets)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            shingles = np.sort(run[a : b - words + 1])
            yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
        elif b > a:
            short = U64(b - a)
            for h in word[a:b]:
                short = mixed(np.array([short]) * _FACTOR + h)[0]
            yield np.array([short])
        else:
            yield np.zeros(0, U64)
