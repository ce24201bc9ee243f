"""Packing token ids into fixed-length training sequences, online and in bounded space.

Each partition keeps a fixed number of open windows.  A piece goes into the open window that it fills
best.  When none has room, the fullest window is topped up with the piece's head and emitted, so
nothing is padded on the way.  At the end the windows still open are merged into full ones, which
leaves one window per partition that may need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricelake.llm.encoding import text_encoder

ID_BYTES = 4
#: Sequence numbers of one partition; partition p starts at p times this.
SEQUENCES_PER_PARTITION = 1 << 36

Piece = tuple[object, int, bytes, int]  # key, start in the document, ids, the document's tokens


class WindowPacker:
    """Places pieces into windows of ``length`` tokens, at most ``open_windows`` at a time."""

    def __init__(self, length: int, open_windows: int):
        self.size = length * ID_BYTES
        self.most = open_windows
        self.open: list[tuple[int, list[Piece]]] = []  # free bytes, pieces

    def add(self, key: object, ids: bytes) -> Iterator[list[Piece]]:
        """Takes a document in; yields the windows that it completes."""
        tokens = len(ids) // ID_BYTES
        done = 0
        while len(ids) - done >= self.size:
            yield [(key, done // ID_BYTES, ids[done : done + self.size], tokens)]
            done += self.size
        while done < len(ids):
            rest = len(ids) - done
            fitting = [(free, i) for i, (free, _) in enumerate(self.open) if free >= rest]
            if fitting:
                free, i = min(fitting)
            elif len(self.open) < self.most:
                free, i = self.size, len(self.open)
                self.open.append((free, []))
            else:
                free, i = min((free, i) for i, (free, _) in enumerate(self.open))
            taken = min(free, rest)
            pieces = self.open[i][1]
            pieces.append((key, done // ID_BYTES, ids[done : done + taken], tokens))
            done += taken
            if taken == free:
                del self.open[i]
                yield pieces
            else:
                self.open[i] = (free - taken, pieces)

    def finish(self) -> Iterator[list[Piece]]:
        """Merges the windows still open, cutting pieces at the borders."""
        window: list[Piece] = []
        free = self.size
        for _, pieces in sorted(self.open, key=lambda w: w[0]):
            for key, start, ids, tokens in pieces:
                head = ids[:free]
                window.append((key, start, head, tokens))
                free -= len(head)
                if not free:
                    yield window
                    window, free = [], self.size
                    if tail := ids[len(head) :]:
                        window.append((key, start + len(head) // ID_BYTES, tail, tokens))
                        free -= len(tail)
        self.open = []
        if window:
            yield window


def pack_texts(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int = 0,
    length: int = 1024,
    open_windows: int = 16,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``key``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Every document ends with ``end_id``, so null
    and empty texts give one token.  Repeated rows and rows with a null key are packed like any other;
    an empty table gives no rows.  Only ``key`` and ``text`` of ``docs`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer_json), WindowPacker(length, open_windows)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        rows: list[tuple] = []

        def place(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for piece in window:
                    rows.append((*piece, sequence, offset))
                    offset += len(piece[2]) // ID_BYTES
                sequence += 1

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), arrow_types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            keys, texts = batch.columns
            arrow_types[0] = keys.type
            for k, t in zip(keys.to_pylist(), texts):
                place(packer.add(k, encoder.encode(t.as_py()) + end))
                if len(rows) >= 2000:
                    yield flushed()
        place(packer.finish())
        if rows:
            yield flushed()

    names = ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    arrow_types = [None, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    long = T.LongType()
    schema = T.StructType(
        [T.StructField(n, t) for n, t in zip(names, (docs.schema[key].dataType, long, T.BinaryType(), long, long, long))]
    )
    return docs.select(docs[key], docs[text]).mapInArrow(run, schema).withColumnRenamed("key", key)
