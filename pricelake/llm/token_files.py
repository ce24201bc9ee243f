"""Token ids of a corpus in compressed files that answer queries without being unpacked.

A shard holds a run of documents as a *wavelet matrix*: bit-planes of the ids, highest bit first, each
plane reordered by the bits above it, with counts of set bits before every block.  From these it gives
any token (:meth:`WaveletMatrix.access`), how often an id occurs before a position (``rank``), and where
its n-th occurrence is (``select``).  A shard is one row of a Parquet file and takes little more than
the ids' own bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.encoding import text_encoder

BLOCK = 512  # bits between two stored counts


class WaveletMatrix:
    """Rank, select and access over ids, from the planes alone."""

    def __init__(self, size: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.size, self.planes, self.ones = size, planes, ones
        self.zeros = [size - int(o[-1]) for o in ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        planes, ones = [], []
        for bit in reversed(range(bits)):
            set_ = (ids & ids.dtype.type(1 << bit)) != 0
            plane = np.zeros(-(-max(1, len(ids)) // BLOCK) * BLOCK // 8, np.uint8)
            packed = np.packbits(set_, bitorder="little")
            plane[: len(packed)] = packed
            counts = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64)
            planes.append(plane)
            ones.append(np.concatenate(([0], np.cumsum(counts))).astype(np.uint32))
            ids = np.concatenate((np.compress(~set_, ids), np.compress(set_, ids)))
        return cls(len(ids), planes, ones)

    def _ones_before(self, level: int, position: int) -> int:
        block = position // BLOCK
        part = self.planes[level][block * BLOCK // 8 : -(-position // 8)]
        bits = int.from_bytes(part.tobytes(), "little") & ((1 << (position - block * BLOCK)) - 1)
        return int(self.ones[level][block]) + bits.bit_count()

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[position // 8]) >> (position % 8) & 1
            before = self._ones_before(level, position)
            position = self.zeros[level] + before if bit else position - before
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before ``end`` (default: in the whole shard)."""
        if value >> len(self.planes):
            return 0
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def select(self, value: int, nth: int) -> int:
        """The position of an id's occurrence number ``nth``, from 0."""
        start, stop = self._range(value, self.size) if not value >> len(self.planes) else (0, 0)
        if not 0 <= nth < stop - start:
            raise IndexError(f"id {value} has no occurrence {nth}")
        position = start + nth
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            wanted = position - self.zeros[level] if bit else position
            low, high = 0, self.size
            while low < high:  # the first place with more than ``wanted`` such bits up to it
                middle = (low + high) // 2
                ones = self._ones_before(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            position = low
        return position

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the planes from the last to the first."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            set_ = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            below, out = out, np.empty_like(out)
            # Lists of places are several times faster than masks where bits change often.
            out[np.flatnonzero(~set_)] = below[: self.zeros[level]]
            out[np.flatnonzero(set_)] = below[self.zeros[level] :] | out.dtype.type(1 << (len(self.planes) - 1 - level))
        return out


SHARD_SCHEMA = (
    "partition int, shard int, before long, n_tokens long, doc_ids array<{key}>, doc_tokens array<int>, "
    "planes array<binary>, ones array<binary>"
)


def open_shard(row: dict) -> WaveletMatrix:
    """The wavelet matrix in a row of a token file."""
    return WaveletMatrix(
        row["n_tokens"],
        [np.frombuffer(p, np.uint8) for p in row["planes"]],
        [np.frombuffer(p, np.uint32) for p in row["ones"]],
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
    partitions: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Writes whole texts, each with ``end_id`` after it, in ascending order of ``key`` (nulls first).

    A shard closes once it has ``shard_tokens``, at a document's end.  Null and empty texts hold the end
    id alone.  Rows with equal keys are ordered by a hash of their text, which also spreads a key that
    many rows share over partitions.  An empty table gives files without rows.
    """
    bits = max(end_id, text_encoder(tokenizer_json).library.get_vocab_size() - 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_json), end_id.to_bytes(4, "little")
        keys, tokens, parts, total = [], [], [], 0
        number = before = 0

        def shard() -> pa.RecordBatch:
            nonlocal number, before, total
            ids = np.concatenate(parts)
            matrix = WaveletMatrix.build(ids, bits)
            row = {
                "partition": TaskContext.get().partitionId(), "shard": number, "before": before,
                "n_tokens": len(ids),
                "doc_ids": list(keys), "doc_tokens": list(tokens),
                "planes": [p.tobytes() for p in matrix.planes], "ones": [o.tobytes() for o in matrix.ones],
            }
            number, before, total = number + 1, before + len(ids), 0
            for x in (keys, tokens, parts):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            schema = schema or _arrow_schema(batch.schema.field(0).type)
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(t.as_py()) + end, np.uint32)
                keys.append(k)
                tokens.append(len(ids))
                parts.append(ids.astype(np.uint16) if bits <= 16 else ids)
                total += len(ids)
                if total >= shard_tokens:
                    yield shard()
        if keys:
            yield shard()

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    order = ["key", F.xxhash64("text")]
    ranged = rows.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    schema = SHARD_SCHEMA.format(key=docs.schema[key].dataType.simpleString())
    ranged.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def _arrow_schema(key: pa.DataType) -> pa.Schema:
    return pa.schema(
        [
            ("partition", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(key)),
            ("doc_tokens", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary())),
        ]
    )


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``start`` among all tokens, and ``ids`` (bytes of 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_type = batch.schema.field("doc_ids").type.value_type
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = open_shard(row).ids().astype(np.uint32)
                ends = np.cumsum(row["doc_tokens"])
                for j in range(0, len(ends), 500):
                    stop = ends[j : j + 500]
                    start = np.concatenate((ends[j - 1 : j] if j else [0], stop[:-1])).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][j : j + 500], key_type),
                            pa.array(start + row["first"]),
                            pa.array([ids[a:b].tobytes() for a, b in zip(start, stop)], pa.binary()),
                        ],
                        ["key", "start", "ids"],
                    )

    # One row per partition of the writing job, so the table is small enough to broadcast.
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("partition").agg(F.sum("n_tokens").alias("tokens"))
    bases = sizes.select("partition", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    key_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    shards = files.join(F.broadcast(bases), "partition").withColumn("first", F.col("before") + F.col("base"))
    return shards.mapInArrow(run, f"key {key_type}, start long, ids binary").withColumnRenamed("key", key)
