"""Near-duplicate documents: banded MinHash for candidates, odd sketches to check them, full sets to confirm.

1. Every text gets its shingle set, MinHash values in bands, and an *odd sketch*: each MinHash value flips
   one bit of a small map.  Where two documents agree on a value the flips cancel out, so the bits set in
   the XOR of two maps count their differences.  That estimate is sharpest at high similarity.  A second map
   takes all shingles: its XOR never has more bits than the sets have differences, which bounds the similarity.
2. Texts with equal sets form a class, and only one of its documents is compared.
3. Documents that share a band are candidates.  Within a band's bucket all are first compared with the
   document that has most copies, which ties a large group together by one pair per document.
4. Members of a bucket that are still in different components are then compared with each other, where
   sizes and sketches allow the similarity.  Pairs within a component can't change the result.

Candidates are confirmed by the exact similarity of their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.shingles import U64, mixed, shingle_sets
from pricelake.llm.storage import stored
from pricelake.llm.workers import releasing
from pricelake.session import new_run_dir

#: Of two documents with similarity 0.8, one pair in 2700 shares no band.
BANDS, ROWS = 26, 6
SKETCH_WORDS = 8  # of 64 bits
#: Groups that the documents of one shingle set are spread over, so that no task meets all copies of a text.
COPY_GROUPS = 256
#: The sketch's estimate may lie this far below the wanted similarity: four times its spread.
SKETCH_MARGIN = 0.14

SIGNATURE = "doc_id long, n_shingles long, digest long, bands array<long>, sketch array<long>, parity array<long>"


def _odd_bits(values: np.ndarray) -> np.ndarray:
    """A map of the bits that an odd number of values fall on."""
    bits = np.bincount((values % U64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def _signature(shingles: np.ndarray, seeds: np.ndarray) -> tuple[list[int], list[int]]:
    least = np.full(len(seeds), ~U64(0))
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, i : i + 2048] * seeds[:, None]).min(axis=1), out=least)
    bands = mixed(least.copy())
    bands = np.bitwise_xor.reduce(mixed(bands.reshape(BANDS, ROWS) + np.arange(ROWS, dtype=U64)), axis=1)
    return bands.view(np.int64), _odd_bits(mixed(least ^ seeds))


def signatures(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """One row per document: size and digest of its shingle set, band hashes and both maps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(20).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * U64(2) + U64(1)
        for batch in batches:
            for i in range(0, batch.num_rows, 250):
                part = batch.slice(i, 250)
                sizes, digests, bands, sketches, parities = [], [], [], [], []
                for s in shingle_sets(part.column(1), words):
                    sizes.append(len(s))
                    hashes = mixed(s)
                    digests.append(int((hashes.sum(dtype=U64) + U64(len(s))).view(np.int64)))
                    b, k = _signature(s, seeds) if len(s) else (None, None)
                    bands.append(b)
                    sketches.append(k)
                    parities.append(_odd_bits(hashes) if len(s) else None)
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(bands, longs), pa.array(sketches, longs), pa.array(parities, longs)],
                    ["doc_id", "n_shingles", "digest", "bands", "sketch", "parity"],
                )

    return docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(releasing(run), SIGNATURE)


def _differing_bits(x: Column, y: Column) -> Column:
    return sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def sketched_similarity(x: Column, y: Column) -> Column:
    """Similarity estimated from two odd sketches."""
    bits, samples = 64 * SKETCH_WORDS, BANDS * ROWS
    return 1 + F.log(F.greatest(1 - 2 * _differing_bits(x, y) / bits, F.lit(1e-9))) * bits / (4 * samples)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 250):
                part = batch.slice(i, 250)
                left, right = (pa.array(part.column(c)).dictionary_encode() for c in (2, 3))
                x, y = (list(shingle_sets(d.dictionary, words)) for d in (left, right))
                keep = []
                for m, n in zip(left.indices.to_pylist(), right.indices.to_pylist()):
                    common = len(np.intersect1d(x[m], y[n], assume_unique=True))
                    keep.append(100 * common >= percent * (len(x[m]) + len(y[n]) - common) > 0)
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_texts = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(releasing(run), "a long, b long")


def _ties(usable: DataFrame) -> DataFrame:
    """Links (a, b) that tie together all documents with the same shingle set.

    Copies are first tied to the smallest id of their group, then the groups' smallest ids to that of the whole set.
    """
    whole = ["digest", "n_shingles"]
    group = [*whole, "part"]
    copies = usable.select("doc_id", *whole, F.pmod(F.xxhash64("doc_id"), F.lit(COPY_GROUPS)).alias("part"))
    within = copies.select(F.col("doc_id").alias("a"), F.min("doc_id").over(Window.partitionBy(*group)).alias("b"))
    heads = copies.groupBy(*group).agg(F.min("doc_id").alias("a"))
    across = heads.select("a", F.min("a").over(Window.partitionBy(*whole)).alias("b"))
    return within.union(across).where("a != b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their shingle sets' intersection is at least ``percent`` percent of the union.
    A component's id is its smallest ``doc_id``, whose document is the one to keep.  Texts without words
    link with nothing.  Rows that share a ``doc_id`` count as one document with several texts.  Rows with a null
    ``doc_id`` link with nothing and have a null component; they are kept.  Texts of any length count whole, and an
    empty table gives an empty one.  Only ``key`` and ``text`` are read.
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicates")

    signed = stored(signatures(docs, key, text, words), f"{folder}/signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))

    chosen = usable.withColumnRenamed("doc_id", "id").join(classes, ["digest", "n_shingles", "id"])
    entries = chosen.select("id", "n_shingles", "copies", "sketch", F.posexplode("bands").alias("band", "value"))
    keyed = entries.select("id", "copies", "band", F.xxhash64("band", "value").alias("bucket"))
    buckets = keyed.groupBy("bucket").agg(F.count("*").alias("n"), F.max(F.struct("copies", -F.col("id"))).alias("most")).where("n > 1")
    shared = stored(
        keyed.join(buckets.select("bucket", (-F.col("most")["col2"]).alias("hub")), "bucket").select("bucket", "band", "id", "hub"),
        f"{folder}/buckets",
    )
    compared = shared.select("id").distinct()
    texts = stored(
        docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text")).join(compared.hint("merge"), "id", "left_semi"),
        f"{folder}/texts",
    )

    stars = shared.where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = stored(_confirmed(stars, texts, words, percent), f"{folder}/star-links")

    tied = connected_components(links)
    sketches = chosen.select("id", "n_shingles", "sketch", "parity", "bands")
    placed = (
        shared.select("bucket", "band", "id").join(tied.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    mixed_buckets = (
        placed.groupBy("bucket").agg(F.min("component").alias("main"), F.max("component").alias("other")).where("main != other")
    )
    open_entries = stored(placed.join(mixed_buckets.select("bucket", "main"), "bucket").join(sketches, "id"), f"{folder}/open")
    x, y = open_entries.where("component != main").alias("x"), open_entries.alias("y")
    agreeing = F.zip_with("x.bands", "y.bands", lambda p, q: p == q)
    sizes, differences = F.col("x.n_shingles") + F.col("y.n_shingles"), _differing_bits(F.col("x.parity"), F.col("y.parity"))
    similar = (
        (F.col("x.component") != F.col("y.component"))
        & (100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
        & (100 * (sizes - differences) >= percent * (sizes + differences))
        & (sketched_similarity(F.col("x.sketch"), F.col("y.sketch")) >= percent / 100 - SKETCH_MARGIN)
        # A pair is taken once: in the first band that it shares, and from one side.
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
        & (F.array_position(agreeing, True) == F.col("x.band") + 1)
    )
    across = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & similar).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    )
    more = stored(_confirmed(across, texts, words, percent), f"{folder}/cross-links")

    components = connected_components(_ties(usable).union(links).union(more))
    found = signed.join(components, signed.doc_id == components.node, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
