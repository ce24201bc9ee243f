"""Near-duplicate vectors by iterative quantisation.

Centred vectors are turned by a rotation, learned so that the signs of their coordinates lose as little as
possible; the signs are a vector's binary code.  Codes are cut into parts with one hash table each.  Two codes
that differ in few bits have a part in which they differ by at most one bit, so looking up each part and its
one-bit neighbours finds them.  What is found is compared by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.session import new_run_dir

PART_BITS = 16
CODE_BITS = 64


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean and the projection to ``bits`` coordinates whose signs are the code."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:bits].T
    flat = centred @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return mean, axes @ turn


def learn_code(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean and a projection to :data:`CODE_BITS` coordinates; short vectors get several rotations."""
    width = sample.shape[1]
    turns = [learn_rotation(sample, min(CODE_BITS, width), seed=7 + i)[1] for i in range(-(-CODE_BITS // width))]
    return sample.mean(axis=0), np.concatenate(turns, axis=1)[:, :CODE_BITS]


def linked_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    least_cosine: float = 0.98, sample_rows: int = 20_000,
) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link if their labels are equal and not null and their cosine, in double precision, is at least
    ``least_cosine``.  Vectors that are null or zero, or that hold null or non-finite components, link with
    nothing, as do rows with a null key.  Equal vectors are compared once.  Rows with the same key count as one vector.
    The rotation is learned from at most ``sample_rows`` vectors, those with the lowest hashes of their keys.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "embedding-links")
    rows = vectors.select(vectors[key].alias("id"), vectors[vector].cast("array<double>").alias("v"), vectors[label].alias("label"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)

    first = usable.select("id", "v", F.xxhash64("id").alias("h")).orderBy("h").limit(sample_rows).select("v").toArrow()["v"].combine_chunks()
    empty = rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not len(first):
        return empty
    width = len(first[0])
    sample = np.array([v for v in first.to_pylist() if len(v) == width])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    mean, turn = learn_code(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            flat = lists.flatten().to_numpy()
            known = np.diff(ends) == width
            codes = np.zeros((len(lists), CODE_BITS), np.uint8)
            if known.any():
                x = np.stack([flat[a:b] for a, b in zip(ends[:-1][known], ends[1:][known])])
                x = x / np.abs(x).max(axis=1, keepdims=True)
                codes[known] = (x / np.linalg.norm(x, axis=1, keepdims=True) - mean) @ turn >= 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.packbits(codes, axis=1).view(">i8")[:, 0].astype(np.int64))], [*batch.schema.names, "code"])

    distinct = usable.groupBy("label", "v").agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"))
    schema = f"id {distinct.schema['id'].dataType.simpleString()}, v array<double>, label {rows.schema['label'].dataType.simpleString()}, copies long, code long"
    distinct.select("id", "v", "label", "copies").mapInArrow(run, schema).write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes")

    part = lambda p: F.shiftrightunsigned("code", p * PART_BITS).bitwiseAND((1 << PART_BITS) - 1)
    parts = range(CODE_BITS // PART_BITS)
    table = F.posexplode(F.array(*[part(3 - p) for p in parts])).alias("part", "bits")
    entries = coded.select("id", "label", table)
    near = F.explode(F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.lit(1 << i)) for i in range(PART_BITS)])).alias("bits")
    probes = entries.select(F.col("id").alias("a"), "label", "part", near)
    pairs = (
        probes.join(entries.withColumnRenamed("id", "b"), ["label", "part", "bits"]).where("a < b").select("label", "a", "b").distinct()
    )
    dot = lambda p, q: F.aggregate(F.zip_with(p, q, lambda s, t: s * t), F.lit(0.0), lambda total, s: total + s)
    side = lambda name: coded.select("label", F.col("id").alias(name), F.col("v").alias(f"v{name}"), F.col("copies").alias(f"n{name}"), F.sqrt(dot("v", "v")).alias(f"l{name}"))
    cosine = F.when(F.size("va") == F.size("vb"), dot("va", "vb") / F.col("la") / F.col("lb"))
    pairs.join(side("a"), ["label", "a"]).join(side("b"), ["label", "b"]).where(cosine >= least_cosine).select(
        "label", "a", "b", "na", "nb"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    others = links.select("label", F.col("a").alias("id"), F.col("nb").alias("n")).union(links.select("label", "b", "na"))
    counts = others.groupBy("label", "id").agg(F.sum("n").alias("others"))
    members = usable.select("label", "v", F.col("id").alias("member")).distinct().join(distinct, ["label", "v"])
    by_vector = members.join(counts, ["label", "id"], "left").select(
        "member", "id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")
    )
    components = connected_components(links.select("a", "b").union(by_vector.select("member", "id")))
    by_key = by_vector.groupBy("member").agg(F.sum("links").alias("links"))
    return (
        rows.select(F.col("id").alias("vec_id"))
        .join(by_key, F.col("vec_id") == F.col("member"), "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
