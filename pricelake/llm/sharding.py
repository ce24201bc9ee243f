"""Shuffling a corpus into shards in two passes, for data larger than memory.

The first pass scatters rows into buckets by seeded hashes; a bucket is sized to fit in memory.  The
second shuffles each bucket by Fisher-Yates (``shuffle``) and writes it.  Buckets follow one another within their
shard, so a row's slot is its place in the bucket plus the rows of the buckets before.

A row's shard is the one whose hash with the key is greatest.  It depends on the key and the number of
shards only, and one more shard takes rows into itself without moving any other row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard, from 0, that a key belongs to; null is a key like any other."""
    known = F.coalesce(key.cast("string"), F.lit(""))
    draws = F.array(*[F.struct(F.xxhash64(F.lit(seed), F.lit(s), known, key.isNull()), F.lit(s).alias("shard")) for s in range(shards)])
    return F.array_max(draws)["shard"]


def write_shuffled(
    rows: DataFrame,
    path: str,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 17,
    bucket_bytes: int = 8 << 20,
) -> None:
    """Writes all ``rows`` under ``path`` in folders ``shard=0`` and on, in shuffled order.

    Adds ``bucket`` and ``place`` (the order within a bucket), which replace columns of these names, as
    ``shard`` does.  The same rows, seed and ``bucket_bytes``
    give the same buckets.  Rows with null keys or texts and repeated rows are placed like others; an
    empty table gives no files.  ``bucket_bytes`` is the text that one task holds in memory at a time.
    """
    total = rows.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    per_shard = max(1, math.ceil(total / shards / bucket_bytes))
    spread = F.pmod(F.xxhash64(F.lit(seed + 1), key, text), F.lit(per_shard))
    record = F.struct(*[rows[c] for c in rows.columns if c.lower() not in ("bucket", "place", "shard")])
    placed = rows.select(record.alias("record"), shard_of(rows[key], shards, seed).alias("shard"), spread.cast("int").alias("part"))
    scattered = placed.select("record", (F.col("shard") * per_shard + F.col("part")).alias("bucket")).repartitionById(
        shards * per_shard, F.col("bucket")
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.shuffle(F.array_sort(F.collect_list("record")), seed).alias("records"))
        .select("bucket", F.posexplode("records").alias("place", "record"))
    )
    shuffled.select("record.*", "bucket", "place", F.floor(F.col("bucket") / per_shard).cast("int").alias("shard")).write.partitionBy(
        "shard"
    ).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Written shards with each row's ``slot`` in its shard, from 0 without gaps."""
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("__rows"))
    before = sizes.select("shard", "bucket", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    return written.join(before, ["shard", "bucket"]).withColumn("slot", F.col("__before") + F.col("place")).drop("__before")
