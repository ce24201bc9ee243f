"""Approximate nearest neighbours by a robust-pruned directed graph per shard.

A shard holds some thousand vectors.  They enter the graph in batches: a beam search from the central vector
proposes neighbours for each.  Pruning keeps a near neighbour and drops those that are closer to it, by a relaxed
factor, than to the new vector, so that the edges kept point in diverse directions.  A query runs a beam search
in every shard, and the best results are ranked by exact distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import new_run_dir

DEGREE, BEAM, RELAXED = 32, 64, 1.2
BATCH = 512


def _distances(x: np.ndarray, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to its own rows of x."""
    apart = x[rows] - points[:, None, :]
    return np.einsum("brd,brd->br", apart, apart)


def beam_search(x: np.ndarray, edges: np.ndarray, start: int, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For all points at once: the rows found nearest, nearest first, and their squared distances.

    ``edges`` holds each row's neighbours, filled up with -1, which also fills up the result.
    """
    count = len(points)
    each = np.arange(count)
    seen = np.zeros((count, len(x) + 1), bool)
    seen[:, start] = seen[:, -1] = True
    found = np.full((count, beam), -1)
    found[:, 0] = start
    apart = np.full((count, beam), np.inf, x.dtype)
    apart[:, 0] = _distances(x, found[:, :1], points)[:, 0]
    opened = found < 0
    active = each
    while len(active):
        at = np.argmin(opened[active], axis=1)
        opened[active, at] = True
        rows = edges[found[active, at]]
        new = ~seen[active[:, None], rows]
        seen[active[:, None], rows] = True
        far = np.where(new, _distances(x, rows, points[active]), np.inf).astype(x.dtype)
        all_far = np.concatenate((apart[active], far), axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        apart[active] = np.take_along_axis(all_far, order, axis=1)
        found[active] = np.take_along_axis(np.concatenate((found[active], np.where(new, rows, -1)), axis=1), order, axis=1)
        opened[active] = np.take_along_axis(np.concatenate((opened[active], ~new), axis=1), order, axis=1)
        active = active[~opened[active].all(axis=1)]
    return found, apart


def robust_prune(x: np.ndarray, rows: np.ndarray, near: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours for each row from its candidates ``near``, sorted by distance."""
    out = np.full((len(rows), DEGREE), -1)
    alive = (near >= 0) & (near != rows[:, None])
    points = x[near]
    each = np.arange(len(rows))
    for i in range(DEGREE):
        some = alive.any(axis=1)
        if not some.any():
            break
        best = np.argmax(alive, axis=1)
        out[some, i] = near[each, best][some]
        between = points - points[each, best][:, None, :]
        alive &= RELAXED**2 * np.einsum("bcd,bcd->bc", between, between) > apart
        alive[each, best] = False
    return out


def build_graph(x: np.ndarray) -> tuple[np.ndarray, int]:
    """Each row's neighbours, and the row where searches start."""
    start = int(np.argmin(((x - x.mean(axis=0)) ** 2).sum(axis=1)))
    edges = np.full((len(x), DEGREE), -1)
    order = np.random.default_rng(3).permutation(len(x))
    order = order[order != start]
    done = 0
    while done < len(order):
        rows = order[done : done + min(BATCH, max(1, done))]
        near, apart = beam_search(x, edges, start, x[rows], BEAM)
        edges[rows] = robust_prune(x, rows, near, apart)
        _link_back(x, edges, rows)
        done += len(rows)
    return edges, start


def _link_back(x: np.ndarray, edges: np.ndarray, rows: np.ndarray) -> None:
    """Gives the neighbours of new rows an edge back, pruning those that then have too many."""
    source, target = np.repeat(rows, DEGREE), edges[rows].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    targets, first, counts = np.unique(target, return_index=True, return_counts=True)
    wide = np.full((len(targets), DEGREE + int(counts.max(initial=0))), -1)
    wide[:, :DEGREE] = edges[targets]
    wide[np.repeat(np.arange(len(targets)), counts), DEGREE + np.arange(len(target)) - np.repeat(first, counts)] = source
    for i in range(0, len(targets), BATCH):
        own, near = targets[i : i + BATCH], wide[i : i + BATCH]
        apart = np.where(near >= 0, _distances(x, near, x[own]), np.inf)
        nearest = np.argsort(apart, axis=1, kind="stable")[:, : 3 * DEGREE]
        near, apart = np.take_along_axis(near, nearest, axis=1), np.take_along_axis(apart, nearest, axis=1)
        few = (near >= 0).sum(axis=1) <= DEGREE
        edges[own[few]] = near[few, :DEGREE]
        if not few.all():
            edges[own[~few]] = robust_prune(x, own[~few], near[~few], apart[~few])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    shard_rows: int = 8192, block_rows: int = 4096, beam: int = 96,
) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest ``vectors``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller key.  A vector with the
    query's own key isn't its neighbour.  Vectors that are null, empty or zero, or hold null or non-finite
    components, take no part, nor do rows with a null key.  Only vectors of the query's length are its neighbours.  Equal vectors share one place in the graph.
    Repeated rows count once.  A shard's graph and ``block_rows`` queries are what a task holds at a time.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "graph-index")

    def sound(df: DataFrame) -> DataFrame:
        rows = df.select(df[key].alias("id"), df[vector].cast("array<double>").alias("v")).where("id is not null").distinct()
        return rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))

    # Of equal vectors the k + 1 smallest keys suffice: one may be the query itself.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    places = sound(vectors).withColumn("n", first).where(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    places.write.parquet(f"{folder}/places")
    places = spark.read.schema(places.schema).parquet(f"{folder}/places")
    count = places.count()
    shards = max(1, -(-count // shard_rows))
    id_type = vectors.schema[key].dataType.simpleString()

    def build(group: pa.Table) -> pa.Table:
        width = group["width"][0].as_py()
        x = group["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        edges, start = build_graph(x.astype(np.float32))
        row = {
            "shard": group["shard"][0].as_py(), "width": width, "start": start, "ids": group["ids"].to_pylist(),
            "vectors": x.tobytes(), "edges": edges.astype(np.int32).tobytes(),
        }
        types = {"ids": pa.list_(group.schema.field("ids").type)} | dict.fromkeys(("vectors", "edges"), pa.binary())
        return pa.Table.from_pylist([row], pa.schema([(name, types.get(name, pa.int32())) for name in row]))

    graph = f"shard int, width int, start int, ids array<array<{id_type}>>, vectors binary, edges binary"
    spread = F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard")
    # Graphs take long to build, so they get partitions of their own however small their vectors are.
    sharded = places.select(F.size("v").alias("width"), spread, "ids", "v").repartition(2 * shards, "width", "shard")
    sharded.groupBy("width", "shard").applyInArrow(build, graph).write.parquet(f"{folder}/graphs")

    asked = sound(queries)
    blocks = max(1, -(-asked.count() // block_rows))
    asked = asked.select("id", "v", F.size("v").alias("width"), F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    stored = spark.read.schema(graph).parquet(f"{folder}/graphs").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graphs: pa.Table, points: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        types = pa.schema([("query_id", points.schema.field("id").type), ("vec_id", points.schema.field("id").type), ("score", pa.float64())])
        if graphs.num_rows and points.num_rows:
            row = graphs.to_pylist()[0]
            x = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            near_x, edges = x.astype(np.float32), np.frombuffer(row["edges"], np.int32).reshape(-1, DEGREE)
            for i in range(0, points.num_rows, BATCH):
                part = points.slice(i, BATCH)
                q = part["v"].combine_chunks().flatten().to_numpy().reshape(-1, row["width"])
                near, _ = beam_search(near_x, edges, row["start"], q.astype(np.float32), max(beam, 2 * k))
                exact = np.where(near >= 0, np.sqrt(_distances(x, near, q)), np.inf)
                for own, rows, scores in zip(part["id"].to_pylist(), near, exact):
                    close = sorted((s, i) for r, s in zip(rows.tolist(), scores.tolist()) if r >= 0 for i in row["ids"][r] if i != own)[:k]
                    found["query_id"] += [own] * len(close)
                    found["vec_id"] += [i for _, i in close]
                    found["score"] += [s for s, _ in close]
        return pa.table(found, types)

    together = ["width", "shard", "block"]
    hits = stored.groupBy(*together).cogroup(asked.groupBy(*together)).applyInArrow(
        search, f"query_id {id_type}, vec_id {id_type}, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    best = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", rank)
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
