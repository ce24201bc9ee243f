"""Hard negatives for contrastive training: differently labelled rows almost as near to an anchor as its positives.

A threshold join over inverted indexes.  Rows lie in shards, and each shard's index leaves out of every row its
weakest dimensions as long as they alone can't reach the threshold (by the norm of that part).  Scores are
accumulated over the indexed dimensions; rows whose sum and remaining norms stay below the threshold are
dropped, and the others get their exact score.  An anchor's threshold starts high and is lowered until its windows are full or the
lowest score allowed is reached, so results are exact.

Components are scaled to integers first, which makes scores and ties exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.storage import stored
from pricelake.session import new_run_dir

SHARD_ROWS = 8192
ANCHORS_PER_TASK = 4096
#: Anchors scored together, so that their partial sums stay small.
ANCHORS_AT_ONCE = 256
#: Dimensions that enter or leave the index together.
STEP = 8
#: Thresholds for positives, as shares of the greatest score the norms allow; the last one lets all rows pass.
POSITIVE_LEVELS = (0.8, 0.5, 0.25, -np.inf)
#: Thresholds for negatives, from the lowest positive score (0) down to the lowest score allowed (1).
NEGATIVE_LEVELS = (0.4, 1.0)


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1])[None, :] < sizes[:, None]] = column.flatten().to_numpy()
    return out


class ThresholdIndex:
    """The vectors of a shard, able to find all whose inner product with a query reaches its threshold."""

    def __init__(self, vectors: np.ndarray):
        self.strength = np.argsort((vectors.astype(float) ** 2).sum(axis=0), kind="stable")  # weakest dimension first
        self.rows = vectors[:, self.strength].astype(float)
        self.borders = np.append(np.arange(0, vectors.shape[1], STEP), vectors.shape[1])
        self.norms = self._norms(self.rows)
        self.exact = vectors[:, self.strength]

    def _norms(self, rows: np.ndarray) -> np.ndarray:
        """The norm of each row's dimensions before each border."""
        return np.sqrt(np.concatenate((np.zeros((len(rows), 1)), np.cumsum(rows**2, axis=1)), axis=1)[:, self.borders])

    def search(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of query and row with a score of ``least`` or more, and their scores."""
        exact = queries[:, self.strength]
        ordered = exact.astype(float)
        norms = self._norms(ordered)
        # Parts whose norm can't reach the lowest threshold stay out of the index.
        reach = self.norms * norms.max(axis=0)
        left_out = np.maximum((reach < least.min() * (1 - 1e-9)).sum(axis=1) - 1, 0) if least.min() > 0 else np.zeros(len(reach), int)
        order = np.argsort(left_out, kind="stable")
        lists = np.searchsorted(left_out[order], np.arange(len(self.borders)), side="right")
        partial, rows = np.zeros((len(queries), len(order))), self.rows[order]
        for step in range(len(self.borders) - 1):
            part, n = slice(self.borders[step], self.borders[step + 1]), lists[step]
            if n:
                partial[:, :n] += ordered[:, part] @ rows[:n, part].T
        rest = norms[:, left_out[order]] * self.norms[order, left_out[order]]
        slack = 1e-9 * norms[:, -1:] * self.norms[order, -1] + 1e-6
        query, place = np.nonzero(partial + rest + slack >= least[:, None])
        row = order[place]
        score = np.empty(len(row), np.int64)
        for i in range(0, len(row), 1 << 16):
            part = slice(i, i + (1 << 16))
            score[part] = np.einsum("ij,ij->i", exact[query[part]], self.exact[row[part]])
        reached = score >= least[query]
        return query[reached], row[reached], score[reached]


def first_of_each(group: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` entries of each group; groups lie together."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, int)
    return np.flatnonzero(np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group)))) < n)


def _searched(
    index: ThresholdIndex, ids: np.ndarray, queries: np.ndarray, levels: list[np.ndarray], allowed: Callable, full: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows found for each query, best first and then by id, at the first level at which its windows are full."""
    for first in range(0, len(queries), ANCHORS_AT_ONCE):
        waiting = np.arange(first, min(first + ANCHORS_AT_ONCE, len(queries)))
        for number, level in enumerate(levels):
            query, row, score = index.search(queries[waiting], level[waiting])
            query = waiting[query]
            keep = allowed(query, row)
            query, row, score = query[keep], row[keep], score[keep]
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            done = np.ones(len(queries), bool) if number == len(levels) - 1 else full(query, score)
            keep = done[query]
            yield query[keep], row[keep], score[keep]
            waiting = waiting[~done[waiting]]
            if not len(waiting):
                break


def _whole_numbers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _joined_by_task(rows: DataFrame, anchors: DataFrame, task: list[str], tasks: int, run: Callable, schema: str) -> DataFrame:
    """Runs each task's rows and anchors together; tasks stay apart even where they are small."""
    placed = [df.repartition(tasks, *task).groupBy(*task) for df in (rows, anchors)]
    return placed[0].cogroup(placed[1]).applyInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """For each anchor and positive the best-scoring negatives: anchor_id, positive_id, rank, negative_id and both scores.

    ``anchors`` holds the keys of the rows to mine for.  Scores are inner products of the components times ``scale``, rounded down.  An
    anchor's positives are the ``positives`` best rows with its label, its negatives rows with other labels that score at most
    as high as the positive and at least ``least_percent`` percent of it.  Ties go to the smaller key.

    Rows with a null key or label, a null vector, or null or non-finite components take no part, nor do anchors that aren't among
    the vectors.  A shorter vector counts as if it ended in zeros.  Rows that share a key are different rows, but an anchor is mined for
    once, and never paired with its own key.  Without anchors there are no rows.  Scores must stay below 2**63.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    rows = vectors.select(vectors[key].cast("long").alias("id"), vectors[label].alias("label"), vectors[vector].alias("vector"))
    rows = stored(rows.where(F.coalesce(sound, F.lit(False))).withColumn("vector", _whole_numbers(F.col("vector"), scale)), f"{folder}/vectors")
    wanted = anchors.select(anchors[key].cast("long").alias("id")).distinct()
    mined = stored(rows.join(wanted, "id", "left_semi").dropDuplicates(["id"]), f"{folder}/anchors")
    blocks = -(-mined.count() // ANCHORS_PER_TASK)
    if not blocks:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spread = lambda parts, seed: F.pmod(F.xxhash64("id", F.lit(seed)), parts).cast("int")

    def nearest_alike(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            queries = matrix(anchors["vector"])
            points = matrix(rows["vector"], queries.shape[1])
            queries = matrix(anchors["vector"], points.shape[1])
            ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
            greatest = np.linalg.norm(points.astype(float), axis=1).max() * np.linalg.norm(queries.astype(float), axis=1)
            levels = [greatest * share if np.isfinite(share) else np.full(len(queries), share) for share in POSITIVE_LEVELS]
            full = lambda query, score: np.bincount(query, minlength=len(queries)) >= positives
            for query, row, score in _searched(ThresholdIndex(points), ids, queries, levels, lambda q, r: own[q] != ids[r], full):
                best = first_of_each(query, positives)
                found.append((own[query[best]], ids[row[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns)))

    # Positives: an anchor meets only the shards of its label.
    sizes = stored(rows.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("parts")), f"{folder}/labels")
    again = spark.read.parquet(f"{folder}/labels")
    in_labels = rows.join(sizes, "label").withColumn("part", spread(F.col("parts"), 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = mined.join(again, "label").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("block", spread(F.lit(blocks), 2))
    n_shards = sizes.agg(F.sum("parts")).first()[0]
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    alike = _joined_by_task(in_labels, asked, ["label", "part", "block"], n_shards * blocks, nearest_alike, "anchor_id long, positive_id long, positive_score long")
    alike = stored(alike.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= positives), f"{folder}/positives")

    def nearest_others(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            queries = matrix(anchors["vector"])
            points = matrix(rows["vector"], queries.shape[1])
            queries = matrix(anchors["vector"], points.shape[1])
            ids, own, names = rows["id"].to_numpy(), anchors["id"].to_numpy(), anchors["positive_ids"].to_pylist()
            scores = np.full((len(queries), positives), -1, np.int64)  # below zero no negative is allowed
            for i, s in enumerate(anchors["positive_scores"].to_pylist()):
                scores[i, : len(s)] = s
            labels, own_labels = (pa.chunked_array([*t["label"].chunks]).to_pandas().to_numpy() for t in (rows, anchors))
            lowest = np.where(scores >= 0, scores, np.iinfo(np.int64).max).min(axis=1)
            some = np.flatnonzero((scores >= 0).any(axis=1))
            queries, own, scores, own_labels, lowest = queries[some], own[some], scores[some], own_labels[some], lowest[some]
            levels = [lowest * (1 - (1 - least_percent / 100) * share) - (share == 1.0) for share in NEGATIVE_LEVELS]

            def window(query: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
                wanted = scores[query, n]
                return np.flatnonzero((wanted >= 0) & (100 * score <= 100 * wanted) & (100 * score >= least_percent * wanted))

            def full(query: np.ndarray, score: np.ndarray) -> np.ndarray:
                counts = [np.bincount(query[window(query, score, n)], minlength=len(queries)) for n in range(positives)]
                return np.all([(c >= negatives) | (scores[:, n] < 0) for n, c in enumerate(counts)], axis=0)

            for query, row, score in _searched(ThresholdIndex(points), ids, queries, levels, lambda q, r: (own_labels[q] != labels[r]) & (own[q] != ids[r]), full):
                for n in range(positives):
                    inside = window(query, score, n)
                    best = inside[first_of_each(query[inside], negatives)]
                    of = np.array([names[some[q]][n] for q in query[best]], np.int64)
                    found.append((own[query[best]], of, ids[row[best]], scores[query[best], n], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), columns)))

    # Negatives: an anchor meets all shards, with its positives' scores as the upper ends of its windows.
    shards = -(-rows.count() // SHARD_ROWS)
    windows = alike.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("n", "positive_id", "positive_score"))).alias("best"))
    windows = windows.select(F.col("anchor_id").alias("id"), F.col("best.positive_id").alias("positive_ids"), F.col("best.positive_score").alias("positive_scores"))
    everywhere = rows.withColumn("part", spread(F.lit(shards), 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = mined.join(windows, "id").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("block", spread(F.lit(blocks), 2))
    found = _joined_by_task(
        everywhere, asked, ["part", "block"], shards * blocks, nearest_others,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
