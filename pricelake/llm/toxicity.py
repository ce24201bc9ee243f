"""Toxicity scores from the nearest labelled examples, with those examples as evidence.

Features are words and their beginnings; those whose frequency differs clearly between toxic and other
examples are kept.  Texts and examples become TF-IDF vectors over them, with document frequencies counted
over all texts.  Examples lie in an inverted index in blocks, with each feature's greatest weight in every
block.  A block whose weights can't reach the similarities found so far is skipped, so the
nearest examples by cosine are exact.  Near examples vote by their similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.storage import stored
from pricelake.llm.workers import releasing
from pricelake.session import new_run_dir

BEGINNINGS = (4, 5, 6, 7, 8)
CHUNKS_REMEMBERED = 1 << 16
#: Features counted in memory before their sums are passed on.
FEATURES_SUMMED = 1 << 18
#: Texts with equal feature counts score alike; so many scores are remembered per task.
SCORES_REMEMBERED = 1 << 14
BLOCK = 64
EXAMPLE_TASKS = 8
#: Blocks looked at one by one; if more could matter, all are read in one go, which is faster.
SINGLE_BLOCKS = 6
#: Least log-likelihood ratio of a kept feature: by chance about one in ten million reaches it.
LEAST_RATIO = 30.0
#: Votes of this total weight are added for what is known without any feature.
PRIOR_WEIGHT = 0.05

_words = re.compile(r"\w+").findall


def features_of(chunk: str) -> list[str]:
    """Words of a piece of text and, marked by a star, how longer words begin."""
    return [f for w in _words(chunk.lower()) for f in (w, *(w[:n] + "*" for n in BEGINNINGS if len(w) > n))]


class FeatureCounter(dict):
    """Counts chosen features in texts; remembers the features of each chunk between spaces."""

    def __init__(self, features: list[str]):
        super().__init__()
        self.number = {f: i for i, f in enumerate(features)}

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if len(self) >= CHUNKS_REMEMBERED:
            self.clear()
        found = self[chunk] = tuple(self.number[f] for f in features_of(chunk) if f in self.number)
        return found

    def count(self, text: str | None) -> Counter:
        return Counter(chain.from_iterable(map(self.__getitem__, (text or "").split())))


class ExampleIndex:
    """Labelled TF-IDF vectors in a block-max inverted index."""

    def __init__(self, ids: list, toxic: list[int], weights: list[float], counts: list[Counter], idf: np.ndarray):
        self.idf, self.ids = idf, ids
        self.toxic, self.weight = np.array(toxic, float), np.array(weights, float)
        entries = [(f, e, w) for e, c in enumerate(counts) for f, w in zip(*self.vector(c))]
        entries.sort()
        feature = np.array([e[0] for e in entries], np.int64)
        self.example = np.array([e[1] for e in entries], np.int64)
        self.value = np.array([e[2] for e in entries], float)
        blocks = -(-len(ids) // BLOCK)
        cell = feature * blocks + self.example // BLOCK
        self.start = np.searchsorted(cell, np.arange(len(idf) * blocks + 1)) if blocks else np.zeros(1, np.int64)
        self.most = np.zeros(len(idf) * blocks)
        np.maximum.at(self.most, cell, self.value)
        self.most = self.most.reshape(len(idf), blocks)
        empty = np.array([not c for c in counts], bool)
        own = self.weight[empty]
        self.without = float((own @ self.toxic[empty] + 0.5 * self.weight.mean()) / (own.sum() + self.weight.mean())) if len(ids) else 0.0

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        if not counts:
            return np.zeros(0, np.int64), np.zeros(0)
        feature = np.array(sorted(counts), np.int64)
        value = (1 + np.log([counts[f] for f in feature.tolist()])) * self.idf[feature]
        return feature, value / np.linalg.norm(value)

    def nearest(self, counts: Counter, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the greatest cosines, greatest first, ties to the example that came first."""
        feature, value = self.vector(counts)
        if not len(feature) or not self.most.shape[1]:
            return np.zeros(0, np.int64), np.zeros(0)
        bound = value @ self.most[feature]
        blocks = self.most.shape[1]
        examples, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        order = np.argsort(-bound, kind="stable")
        for turn, block in enumerate(order[: SINGLE_BLOCKS + 1]):
            if bound[block] <= 0 or len(cosines) == k and bound[block] < least - 1e-12:
                break
            rest = turn == SINGLE_BLOCKS
            first, last = (0, blocks) if rest else (block, block + 1)
            score = np.zeros((last - first) * BLOCK)
            for f, v in zip(feature.tolist(), value.tolist()):
                a, b = self.start[f * blocks + first], self.start[f * blocks + last]
                if a < b:
                    score[self.example[a:b] - first * BLOCK] += v * self.value[a:b]
            if rest:  # the blocks before are among them
                examples, cosines = examples[:0], cosines[:0]
            found = np.flatnonzero(score)
            examples = np.concatenate((examples, found + first * BLOCK))
            cosines = np.concatenate((cosines, score[found]))
            best = np.lexsort((examples, -cosines))[:k]
            examples, cosines = examples[best], cosines[best]
            least = cosines[-1] if len(cosines) else 0.0
        return examples, cosines

    def score(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic votes; an example stands for as many rows as it was chosen from."""
        vote = cosines**2 * self.weight[examples] / self.weight.mean() if len(examples) else cosines
        total = vote.sum() + PRIOR_WEIGHT
        return float(min(1.0, (vote @ self.toxic[examples] + PRIOR_WEIGHT * self.without) / total))


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    examples_per_class: int = 4000, neighbours: int = 15,
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``score`` (0 to 1) and ``evidence``, the three nearest examples.

    ``labelled`` holds ``key`` and ``label`` (1 toxic, 0 not; others don't count).  Of each class at most
    ``examples_per_class`` rows are used, those with the lowest hashes of their keys.  Texts without any kept
    feature, null and empty ones too, get the toxic share of such examples.  Without examples scores are 0.  Repeated
    rows are scored alike.  Of ``docs`` only ``key`` and ``text`` are read.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "toxicity")
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    marked = labelled.select(labelled[key].alias("id"), labelled[label].cast("int").alias("toxic")).where("toxic in (0, 1) and id is not null")
    marked = marked.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chosen = None
    for value in (0, 1):
        part = marked.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(examples_per_class)
        chosen = part if chosen is None else chosen.union(part)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each feature the number of toxic and of other examples that have it, added up within the task."""
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def flushed() -> pa.RecordBatch:
            names = list(seen[0].keys() | seen[1].keys())
            columns = [pa.array(names, pa.string()), *(pa.array([seen[i][f] for f in names], pa.int64()) for i in (1, 0))]
            for counts in seen:
                counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["feature", "t", "o"])

        for batch in batches:
            for toxic, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                seen[toxic].update({f for c in set((text.as_py() or "").split()) for f in features_of(c)})
                if len(seen[0]) + len(seen[1]) > FEATURES_SUMMED:
                    yield flushed()
        yield flushed()

    id_type = texts.schema["id"].dataType.simpleString()
    examples = texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("id", "toxic", "text")
    examples = stored(examples, f"{folder}/examples")

    toxic, other = max(1, min(sizes.get(1, 0), examples_per_class)), max(1, min(sizes.get(0, 0), examples_per_class))
    # Twice the log-likelihood ratio of a feature's counts against equal shares in both classes.
    expected = (F.col("t") + F.col("o")) * toxic / (toxic + other)
    part = lambda seen, mean: F.when(seen > 0, seen * F.log(seen / mean)).otherwise(0.0)
    apart = 2 * (part(F.col("t"), expected) + part(F.col("o"), F.col("t") + F.col("o") - expected))
    # The examples are few; in few tasks their common features add up before they are passed on.
    sums = examples.coalesce(EXAMPLE_TASKS).mapInArrow(releasing(summed), "feature string, t long, o long")
    features = [
        r["feature"]
        for r in sums.groupBy("feature").agg(F.sum("t").alias("t"), F.sum("o").alias("o")).withColumn("apart", apart)
        .where(F.col("apart") >= LEAST_RATIO).orderBy(F.desc("apart"), "feature").select("feature").collect()
    ]

    def counts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, ints = FeatureCounter(features), pa.list_(pa.int32())
        for batch in batches:
            found = [sorted(counter.count(t.as_py()).items()) for t in batch.column(1)]
            columns = [batch.column(0), pa.array([[f for f, _ in c] for c in found], ints), pa.array([[n for _, n in c] for c in found], ints)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "features", "counts"])

    # Whole texts are read for this table only; it holds a few numbers for each.
    counted = stored(texts.mapInArrow(releasing(counts_of), f"id {id_type}, features array<int>, counts array<int>"), f"{folder}/counts")

    def texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many of the task's texts each feature occurs."""
        seen = np.zeros(len(features), np.int64)
        for batch in batches:
            np.add.at(seen, batch.column(0).flatten().to_numpy(), 1)
        feature = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(feature, pa.int32()), pa.array(seen[feature])], ["feature", "n"])

    in_texts = counted.select("features").mapInArrow(texts_with, "feature int, n long")
    known = dict(in_texts.groupBy("feature").agg(F.sum("n")).collect())
    idf = np.log((1 + counted.count()) / (1 + np.array([known.get(i, 0) for i in range(len(features))], float))) + 1

    def example_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = FeatureCounter(features)
        for batch in batches:
            found = [list(counter.count(t.as_py()).items()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([[x for p in f for x in p] for f in found], pa.list_(pa.int32()))], ["id", "toxic", "counts"])

    rows = sorted(
        examples.select("id", "toxic", "text").mapInArrow(releasing(example_counts), f"id {id_type}, toxic int, counts array<int>").collect(),
        key=lambda r: r["id"],
    )
    per_row = {1: sizes.get(1, 0) / toxic, 0: sizes.get(0, 0) / other}
    index = ExampleIndex(
        [r["id"] for r in rows], [r["toxic"] for r in rows], [per_row[r["toxic"]] for r in rows],
        [Counter(dict(zip(r["counts"][::2], r["counts"][1::2]))) for r in rows], idf,
    )

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered: dict[tuple, tuple[float, list[dict]]] = {}
        for batch in batches:
            found = []
            for f, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                counts = (*f, *n)
                if counts not in remembered:
                    if len(remembered) >= SCORES_REMEMBERED:
                        remembered.clear()
                    near, cosines = index.nearest(Counter(dict(zip(f, n))), neighbours)
                    evidence = [{"id": index.ids[e], "cosine": float(c), "toxic": int(index.toxic[e])} for e, c in zip(near[:3], cosines[:3])]
                    remembered[counts] = index.score(near, cosines), evidence
                found.append(remembered[counts])
            of = pa.list_(pa.struct([("id", batch.column(0).type), ("cosine", pa.float64()), ("toxic", pa.int32())]))
            columns = [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], of)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "evidence"])

    schema = f"id {id_type}, score double, evidence array<struct<id: {id_type}, cosine: double, toxic: int>>"
    return counted.mapInArrow(releasing(scored), schema).withColumnRenamed("id", key)
