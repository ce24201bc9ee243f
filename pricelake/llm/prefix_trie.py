"""All shared beginnings of conversations, as the nodes of a trie, by rolling up columns of turn ids.

A conversation becomes rows of :data:`COLUMNS` turn ids each.  ``ROLLUP`` over these columns counts all
prefixes together, whatever their depth; conversations longer than one row go on in further rows, keyed by the node
that the row before ends in.  A second ``ROLLUP`` adds up what lies below each node.  What lies below a
row's last node is handed to the rows before it by a join, so the number of jobs doesn't follow the
length of conversations.

A node is known by the exclusive or of its turns' hashes, 128 bits in all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.storage import stored
from pricelake.session import new_run_dir

COLUMNS = 8
TURNS, WORDS = [f"t{i}" for i in range(COLUMNS)], [f"w{i}" for i in range(COLUMNS)]
NODE = ["node_a", "node_b"]
PRIOR = ["prior_a", "prior_b"]
PARENT = ["parent_a", "parent_b"]
A_WORD = r"[^\x20\x09-\x0D]+"
ENDS = "node_a long, node_b long, n_ends long, ends_sha256 string"


def _hashes(turn: Column, position: Column) -> list[Column]:
    return [F.xxhash64(turn, position), F.xxhash64(position, turn, F.lit(1))]


def _xor(columns: list[Column]) -> Column:
    return reduce(lambda x, y: x.bitwiseXOR(y), columns)


def _node(level: Column) -> list[Column]:
    """The node that a row's first ``level`` turns lead to from the node before the row."""
    turn = [_hashes(F.col(t), F.col("block") * COLUMNS + i + 1) for i, t in enumerate(TURNS)]
    return [
        _xor([F.col(PRIOR[part]), *[F.when((level > i) & F.col(t).isNotNull(), turn[i][part]).otherwise(F.lit(0)) for i, t in enumerate(TURNS)]])
        for part in (0, 1)
    ]


def turn_rows(turns: DataFrame) -> DataFrame:
    """Conversations as rows of turn ids and word counts: conv_id, block, the node before, and whether the row is the last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
        F.regexp_count(text, F.lit(A_WORD)).alias("words"),
    )
    numbered = ids.withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "id")))
    order = Window.partitionBy("conv_id").orderBy("position")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    hashes = _hashes(F.col("id"), F.col("position"))
    rows = numbered.select(
        "conv_id", "position", ((F.col("position") - 1) / COLUMNS).cast("int").alias("block"),
        *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(name) for name, h in zip(PRIOR, hashes)],
        *[F.lead("id", i).over(order).alias(t) for i, t in enumerate(TURNS)],
        *[F.lead("words", i).over(order).alias(w) for i, w in enumerate(WORDS)],
        F.lead("id", COLUMNS).over(order).isNull().alias("last"),
    )
    return rows.where((F.col("position") - 1) % COLUMNS == 0).drop("position")


def _ids_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node the number and the digest of its ids, from rows sorted by node and id; holds one digest at a time."""
    node, digest, count = None, None, 0
    for batch in batches:
        a, b, ids = (column.to_numpy() for column in batch.columns)
        borders = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        done = []
        for first, last in zip([0, *borders.tolist()], [*borders.tolist(), len(a)]):
            if last == first:
                continue
            if (a[first], b[first]) != node:
                if count:
                    done.append((*node, count, digest.hexdigest()))
                node, digest, count = (a[first], b[first]), hashlib.sha256(), 0
            digest.update((("," if count else "") + ",".join(map(str, ids[first:last].tolist()))).encode())
            count += last - first
        if done:
            yield _ends(done)
    if count:
        yield _ends([(*node, count, digest.hexdigest())])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*NODE, "n_ends", "ends_sha256"])


def _rolled_up(rows: DataFrame, sums: str) -> DataFrame:
    """Aggregates of all prefixes of the turn columns, each with its node and the number of turns it takes of the row."""
    rolled = rows.sparkSession.sql(
        f"SELECT block, {', '.join(PRIOR + TURNS)}, {COLUMNS} - bit_count(grouping_id()) AS level, {sums} "
        f"FROM {{rows}} GROUP BY block, {', '.join(PRIOR)}, ROLLUP({', '.join(TURNS)})", rows=rows,
    )
    # A prefix whose last column is empty belongs to conversations that ended before.
    whole = reduce(lambda x, y: x | y, [(F.col("level") == i + 1) & F.col(t).isNotNull() for i, t in enumerate(TURNS)])
    return rolled.where(whole).select("*", *[n.alias(name) for n, name in zip(_node(F.col("level")), NODE)])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow each other by ``turn``, null first; equal ones by a hash of
    role and text, so that repeated rows give repeated turns.  Null roles and texts are empty, and rows without ``conv_id`` don't count.
    ``conversations`` may name more conversations (``conv_id``), which have no turns.  Without any conversation there are no rows.

    A node has ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (of its subtree: words that needn't be read again by sharing beginnings), and ``ends_sha256``,
    a digest of the conversations that end there.
    """
    folder = new_run_dir(turns.sparkSession, "prefix-trie")
    rows = stored(turn_rows(turns), f"{folder}/turns")

    length = F.lit(COLUMNS)
    ends = rows.where("last").select(*[n.alias(name) for n, name in zip(_node(length), NODE)], "conv_id")
    members = rows.where("block = 0").select("conv_id")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(members, "conv_id", "left_anti")
        ends = ends.union(silent.select(F.lit(0), F.lit(0), "conv_id"))
        members = members.union(silent)
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(_ids_digest, ENDS)

    words = ", ".join(f"max({w}) AS {w}" for w in WORDS)
    prefixes = _rolled_up(rows, f"count(*) AS n_convs, min(conv_id) AS conv_id, {words}")
    own_words = F.element_at(F.array(*WORDS), F.col("level"))
    nodes = prefixes.select(
        "block", *PRIOR, *TURNS, *NODE, *[n.alias(name) for n, name in zip(_node(F.col("level") - 1), PARENT)],
        (F.col("block") * COLUMNS + F.col("level")).cast("long").alias("depth"), "conv_id", "n_convs",
        ((F.col("n_convs") - 1) * own_words).alias("saved"),
    )
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select("conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("saved"), *[F.lit(0).cast("long").alias(n) for n in NODE])
    nodes = nodes.unionByName(root, allowMissingColumns=True).join(ends, NODE, "left")
    # Where as many conversations end as pass, nothing follows.
    leaf = F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0)
    nodes = stored(nodes.withColumn("leaf", leaf), f"{folder}/nodes")

    inner = nodes.where("depth > 0").select("block", *PRIOR, *TURNS, "leaf", "saved")
    later = nodes.where("block > 0").groupBy("block", *PRIOR).agg(F.min("conv_id").alias("conv_id"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    path = rows.select("conv_id", F.col("block").alias("earlier"), *PRIOR, *TURNS)
    handed = later.drop(*PRIOR).join(path, "conv_id").where("earlier < block").select(F.col("earlier").alias("block"), *PRIOR, *TURNS, "leaf", "saved")
    below = _rolled_up(inner.union(handed), "sum(leaf) AS n_leaves, sum(saved) AS saved_tokens").select(*NODE, "n_leaves", "saved_tokens")
    below = below.union(nodes.agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")).select(F.lit(0), F.lit(0), "n_leaves", "saved_tokens"))

    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children"))
    children = children.select(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)], "n_children")
    parents = nodes.select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, NODE).join(children, NODE, "left").join(parents, PARENT, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
