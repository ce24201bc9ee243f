"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every node with a link to another: ``node`` and ``component``, the smallest node reachable.

    Alternates two steps until the links stay the same.  First every node ties its larger neighbours to
    its smallest one, then its smaller neighbours.  Each step is a group and a join, never a gathered
    neighbourhood, so a node may have any number of links.  Links from or to null and from a node to itself don't count.
    """
    checkpoint_root(links.sparkSession)  # names the shared folder for checkpoints where it is unset
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        tied = (
            both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
        ).distinct()
        least = tied.groupBy("node").agg(F.min("low").alias("least"))
        rest = tied.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = rest.union(least).distinct().checkpoint()
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    lows = edges.select("low").distinct()
    return edges.select("node", F.col("low").alias("component")).union(lows.select("low", "low"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.sum(F.xxhash64("low", "node") % 1000003)).first())
