"""Reshaping operators: stacking by name, positions in a total order, previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stack any number of relations by column name, keeping repeated rows (UNION ALL)."""
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def with_position(df: DataFrame, order: list[str], name: str = "pos") -> DataFrame:
    """Number rows 1..n in a total order without moving all rows into one task.

    Rows are numbered within each value of the first column, and the row counts
    of the values before it are added (one row per value, so that table is
    small).  Nulls come first.  Nothing depends on how a sort splits the rows.
    """
    first = order[0]
    counts = df.groupBy(F.col(first).alias("_first")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(first).orderBy(*order[1:]))
    return (
        df.withColumn("_within", within)
        .join(offsets, F.col(first).eqNullSafe(F.col("_first")))
        .withColumn(name, (F.col("_before") + F.col("_within")).cast("bigint"))
        .drop("_first", "_before", "_within")
    )


def preview(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """A bounded, repeatable preview: the first ``n`` rows in a total order (top-k per task)."""
    return df.orderBy(*order).limit(n)


def compact(df: DataFrame, n: int = 1, shuffle: bool = True) -> DataFrame:
    """Ask for ``n`` output files: ``repartition`` keeps the upstream parallel, ``coalesce`` avoids a shuffle."""
    return df.repartition(n) if shuffle else df.coalesce(n)
