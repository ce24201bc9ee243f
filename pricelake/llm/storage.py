"""Intermediate tables in the shared folder: they cut long plans and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to a new path and returns it as read from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
