"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("feeds", "deliveries", "feed_lines", "load_manifest")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricelake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pricelake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    """Order-insensitive equality of two row lists, floats compared with a tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (ra, rb)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (ra, rb)
            else:
                assert x == y, (ra, rb)
