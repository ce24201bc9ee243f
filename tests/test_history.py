"""The series as known at any time, day-by-day merges, named tables, and quantiles kept from new files alone."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pricelake.plans.series import series_long
from pricelake.session import unique_name
from pricelake.sinks import NamedLake
from pricelake.sources.landing import Landing
from tests.conftest import data_dir

EARLY = dt.datetime(2025, 3, 10, 12, 0)


@pytest.fixture(scope="module")
def landing(spark):
    return Landing.read(spark, data_dir("sf0.001"))


def known_at(landing: Landing, moment: dt.datetime) -> Landing:
    return landing.listed(F.col("listed_at") <= F.lit(moment).cast("timestamp_ntz"))


def data_files(spark, name: str) -> dict[str, float]:
    described = spark.sql(f"DESCRIBE DATABASE `{name}`").where("info_name = 'Location'").first()["info_value"]
    root = described.removeprefix("file:")
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_other_databases_are_left_alone(spark):
    name = unique_name("test_other")
    spark.sql(f"CREATE DATABASE {name}")
    with pytest.raises(ValueError, match="holds other tables"):
        NamedLake.of(spark, name)
