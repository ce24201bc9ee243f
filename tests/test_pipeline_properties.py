"""Properties of the layered pipeline, its refresh, and the series built from it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pricelake.plans import pipeline as P
from pricelake.plans.analytics import price_forecast
from pricelake.plans.series import series_long
from pricelake.sinks import Lake
from pricelake.sources.landing import Landing
from tests.conftest import data_dir


def files_of(lake: Lake) -> dict[str, float]:
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(lake.root) for n in names}


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_newest_lines_are_chosen_without_sorting(spark):
    prices = series_long(Landing.read(spark, data_dir("sf0.001")), ("price_m2",), ("total",))
    assert "SortAggregate" not in prices._jdf.queryExecution().executedPlan().toString()


def test_every_city_with_a_price_gets_a_forecast(spark):
    # Made-up prices: one month only, and forty months that grow by 1 % a month.
    rows = [("a", 0, 5000.0)] + [("b", m, 1000.0 * 1.01**m) for m in range(40)]
    series = spark.createDataFrame(rows, "city_code string, m int, price_m2 double").select(
        "city_code", F.upper("city_code").alias("city_name"), F.lit("venda").alias("market"), F.lit("total").alias("segment"),
        F.add_months(F.lit("2020-01-01").cast("date"), F.col("m")).alias("period"), "price_m2",
    )
    got = {(r["city_code"], r["horizon"]): r for r in price_forecast(series).collect()}
    assert len(got) == 24
    assert abs(got["a", 12]["forecast_price_m2"] - 5000) < 1e-6
    assert got["b", 1]["n_used"] == 40
    assert abs(got["b", 12]["forecast_price_m2"] / (1000 * 1.01**51) - 1) < 0.01


def test_long_view_of_odd_tables_has_unique_keys(spark):
    landing = Landing.read(spark, data_dir("sf0.01").replace("sf0.01", "odd"))
    rows = series_long(landing)
    key = ["city_code", "market", "period", "segment"]
    assert rows.count() == rows.select(*key).distinct().count()
    assert rows.where(F.col("period").isNull()).count() == 0


def test_gold_rows_equal_silver_rows(spark):
    landing = Landing.read(spark, data_dir("sf0.001"))
    lake = Lake.fresh(spark, "test_small")
    P.build_all(lake, landing)
    for market in ("venda", "aluguel"):
        assert P.read_gold(lake, market).count() == P.read_silver(lake, market).count()
    assert lake.read(P.MANIFEST).count() == landing.deliveries.select("path").distinct().count()
