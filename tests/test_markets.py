"""Analyses over all cities of a market and over single histories, on made-up prices and against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricelake.plans import analytics as A
from pricelake.plans import trends as T
from pricelake.plans.series import series_long
from pricelake.sources.landing import Landing
from tests.conftest import data_dir

SERIES = """market string, city_code string, m int, segment string, bedrooms int, price_m2 double, change_1m double,
    change_12m double, monthly_rate double"""


def series(spark, rows):
    """A long series from (market, city, months since 2008, values by name); the segment is Total if not given."""
    full = [
        (market, city, m, v.get("segment", "total"), v.get("bedrooms"), *[v.get(c) for c in ("price_m2", "change_1m", "change_12m", "monthly_rate")])
        for market, city, m, v in rows
    ]
    period = F.add_months(F.lit("2008-01-01").cast("date"), F.col("m"))
    return spark.createDataFrame(full, SERIES).withColumn("period", period).withColumn("city_name", F.upper("city_code")).drop("m")


def month(m: int) -> dt.date:
    return dt.date(2008 + m // 12, m % 12 + 1, 1)


@pytest.fixture(scope="module")
def published(spark):
    """The series of the test tables."""
    return series_long(Landing.read(spark, data_dir("sf0.01"))).persist()


def test_backtest_uses_only_earlier_years_and_beats_the_last_price(spark, published):
    rows = A.forecast_backtest(published).collect()
    prices = published.where("segment = 'total' and price_m2 > 0")
    first_years = {(r["city_code"], r["market"]): r["yr"] for r in prices.groupBy("city_code", "market").agg(F.min(F.year("period")).alias("yr")).collect()}
    expected = sum(r["period"].year > first_years[r["city_code"], r["market"]] for r in prices.collect())
    assert len(rows) == expected and all(r["forecast"] > 0 for r in rows)
    errors = np.array([(abs(r["forecast"] / r["actual"] - 1), abs(r["naive"] / r["actual"] - 1)) for r in rows])
    assert np.median(errors[:, 0]) < 0.7 * np.median(errors[:, 1])
    # Forecasts of a year equal those made without any later price.
    early = {(r["city_code"], r["market"], r["period"]): r["forecast_price_m2"] for r in A.price_forecast(published.where("period < '2020-01-01'")).collect()}
    same = [(r["forecast"], early[k]) for r in rows if r["period"].year == 2020 and (k := (r["city_code"], r["market"], r["period"])) in early]
    assert same and all(math.isclose(a, b, rel_tol=1e-9) for a, b in same)


def test_turning_points_are_found(spark):
    up, down = [0.01 * m for m in range(40)], [0.4 - 0.02 * m for m in range(30)]
    rows = [("venda", "turns", m, {"price_m2": 3000 * math.exp(y)}) for m, y in enumerate(up + down)]
    rows += [("venda", "straight", m, {"price_m2": 100 * 1.004**m}) for m in range(200) if m % 7]
    rows += [("venda", "short", m, {"price_m2": 5.0 + m % 2}) for m in range(23)] + [("venda", "single", 3, {"price_m2": 5.0})]
    got = {}
    for r in T.price_turning_points(series(spark, rows)).orderBy("first_period").collect():
        got.setdefault(r["city_code"], []).append(r)
    assert [len(got[c]) for c in ("turns", "straight", "short", "single")] == [2, 1, 1, 1]
    first, second = got["turns"]
    assert (first["turn"], second["turn"], first["n_rows"] + second["n_rows"]) == (None, "down", 70) and abs(first["n_rows"] - 40) <= 1
    assert math.isclose(got["straight"][0]["monthly_growth_pct"], 0.4, abs_tol=1e-9)
    assert got["single"][0]["monthly_growth_pct"] is None


def test_cuts_are_the_cheapest_possible():
    def error(t, y):
        line = np.polyfit(t - t.mean(), y, 1)
        return ((np.polyval(line, t - t.mean()) - y) ** 2).sum()

    rng = np.random.default_rng(4)
    for _ in range(5):
        t, y = np.cumsum(rng.integers(1, 4, 45)).astype(float), np.cumsum(rng.normal(0, 0.05, 45))
        cost = {(0,): error(t, y) + 0.02}
        for a in range(12, 34):
            cost[a,] = error(t[:a], y[:a]) + error(t[a:], y[a:]) + 0.04
            for b in range(a + 12, 34):
                cost[a, b] = error(t[:a], y[:a]) + error(t[a:b], y[a:b]) + error(t[b:], y[b:]) + 0.06
        found = sum(error(t[i:j], y[i:j]) + 0.02 for i, j, _ in T.best_cuts(t, y))
        assert abs(found - min(cost.values())) < 1e-9


def test_a_misplaced_decimal_mark_is_suspicious_and_seasons_are_not(spark):
    season = lambda m: 1000.0 * (1 + 0.1 * math.sin(m * math.pi / 6))
    rows = [("venda", "a", m, {"price_m2": season(m) * (10 if m == 20 else 1)}) for m in range(40)]
    rows += [("venda", "few", m, {"price_m2": 1.0}) for m in range(6)]
    got = T.suspicious_prices(series(spark, rows)).collect()
    assert [r["period"] for r in got if r["suspicious"]] == [month(20)]
    assert all(r["typical"] is None and r["suspicious"] is None for r in got if r["city_code"] == "few")
    values = {m: season(m) * (10 if m == 20 else 1) for m in range(40)}
    near = [values[m] for m in range(9, 22) if m != 15]
    row = next(r for r in got if r["period"] == month(15) and r["city_code"] == "a")
    assert math.isclose(row["typical"], np.median(near)) and math.isclose(row["spread"], np.median(np.abs(np.array(near) - np.median(near))))
