"""Single price histories: where their trends turn, and which prices don't fit their neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.timeseries import SERIES, month_index, with_month_index

#: A trend has at least so many prices.
LEAST_MONTHS = 12
#: What a further trend costs, in squared residuals of ln(price): it must explain the prices better by more.
TREND_COST = 0.02
TRENDS = "market string, city_code string, first_period date, last_period date, n_rows long, monthly_growth_pct double, turn string"
#: Growth within this many percent of zero is neither up nor down.
NO_GROWTH = 1e-6


def best_cuts(t: np.ndarray, y: np.ndarray, least: int = LEAST_MONTHS, cost: float = TREND_COST) -> list[tuple[int, int, float]]:
    """The cheapest cut of a series into straight trends: first row, row after the last, slope.

    Sums up to each row give the error of any trend at once.  The best cut of the first ``j`` rows ends with
    some trend, before which lies a best cut; ``t`` must ascend.
    """
    n = len(t)
    t, y = t - t.mean(), y - y.mean()
    sums = np.concatenate((np.zeros((5, 1)), np.cumsum([t, y, t * t, t * y, y * y], axis=1)), axis=1)

    def fit(i: np.ndarray, j: int) -> tuple[np.ndarray, np.ndarray]:
        st, sy, stt, sty, syy = sums[:, j, None] - sums[:, i]
        m = j - i
        along, both = stt - st * st / m, sty - st * sy / m
        slope = np.divide(both, along, out=np.zeros(len(i)), where=along > 0)
        return np.maximum(syy - sy * sy / m - slope * both, 0.0), slope

    if n < 2 * least:
        return [(0, n, float(fit(np.array([0]), n)[1][0]))]
    total, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    total[0] = 0.0
    for j in range(least, n + 1):
        i = np.arange(0, j - least + 1)
        ends = total[i] + fit(i, j)[0] + cost
        start[j] = int(np.argmin(ends))
        total[j] = ends[start[j]]
    cuts, j = [], n
    while j:
        i = int(start[j])
        cuts.append((i, j, float(fit(np.array([i]), j)[1][0])))
        j = i
    return cuts[::-1]


def _trends_of(city: pd.DataFrame) -> pd.DataFrame:
    city = city.sort_values("t")
    rows, before = [], None
    for i, j, slope in best_cuts(city["t"].to_numpy(float), city["y"].to_numpy(float)):
        growth = 100 * (np.exp(slope) - 1)
        way = "up" if growth > NO_GROWTH else "down" if growth < -NO_GROWTH else "flat"
        turn = way if before not in (None, way) and way != "flat" else None
        rows.append((city["market"].iloc[0], city["city_code"].iloc[0], city["period"].iloc[i], city["period"].iloc[j - 1], j - i, growth if j - i > 1 else None, turn))
        before = way
    return pd.DataFrame(rows, columns=["market", "city_code", "first_period", "last_period", "n_rows", "monthly_growth_pct", "turn"])


def price_turning_points(series: DataFrame) -> DataFrame:
    """The trends of each city's Total price: their months, monthly growth and whether they turned up or down.

    A series has at most one price per month, so a task never holds more than a few hundred rows of a city.
    """
    rows = series.where("segment = 'total' and price_m2 > 0").select(
        "market", "city_code", "period", month_index(F.col("period")).alias("t"), F.ln("price_m2").alias("y")
    )
    return rows.groupBy("market", "city_code").applyInPandas(_trends_of, TRENDS)


def median(values: Column) -> Column:
    """The median of an array; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda i: F.get(ordered, i.cast("int"))
    return (at(F.floor((n - 1) / 2)) + at(F.floor(n / 2))) / 2


def suspicious_prices(series: DataFrame, months: int = 6, least_neighbours: int = 6) -> DataFrame:
    """Every price beside the median of its neighbouring months, and whether it lies suspiciously far from it.

    Far is more than five times the neighbours' own median distance from their median, and more than a fifth of it.
    Neighbours are at most ``months`` calendar months away, so a gap never brings in older prices.
    """
    rows = with_month_index(series.where(F.col("price_m2").isNotNull()))
    order = Window.partitionBy(*SERIES).orderBy("_t")
    near = lambda a, b: F.collect_list("price_m2").over(order.rangeBetween(a, b))
    around = rows.withColumn("near", F.concat(near(-months, -1), near(1, months)))
    enough = F.size("near") >= least_neighbours
    rated = around.withColumn("typical", F.when(enough, median(F.col("near")))).withColumn(
        "spread", F.when(enough, median(F.transform("near", lambda x: F.abs(x - F.col("typical")))))
    )
    away = F.abs(F.col("price_m2") - F.col("typical"))
    far = (away > 5 * F.col("spread")) & (away > 0.2 * F.abs("typical"))
    return rated.select("city_code", "market", "segment", "period", "price_m2", "typical", "spread", F.when(enough, far).alias("suspicious"))
