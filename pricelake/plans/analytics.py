"""Analyses over the long series: the charts and the conclusions read off them.

All analyses start from :func:`pricelake.plans.series.series_long` (one row
per city, market, month and segment).  Aggregations are keyed by city (and
year, month or segment) and combine partially on the map side; windows are
partitioned by series and so bounded by the calendar.  Where a result needs
one row per market and year across all cities (the price leader), an
aggregate picks it instead of a window, so a year with many cities never
lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.contracts import RENT, SALE
from pricelake.functions.labels import months_since_2008
from pricelake.operators.ranks import value_ranks
from pricelake.operators.timeseries import (
    SERIES,
    pct_change,
    series_window,
    trailing,
    value_months_before,
    with_month_index,
)

BEDROOM_SEGMENTS = ["1D", "2D", "3D", "4D"]


def _total(series: DataFrame, market: str | None = None, measure: str = "price_m2") -> DataFrame:
    rows = series.where((F.col("segment") == "total") & F.col(measure).isNotNull())
    return rows if market is None else rows.where(F.col("market") == F.lit(market))


def yearly_mean_price(series: DataFrame, market: str) -> DataFrame:
    """Mean Total price per m2 by city and calendar year (cities sharing a name stay apart)."""
    rows = _total(series, market)
    return (
        rows.groupBy("city_code", "city_name", F.year("period").alias("yr"))
        .agg(F.count(F.lit(1)).alias("n_months"), F.avg("price_m2").alias("avg_price_m2"))
        .select("city_code", "city_name", "yr", "n_months", "avg_price_m2")
    )


def sale_price_by_year(series: DataFrame) -> DataFrame:
    return yearly_mean_price(series, SALE)


def rent_price_by_year(series: DataFrame) -> DataFrame:
    return yearly_mean_price(series, RENT)


def price_by_bedrooms(series: DataFrame, market: str) -> DataFrame:
    """Mean price per m2 for one to four bedrooms, by city, year and bedroom count."""
    rows = series.where(
        (F.col("market") == F.lit(market))
        & F.col("segment").isin(*BEDROOM_SEGMENTS)
        & F.col("price_m2").isNotNull()
    )
    return rows.groupBy("city_code", F.year("period").alias("yr"), "bedrooms").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("price_m2").alias("avg_price_m2")
    )


def sale_price_by_bedrooms(series: DataFrame) -> DataFrame:
    return price_by_bedrooms(series, SALE)


def rent_price_by_bedrooms(series: DataFrame) -> DataFrame:
    return price_by_bedrooms(series, RENT)


def annual_change_by_city(series: DataFrame) -> DataFrame:
    """Yearly mean of the published 12-month change of the Total sale price."""
    rows = _total(series, SALE, "change_12m")
    return rows.groupBy("city_code", "city_name", F.year("period").alias("yr")).agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("change_12m").alias("avg_change_12m")
    )


def price_leader_changes(series: DataFrame) -> DataFrame:
    """The dearest city per market and year, and whether the lead changed hands.

    Ties go to the smaller city name (by code point), then the smaller code.
    The pick is a ``min`` over ``(-mean, name, code)``, which combines map-side.
    """
    yearly = (
        _total(series)
        .groupBy("market", "city_code", "city_name", F.year("period").alias("yr"))
        .agg(F.avg("price_m2").alias("avg_price_m2"))
    )
    best = yearly.groupBy("market", "yr").agg(
        F.min(
            F.struct(
                (-F.col("avg_price_m2")).alias("neg"),
                F.col("city_name").alias("leader_name"),
                F.col("city_code").alias("leader_code"),
                F.col("avg_price_m2"),
            )
        ).alias("b")
    )
    by_year = Window.partitionBy("market").orderBy("yr")
    return best.select(
        "market", "yr", "b.leader_code", "b.leader_name", "b.avg_price_m2"
    ).withColumn(
        "changed",
        F.coalesce(F.col("leader_code") != F.lag("leader_code").over(by_year), F.lit(False)),
    )


def decline_periods(series: DataFrame) -> DataFrame:
    """Maximal runs of consecutive years with a negative mean 12-month sale change."""
    negative = annual_change_by_city(series).where(F.col("avg_change_12m") < 0)
    run = F.col("yr") - F.row_number().over(Window.partitionBy("city_code").orderBy("yr"))
    return (
        negative.withColumn("_run", run)
        .groupBy("city_code", "_run")
        .agg(
            F.min("yr").alias("first_yr"),
            F.max("yr").alias("last_yr"),
            F.count(F.lit(1)).cast("int").alias("n_years"),
        )
        .drop("_run")
    )


def city_trend_comovement(series: DataFrame, ref: str = "sp") -> DataFrame:
    """Pearson correlation of each city's monthly Total price with the reference city's.

    The reference series has one row per market and month, so Spark can send it
    to every task that holds other cities.
    """
    rows = _total(series).select("market", "city_code", "period", "price_m2")
    reference = rows.where(F.col("city_code") == F.lit(ref)).select(
        "market", "period", F.col("price_m2").alias("ref_price")
    )
    pairs = rows.where(F.col("city_code") != F.lit(ref)).join(
        reference, ["market", "period"], "left"
    )
    matched = F.col("ref_price").isNotNull()
    stats = pairs.groupBy("market", "city_code").agg(
        F.count("ref_price").alias("n_months"),
        F.covar_samp("price_m2", "ref_price").alias("_cov"),
        F.stddev_samp(F.when(matched, F.col("price_m2"))).alias("_sx"),
        F.stddev_samp("ref_price").alias("_sy"),
    )
    corr = F.when(F.col("n_months") >= 3, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return stats.select(
        "market",
        "city_code",
        "n_months",
        F.when(F.col("_sx") > 0, F.when(F.col("_sy") > 0, corr)).alias("corr"),
    )


def _sale_rent_pairs(series: DataFrame) -> DataFrame:
    """Months with a sale and a rent price, side by side; a city has one feed per market."""
    sale, rent = F.col("market") == F.lit(SALE), F.col("market") == F.lit(RENT)
    sides = [F.max(F.when(sale, F.col("price_m2"))).alias("sale_m2"), F.max(F.when(rent, F.col("price_m2"))).alias("rent_m2")]
    if "monthly_rate" in series.columns:
        sides.append(F.max(F.when(rent, F.col("monthly_rate"))).alias("monthly_rate"))
    pairs = series.groupBy("city_code", "period", "segment").agg(*sides)
    return pairs.where(F.col("sale_m2").isNotNull() & F.col("rent_m2").isNotNull())


def sale_vs_rent(series: DataFrame) -> DataFrame:
    """Sale and rent price per m2 side by side, by city, year and segment (matched months only)."""
    return (
        _sale_rent_pairs(series)
        .groupBy("city_code", F.year("period").alias("yr"), "segment")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            F.avg("sale_m2").alias("avg_sale_m2"),
            F.avg("rent_m2").alias("avg_rent_m2"),
        )
    )


def rent_to_price_ratio(series: DataFrame) -> DataFrame:
    """Monthly rent as a percent of the sale price, beside the published monthly rate."""
    pairs = _sale_rent_pairs(series).where(F.col("sale_m2") != 0)
    return pairs.select(
        "city_code",
        "period",
        "segment",
        (F.col("rent_m2") * 100 / F.col("sale_m2")).alias("ratio_pct"),
        F.col("monthly_rate").alias("published_rate"),
    )


def moving_average_price(series: DataFrame, months: int = 12) -> DataFrame:
    """Trailing mean price over calendar months, per city, market and segment."""
    rows = with_month_index(series.where(F.col("price_m2").isNotNull()))
    return rows.select(
        *SERIES,
        "period",
        "price_m2",
        trailing(F.avg("price_m2"), months).alias("avg_12m"),
        trailing(F.count(F.lit(1)), months).alias("n_in_window"),
    )


def derived_changes(series: DataFrame, keep_published: bool = False) -> DataFrame:
    """Month-on-month and 12-month changes recomputed from prices, by calendar month."""
    rows = with_month_index(series.where(F.col("price_m2").isNotNull()))
    out = rows.select(
        *SERIES,
        "period",
        pct_change(F.col("price_m2"), value_months_before("price_m2", 1)).alias("derived_1m"),
        pct_change(F.col("price_m2"), value_months_before("price_m2", 12)).alias("derived_12m"),
        *(["change_1m"] if keep_published else []),
    )
    return out


def change_consistency_check(series: DataFrame) -> DataFrame:
    """Published monthly change against the one recomputed from published prices."""
    both = derived_changes(series, keep_published=True).where(
        F.col("change_1m").isNotNull() & F.col("derived_1m").isNotNull()
    )
    return both.select(
        *SERIES,
        "period",
        F.col("change_1m").alias("published"),
        F.col("derived_1m").alias("derived"),
        (F.col("change_1m") - F.col("derived_1m")).alias("diff"),
    )


def missing_months(series: DataFrame) -> DataFrame:
    """Calendar months missing strictly inside each city's Total series, per market."""
    rows = series.where(F.col("segment") == "total").select("city_code", "market", "period")
    bounds = rows.groupBy("city_code", "market").agg(
        F.min("period").alias("lo"), F.max("period").alias("hi")
    )
    expected = bounds.where(F.add_months("lo", 1) < F.col("hi")).select(
        "city_code",
        "market",
        F.explode(
            F.sequence(F.add_months("lo", 1), F.add_months("hi", -1), F.expr("INTERVAL 1 MONTH"))
        ).alias("period"),
    )
    return expected.join(rows, ["city_code", "market", "period"], "left_anti")


def rebased_price_index(series: DataFrame, base: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Prices rebased to 100 at month ``base`` within each series."""
    rows = series.where(F.col("price_m2").isNotNull())
    at_base = F.max(F.when(F.col("period") == F.lit(base), F.col("price_m2"))).over(
        Window.partitionBy(*SERIES)
    )
    return rows.select(
        *SERIES,
        "period",
        F.when(at_base != 0, F.col("price_m2") * 100 / at_base).alias("index"),
    )


def seasonal_profile(series: DataFrame) -> DataFrame:
    """Mean published month-on-month change by calendar month, per city and market."""
    rows = _total(series, measure="change_1m")
    return rows.groupBy("city_code", "market", F.month("period").alias("month")).agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("change_1m").alias("avg_change_1m")
    )


def drawdown_from_peak(series: DataFrame) -> DataFrame:
    """How far each city's latest Total price stands below its historical peak."""
    rows = _total(series)
    agg = rows.groupBy("city_code", "market").agg(
        F.max("price_m2").alias("peak_price"),
        F.min_by("period", F.struct((-F.col("price_m2")).alias("p"), F.col("period"))).alias("peak_period"),
        F.max("period").alias("last_period"),
        F.max_by("price_m2", "period").alias("last_price"),
    )
    return agg.withColumn(
        "drawdown_pct", F.when(F.col("peak_price") != 0, (F.col("last_price") / F.col("peak_price") - 1) * 100)
    )


def city_rank_by_month(series: DataFrame) -> DataFrame:
    """Rank cities by Total price per m2 within each market and month (1, 2, 2, 4)."""
    month = ["market", "period"]
    rows = _total(series).select(*month, "city_code", "price_m2")
    ranks = value_ranks(rows, month, "price_m2").withColumnRenamed("value", "price_m2")
    sizes = rows.groupBy(*month).agg(F.count(F.lit(1)).alias("n_cities"))
    dearer = F.col("n_cities") - F.col("n_below") - F.col("n")
    return rows.join(ranks, [*month, "price_m2"]).join(sizes, month).select(
        "market", "period", "city_code", "price_m2", (dearer + 1).cast("int").alias("rank"), "n_cities"
    )


def approx_price_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentiles of city prices per market and month (mergeable sketches)."""
    rows = _total(series)
    q = F.percentile_approx("price_m2", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("market", "period").agg(F.count(F.lit(1)).alias("n_cities"), q.alias("q"))
    return agg.select(
        "market", "period", "n_cities", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def approx_cities_per_month(series: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cities publishing a Total price per market and month (HyperLogLog++)."""
    rows = _total(series)
    return rows.groupBy("market", "period").agg(
        F.approx_count_distinct("city_code", rsd).alias("approx_cities")
    )


def price_trend_fit(series: DataFrame) -> DataFrame:
    """Least-squares fit of ln(price) on months since 2008-01, per city and market."""
    rows = _total(series).where(F.col("price_m2") > 0)
    y = F.ln("price_m2")
    t = months_since_2008(F.col("period")).cast("double")
    fit = rows.select("city_code", "market", y.alias("y"), t.alias("t")).groupBy("city_code", "market").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("t").alias("_periods"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.regr_r2("y", "t").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    )
    return fit.where(F.col("_periods") >= 2).select(
        "city_code",
        "market",
        "n",
        "slope",
        "intercept",
        F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2"),
        ((F.exp(F.col("slope") * 12) - 1) * 100).alias("annual_growth_pct"),
    )


def index_rechain(series: DataFrame) -> DataFrame:
    """Index level rebuilt by chaining monthly changes from 100 at each series' first month.

    The chain breaks (NULL from then on) at the first calendar month without a
    row or without a published change.  The running product is taken in
    month order, exactly as the recursion chained(m) = chained(m-1) * (1 + c/100).
    """
    rows = with_month_index(series)
    w = series_window()
    first = F.min("_t").over(Window.partitionBy(*SERIES))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = rows.withColumn("_first", first).withColumn(
        "_factor",
        F.when(F.col("_t") == F.col("_first"), F.lit(100.0)).otherwise(1 + F.col("change_1m") / 100),
    )
    valid = F.count(F.col("_factor")).over(running) == F.col("_t") - F.col("_first") + 1
    return staged.select(
        *SERIES,
        "period",
        F.when(valid, F.product("_factor").over(running)).alias("chained"),
        F.col("index_level").alias("published"),
    )


#: Months after which a price counts half as much in a forecast.
FORECAST_HALF_LIFE = 12
#: Pulls the trend of very short histories towards no change; hardly felt beyond a year of months.
FORECAST_TREND_PRIOR = 12.0
WEIGHTED_SUMS = ("sw", "sx", "sy", "sxx", "sxy")


def _with_weighted_terms(rows: DataFrame) -> DataFrame:
    """``rows`` with the terms whose sums give a trend of ln(price) that weighs recent months more.

    Weights double every :data:`FORECAST_HALF_LIFE` months, counted from a fixed month, so the same sums
    serve any last month: only their common factor differs.
    """
    x, y = months_since_2008(F.col("period")).cast("double"), F.ln("price_m2")
    w = F.pow(F.lit(2.0), x / FORECAST_HALF_LIFE)
    terms = (w, w * x, w * y, w * x * x, w * x * y)
    return rows.select("*", x.alias("x"), *[term.alias(name) for name, term in zip(WEIGHTED_SUMS, terms)])


def _monthly_trend(last: Column) -> Column:
    """The growth of ln(price) per month, from weighted sums up to month ``last``."""
    factor = F.pow(F.lit(2.0), -last / FORECAST_HALF_LIFE)
    both, along = F.expr("sxy - sx * sy / sw"), F.expr("sxx - sx * sx / sw")
    return factor * both / (factor * along + FORECAST_TREND_PRIOR)


def price_forecast(series: DataFrame, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months of each city's Total price per m2, per market.

    Method: the last price goes on growing at the rate of a log-linear trend over the whole history, in which a month weighs half as
    much as one :data:`FORECAST_HALF_LIFE` months later.  :func:`forecast_backtest` shows how well that worked.
    One row per city, market and forecast month, with the monthly growth and the number of months used.
    Every series with a price above zero gets a forecast; a single month is carried on.
    """
    rows = _with_weighted_terms(_total(series).where(F.col("price_m2") > 0))
    sums = rows.groupBy("city_code", "city_name", "market").agg(
        F.count(F.lit(1)).alias("n_used"), F.max("period").alias("last_period"), F.max("x").alias("last"),
        F.max_by("price_m2", "x").alias("last_price"), *[F.sum(c).alias(c) for c in WEIGHTED_SUMS],
    )
    ahead = sums.withColumn("slope", _monthly_trend(F.col("last"))).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return ahead.select(
        "city_code", "city_name", "market",
        F.add_months("last_period", F.col("horizon")).alias("period"),
        "horizon",
        (F.col("last_price") * F.exp(F.col("slope") * F.col("horizon"))).alias("forecast_price_m2"),
        ((F.exp(F.col("slope")) - 1) * 100).alias("monthly_growth_pct"),
        "n_used",
    )


def forecast_backtest(series: DataFrame) -> DataFrame:
    """Each published price beside the forecast that was possible at the start of its year, and the last price known then.

    The forecast's sums over all earlier years are running sums, so no year needs a fit of its own.
    """
    rows = _with_weighted_terms(_total(series).where(F.col("price_m2") > 0)).withColumn("yr", F.year("period"))
    earlier = Window.partitionBy("market", "city_code").orderBy("yr").rangeBetween(Window.unboundedPreceding, -1)
    known = rows.select(
        "city_code", "market", "period", "x", F.col("price_m2").alias("actual"), F.max("x").over(earlier).alias("last"),
        F.max_by("price_m2", "x").over(earlier).alias("naive"), *[F.sum(c).over(earlier).alias(c) for c in WEIGHTED_SUMS],
    ).where(F.col("last").isNotNull())
    forecast = F.col("naive") * F.exp(_monthly_trend(F.col("last")) * (F.col("x") - F.col("last")))
    return known.withColumn("forecast", forecast).select(
        "city_code", "market", "period", "actual", "naive", "forecast", (100 * (F.col("forecast") / F.col("actual") - 1)).alias("error_pct")
    )
