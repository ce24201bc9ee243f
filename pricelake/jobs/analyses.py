"""Analysis jobs over the long series built from the whole landing area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.contracts import RENT, SALE

from pricelake.plans import analytics as A
from pricelake.plans import markets as M
from pricelake.plans import trends as T
from pricelake.plans.series import MEASURES, SEGMENT_VALUES
from pricelake.plans.series import series_long as build_series_long
from pricelake.sources.landing import Landing


TOTAL = ("total",)
BEDROOMS = tuple(s for s in SEGMENT_VALUES if s != "total")


def _series(
    spark: SparkSession,
    tables_dir: str,
    market: str | None = None,
    measures: tuple[str, ...] = ("price_m2",),
    segments: tuple[str, ...] = SEGMENT_VALUES,
) -> DataFrame:
    """The long series with the measures and segments that an analysis needs.

    With ``market``, feeds of other markets are dropped before any parsing.

    (The display-name normalisation is not deterministic in Catalyst's
    sense, so a later market filter would not be pushed below it.)
    """
    landing = Landing.read(spark, tables_dir)
    if market is not None:
        landing = Landing(
            landing.feeds.where(F.col("market") == F.lit(market)),
            landing.deliveries,
            landing.feed_lines,
            landing.load_manifest,
        )
    return build_series_long(landing, measures, segments)


def series_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long typed current view: one row per city, market, month and bedroom segment."""
    return _series(spark, tables_dir, measures=MEASURES)


def sale_price_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale price per m2 by city and year (the sale chart)."""
    return A.sale_price_by_year(_series(spark, tables_dir, SALE, segments=TOTAL))


def rent_price_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rent price per m2 by city and year (the rent chart)."""
    return A.rent_price_by_year(_series(spark, tables_dir, RENT, segments=TOTAL))


def sale_price_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale price per m2 for one to four bedrooms, by city and year."""
    return A.sale_price_by_bedrooms(_series(spark, tables_dir, SALE, segments=BEDROOMS))


def rent_price_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rent price per m2 for one to four bedrooms, by city and year."""
    return A.rent_price_by_bedrooms(_series(spark, tables_dir, RENT, segments=BEDROOMS))


def annual_change_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean of the published 12-month sale price change, by city."""
    return A.annual_change_by_city(_series(spark, tables_dir, SALE, ("change_12m",), TOTAL))


def price_leader_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dearest city per market and year, and whether the lead changed hands."""
    return A.price_leader_changes(_series(spark, tables_dir, segments=TOTAL))


def decline_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive years with a negative mean 12-month sale change."""
    return A.decline_periods(_series(spark, tables_dir, SALE, ("change_12m",), TOTAL))


def city_trend_comovement(spark: SparkSession, tables_dir: str, ref: str = "sp") -> DataFrame:
    """Correlation of each city's monthly price with a reference city's, per market."""
    return A.city_trend_comovement(_series(spark, tables_dir, segments=TOTAL), ref)


def sale_vs_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale and rent price per m2 side by side, by city, year and segment."""
    return A.sale_vs_rent(_series(spark, tables_dir))


def rent_to_price_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rent as a percent of sale price, beside the published monthly rate."""
    return A.rent_to_price_ratio(_series(spark, tables_dir, measures=("price_m2", "monthly_rate")))


def moving_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-calendar-month mean price per city, market and segment."""
    return A.moving_average_price(_series(spark, tables_dir))


def derived_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and 12-month changes recomputed from prices over calendar months."""
    return A.derived_changes(_series(spark, tables_dir))


def change_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published monthly changes against changes recomputed from published prices."""
    return A.change_consistency_check(_series(spark, tables_dir, measures=("price_m2", "change_1m")))


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months missing inside each city's series."""
    return A.missing_months(_series(spark, tables_dir, segments=TOTAL))


def rebased_price_index(spark: SparkSession, tables_dir: str, base: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Price series rebased to 100 at a chosen month."""
    return A.rebased_price_index(_series(spark, tables_dir), base)


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean published month-on-month change by calendar month, per city and market."""
    return A.seasonal_profile(_series(spark, tables_dir, measures=("change_1m",), segments=TOTAL))


def drawdown_from_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each city's latest price stands below its peak."""
    return A.drawdown_from_peak(_series(spark, tables_dir, segments=TOTAL))


def city_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by price per m2 within each market and month."""
    return A.city_rank_by_month(_series(spark, tables_dir, segments=TOTAL))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile city prices per market and month."""
    return A.approx_price_quantiles(_series(spark, tables_dir, segments=TOTAL))


def approx_cities_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of cities publishing a price per market and month."""
    return A.approx_cities_per_month(_series(spark, tables_dir, segments=TOTAL))


def price_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-linear price trend per city and market: slope, fit quality, annual growth."""
    return A.price_trend_fit(_series(spark, tables_dir, segments=TOTAL))


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's price per m2 in the next twelve months: its last price, grown at its recent trend."""
    return A.price_forecast(_series(spark, tables_dir, segments=TOTAL))


def index_rechain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index level rebuilt by chaining published monthly changes, beside the published one."""
    return A.index_rechain(_series(spark, tables_dir, measures=("index_level", "change_1m")))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of every past year from the years before it, beside the published prices."""
    return A.forecast_backtest(_series(spark, tables_dir, segments=TOTAL))


def common_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chained price index per market over all cities."""
    return M.common_price_index(_series(spark, tables_dir, segments=TOTAL))


def city_price_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of prices across cities, per market and month."""
    return M.city_price_dispersion(_series(spark, tables_dir, segments=TOTAL))


def city_trend_groups(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Cities grouped by the years in which their prices rose and fell."""
    return M.city_trend_groups(_series(spark, tables_dir, measures=("change_1m",), segments=TOTAL), k)


def trend_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cities move before the rest of their market, and by how many months."""
    return M.trend_lead_lag(_series(spark, tables_dir, measures=("change_12m",), segments=TOTAL))


def segment_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price of each bedroom segment relative to the same city's Total, per year."""
    return M.segment_premium(_series(spark, tables_dir))


def rent_yield_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly published rent rate per city, beside the one recomputed from prices."""
    return M.rent_yield_trend(_series(spark, tables_dir, measures=("price_m2", "monthly_rate"), segments=TOTAL))


def price_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's price history cut into its trends."""
    return T.price_turning_points(_series(spark, tables_dir, segments=TOTAL))


def suspicious_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published prices far from those of the neighbouring months."""
    return T.suspicious_prices(_series(spark, tables_dir))


def feed_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months by which each feed lags behind the newest published month."""
    return M.feed_staleness(Landing.read(spark, tables_dir))
