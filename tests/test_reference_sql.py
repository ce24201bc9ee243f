"""Spark results against the independent DuckDB reference SQL, at sf0.01."""

from __future__ import annotations

import pytest

from pricelake.jobs import analyses, cells
from pricelake.plans import analytics_sql as Q
from pricelake.plans import series_sql as S
from tests.conftest import assert_same_rows

CASES = [
    (analyses.series_long, S.SERIES_LONG_SQL),
    (cells.harmonize_headers, S.HEADER_FIELDS_SQL),
    (cells.parse_period, S.PARSE_PERIOD_SQL),
    (analyses.sale_price_by_year, Q.SALE_PRICE_BY_YEAR_SQL),
    (analyses.rent_price_by_year, Q.RENT_PRICE_BY_YEAR_SQL),
    (analyses.sale_price_by_bedrooms, Q.SALE_PRICE_BY_BEDROOMS_SQL),
    (analyses.rent_price_by_bedrooms, Q.RENT_PRICE_BY_BEDROOMS_SQL),
    (analyses.annual_change_by_city, Q.ANNUAL_CHANGE_BY_CITY_SQL),
    (analyses.price_leader_changes, Q.PRICE_LEADER_CHANGES_SQL),
    (analyses.decline_periods, Q.DECLINE_PERIODS_SQL),
    (analyses.city_trend_comovement, Q.CITY_TREND_COMOVEMENT_SQL),
    (analyses.sale_vs_rent, Q.SALE_VS_RENT_SQL),
    (analyses.rent_to_price_ratio, Q.RENT_TO_PRICE_RATIO_SQL),
    (analyses.moving_average_price, Q.MOVING_AVERAGE_PRICE_SQL),
    (analyses.derived_changes, Q.DERIVED_CHANGES_SQL),
    (analyses.change_consistency_check, Q.CHANGE_CONSISTENCY_CHECK_SQL),
    (analyses.missing_months, Q.MISSING_MONTHS_SQL),
    (analyses.rebased_price_index, Q.REBASED_PRICE_INDEX_SQL),
    (analyses.seasonal_profile, Q.SEASONAL_PROFILE_SQL),
    (analyses.drawdown_from_peak, Q.DRAWDOWN_FROM_PEAK_SQL),
    (analyses.city_rank_by_month, Q.CITY_RANK_BY_MONTH_SQL),
    (analyses.price_trend_fit, Q.PRICE_TREND_FIT_SQL),
    (analyses.index_rechain, Q.INDEX_RECHAIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    ref = duck.sql(sql)
    assert df.columns == list(ref.columns)
    assert_same_rows(df.collect(), ref.fetchall(), rel=1e-7, abs_=1e-7)
