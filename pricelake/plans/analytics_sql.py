"""Reference SQL (DuckDB dialect) for the analyses, over the long series reference."""

from __future__ import annotations

from pricelake.plans.series_sql import SERIES_LONG_SQL

_S = f"WITH s AS ({SERIES_LONG_SQL})\n"

SALE_PRICE_BY_YEAR_SQL = _S + """
SELECT city_code, city_name, CAST(year(period) AS INTEGER) AS yr, count(*) AS n_months, avg(price_m2) AS avg_price_m2
FROM s WHERE market = 'venda' AND segment = 'total' AND price_m2 IS NOT NULL GROUP BY 1, 2, 3
"""

RENT_PRICE_BY_YEAR_SQL = _S + """
SELECT city_code, city_name, CAST(year(period) AS INTEGER) AS yr, count(*) AS n_months, avg(price_m2) AS avg_price_m2
FROM s WHERE market = 'aluguel' AND segment = 'total' AND price_m2 IS NOT NULL GROUP BY 1, 2, 3
"""

SALE_PRICE_BY_BEDROOMS_SQL = _S + """
SELECT city_code, CAST(year(period) AS INTEGER) AS yr, bedrooms, count(*) AS n_months, avg(price_m2) AS avg_price_m2
FROM s WHERE market = 'venda' AND segment IN ('1D', '2D', '3D', '4D') AND price_m2 IS NOT NULL GROUP BY 1, 2, 3
"""

RENT_PRICE_BY_BEDROOMS_SQL = _S + """
SELECT city_code, CAST(year(period) AS INTEGER) AS yr, bedrooms, count(*) AS n_months, avg(price_m2) AS avg_price_m2
FROM s WHERE market = 'aluguel' AND segment IN ('1D', '2D', '3D', '4D') AND price_m2 IS NOT NULL GROUP BY 1, 2, 3
"""

ANNUAL_CHANGE_BY_CITY_SQL = _S + """
SELECT city_code, city_name, CAST(year(period) AS INTEGER) AS yr, count(*) AS n_months, avg(change_12m) AS avg_change_12m
FROM s WHERE market = 'venda' AND segment = 'total' AND change_12m IS NOT NULL GROUP BY 1, 2, 3
"""

PRICE_LEADER_CHANGES_SQL = _S + """
, y AS (
  SELECT market, city_code, city_name, CAST(year(period) AS INTEGER) AS yr, avg(price_m2) AS avg_price_m2
  FROM s WHERE segment = 'total' AND price_m2 IS NOT NULL GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, row_number() OVER (PARTITION BY market, yr ORDER BY avg_price_m2 DESC, city_name, city_code) AS rn FROM y
), l AS (SELECT market, yr, city_code AS leader_code, city_name AS leader_name, avg_price_m2 FROM r WHERE rn = 1)
SELECT *, coalesce(leader_code <> lag(leader_code) OVER (PARTITION BY market ORDER BY yr), false) AS changed FROM l
"""

DECLINE_PERIODS_SQL = _S + """
, a AS (
  SELECT city_code, CAST(year(period) AS INTEGER) AS yr, avg(change_12m) AS v
  FROM s WHERE market = 'venda' AND segment = 'total' AND change_12m IS NOT NULL GROUP BY 1, 2
), n AS (SELECT city_code, yr, yr - row_number() OVER (PARTITION BY city_code ORDER BY yr) AS g FROM a WHERE v < 0)
SELECT city_code, min(yr) AS first_yr, max(yr) AS last_yr, CAST(count(*) AS INTEGER) AS n_years FROM n GROUP BY city_code, g
"""

CITY_TREND_COMOVEMENT_SQL = _S + """
, t AS (SELECT market, city_code, period, price_m2 FROM s WHERE segment = 'total' AND price_m2 IS NOT NULL),
ref AS (SELECT market, period, price_m2 AS rp FROM t WHERE city_code = 'sp'),
o AS (SELECT DISTINCT market, city_code FROM t WHERE city_code <> 'sp'),
p AS (SELECT t.market, t.city_code, count(*) AS n, covar_samp(t.price_m2, ref.rp) AS c,
             stddev_samp(t.price_m2) AS sx, stddev_samp(ref.rp) AS sy
      FROM t JOIN ref USING (market, period) WHERE t.city_code <> 'sp' GROUP BY 1, 2)
SELECT o.market, o.city_code, coalesce(p.n, 0) AS n_months,
  CASE WHEN p.n >= 3 AND p.sx > 0 AND p.sy > 0 THEN p.c / (p.sx * p.sy) END AS corr
FROM o LEFT JOIN p USING (market, city_code)
"""

_PAIRS = """
, sale AS (SELECT city_code, period, segment, price_m2 AS sale_m2 FROM s WHERE market = 'venda' AND price_m2 IS NOT NULL),
rent AS (SELECT city_code, period, segment, price_m2 AS rent_m2, monthly_rate FROM s WHERE market = 'aluguel' AND price_m2 IS NOT NULL),
pairs AS (SELECT * FROM sale JOIN rent USING (city_code, period, segment))
"""

SALE_VS_RENT_SQL = _S + _PAIRS + """
SELECT city_code, CAST(year(period) AS INTEGER) AS yr, segment, count(*) AS n_months,
  avg(sale_m2) AS avg_sale_m2, avg(rent_m2) AS avg_rent_m2 FROM pairs GROUP BY 1, 2, 3
"""

RENT_TO_PRICE_RATIO_SQL = _S + _PAIRS + """
SELECT city_code, period, segment, rent_m2 * 100 / sale_m2 AS ratio_pct, monthly_rate AS published_rate
FROM pairs WHERE sale_m2 <> 0
"""

_T = "(year(period) - 2008) * 12 + month(period) - 1"

MOVING_AVERAGE_PRICE_SQL = _S + f"""
, p AS (SELECT *, {_T} AS t FROM s WHERE price_m2 IS NOT NULL)
SELECT city_code, market, segment, period, price_m2,
  avg(price_m2) OVER w AS avg_12m, count(*) OVER w AS n_in_window
FROM p WINDOW w AS (PARTITION BY city_code, market, segment ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

_DERIVED = f"""
, p AS (SELECT *, {_T} AS t FROM s WHERE price_m2 IS NOT NULL),
d AS (
  SELECT a.city_code, a.market, a.segment, a.period, a.change_1m,
    CASE WHEN b.price_m2 <> 0 THEN (a.price_m2 / b.price_m2 - 1) * 100 END AS derived_1m,
    CASE WHEN c.price_m2 <> 0 THEN (a.price_m2 / c.price_m2 - 1) * 100 END AS derived_12m
  FROM p a
  LEFT JOIN p b ON b.city_code = a.city_code AND b.market = a.market AND b.segment = a.segment AND b.t = a.t - 1
  LEFT JOIN p c ON c.city_code = a.city_code AND c.market = a.market AND c.segment = a.segment AND c.t = a.t - 12
)
"""

DERIVED_CHANGES_SQL = _S + _DERIVED + "SELECT city_code, market, segment, period, derived_1m, derived_12m FROM d"

CHANGE_CONSISTENCY_CHECK_SQL = _S + _DERIVED + """
SELECT city_code, market, segment, period, change_1m AS published, derived_1m AS derived, change_1m - derived_1m AS diff
FROM d WHERE change_1m IS NOT NULL AND derived_1m IS NOT NULL
"""

MISSING_MONTHS_SQL = _S + """
, t AS (SELECT city_code, market, period FROM s WHERE segment = 'total'),
b AS (SELECT city_code, market, min(period) AS lo, max(period) AS hi FROM t GROUP BY 1, 2),
e AS (SELECT city_code, market, CAST(unnest(generate_series(lo + INTERVAL 1 MONTH, hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS period
      FROM b WHERE lo + INTERVAL 1 MONTH < hi)
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.city_code = e.city_code AND t.market = e.market AND t.period = e.period)
"""

REBASED_PRICE_INDEX_SQL = _S + """
, p AS (SELECT * FROM s WHERE price_m2 IS NOT NULL),
b AS (SELECT city_code, market, segment, price_m2 AS base FROM p WHERE period = DATE '2019-01-01')
SELECT p.city_code, p.market, p.segment, p.period, CASE WHEN b.base <> 0 THEN p.price_m2 * 100 / b.base END AS "index"
FROM p LEFT JOIN b USING (city_code, market, segment)
"""

SEASONAL_PROFILE_SQL = _S + """
SELECT city_code, market, CAST(month(period) AS INTEGER) AS month, count(*) AS n_years, avg(change_1m) AS avg_change_1m
FROM s WHERE segment = 'total' AND change_1m IS NOT NULL GROUP BY 1, 2, 3
"""

DRAWDOWN_FROM_PEAK_SQL = _S + """
, t AS (SELECT * FROM s WHERE segment = 'total' AND price_m2 IS NOT NULL)
SELECT city_code, market, max(price_m2) AS peak_price, arg_min(period, struct_pack(p := -price_m2, d := period)) AS peak_period,
  max(period) AS last_period, arg_max(price_m2, period) AS last_price,
  CASE WHEN max(price_m2) <> 0 THEN (arg_max(price_m2, period) / max(price_m2) - 1) * 100 END AS drawdown_pct
FROM t GROUP BY 1, 2
"""

CITY_RANK_BY_MONTH_SQL = _S + """
SELECT market, period, city_code, price_m2,
  CAST(rank() OVER (PARTITION BY market, period ORDER BY price_m2 DESC) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY market, period) AS n_cities
FROM s WHERE segment = 'total' AND price_m2 IS NOT NULL
"""

PRICE_TREND_FIT_SQL = _S + f"""
, t AS (SELECT city_code, market, ln(price_m2) AS y, CAST({_T} AS DOUBLE) AS x FROM s WHERE segment = 'total' AND price_m2 > 0)
SELECT city_code, market, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2, (exp(12 * regr_slope(y, x)) - 1) * 100 AS annual_growth_pct
FROM t GROUP BY 1, 2 HAVING count(DISTINCT x) >= 2
"""

INDEX_RECHAIN_SQL = _S + f"""
, p AS (SELECT *, {_T} AS t, min({_T}) OVER (PARTITION BY city_code, market, segment) AS t0 FROM s),
f AS (SELECT *, CASE WHEN t = t0 THEN 100.0 ELSE 1 + change_1m / 100 END AS factor FROM p)
SELECT city_code, market, segment, period,
  CASE WHEN count(factor) OVER w = t - t0 + 1 THEN product(factor) OVER w END AS chained, index_level AS published
FROM f WINDOW w AS (PARTITION BY city_code, market, segment ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
