"""Reference SQL (DuckDB dialect) for landing, layer and quality queries."""

from __future__ import annotations

from pricelake.contracts import RENT, SALE, silver_measures
from pricelake.plans.series_sql import CURRENT_LINES_SQL, DATA_LINES_SQL, PARSE_PERIOD_SQL, TRIM, cast_measure_sql

_CURRENT = """
WITH listing AS (SELECT DISTINCT * FROM deliveries),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, delivery_id DESC) AS rn FROM listing
  ) WHERE rn = 1
),
versions AS (SELECT path, count(DISTINCT delivery_id) AS n_versions FROM listing GROUP BY path)
"""

LANDING_INVENTORY_SQL = _CURRENT + """
SELECT path, feed_id, size_bytes, modified_at, delivery_id, n_versions FROM cur JOIN versions USING (path)
"""

CHANGED_FILES_SQL = _CURRENT + """
SELECT coalesce(c.path, m.path) AS path,
  CASE WHEN c.path IS NULL THEN 'removed' WHEN m.path IS NULL THEN 'new'
       WHEN c.size_bytes <> m.size_bytes OR c.modified_at <> m.modified_at THEN 'replaced' ELSE 'unchanged' END AS status,
  c.delivery_id, m.delivery_id AS manifest_delivery_id
FROM cur c FULL OUTER JOIN load_manifest m ON c.path = m.path
"""

REFRESH_CHANGED_FEEDS_SQL = _CURRENT + """
, changed AS (
  SELECT c.feed_id FROM cur c LEFT JOIN load_manifest m ON c.path = m.path
  WHERE c.feed_id IS NOT NULL AND (m.path IS NULL OR c.size_bytes <> m.size_bytes OR c.modified_at <> m.modified_at)
)
SELECT f.feed_id, f.city_code, f.market, count(*) AS n_changed FROM changed JOIN feeds f USING (feed_id) GROUP BY 1, 2, 3
"""

LATE_ARRIVALS_SQL = """
WITH listing AS (SELECT DISTINCT delivery_id, path, modified_at, listed_at FROM deliveries)
SELECT a.delivery_id, a.path, a.modified_at, a.listed_at, count(*) AS n_newer_listed_before
FROM listing a JOIN listing b ON a.path = b.path AND b.listed_at < a.listed_at
  AND (b.modified_at > a.modified_at OR (b.modified_at = a.modified_at AND b.delivery_id > a.delivery_id))
GROUP BY 1, 2, 3, 4
"""

CAST_STRING_SQL = """
SELECT DISTINCT delivery_id, CAST(delivery_id AS VARCHAR) AS id_text, CAST(size_bytes AS VARCHAR) AS size_text FROM deliveries
"""

SQL_OVER_VIEW_SQL = """
SELECT path, count(*) AS n_lines, count(DISTINCT delivery_id) AS n_versions, max(line_no) AS max_line_no
FROM (SELECT DISTINCT * FROM feed_lines) GROUP BY path
"""

CITY_NAME_CONFLICTS_SQL = f"""
WITH n AS (SELECT DISTINCT {TRIM.format(x='nfc_normalize(city_name)')} AS city_name, city_code FROM feeds)
SELECT city_name, count(*) AS n_cities, list(city_code ORDER BY city_code) AS city_codes
FROM n GROUP BY city_name HAVING count(*) >= 2
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH p AS ({PARSE_PERIOD_SQL}),
files AS (SELECT DISTINCT delivery_id FROM deliveries WHERE feed_id IS NOT NULL),
l AS (SELECT DISTINCT f.delivery_id, f.line_no, f.line FROM feed_lines f JOIN files USING (delivery_id) WHERE f.line_no > 1)
SELECT l.delivery_id, l.line_no,
  CASE WHEN {TRIM.format(x='l.line')} = '' THEN 'empty' ELSE 'bad_label' END AS reason, l.line
FROM l JOIN p USING (delivery_id, line_no)
WHERE {TRIM.format(x='l.line')} = '' OR p.period IS NULL
"""

FEED_COVERAGE_SQL = f"""
WITH d AS ({DATA_LINES_SQL}),
m AS (SELECT feed_id, min(period) AS first_period, max(period) AS last_period, count(DISTINCT period) AS n_periods FROM d GROUP BY 1),
k AS (SELECT feed_id, count(DISTINCT delivery_id) AS n_deliveries FROM deliveries
      WHERE delivery_id IN (SELECT delivery_id FROM feed_lines) GROUP BY 1),
x AS (SELECT feed_id, max(modified_at) AS last_modified_at FROM deliveries GROUP BY 1)
SELECT f.feed_id, f.city_code, f.market, coalesce(k.n_deliveries, 0) AS n_deliveries, m.first_period, m.last_period,
  coalesce(m.n_periods, 0) AS n_periods, x.last_modified_at
FROM feeds f LEFT JOIN k USING (feed_id) LEFT JOIN m USING (feed_id) LEFT JOIN x USING (feed_id)
"""


def _silver_sql(market: str) -> str:
    measures = ", ".join(
        f"CAST({cast_measure_sql(n)} AS FLOAT) AS {n}" for n in silver_measures(market)
    )
    return f"""
SELECT city_code, mes || ' ' || ano AS datas, mes, ano, {measures}, period
FROM ({CURRENT_LINES_SQL}) WHERE market = '{market}'
"""


def _gold_sql(market: str) -> str:
    measures = ", ".join(f"CAST(round(CAST({n} AS DECIMAL(38, 10)), 4) AS FLOAT) AS {n}" for n in silver_measures(market))
    name = TRIM.format(x="nfc_normalize(f.city_name)")
    return f"""
SELECT s.city_code, {name} AS Cidade, s.datas, s.mes, s.ano, {measures}, s.period
FROM ({_silver_sql(market)}) s JOIN feeds f ON f.city_code = s.city_code AND f.market = '{market}'
"""


BRONZE_TO_SILVER_SALE_SQL = _silver_sql(SALE)
BRONZE_TO_SILVER_RENT_SQL = _silver_sql(RENT)
SILVER_TO_GOLD_SALE_SQL = _gold_sql(SALE)
SILVER_TO_GOLD_RENT_SQL = _gold_sql(RENT)
