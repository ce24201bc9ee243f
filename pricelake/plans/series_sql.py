"""Reference SQL (DuckDB dialect) for the long series, stated independently of the Spark plan.

It reads the landing tables as views named ``feeds``, ``deliveries`` and
``feed_lines`` and spells the same rules in plain SQL: header fields mapped
by folded spelling (U+FFFD matching one character), month labels parsed by
pattern and folded month name, measures parsed with the feed's thousands
mark, and the newest line per feed and month chosen by
``row_number``.  Tests compare the Spark results with it.
"""

from __future__ import annotations

from pricelake.contracts import FAMILIES, MEASURE_NAMES, SEGMENTS, harmonized_candidates
from pricelake.functions.labels import MONTHS
from pricelake.functions.text import fold_py

FFFD = "�"
TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
LABEL_RE = r"^([\p{L}\p{M}\x{FFFD}]+)[ ,./\-]+([0-9]{4})$"
NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _fold(x: str) -> str:
    return f"replace(lower(strip_accents({x})), '²', '2')"


def _like_pattern(x: str) -> str:
    escaped = f"replace(replace(replace({x}, '\\', '\\\\'), '%', '\\%'), '_', '\\_')"
    return f"replace({escaped}, '{FFFD}', '_')"


def _matches(candidate: str, key: str) -> str:
    return (
        f"CASE WHEN contains({key}, '{FFFD}') THEN {candidate} LIKE {_like_pattern(key)} ESCAPE '\\' "
        f"ELSE {candidate} = {key} END"
    )


def cast_measure_sql(cell: str, thousands_mark: str = "thousands_mark") -> str:
    trimmed = TRIM.format(x=cell)
    text = f"replace(CASE WHEN {thousands_mark} = '.' THEN replace({trimmed}, '.', '') ELSE {trimmed} END, ',', '.')"
    return f"(CASE WHEN regexp_full_match({text}, '{NUMBER_RE}') THEN CAST({text} AS DOUBLE) END)"


HEADER_CANDIDATES = ", ".join(
    f"({_q(k)}, {_q(v)}, {i})" for i, (k, v) in enumerate(harmonized_candidates())
)
MONTH_CANDIDATES = ", ".join(f"({_q(fold_py(m))}, {_q(m)}, {i + 1})" for i, m in enumerate(MONTHS))

# Header fields of every file version that belongs to a feed, with stored names.
HEADER_FIELDS_SQL = f"""
WITH files AS (
  SELECT DISTINCT delivery_id, feed_id FROM deliveries WHERE feed_id IS NOT NULL
), firsts AS (
  SELECT DISTINCT l.delivery_id, l.line FROM feed_lines l JOIN files f USING (delivery_id) WHERE l.line_no = 1
), split AS (
  SELECT delivery_id, string_split(line, ';') AS parts FROM firsts
), fields AS (
  SELECT delivery_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS header FROM split
), keyed AS (
  SELECT *, {_fold(TRIM.format(x=f"regexp_replace(header, '^{chr(0xFEFF)}', '')"))} AS key FROM fields
), candidates(ckey, cname, prio) AS (VALUES {HEADER_CANDIDATES})
SELECT delivery_id, position, header,
  (SELECT cname FROM candidates WHERE {_matches('ckey', 'keyed.key')} ORDER BY prio LIMIT 1) AS stored_name
FROM keyed
"""

# Month labels of every later line of a feed file, parsed.
PARSE_PERIOD_SQL = f"""
WITH files AS (
  SELECT DISTINCT delivery_id FROM deliveries WHERE feed_id IS NOT NULL
), lines AS (
  SELECT DISTINCT l.delivery_id, l.line_no, l.line FROM feed_lines l JOIN files f USING (delivery_id) WHERE l.line_no > 1
), labeled AS (
  SELECT delivery_id, line_no, split_part(line, ';', 1) AS label FROM lines
), worded AS (
  SELECT *, regexp_extract({TRIM.format(x='label')}, '{LABEL_RE}', 1) AS word,
            regexp_extract({TRIM.format(x='label')}, '{LABEL_RE}', 2) AS digits FROM labeled
), folded AS (
  SELECT *, {_fold('word')} AS fkey FROM worded
), months(mkey, mname, mno) AS (VALUES {MONTH_CANDIDATES}), matched AS (
  SELECT *, (SELECT struct_pack(name := mname, no := mno) FROM months
             WHERE word <> '' AND {_matches('mkey', 'folded.fkey')} ORDER BY mno LIMIT 1) AS m
  FROM folded
)
SELECT delivery_id, line_no, label, m.name AS mes, CASE WHEN m IS NOT NULL THEN digits END AS ano,
  CASE WHEN m IS NOT NULL THEN make_date(CAST(digits AS INTEGER), m.no, 1) END AS period
FROM matched
"""

_POSITIONS = ",\n    ".join(f"list_position(names, {_q(n)}) AS p_{n}" for n in ["data"] + MEASURE_NAMES)
_CELLS = ",\n    ".join(f"fields[p_{n}] AS {n}" for n in MEASURE_NAMES)

# Every data line of every file version, cells bound by header name, month parsed.
DATA_LINES_SQL = f"""
WITH files AS (
  SELECT DISTINCT d.delivery_id, d.feed_id, d.modified_at, d.listed_at, f.city_code,
    {TRIM.format(x='nfc_normalize(f.city_name)')} AS city_name, f.market, f.thousands_mark
  FROM deliveries d JOIN feeds f USING (feed_id)
), named AS ({HEADER_FIELDS_SQL}), layout AS (
  SELECT delivery_id, list(stored_name ORDER BY position) AS names FROM named GROUP BY delivery_id
), positions AS (
  SELECT delivery_id, {_POSITIONS} FROM layout
), parsed AS ({PARSE_PERIOD_SQL}), bound AS (
  SELECT l.delivery_id, l.line_no, l.line, string_split(l.line, ';') AS fields, p.*, f.* EXCLUDE (delivery_id)
  FROM feed_lines l JOIN files f USING (delivery_id) JOIN positions p USING (delivery_id)
  WHERE l.line_no > 1
)
SELECT DISTINCT b.delivery_id, b.feed_id, b.modified_at, b.listed_at, b.city_code, b.city_name, b.market,
    b.thousands_mark, b.line_no, b.line, x.mes, x.ano, x.period,
    {_CELLS}
FROM bound b JOIN parsed x ON x.delivery_id = b.delivery_id AND x.line_no = b.line_no
WHERE x.period IS NOT NULL
"""

# The newest line per feed and month.
CURRENT_LINES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, period
                               ORDER BY modified_at DESC, delivery_id DESC, line_no DESC) AS rn
  FROM ({DATA_LINES_SQL})
) WHERE rn = 1
"""


def _segment_select(suffix: str, segment: str, bedrooms: int | None) -> str:
    values = []
    for fam in FAMILIES:
        cell = cast_measure_sql(fam.stored_name(suffix))
        if fam.rent_only:
            cell = f"CASE WHEN market = 'aluguel' THEN {cell} END"
        values.append(f"{cell} AS {fam.key}")
    bed = "CAST(NULL AS INTEGER)" if bedrooms is None else f"CAST({bedrooms} AS INTEGER)"
    return (
        f"SELECT city_code, city_name, market, period, {_q(segment)} AS segment, {bed} AS bedrooms, "
        + ", ".join(values)
        + " FROM cur"
    )


# The long typed current series: one row per city, market, month and segment.
SERIES_LONG_SQL = (
    f"WITH cur AS ({CURRENT_LINES_SQL})\n"
    + "\nUNION ALL\n".join(_segment_select(s, seg, b) for s, seg, b in SEGMENTS)
)
