"""Raw feed files -> bronze rows.

A file's first line is its header; each header field is mapped to a stored
column name (:mod:`pricelake.functions.headers`), giving a per-file *layout*:
the 1-based position of every stored column in that file.  Bronze rows bind
the ``;``-separated fields of every later line to stored names through that
layout, keeping each cell's text exactly as written.

The layout has one row per file version, so joining it to the lines lets
adaptive execution broadcast it while it is small and shuffle-join it (with
skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.contracts import DATA_COLUMN, MEASURE_NAMES, RATE_NAMES, RENT, harmonized_candidates, required_names
from pricelake.functions.headers import exact_name, header_key, unknown_header_text, with_harmonized_name
from pricelake.functions.text import match_folded
from pricelake.sources.landing import Landing, file_info

STORED_COLUMNS = [DATA_COLUMN] + MEASURE_NAMES
BRONZE_COLUMNS = ["delivery_id", "feed_id", "line_no"] + STORED_COLUMNS
FILE_COLUMNS = [
    "delivery_id", "feed_id", "path", "size_bytes", "modified_at", "listed_at",
    "city_code", "city_name", "market", "thousands_mark",
]


def pos_col(name: str) -> str:
    return f"pos_{name}"


def header_lines(landing: Landing) -> DataFrame:
    """Line 1 of every file version that belongs to a feed, with the file's settings."""
    first = landing.feed_lines.where(F.col("line_no") == 1).select("delivery_id", "line").distinct()
    return first.join(file_info(landing).select(*FILE_COLUMNS), "delivery_id", "inner")


def header_fields(landing: Landing, exact: bool = False) -> DataFrame:
    """One row per header field: delivery_id, position (1-based), header, stored_name.

    ``exact`` selects the strict renamer (publisher's exact spellings only)
    instead of the harmonising matcher.
    """
    fields = header_lines(landing).select(
        "delivery_id",
        "feed_id",
        "market",
        F.posexplode(F.split("line", ";", -1)).alias("pos0", "header"),
    )
    fields = fields.select(
        "delivery_id", "feed_id", "market", (F.col("pos0") + 1).cast("int").alias("position"), "header"
    )
    if exact:
        return fields.withColumn("stored_name", exact_name(F.col("header")))
    return with_harmonized_name(fields, "header")


def header_positions(feed_lines: DataFrame) -> DataFrame:
    """One row per file version with a header: delivery_id, n_fields, ``pos_<name>``, duplicated and unknown.

    A header is matched in one row, where its line is read, so that this work spreads over all tasks of the scan.
    """
    headers = feed_lines.where(F.col("line_no") == 1).select("delivery_id", F.split("line", ";", -1).alias("headers"))
    keys = F.transform("headers", header_key)
    named = headers.withColumn("names", F.transform(keys, lambda key: match_folded(key, harmonized_candidates())))
    unmatched = F.filter("headers", lambda _, i: F.get("names", i).isNull())
    repeats = F.filter("names", lambda name, i: F.array_position("names", name) <= i)
    positions = [F.nullif(F.array_position("names", F.lit(n)), F.lit(0)).cast("int").alias(pos_col(n)) for n in STORED_COLUMNS]
    found = named.select(
        "delivery_id",
        F.size("headers").alias("n_fields"),
        *positions,
        F.array_sort(F.array_distinct(repeats)).alias("duplicated"),
        F.transform(unmatched, unknown_header_text).alias("unknown"),
    )
    return found.repartition("delivery_id").distinct()


def file_layout(landing: Landing) -> DataFrame:
    """One row per file version with its header: settings, positions and header checks.

    ``pos_<name>`` is the first position mapped to each stored name (NULL if
    none).  ``missing``, ``duplicated`` and ``unknown`` describe the header
    against the contract of the feed's market.
    """
    layout = header_positions(landing.feed_lines).join(file_info(landing).select(*FILE_COLUMNS), "delivery_id", "inner")
    rent = F.col("market") == F.lit(RENT)
    sale_required = required_names("venda")

    def required(name: str) -> Column:
        return F.lit(True) if name in sale_required else rent

    missing = F.array_sort(
        F.array_compact(
            F.array(*[F.when(required(n) & F.col(pos_col(n)).isNull(), F.lit(n)) for n in STORED_COLUMNS])
        )
    )
    positions = [F.col(pos_col(n)) for n in STORED_COLUMNS]
    return layout.select(*FILE_COLUMNS, "n_fields", *positions, missing.alias("missing"), "duplicated", "unknown")


def header_check(landing: Landing) -> DataFrame:
    """Per file version: missing, duplicated and unknown header fields, and ``ok``."""
    layout = file_layout(landing)
    return layout.select(
        "delivery_id",
        "feed_id",
        "n_fields",
        "missing",
        "duplicated",
        "unknown",
        ((F.size("missing") == 0) & (F.size("duplicated") == 0)).alias("ok"),
    )


def checked_layout(layout: DataFrame) -> DataFrame:
    """Fail the job, naming the file and headers, if a required header is missing or doubled."""
    bad = (F.size("missing") > 0) | (F.size("duplicated") > 0)
    message = F.concat(
        F.lit("bad header in "),
        F.col("path"),
        F.lit(" (delivery "),
        F.col("delivery_id").cast("string"),
        F.lit("): missing "),
        F.array_join("missing", ", "),
        F.lit("; matched twice "),
        F.array_join("duplicated", ", "),
    )
    # The check sits in a column that every result needs, so it can't be optimised away.
    checked = F.when(bad, F.raise_error(message).cast("bigint")).otherwise(F.col("delivery_id"))
    return layout.withColumn("delivery_id", checked)


def field(fields: Column, name: str) -> Column:
    """The text of stored column ``name`` in a split line, NULL if absent."""
    return F.get(fields, F.col(pos_col(name)) - 1)


def bind_lines(lines: DataFrame, layout: DataFrame, names: list[str]) -> DataFrame:
    """Attach the file layout to lines and bind ``names`` to their fields.

    Rate columns exist for rent files only; they are NULL for sale files.
    """
    joined = lines.join(layout, "delivery_id", "inner")
    rent = F.col("market") == F.lit(RENT)

    def cells(fields: Column) -> Column:
        values = {n: field(fields, n) for n in names}
        return F.struct(*[(F.when(rent, v) if n in RATE_NAMES else v).alias(n) for n, v in values.items()])

    kept = [c for c in joined.columns if not c.startswith("pos_")]
    if not names:
        return joined.select(*kept)
    # One expression binds all cells of a line: the code generated for one expression per cell runs far slower.
    return joined.select(*kept, F.inline(F.transform(F.array(F.split("line", ";", -1)), cells)))


def later_lines(feed_lines: DataFrame, unique: bool = True) -> DataFrame:
    """Non-empty lines after the header; repeated rows counted once, and kept together by file, if ``unique``."""
    lines = feed_lines.select("delivery_id", "line_no", "line").where((F.col("line_no") > 1) & (F.length("line") > 0))
    return lines.repartition("delivery_id").distinct() if unique else lines


def bronze_rows(landing: Landing, validate: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bronze: one row per non-empty later line of every feed file, cells as written.

    With ``validate`` the job fails on a file whose header lacks a required
    name or maps one twice.  ``extra`` adds file columns (``path``, ``market``,
    ...) after the contract columns.
    """
    layout = file_layout(landing)
    if validate:
        layout = checked_layout(layout)
    bound = bind_lines(later_lines(landing.feed_lines), layout, STORED_COLUMNS)
    return bound.select(*BRONZE_COLUMNS, *extra)
