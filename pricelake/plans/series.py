"""Data lines, the current version of every month, and the long series.

A *data line* is a later line of a feed file whose Data field parses as a
month label.  Each feed publishes a month many times (every snapshot repeats
the history, and a file may restate a month at its end); the *current* line
for a (feed, month) comes from the file version with the greatest
``(modified_at, delivery_id)``, then the greatest ``line_no``.

The choice needs only each line's label and numbers: one hash aggregation
finds the place of every current line.  Only the lines at those places are
then read with their cells, and only the asked measures are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.contracts import FAMILIES, MEASURE_NAMES, RENT, SEGMENTS
from pricelake.functions.labels import first_field, with_period
from pricelake.functions.measures import parse_numbers
from pricelake.plans.bronze import STORED_COLUMNS, bind_lines, field, file_layout, later_lines
from pricelake.sources.landing import Landing

VERSION = ["modified_at", "delivery_id", "line_no"]
SERIES_COLUMNS = [
    "city_code", "city_name", "market", "period", "segment", "bedrooms",
    "index_level", "change_1m", "change_12m", "price_m2", "monthly_rate",
]
SERIES_KEY = ["city_code", "market", "period", "segment"]
MEASURES = tuple(f.key for f in FAMILIES)
SEGMENT_VALUES = tuple(s for _, s, _ in SEGMENTS)


def data_lines(landing: Landing, unique: bool = False, layout: DataFrame | None = None) -> DataFrame:
    """Every data line of every file version, cells bound to stored names.

    Columns: the file's columns (delivery_id, feed_id, path, modified_at,
    listed_at, city_code, city_name, market, thousands_mark, ...), line_no,
    line, data, the 25 measure cells as text, and mes, ano, period.
    """
    layout = file_layout(landing) if layout is None else layout
    bound = bind_lines(later_lines(landing.feed_lines, unique=unique), layout, STORED_COLUMNS)
    return with_period(bound, "data").where(F.col("period").isNotNull())


def _newest_places(labels: DataFrame) -> DataFrame:
    newest = labels.groupBy("feed_id", "period").agg(
        F.max_by("delivery_id", "line_order").alias("delivery_id"), F.max("line_order").alias("line_order")
    )
    return newest.select("delivery_id", line_number(F.col("line_order")).alias("line_no"), "period")


def line_number(line_order: Column) -> Column:
    """The line number that a ``line_order`` ends with."""
    return line_order.bitwiseAND(0xFFFFFFFF).cast("int")


def current_labels(landing: Landing, *file_columns: Column, sameness: Column | None = None) -> DataFrame:
    """Every data line in numbers: feed_id, delivery_id, period, line_order, ``file_columns`` and ``sameness``.

    ``line_order`` is greater for a newer line of a feed, by (modified_at, delivery_id, line_no).
    """
    newest = Window.partitionBy("feed_id").orderBy("modified_at", "delivery_id")
    files = file_layout(landing).select(
        "delivery_id", "feed_id", "pos_data", F.row_number().over(newest).cast("bigint").alias("version_no"), *file_columns
    )
    first = F.when(F.col("pos_data") == 1, first_field(F.col("line"))).otherwise(field(F.split("line", ";", -1), "data"))
    order = (F.shiftleft("version_no", 32) + F.col("line_no")).alias("line_order")
    lines = later_lines(landing.feed_lines, unique=False).join(files, "delivery_id").withColumn("line_order", order)
    kept = [c for c in lines.columns if c not in ("line", "line_no", "pos_data", "version_no")]
    same = [] if sameness is None else [sameness.alias("sameness")]
    return with_period(lines.select(*kept, *same, first.alias("data")), "data").where(F.col("period").isNotNull())


def cells_at(landing: Landing, places: DataFrame, names: list[str] = MEASURE_NAMES) -> DataFrame:
    """The lines at ``places`` (delivery_id, line_no and more) with their file's columns and the cells ``names``."""
    # With the places listed per file, lines are moved by file alone, just as for the choice of places: Spark moves them once for both.
    place = F.struct(*[c for c in places.columns if c != "delivery_id"])
    by_file = places.groupBy("delivery_id").agg(F.map_from_entries(F.collect_list(F.struct("line_no", place))).alias("places"))
    lines = later_lines(landing.feed_lines, unique=False).join(by_file, "delivery_id")
    found = lines.select("delivery_id", "line", F.try_element_at("places", "line_no").alias("place")).where(F.col("place").isNotNull())
    # Copies of a line are equal, so they end here.
    return bind_lines(found.select("delivery_id", "place.*", "line").distinct(), file_layout(landing), names)


def current_lines(landing: Landing, names: list[str]) -> DataFrame:
    """The current line of every feed and month: file columns, line_no, period and the cells ``names`` as text."""
    return cells_at(landing, _newest_places(current_labels(landing)), names)


def parsed_measures(names: list[str] = MEASURE_NAMES, to: str = "double") -> list:
    """Measure cells parsed with the feed's thousands mark, under their stored names.

    One expression parses all cells of a row: written out per cell, the generated code is too long for the JVM to compile.
    It leaves through a one-row generator, so that no column repeats it.
    """
    if not names:
        return []
    values = parse_numbers(F.array(*names), F.col("thousands_mark"), to)
    return [F.inline(F.transform(F.array(values), lambda v: F.struct(*[F.get(v, F.lit(i)).alias(n) for i, n in enumerate(names)])))]


def to_long(
    wide: DataFrame,
    extra: tuple[str, ...] = (),
    measures: tuple[str, ...] = MEASURES,
    segments: tuple[str, ...] = SEGMENT_VALUES,
) -> DataFrame:
    """One row per wide row and bedroom segment, measures under long names.

    ``wide`` holds parsed numeric measures under stored names and ``market``.
    Rows whose measures are all NULL stay.
    """
    rent = F.col("market") == F.lit(RENT)
    structs = []
    for suffix, segment, bedrooms in SEGMENTS:
        if segment not in segments:
            continue
        values = []
        for fam in [f for f in FAMILIES if f.key in measures]:
            value = F.col(fam.stored_name(suffix)).cast("double")
            if fam.rent_only:
                value = F.when(rent, value)
            values.append(value.alias(fam.key))
        structs.append(
            F.struct(F.lit(segment).alias("segment"), F.lit(bedrooms).cast("int").alias("bedrooms"), *values)
        )
    base = [c for c in ["city_code", "city_name", "market", "period", *extra] if c in wide.columns]
    return wide.select(*base, F.inline(F.array(*structs)))


def series_long(
    landing: Landing,
    measures: tuple[str, ...] = MEASURES,
    segments: tuple[str, ...] = SEGMENT_VALUES,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Long typed current view: one row per city, market, month and segment.

    Only the cells of ``measures`` and ``segments`` are read; other measures are not among the columns.
    ``extra`` appends columns of the line and its file, such as those of :data:`VERSION`.
    """
    names = [f.stored_name(suffix) for f in FAMILIES if f.key in measures for suffix, segment, _ in SEGMENTS if segment in segments]
    current = current_lines(landing, names)
    parsed = current.select("city_code", "city_name", "market", "period", *extra, *parsed_measures(names))
    columns = [c for c in SERIES_COLUMNS if c not in MEASURES or c in measures]
    return to_long(parsed, extra, measures, segments).select(*columns, *extra)
