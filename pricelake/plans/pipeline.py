"""The layered pipeline: landing -> bronze -> silver -> gold, and the load manifest.

Every layer is written to a :class:`pricelake.sinks.Lake`.  Bronze is keyed
by file version and line, so loading a file twice is never needed.  All layers
lie in the same city buckets, so that a refresh reads and replaces only those of
changed cities.  Silver is built from the stored bronze table, gold from the
stored silver tables, as the jobs run one after another.  ``loaded_files`` lists
the file versions that all layers hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.contracts import MARKETS, RENT, SALE, silver_measures
from pricelake.functions.labels import with_period
from pricelake.operators.versions import LINE_VERSION, newest_per_key
from pricelake.plans.bronze import bronze_rows
from pricelake.plans.landing import current_versions
from pricelake.plans.layers import (
    gold_columns,
    gold_from_silver,
    gold_schema,
    silver_columns,
    silver_from_current,
    silver_schema,
)
from pricelake.sinks import CITY_BUCKET, Lake
from pricelake.sources.landing import Landing, feed_dimension, unique_deliveries

BRONZE = "bronze"
QUARANTINE = "quarantine"
MANIFEST = "load_manifest"
LOADED_FILES = "loaded_files"
WITHDRAWN = "withdrawn_files"
BRONZE_FILE_COLUMNS = ("path", "modified_at", "listed_at", "city_code", "city_name", "market", "thousands_mark")
GOLD_NAMES = {SALE: "sale", RENT: "rent"}


def silver_table(market: str) -> str:
    return f"silver_{GOLD_NAMES[market]}"


def gold_table(market: str) -> str:
    return f"gold_{GOLD_NAMES[market]}"


def bronze_with_files(landing: Landing, validate: bool = True) -> DataFrame:
    """Bronze rows with the file columns kept alongside (path, version, feed settings)."""
    return bronze_rows(landing, validate=validate, extra=BRONZE_FILE_COLUMNS)


def write_bronze(lake: Lake, rows: DataFrame, mode: str = "overwrite") -> None:
    lake.write_by_city(rows, BRONZE, mode=mode)


def read_bronze(lake: Lake, buckets: list[int] | None = None) -> DataFrame:
    """The bronze table, or only some city buckets of it."""
    return _in_buckets(lake.read(BRONZE), buckets)


def _in_buckets(table: DataFrame, buckets: list[int] | None) -> DataFrame:
    return table if buckets is None else table.where(F.col(CITY_BUCKET).isin(buckets))


def current_bronze(bronze: DataFrame, *columns: str) -> DataFrame:
    """``columns`` (by default all) and ``period`` of the bronze rows that are current for their feed and month.

    A city's rows are stored together, so most older rows are dropped where they are read and never moved.
    """
    dated = with_period(bronze, "data").where(F.col("period").isNotNull())
    columns = columns or tuple(c for c in bronze.columns if c not in ("feed_id", *LINE_VERSION))
    return newest_per_key(dated.select("feed_id", "period", *LINE_VERSION, *columns), ["feed_id", "period"])


def silver_from_bronze(bronze: DataFrame, market: str) -> DataFrame:
    """Silver rows of one market from bronze rows: pick the current line, parse, type."""
    own = bronze.where(F.col("market") == F.lit(market))
    return silver_from_current(current_bronze(own, "city_code", "market", "thousands_mark", *silver_measures(market)), market)


def quarantine_from_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose label does not parse, kept for inspection with their file and line."""
    lines = with_period(bronze, "data")
    return lines.where(F.col("period").isNull()).select(
        "delivery_id", "feed_id", "line_no", F.lit("bad_label").alias("reason"), "data", CITY_BUCKET
    )


def write_quarantine(lake: Lake, bronze: DataFrame, replace_partitions: bool = False) -> None:
    lake.write_by_city(quarantine_from_bronze(bronze), QUARANTINE, replace_partitions=replace_partitions)


def write_silver(lake: Lake, rows: DataFrame, market: str, replace_partitions: bool = False) -> None:
    lake.write_by_city(rows, silver_table(market), replace_partitions=replace_partitions)


def read_silver(lake: Lake, market: str, buckets: list[int] | None = None) -> DataFrame:
    stored = lake.read(silver_table(market), silver_schema(market).add(CITY_BUCKET, "integer"))
    return _in_buckets(stored, buckets).select(*silver_columns(market))


def city_names(landing: Landing, market: str) -> DataFrame:
    """city_code -> display name for the feeds of one market (one row per city)."""
    return feed_dimension(landing.feeds).where(F.col("market") == F.lit(market)).select("city_code", "city_name")


def write_gold(lake: Lake, rows: DataFrame, market: str, replace_partitions: bool = False) -> None:
    lake.write_by_city(rows, gold_table(market), replace_partitions=replace_partitions)


def read_gold(lake: Lake, market: str, buckets: list[int] | None = None) -> DataFrame:
    stored = lake.read(gold_table(market), gold_schema(market).add(CITY_BUCKET, "integer"))
    return _in_buckets(stored, buckets).select(*gold_columns(market))


def manifest_rows(landing: Landing) -> DataFrame:
    """The load manifest of a run: every current path with the version loaded."""
    return current_versions(landing.deliveries).select(
        "path", "size_bytes", "modified_at", F.current_timestamp().alias("loaded_at"), "delivery_id"
    )


def feed_files(landing: Landing) -> DataFrame:
    """The file versions that belong to a feed: delivery_id, feed_id."""
    return unique_deliveries(landing.deliveries).where(F.col("feed_id").isNotNull()).select("delivery_id", "feed_id")


def standing(lake: Lake, landing: Landing) -> Landing:
    """The landing area without the files that were withdrawn from this lake."""
    if not lake.exists(WITHDRAWN):
        return landing
    deliveries = landing.deliveries.join(lake.read(WITHDRAWN), "delivery_id", "left_anti").select(*landing.deliveries.columns)
    return Landing(landing.feeds, deliveries, landing.feed_lines, landing.load_manifest)


def build_all(lake: Lake, landing: Landing) -> None:
    """Rebuild bronze, both silver and both gold tables from the whole landing area, but for withdrawn files."""
    landing = standing(lake, landing)
    write_bronze(lake, bronze_with_files(landing))
    bronze = read_bronze(lake)
    write_quarantine(lake, bronze)
    for market in MARKETS:
        silver_rows = silver_from_bronze(bronze, market)
        write_silver(lake, silver_rows, market)
        stored = read_silver(lake, market)
        write_gold(lake, gold_from_silver(stored, city_names(landing, market), market), market)
    lake.write(feed_files(landing), LOADED_FILES)
    lake.write(manifest_rows(landing), MANIFEST)


def gold_coverage(lake: Lake, landing: Landing) -> DataFrame:
    """Rows, first and last month per city in each gold table."""
    parts = []
    for market in MARKETS:
        gold = read_gold(lake, market)
        parts.append(
            gold.groupBy("city_code").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.min("period").alias("first_period"),
                F.max("period").alias("last_period"),
            ).select(F.lit(GOLD_NAMES[market]).alias("gold"), "*")
        )
    return parts[0].unionByName(parts[1])


def table_report(lake: Lake) -> DataFrame:
    """What each layer's table holds: table_name, n_rows, last_period and avg_price (the mean Total price)."""
    rows, latest = F.count(F.lit(1)).alias("n_rows"), F.max("period").alias("last_period")
    reports = [lake.read(BRONZE).agg(rows).select("*", F.lit(None).cast("date").alias("last_period"), F.lit(None).cast("double").alias("avg_price"))]
    names = [BRONZE]
    for name_of, read in ((silver_table, read_silver), (gold_table, read_gold)):
        for market in MARKETS:
            names.append(name_of(market))
            reports.append(read(lake, market).agg(rows, latest, F.avg("preco_medio_m2_total").alias("avg_price")))
    return reduce(DataFrame.unionByName, [r.withColumn("table_name", F.lit(n)) for r, n in zip(reports, names)])
