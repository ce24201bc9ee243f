"""Landing-area monitoring and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.plans import landing as LP
from pricelake.plans import pipeline as P
from pricelake.plans import quality as Q
from pricelake.plans.bronze import BRONZE_COLUMNS
from pricelake.plans.bronze import header_check as build_header_check
from pricelake.plans.feed_settings import infer_feed_settings as settings_from_files
from pricelake.sinks import Lake
from pricelake.sources.files import land_listed_files
from pricelake.sources.landing import Landing, feed_dimension


def _landing(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing.read(spark, tables_dir)


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files currently in the landing area, with size, modification time and versions."""
    return LP.landing_inventory(_landing(spark, tables_dir).deliveries)


def changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths that are new, replaced, unchanged or removed against the last load manifest."""
    landing = _landing(spark, tables_dir)
    return LP.changed_files(landing.deliveries, landing.load_manifest).select(
        "path", "status", "delivery_id", "manifest_delivery_id"
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File versions listed after a newer version of the same path."""
    return LP.late_arrivals(_landing(spark, tables_dir).deliveries)


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file's header validated against the feed contract; failures written aside."""
    checks = build_header_check(_landing(spark, tables_dir))
    lake = Lake.fresh(spark, "header_check")
    lake.write(checks.where(~F.col("ok")), "rejected_files")
    return checks


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty lines, footers and unreadable month labels, written to a quarantine table."""
    rows = Q.quarantine_lines(_landing(spark, tables_dir))
    lake = Lake.fresh(spark, "quarantine")
    lake.write(rows, "quarantine")
    return lake.read("quarantine")


def bad_cells_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure cells holding text that is neither a number nor a missing marker."""
    return Q.bad_cells(_landing(spark, tables_dir))


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: versions landed, months covered and last change."""
    return Q.feed_coverage(_landing(spark, tables_dir))


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months on more than one data line of a file, and whether the lines agree."""
    return Q.duplicate_lines(_landing(spark, tables_dir))


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each feed's Total price for a month was revised across versions."""
    return Q.revision_report(_landing(spark, tables_dir))


def infer_feed_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings of every feed, worked out from its files alone."""
    return settings_from_files(_landing(spark, tables_dir))


def city_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names shared by more than one city (unsafe as a key)."""
    names = feed_dimension(_landing(spark, tables_dir).feeds).select("city_name", "city_code")
    return (
        names.groupBy("city_name")
        .agg(F.count_distinct("city_code").alias("n_cities"), F.array_sort(F.collect_set("city_code")).alias("city_codes"))
        .where(F.col("n_cities") >= 2)
    )


def daily_landing_volume_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and feeds listed per day, computed in one batch over the listing."""
    return LP.daily_volume(_landing(spark, tables_dir).deliveries)


def load_feed_folder(spark: SparkSession, folder: str, feeds: DataFrame, files: DataFrame) -> DataFrame:
    """Load the feed files of a folder, as uploaded, into listing, lines and bronze tables; returns the bronze rows.

    ``files`` states each file's path within the folder, feed_id and encoding.  Fails naming the file and header when a
    required header is missing or matched twice.
    """
    lake = Lake.fresh(spark, "feed_folder")
    landed = land_listed_files(spark, folder, feeds, files)
    lake.write(landed.deliveries, "deliveries")
    lake.write(landed.feed_lines, "feed_lines")
    P.write_bronze(lake, P.bronze_with_files(Landing(feeds, lake.read("deliveries"), lake.read("feed_lines"))))
    return P.read_bronze(lake).select("path", *[c for c in BRONZE_COLUMNS if c != "delivery_id"])
