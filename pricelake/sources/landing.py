"""The landing area as tables.

* ``feeds`` - one row per configured feed (a city and a market);
* ``deliveries`` - the landing listing, one row per file version seen;
* ``feed_lines`` - the raw text of every delivered file, one row per line;
* ``load_manifest`` - what an earlier refresh loaded, one row per path.

The listing and the lines may hold exact copies of a row; the helpers here
collapse them with ``distinct`` (a hash aggregate with map-side combining),
and :func:`file_info` attaches feed settings to every file version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.text import display_name

TABLES = ("feeds", "deliveries", "feed_lines", "load_manifest")


@dataclass(frozen=True)
class Landing:
    feeds: DataFrame
    deliveries: DataFrame
    feed_lines: DataFrame
    load_manifest: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Landing":
        """Read the landing tables stored as ``<tables_dir>/<name>.parquet``."""
        base = tables_dir.rstrip("/")
        return cls(
            feeds=spark.read.parquet(f"{base}/feeds.parquet"),
            deliveries=spark.read.parquet(f"{base}/deliveries.parquet"),
            feed_lines=spark.read.parquet(f"{base}/feed_lines.parquet"),
            load_manifest=spark.read.parquet(f"{base}/load_manifest.parquet"),
        )

    def listed(self, condition: Column) -> "Landing":
        """The landing area with only those file versions whose listing row meets ``condition``."""
        return Landing(self.feeds, self.deliveries.where(condition), self.feed_lines, self.load_manifest)

    def write(self, tables_dir: str) -> None:
        """Store the landing tables in a new folder, where every job can read them.

        Without a manifest an empty one is stored: nothing has been loaded yet.
        """
        manifest = self.load_manifest
        if manifest is None:
            manifest = self.deliveries.select(
                "path", "size_bytes", "modified_at", F.col("listed_at").alias("loaded_at"), "delivery_id"
            ).limit(0)
        tables = (self.feeds, self.deliveries, self.feed_lines, manifest)
        for name, table in zip(TABLES, tables):
            table.write.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unique_deliveries(deliveries: DataFrame) -> DataFrame:
    """The listing with repeated rows counted once (copies are whole-row equal)."""
    return deliveries.distinct()


def unique_lines(feed_lines: DataFrame) -> DataFrame:
    """Feed lines with repeated (delivery_id, line_no) rows counted once.

    They lie together by file, so that joining them with other data of their files moves them no second time.
    """
    return feed_lines.select("delivery_id", "path", "line_no", "line").repartition("delivery_id").distinct()


def feed_dimension(feeds: DataFrame) -> DataFrame:
    """Feeds with the display name normalised (NFC, trimmed)."""
    return feeds.select(
        "feed_id",
        "city_code",
        display_name(F.col("city_name")).alias("city_name"),
        "market",
        "thousands_mark",
        "label_separator",
        "file_style",
    )


def file_info(landing: Landing) -> DataFrame:
    """One row per file version that belongs to a feed, with the feed's settings."""
    files = unique_deliveries(landing.deliveries).where(F.col("feed_id").isNotNull())
    return files.join(feed_dimension(landing.feeds), "feed_id", "inner")
