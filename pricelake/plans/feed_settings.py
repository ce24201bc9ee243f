"""Settings of feeds, worked out from their files alone.

Files of a new city can then be loaded without settings written by hand.  Every data line votes for the separator in
its month label, and every price for or against a thousands dot; votes are added up per folder and market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.contracts import DATA_COLUMN, FAMILY_BY_KEY, RATE_NAMES, RENT, SALE
from pricelake.functions.headers import with_harmonized_name
from pricelake.functions.labels import LABEL_PATTERN, with_period
from pricelake.functions.text import trim_space
from pricelake.sources.landing import Landing

SEPARATOR = LABEL_PATTERN.replace("[ ,./\\-]+", "([ ,./\\-]+)")
GROUPED_PRICE = r"^[0-9]{1,3}([.][0-9]{3})+,[0-9]+$"
FEED = ["landing_dir", "market"]


def headed_files(landing: Landing) -> DataFrame:
    """Files whose header names a month column: delivery_id, path, landing_dir, market, data_at and prices_at (positions from 0)."""
    headers = landing.feed_lines.where("line_no = 1").select("delivery_id", "line").distinct()
    fields = headers.select("delivery_id", F.posexplode(F.split("line", ";", -1)).alias("at", "header"))
    named = with_harmonized_name(fields, "header")
    is_price = F.col("stored_name").isin(FAMILY_BY_KEY["price_m2"].stored_names)
    layout = named.groupBy("delivery_id").agg(
        F.min(F.when(F.col("stored_name") == DATA_COLUMN, F.col("at"))).alias("data_at"),
        F.collect_list(F.when(is_price, F.col("at"))).alias("prices_at"),
        F.when(F.count(F.when(F.col("stored_name").isin(RATE_NAMES), 1)) > 0, RENT).otherwise(SALE).alias("market"),
    )
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    files = landing.deliveries.select("delivery_id", "path", folder.alias("landing_dir")).distinct()
    return files.join(layout.where("data_at is not null"), "delivery_id")


def infer_feed_settings(landing: Landing) -> DataFrame:
    """One row per folder and market: ``n_files``, ``file_style``, ``label_separator`` and ``thousands_mark``.

    Files under one path are versions of a ``snapshot``; several paths make a ``monthly`` feed.  The separator is the one of most
    data lines, null without any.  The thousands mark is a dot if more than half of the prices are grouped by dots.
    """
    files = headed_files(landing)
    one_path = F.min("path") == F.max("path")
    feeds = files.groupBy(*FEED).agg(F.count("*").alias("n_files"), F.when(one_path, "snapshot").otherwise("monthly").alias("file_style"))

    later = landing.feed_lines.where("line_no > 1 and length(line) > 0").select("delivery_id", "line_no", F.split("line", ";", -1).alias("fields"))
    placed = later.join(files.select("delivery_id", *FEED, "data_at", "prices_at"), "delivery_id")
    prices = F.filter(F.transform("prices_at", lambda at: trim_space(F.get("fields", at))), lambda cell: cell.rlike("[0-9]"))
    votes = placed.select(
        *FEED, "delivery_id", "line_no", F.get("fields", F.col("data_at")).alias("label"),
        F.size(prices).alias("prices"), F.size(F.filter(prices, lambda cell: cell.rlike(GROUPED_PRICE))).alias("grouped"),
    ).distinct()  # a line may be stored twice
    counted = (
        with_period(votes, "label").where("period is not null")
        .groupBy(*FEED, F.regexp_extract(trim_space(F.col("label")), SEPARATOR, 2).alias("separator"))
        .agg(F.count("*").alias("lines"), F.sum("prices").alias("prices"), F.sum("grouped").alias("grouped"))
    )
    settled = counted.groupBy(*FEED).agg(
        F.min(F.struct(-F.col("lines"), "separator"))["separator"].alias("label_separator"),
        F.when(2 * F.sum("grouped") > F.sum("prices"), ".").alias("thousands_mark"),
    )
    return feeds.join(settled, FEED, "left").select(*FEED, "n_files", "file_style", "label_separator", "thousands_mark")
