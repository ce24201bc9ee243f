"""Quantiles of first published prices, kept current from new files alone.

A price counts when a file first publishes its month; later revisions change nothing.  What is stored suffices
to go on: the files counted, the last month of every feed, and per market and year a mergeable sketch of the prices.
Each run stores a new state beside the one before, so a run that stops early is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.contracts import FAMILY_BY_KEY
from pricelake.functions.measures import cast_measure
from pricelake.plans.series import cells_at, current_labels, line_number
from pricelake.sinks import Lake
from pricelake.sources.landing import Landing, unique_deliveries
from pricelake.streaming.arrivals import VersionedTable

#: Items a sketch keeps per level.  Ranks are then off by less than 0.3 % of the prices in 99 of 100 cases.
SKETCH_SIZE = 2000
FILES, LAST_MONTHS, SKETCHES = "first_price_files", "first_price_months", "first_price_sketches"
PRICE = FAMILY_BY_KEY["price_m2"].total_name
QUANTILES = (0.1, 0.5, 0.9)


def first_prices(landing: Landing, last_months: DataFrame | None) -> DataFrame:
    """The Total price of every month that a file is the first of its feed to go on to: market, yr, price.

    Files follow each other by (listed_at, delivery_id).  ``last_months`` gives the last month of each feed in files before these.
    """
    listed = F.struct("listed_at", "delivery_id")
    labels = current_labels(landing, F.col("listed_at"))
    lines = labels.groupBy("feed_id", "delivery_id", "listed_at", "period").agg(F.max("line_order").alias("line_order"))
    before = Window.partitionBy("feed_id").orderBy(listed).rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("feed_id", "delivery_id", "listed_at").agg(F.max("period").alias("last_period"))
    files = files.select("feed_id", "delivery_id", F.max("last_period").over(before).alias("seen_here"))
    if last_months is not None:
        files = files.join(last_months.select("feed_id", F.col("last_period").alias("seen_before")), "feed_id", "left")
    else:
        files = files.withColumn("seen_before", F.lit(None).cast("date"))
    known = F.greatest("seen_here", "seen_before")
    new = lines.join(files.select("delivery_id", known.alias("known")), "delivery_id").where(F.col("known").isNull() | (F.col("period") > F.col("known")))
    cells = cells_at(landing, new.select("delivery_id", line_number(F.col("line_order")).alias("line_no"), "period"), [PRICE])
    prices = cells.select("market", F.year("period").alias("yr"), cast_measure(F.col(PRICE), F.col("thousands_mark")).alias("price"))
    return prices.where(F.col("price").isNotNull())


def add_files(lake: Lake, landing: Landing) -> int:
    """Adds the files of ``landing`` that the stored state doesn't hold; lines of other files aren't read.  Returns their number."""
    states = {name: VersionedTable(lake, name) for name in (FILES, LAST_MONTHS, SKETCHES)}
    # The files are stored last, so they tell which state is whole.
    version = states[FILES].latest_before(1 << 62)
    old = {name: state.read_version(version) for name, state in states.items()} if version is not None else {}
    files = unique_deliveries(landing.deliveries).where(F.col("feed_id").isNotNull())
    if old:
        files = files.join(old[FILES], "delivery_id", "left_anti")
    count = files.count()
    if not count:
        return 0
    following = 0 if version is None else version + 1
    ids = files.select("delivery_id")
    lines = landing.feed_lines.join(ids, "delivery_id", "left_semi")
    new = Landing(landing.feeds, files, lines)

    sketches = first_prices(new, old.get(LAST_MONTHS)).groupBy("market", "yr").agg(
        F.count(F.lit(1)).alias("n_prices"), F.expr(f"kll_sketch_agg_double(price, {SKETCH_SIZE})").alias("sketch")
    )
    months = current_labels(new).groupBy("feed_id").agg(F.max("period").alias("last_period"))
    if old:
        before = old[SKETCHES].select("market", "yr", F.col("n_prices").alias("n_before"), F.col("sketch").alias("sketch_before"))
        both = sketches.join(before, ["market", "yr"], "full")
        merged = F.when(F.col("sketch_before").isNull(), F.col("sketch")).when(F.col("sketch").isNull(), F.col("sketch_before"))
        sketches = both.select(
            "market", "yr", (F.coalesce("n_prices", F.lit(0)) + F.coalesce("n_before", F.lit(0))).alias("n_prices"),
            merged.otherwise(F.expr("kll_sketch_merge_double(sketch_before, sketch)")).alias("sketch"),
        )
        months = months.union(old[LAST_MONTHS]).groupBy("feed_id").agg(F.max("last_period").alias("last_period"))
        ids = ids.union(old[FILES])
    states[SKETCHES].commit(sketches, following)
    states[LAST_MONTHS].commit(months, following)
    states[FILES].commit(ids, following)
    return count


def stored_quantiles(lake: Lake) -> DataFrame:
    """Number and 10th, 50th and 90th percentile of the stored prices, per market and year."""
    version = VersionedTable(lake, FILES).latest_before(1 << 62)
    if version is None:
        raise ValueError("no files have been added yet")
    quantile = lambda q: F.expr(f"kll_sketch_get_quantile_double(sketch, {q}D)").alias(f"p{round(100 * q)}")
    return VersionedTable(lake, SKETCHES).read_version(version).select("market", "yr", "n_prices", *map(quantile, QUANTILES))
