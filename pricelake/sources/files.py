"""Reading feed text: real files in a landing folder, or stored lines.

:func:`land_files` turns a folder of feed files into the landing tables that
every job reads.  :func:`read_feed_files` reads a single feed as a table: one
CSV scan binds columns by position, so files with different column orders must
not share a scan.  The record-level functions below apply the same reading
rules to lines already stored one row per line.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.landing import Landing


def _files_below(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder`` that hold anything: path within it, size_bytes, modified_at and content."""
    root = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    path = F.substring(F.col("path"), F.instr("path", root) + len(root), F.length("path"))
    return files.select(path.alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"), "content")


def _numbered_lines(texts: DataFrame, line_end: str) -> DataFrame:
    """One row per line of ``text``, numbered from 1, with the other columns kept."""
    kept = [c for c in texts.columns if c != "text"]
    cut = texts.select(*kept, F.split("text", line_end, -1).alias("lines"))
    # What follows the last line end is a line only if it isn't empty.
    ended = F.when(F.element_at("lines", -1) == "", F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines"))
    return cut.select(*kept, F.posexplode(ended).alias("line_no", "line")).withColumn("line_no", F.col("line_no") + 1)


def land_files(spark: SparkSession, folder: str, feeds: DataFrame, listed_at: datetime | None = None) -> Landing:
    """The files below ``folder`` as landing tables: one listing row per file, one row per line.

    A file belongs to the feed whose ``landing_dir``, relative to ``folder``, holds it and whose market
    stands in its name, as in ``sp_venda.csv`` or ``sp_venda_202403.csv``; other files get no feed, and
    Spark's readers pass over empty ones.  Text is UTF-8, or Latin-1 where it isn't valid UTF-8.  A file is one row until it is cut into lines, which
    suits monthly series: even decades of them take well under a megabyte.  Where each file's feed and encoding are known,
    use :func:`land_listed_files`.
    """
    files = _files_below(spark, folder).withColumn("delivery_id", F.xxhash64("path", "size_bytes", "modified_at"))
    owners = feeds.select("feed_id", F.col("landing_dir").alias("_dir"), F.col("market").alias("_market"))
    listing = files.select(
        "delivery_id", "path", "size_bytes", "modified_at", F.lit(listed_at or datetime.now()).alias("listed_at"),
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("_dir"),
        F.regexp_extract("path", r"_([a-z]+)(_[^/_]*)?\.csv$", 1).alias("_market"),
    )
    deliveries = listing.join(owners, ["_dir", "_market"], "left").select(
        "delivery_id", "feed_id", "path", "size_bytes", "modified_at", "listed_at"
    )
    plain = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(plain), plain).otherwise(F.decode("content", "ISO-8859-1"))
    return Landing(feeds, deliveries, _numbered_lines(files.select("delivery_id", "path", text.alias("text")), r"\r\n|\n|\r"))


def land_listed_files(
    spark: SparkSession, folder: str, feeds: DataFrame, files: DataFrame, listed_at: datetime | None = None
) -> Landing:
    """The files that ``files`` lists (path within ``folder``, feed_id, encoding) as landing tables.

    Every listed file has a row in the listing, with size 0 if it is empty or missing.  Text is read in the encoding stated, and
    only a line feed ends a line, so a carriage return stays in its cell.  Files that aren't listed are left alone.
    """
    found = files.join(_files_below(spark, folder), "path", "left").withColumn("delivery_id", F.xxhash64("path"))
    deliveries = found.select(
        "delivery_id", "feed_id", "path", F.coalesce("size_bytes", F.lit(0)).alias("size_bytes"), "modified_at",
        F.lit(listed_at or datetime.now()).alias("listed_at"),
    )
    texts = found.where(F.col("content").isNotNull()).select("delivery_id", "path", F.expr("decode(content, encoding)").alias("text"))
    return Landing(feeds, deliveries, _numbered_lines(texts, "\n"))


def read_feed_files(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """One feed's file(s) as strings named by the header, with the source file kept."""
    return (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def read_plain_csv(spark: SparkSession, path: str) -> DataFrame:
    """Files read with the CSV defaults (comma, no header, ``_c0`` ... strings)."""
    return spark.read.csv(path)


def plain_csv_records(lines: DataFrame) -> DataFrame:
    """Stored lines read with the CSV defaults: comma separator, no header, empty lines skipped."""
    rows = lines.where(F.length("line") > 0)
    return rows.select(
        "delivery_id",
        "line_no",
        F.size(F.split("line", ",", -1)).cast("int").alias("n_fields"),
        F.substring_index("line", ",", 1).alias("c0"),
    )


def delimited_records(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Stored lines read as ``sep``-delimited records named by their file's first line.

    One row per record and header position; a short line gives NULL, fields
    past the header are dropped.  The header side has one row per file, so
    the join broadcasts while it is small.
    """
    headers = lines.where(F.col("line_no") == 1).select("delivery_id", F.split("line", sep, -1).alias("_names"))
    records = lines.where((F.col("line_no") > 1) & (F.length("line") > 0)).select(
        "delivery_id", "line_no", F.split("line", sep, -1).alias("_fields")
    )
    joined = records.join(headers, "delivery_id", "inner")
    cells = joined.select(
        "delivery_id", "line_no", "_fields", F.posexplode("_names").alias("_pos", "header")
    )
    return cells.select(
        "delivery_id",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "header",
        F.get(F.col("_fields"), F.col("_pos")).alias("value"),
    )
