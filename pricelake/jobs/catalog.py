"""Scans and sinks: reading feed text and stored tables, and the write policies.

Stored-table jobs use a database of their own per run (a unique name whose
tables live under the session's checkpoint folder), so concurrent runs in
one session never clash.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.reshape import compact
from pricelake.plans.landing import landing_inventory
from pricelake.session import new_run_dir, unique_name
from pricelake.sources.files import delimited_records, plain_csv_records
from pricelake.sources.landing import Landing, unique_lines


def _database(spark: SparkSession, job: str) -> str:
    name = unique_name(job)
    location = new_run_dir(spark, job)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def csv_scan_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines read as plain comma-separated text without a header (a first look)."""
    return plain_csv_records(unique_lines(Landing.read(spark, tables_dir).feed_lines))


def csv_scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines read as ';'-delimited records named by their file's header."""
    return delimited_records(unique_lines(Landing.read(spark, tables_dir).feed_lines))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the stored feeds table."""
    db = _database(spark, "table_scan")
    spark.catalog.createTable(f"{db}.feeds", path=f"{tables_dir.rstrip('/')}/feeds.parquet", source="parquet")
    return spark.table(f"{db}.feeds")


def sql_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the stored deliveries table, selected through SQL by table name."""
    db = _database(spark, "sql_table_scan")
    name = f"{db}.deliveries"
    spark.catalog.createTable(name, path=f"{tables_dir.rstrip('/')}/deliveries.parquet", source="parquet")
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": name})


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines registered under a run-unique view name and summarised per path in SQL."""
    view = unique_name("feed_lines")
    unique_lines(Landing.read(spark, tables_dir).feed_lines).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT path, COUNT(*) AS n_lines, COUNT(DISTINCT delivery_id) AS n_versions, "
        f"MAX(line_no) AS max_line_no FROM `{view}` GROUP BY path"
    )


def sink_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table from the listing; a second create fails and leaves the first contents."""
    deliveries = Landing.read(spark, tables_dir).deliveries
    name = f"{_database(spark, 'sink_create')}.deliveries"
    deliveries.write.mode("errorifexists").saveAsTable(name)
    try:
        deliveries.limit(1).write.mode("errorifexists").saveAsTable(name)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"creating {name} twice should have failed")
    return spark.table(name)


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landing inventory, overwrite it with the same query, read it back."""
    deliveries = Landing.read(spark, tables_dir).deliveries
    name = f"{_database(spark, 'sink_overwrite')}.inventory"
    for _ in range(2):
        landing_inventory(deliveries).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def sink_replace_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a feeds table with a narrower, retyped schema; only the new schema remains."""
    feeds = Landing.read(spark, tables_dir).feeds
    name = f"{_database(spark, 'sink_replace_schema')}.feeds"
    feeds.write.mode("overwrite").saveAsTable(name)
    narrowed = feeds.drop("landing_dir").withColumn("feed_id", F.col("feed_id").cast("string"))
    narrowed.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
    return spark.table(name)


def sink_merge_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append rows carrying an extra column; the table widens and old rows read NULL."""
    feeds = Landing.read(spark, tables_dir).feeds
    name = f"{_database(spark, 'sink_merge_schema')}.feeds"
    feeds.where(F.col("market") == "venda").drop("thousands_mark").write.mode("errorifexists").saveAsTable(name)
    widen_table(spark, name, feeds.where(F.col("market") == "aluguel"))
    return spark.table(name)


def widen_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append ``rows`` by name, first adding the columns the table lacks."""
    existing = {f.name for f in spark.table(name).schema.fields}
    added = [f for f in rows.schema.fields if f.name not in existing]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    table_cols = spark.table(name).columns
    rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in table_cols]).write.mode(
        "append"
    ).saveAsTable(name)


def sink_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed lines as a table of one data file; report rows and files read back."""
    lines = Landing.read(spark, tables_dir).feed_lines
    name = f"{_database(spark, 'sink_compact')}.feed_lines"
    compact(lines, 1).write.mode("errorifexists").saveAsTable(name)
    stored = spark.table(name)
    return stored.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col("_metadata.file_path")).alias("n_files")
    )
