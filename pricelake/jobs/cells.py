"""Jobs exposing single steps of the cleaning recipe over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.contracts import SALE
from pricelake.functions.labels import concat_label
from pricelake.plans import cells as C
from pricelake.plans.bronze import BRONZE_COLUMNS, bronze_rows, header_fields
from pricelake.plans.layers import gold_from_silver, round_floats, silver
from pricelake.plans.pipeline import city_names
from pricelake.operators.reshape import preview, union_by_name, with_position
from pricelake.sources.landing import Landing


def _landing(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing.read(spark, tables_dir)


def harmonize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header field with the stored name of its spelling (any case, accent, damage)."""
    return header_fields(_landing(spark, tables_dir)).select("delivery_id", "position", "header", "stored_name")


def rename_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header field with its stored name under the publisher's exact spellings only."""
    return header_fields(_landing(spark, tables_dir), exact=True).select(
        "delivery_id", "position", "header", "stored_name"
    )


def sanitize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent bronze column names made safe (dots to underscores); fails on a clash."""
    return C.sanitized_names(_landing(spark, tables_dir))


def parse_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month labels of later lines parsed into month name, year and first day of month."""
    return C.parsed_labels(_landing(spark, tables_dir)).select(
        "delivery_id", "line_no", "label", "mes", "ano", "period"
    )


def split_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month labels split at every comma-space."""
    return C.label_parts(_landing(spark, tables_dir)).select("delivery_id", "line_no", "label", "parts")


def array_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and year parts of each split label, NULL where absent."""
    return C.label_parts(_landing(spark, tables_dir)).select("delivery_id", "line_no", "mes_raw", "ano_raw")


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month parts with the damaged March spelling repaired."""
    return C.recoded_months(_landing(spark, tables_dir)).select("delivery_id", "line_no", "mes_raw", "mes")


def concat_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text month label rebuilt from the repaired month and the year part."""
    rows = C.recoded_months(_landing(spark, tables_dir))
    return rows.select("delivery_id", "line_no", concat_label(F.col("mes"), F.col("ano_raw")).alias("datas"))


def cast_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure cell with its parsed numeric value (NULL unless a plain number)."""
    return C.cast_cells(_landing(spark, tables_dir))


def decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure cell with thousands dots removed and decimal commas made dots."""
    return C.decimal_comma_cells(_landing(spark, tables_dir))


def round_measure(spark: SparkSession, tables_dir: str, scale: int = 4) -> DataFrame:
    """Parsed measure cells rounded half away from zero to ``scale`` places."""
    return C.rounded_cells(_landing(spark, tables_dir), scale)


def cast_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids and sizes rendered as decimal text."""
    listing = _landing(spark, tables_dir).deliveries.select("delivery_id", "size_bytes").distinct()
    return listing.select(
        "delivery_id",
        F.col("delivery_id").cast("string").alias("id_text"),
        F.col("size_bytes").cast("string").alias("size_text"),
    )


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with month, year and rebuilt label appended."""
    bronze = bronze_rows(_landing(spark, tables_dir))
    return C.derive_columns(bronze).select("delivery_id", "line_no", "data", "mes", "ano", "datas")


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze sale rows selected, cast and renamed into the silver schema, row for row."""
    bronze = bronze_rows(_landing(spark, tables_dir), extra=("market", "thousands_mark"))
    return C.typed_projection(bronze.where(F.col("market") == F.lit(SALE)), SALE)


def map_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with every text column's commas rewritten as dots."""
    return C.map_all_string_columns(bronze_rows(_landing(spark, tables_dir)).select(*BRONZE_COLUMNS))


def map_columns_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sale rows with only the FLOAT columns rounded to four places."""
    return round_floats(silver(_landing(spark, tables_dir), SALE))


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sale rows tagged with their city's display name."""
    landing = _landing(spark, tables_dir)
    rows = silver(landing, SALE).select("city_code", "period")
    names = city_names(landing, SALE).withColumnRenamed("city_name", "Cidade")
    return rows.join(names, "city_code", "inner")


def _gold_sale(landing: Landing) -> DataFrame:
    return gold_from_silver(silver(landing, SALE), city_names(landing, SALE), SALE)


def unpivot_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold sale rows turned into one row per bedroom segment, NULL cells kept."""
    return C.unpivot_gold(_gold_sale(_landing(spark, tables_dir)))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of all files stacked by column name (sale and rent sets stacked by name)."""
    bronze = bronze_rows(_landing(spark, tables_dir), extra=("market",))
    cols = ["feed_id", "delivery_id", "line_no", "data", "preco_medio_m2_total"]
    sale = bronze.where(F.col("market") == "venda").select(*cols)
    rent = bronze.where(F.col("market") == "aluguel").select(*reversed(cols))
    return union_by_name([sale, rent])


def sort_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold sale rows numbered in calendar order of month, then city name, then code."""
    gold = _gold_sale(_landing(spark, tables_dir)).select("city_code", "Cidade", "datas", "period")
    numbered = with_position(gold, ["period", "Cidade", "city_code"])
    return numbered.select("pos", "city_code", "Cidade", "datas", "period")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` gold sale rows by month, then city code."""
    gold = _gold_sale(_landing(spark, tables_dir))
    return preview(gold, n, [F.col("period"), F.col("city_code")]).select(
        "city_code", "period", "preco_medio_m2_total"
    )
