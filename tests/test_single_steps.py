"""Single steps of the cleaning recipe, scans and sinks, on two small feed files made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricelake.contracts import RENT, SALE
from pricelake.jobs import catalog, cells
from pricelake.sources.landing import Landing

SEGMENTS = ("Total", "1D", "2D", "3D", "4D")
SALE_FAMILIES = ("Numero-indice", "Var. mensal (%)", "Var. em 12 meses (%)", "Preco medio (R$/m2)")
FEEDS = """feed_id long, city_code string, city_name string, market string, landing_dir string, file_style string,
    label_separator string, thousands_mark string"""
DELIVERIES = "delivery_id long, feed_id long, path string, size_bytes long, modified_at timestamp, listed_at timestamp"


def header(*families):
    return ";".join(["Data", *(f"{family} {segment}" for family in families for segment in SEGMENTS)])


# Index levels, monthly and 12-month changes, then prices; the price of four bedrooms is missing in March.
CELLS = ["100,00"] * 5 + ["0,12345", "0,20", "0,30", "0,40", "0,50"] + ["-1,00"] * 5
MARCH = ";".join(["mar�o, 2008", *CELLS, "8.216,36", "1,00", "2,00", "3,00", "."])
APRIL = ";".join(["abril, 2008", *CELLS, "8.300,00", "1,50", "2,50", "3,50", "4,50"])
RENT_LINE = ";".join(["maio, 2008", *["7,00"] * 25])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("steps") / "tables")
    at = datetime(2024, 3, 1)
    feeds = [(1, "aa", " Vila A ", SALE, "landing/aa", "snapshot", ", ", "."), (2, "aa", "Vila A", RENT, "landing/aa", "snapshot", ", ", ".")]
    deliveries = [(10, 1, "landing/aa/aa_venda.csv", 9, at, at), (20, 2, "landing/aa/aa_aluguel.csv", 9, at, at)]
    files = {
        (10, "landing/aa/aa_venda.csv"): [header(*SALE_FAMILIES), MARCH, APRIL, ""],
        (20, "landing/aa/aa_aluguel.csv"): [header(*SALE_FAMILIES, "(% - mensalizada)"), RENT_LINE],
    }
    lines = [(*file, number, line) for file, text in files.items() for number, line in enumerate(text, 1)]
    lines.append(lines[1])  # stored twice
    Landing(
        spark.createDataFrame(feeds, FEEDS), spark.createDataFrame(deliveries, DELIVERIES),
        spark.createDataFrame(lines, "delivery_id long, path string, line_no int, line string"),
    ).write(folder)
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_labels_are_split_and_rebuilt(spark, tables):
    sale = F.col("delivery_id") == 10
    assert rows(cells.split_label(spark, tables).where(sale & F.col("label").like("a%"))) == [(10, 3, "abril, 2008", ["abril", "2008"])]
    assert (10, 2, "mar�o", "2008") in rows(cells.array_element(spark, tables))
    assert (10, 4, "", None) in rows(cells.array_element(spark, tables))
    assert rows(cells.derive_columns(spark, tables)) == [
        (10, 2, "mar�o, 2008", "março", "2008", "março 2008"), (10, 3, "abril, 2008", "abril", "2008", "abril 2008"),
        (20, 2, "maio, 2008", "maio", "2008", "maio 2008"),
    ]


def test_typed_projection_parses_sale_cells(spark, tables):
    typed = cells.typed_projection(spark, tables)
    assert "numero_indice_total" not in typed.columns
    got = rows(typed, "line_no", "datas", "variacao_anual_1D", F.round(F.col("preco_medio_m2_total").cast("double"), 2), "preco_medio_m2_4D")
    assert got == [(2, "março 2008", -1.0, 8216.36, None), (3, "abril 2008", -1.0, 8300.0, 4.5)]


def test_mapping_all_columns_touches_text_only(spark, tables):
    got = rows(cells.map_all_columns(spark, tables), "delivery_id", "line_no", "data", "preco_medio_m2_total", "var_mensalizada_total")
    assert got == [
        (10, 2, "mar�o. 2008", "8.216.36", None), (10, 3, "abril. 2008", "8.300.00", None), (20, 2, "maio. 2008", "7.00", "7.00"),
    ]


def test_mapping_by_type_rounds_floats_only(spark, tables):
    got = rows(cells.map_columns_by_type(spark, tables), "period", "datas", F.col("variacao_total_mensal").cast("string"))
    assert got == [(date(2008, 3, 1), "março 2008", "0.1235"), (date(2008, 4, 1), "abril 2008", "0.1235")]


def test_sources_are_stacked_and_tagged(spark, tables):
    assert rows(cells.union_sources(spark, tables)) == [
        (1, 10, 2, "mar�o, 2008", "8.216,36"), (1, 10, 3, "abril, 2008", "8.300,00"), (2, 20, 2, "maio, 2008", "7,00"),
    ]
    assert rows(cells.tag_source(spark, tables)) == [("aa", date(2008, 3, 1), "Vila A"), ("aa", date(2008, 4, 1), "Vila A")]


def test_segments_become_rows_and_keep_nulls(spark, tables):
    march = cells.unpivot_segments(spark, tables).where("period = '2008-03-01'")
    got = {r["segment"]: (r["bedrooms"], r["price_m2"]) for r in march.collect()}
    assert got.pop("total")[0] is None
    assert got == {"1D": (1, 1.0), "2D": (2, 2.0), "3D": (3, 3.0), "4D": (4, None)}


def test_order_and_preview(spark, tables):
    assert rows(cells.sort_by_period(spark, tables), "pos", "period") == [(1, date(2008, 3, 1)), (2, date(2008, 4, 1))]
    assert rows(cells.preview_rows(spark, tables, n=1), "city_code", "period") == [("aa", date(2008, 3, 1))]


def test_safe_names_have_no_dots(spark, tables):
    got = rows(cells.sanitize_column_names(spark, tables))
    assert len(got) == 26 and {r[0] for r in got} == {20}
    assert (20, 22, "var.mensalizada_total", "var_mensalizada_total") in got


def test_scans_of_stored_lines(spark, tables):
    plain = rows(catalog.csv_scan_default(spark, tables))
    assert len(plain) == 5 and (20, 2, 27, "maio") in plain
    cut = catalog.csv_scan_delimited(spark, tables)
    assert cut.count() == 21 + 21 + 26
    assert rows(cut.where("delivery_id = 10 and line_no = 2 and position in (1, 21)")) == [
        (10, 2, 1, "Data", "mar�o, 2008"), (10, 2, 21, "Preco medio (R$/m2) 4D", "."),
    ]


def test_stored_tables_and_write_policies(spark, tables):
    feeds = rows(spark.read.parquet(f"{tables}/feeds.parquet"))
    deliveries = rows(spark.read.parquet(f"{tables}/deliveries.parquet"))
    assert rows(catalog.table_scan(spark, tables)) == feeds
    assert rows(catalog.sql_table_scan(spark, tables)) == rows(catalog.sink_create(spark, tables)) == deliveries
    assert catalog.sink_overwrite(spark, tables).count() == 2
    replaced = catalog.sink_replace_schema(spark, tables)
    assert "landing_dir" not in replaced.columns and rows(replaced, "feed_id") == [("1",), ("2",)]
    assert rows(catalog.sink_merge_schema(spark, tables), "feed_id", "thousands_mark") == [(1, None), (2, ".")]
    assert rows(catalog.sink_compact(spark, tables)) == [(7, 1)]
