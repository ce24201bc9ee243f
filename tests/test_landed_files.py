"""Feed files in a folder become landing tables, and those become bronze rows.

All files and prices here are made up for the tests.
"""

import pytest

from pricelake.contracts import RENT, SALE
from pricelake.jobs import landing as landing_jobs
from pricelake.sources.files import land_files, land_listed_files, read_feed_files, read_plain_csv

SEGMENTS = ("Total", "1D", "2D", "3D", "4D")
FEEDS = """feed_id long, city_code string, city_name string, market string, landing_dir string, file_style string,
    label_separator string, thousands_mark string"""


def headers(*prefixes):
    return [f"{prefix} {segment}" for prefix in prefixes for segment in SEGMENTS]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("files")
    (root / "landing/aa").mkdir(parents=True)
    sale = ["Data", *headers("Número-Índice", "Var. mensal (%)", "Var. em 12 meses (%)", "Preço médio (R$/m²)")]
    rent = [*headers("(% - mensalizada)", "Preco medio (R$/m2)", "Var. mensal (%)", "Var. em 12 meses (%)", "Numero-indice"), "Data"]
    first = ["março, 2008", *(f"{n},50" for n in range(20))]
    second = [*(f"{n},25" for n in range(25)), "abril, 2008"]
    # One file in Latin-1 with Windows line ends, one in UTF-8 with other columns and no last line end.
    (root / "landing/aa/aa_venda.csv").write_bytes(f"{';'.join(sale)}\r\n{';'.join(first)}\r\n\r\n".encode("latin-1"))
    (root / "landing/aa/aa_aluguel_202403.csv").write_text(f"{';'.join(rent)}\n{';'.join(second)}", encoding="utf-8")
    (root / "landing/aa/leia-me.txt").write_text("a,b\n")
    (root / "landing/aa/aa_venda_202404.csv").write_text("")
    return str(root)


@pytest.fixture(scope="module")
def landing(spark, folder):
    feeds = [(1, "aa", "Aa", SALE, "landing/aa", "snapshot", ", ", None), (2, "aa", "Aa", RENT, "landing/aa", "monthly", ", ", None)]
    return land_files(spark, folder, spark.createDataFrame(feeds, FEEDS))


def test_listing_names_the_feed_of_each_file_with_text(landing):
    found = {r["path"]: r["feed_id"] for r in landing.deliveries.collect()}
    assert found == {"landing/aa/aa_venda.csv": 1, "landing/aa/aa_aluguel_202403.csv": 2, "landing/aa/leia-me.txt": None}


def test_lines_are_numbered_and_keep_empty_ones(landing):
    lines = landing.feed_lines.groupBy("path").agg({"line_no": "max", "*": "count"}).collect()
    assert {tuple(r) for r in lines} == {
        ("landing/aa/aa_venda.csv", 3, 3), ("landing/aa/aa_aluguel_202403.csv", 2, 2), ("landing/aa/leia-me.txt", 1, 1),
    }


def test_single_files_as_tables(spark, folder):
    sale = read_feed_files(spark, f"{folder}/landing/aa/aa_venda.csv", encoding="ISO-8859-1")
    assert [(r["Data"], r["Preço médio (R$/m²) 4D"]) for r in sale.collect()] == [("março, 2008", "19,50")]
    assert [tuple(r) for r in read_plain_csv(spark, f"{folder}/landing/aa/leia-me.txt").collect()] == [("a", "b")]


def test_listed_files_are_read_in_their_encoding(spark, tmp_path):
    names = ["Data", *headers("Numero-indice", "Var. mensal (%)", "Var. em 12 meses (%)", "Preco medio (R$/m2)")]
    # The cell is valid UTF-8, but the file is stated to be Latin-1; the last cell holds a quote mark and a carriage return.
    odd = ["março, 2008", *["Ã©"] * 19, '"1,5\r']
    (tmp_path / "in").mkdir()
    (tmp_path / "in/latin.csv").write_bytes(f"{';'.join(names)}\n\n{';'.join(odd)}\n".encode("latin-1"))
    (tmp_path / "in/utf.csv").write_bytes(f"{';'.join(names)}\n{';'.join(odd)}".encode())
    (tmp_path / "in/empty.csv").write_text("")
    (tmp_path / "in/stray.csv").write_text("not listed")
    feeds = spark.createDataFrame([(1, "aa", "Aa", SALE, "in", "snapshot", ", ", None)], FEEDS)
    files = spark.createDataFrame([("in/latin.csv", 1, "ISO-8859-1"), ("in/utf.csv", 1, "UTF-8"), ("in/empty.csv", 1, "UTF-8")], "path string, feed_id long, encoding string")
    sizes = {r["path"]: r["size_bytes"] for r in land_listed_files(spark, str(tmp_path), feeds, files).deliveries.collect()}
    assert len(sizes) == 3 and sizes["in/empty.csv"] == 0 and sizes["in/latin.csv"] > 0
    rows = {r["path"]: r for r in landing_jobs.load_feed_folder(spark, str(tmp_path), feeds, files).collect()}
    assert {p: r["line_no"] for p, r in rows.items()} == {"in/latin.csv": 3, "in/utf.csv": 2}
    for row in rows.values():
        assert (row["data"], row["numero_indice_total"], row["preco_medio_m2_4D"]) == ("março, 2008", "Ã©", '"1,5\r')


def test_a_folder_with_a_broken_header_is_refused(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("Data;Numero-indice Total;Numero-indice Total\nmaio, 2020;1;2\n")
    feeds = spark.createDataFrame([(1, "aa", "Aa", SALE, "", "snapshot", ", ", None)], FEEDS)
    files = spark.createDataFrame([("bad.csv", 1, "UTF-8")], "path string, feed_id long, encoding string")
    with pytest.raises(Exception, match="bad header in bad.csv.*matched twice numero_indice_total"):
        landing_jobs.load_feed_folder(spark, str(tmp_path), feeds, files)
