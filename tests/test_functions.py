"""Column functions on small hand-built rows (made up for these tests), odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelake.functions.headers import exact_name, with_harmonized_name
from pricelake.functions.labels import concat_label, recode_month, with_period
from pricelake.functions.measures import cast_measure, decimal_comma, exact_measure, is_bad_cell
from pricelake.functions.text import fold_py

BAD = "�"


def test_parse_period_spellings(spark):
    labels = [
        ("março, 2008", "março", "2008", dt.date(2008, 3, 1)),
        ("Marco/2008", "março", "2008", dt.date(2008, 3, 1)),
        (f"mar{BAD}o, 2008", "março", "2008", dt.date(2008, 3, 1)),
        ("março. 2008", "março", "2008", dt.date(2008, 3, 1)),
        ("  JANEIRO ,  2019 ", "janeiro", "2019", dt.date(2019, 1, 1)),
        ("março-2011", "março", "2011", dt.date(2011, 3, 1)),
        ("Fonte: FipeZap", None, None, None),
        ("", None, None, None),
        ("maio 20", None, None, None),
        ("maio 20201", None, None, None),
        ("mayo, 2020", None, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(x[0],) for x in labels], "label string")
    got = {r.label: (r.mes, r.ano, r.period) for r in with_period(df, "label").collect()}
    for label, mes, ano, period in labels:
        assert got[label] == (mes, ano, period), label


def test_cast_measure_rules(spark):
    cases = [
        ("-0,42", None, -0.42),
        ("8.216,36", ".", 8216.36),
        ("1.234,5", None, None),
        ("9.876", None, 9.876),
        (".", None, None),
        ("-", None, None),
        ("", None, None),
        ("NaN", None, None),
        ("1D", None, None),
        ("0,5%", None, None),
        (" 12,5 ", None, 12.5),
        ("+3", None, 3.0),
    ]
    df = spark.createDataFrame(cases, "raw string, tm string, want double")
    rows = df.select("raw", "want", cast_measure(F.col("raw"), F.col("tm")).alias("got")).collect()
    for r in rows:
        assert r.got == r.want, r.raw


def test_decimal_comma_and_bad_cells(spark):
    df = spark.createDataFrame([("1.234,5", "."), ("n/d", None), ("-", None), ("#REF!", ".")], "raw string, tm string")
    rows = df.select(
        decimal_comma(F.col("raw"), F.col("tm")).alias("text"), is_bad_cell(F.col("raw"), F.col("tm")).alias("bad")
    ).collect()
    assert [r.text for r in rows] == ["1234.5", "n/d", "-", "#REF!"]
    assert [r.bad for r in rows] == [False, True, False, True]


def test_round_half_away_from_written_decimal(spark):
    df = spark.createDataFrame([("0,05",), ("-0,25",), ("0,00145",)], "raw string")
    exact = exact_measure(F.col("raw"), F.lit(None).cast("string"))
    rows = df.select(F.round(exact, 1).cast("double").alias("r1"), F.round(exact, 4).cast("double").alias("r4")).collect()
    assert [r.r1 for r in rows] == [0.1, -0.3, 0.0]
    assert rows[2].r4 == 0.0015


def test_header_names(spark):
    headers = [
        ("Data", "data", "data"),
        ("﻿Data ", "data", None),
        ("Número-Índice Total", "numero_indice_total", None),
        (f"N{BAD}mero-{BAD}ndice 2D", "numero_indice_2D", "numero_indice_2D"),
        (f"Pre{BAD}o m{BAD}dio (R$/m{BAD}) Total", "preco_medio_m2_total", "preco_medio_m2_total"),
        ("Preço médio (R$/m²) 4D", "preco_medio_m2_4D", None),
        ("var. mensal (%) 1d", "var_mensal_1D", None),
        ("Var. em 12 meses (%) Total", "variacao_total_anual", "variacao_total_anual"),
        ("(% - mensalizada) 3D", "var_mensalizada_3D", "var_mensalizada_3D"),
        ("Observação", None, None),
        ("Var. mensal (%) 5D", None, None),
    ]
    df = spark.createDataFrame([(h,) for h, _, _ in headers], "header string")
    named = with_harmonized_name(df, "header").withColumn("exact", exact_name(F.col("header")))
    got = {r.header: (r.stored_name, r.exact) for r in named.collect()}
    for header, harmonized, exact in headers:
        assert got[header] == (harmonized, exact), header


def test_recode_and_concat(spark):
    df = spark.createDataFrame([(f"mar{BAD}o", "2008"), ("Mar" + BAD + "o", "2008"), (None, "2009"), ("abril", None)], "m string, a string")
    rows = df.select(recode_month(F.col("m")).alias("mes"), concat_label(recode_month(F.col("m")), F.col("a")).alias("d")).collect()
    assert [r.mes for r in rows] == ["março", "Mar" + BAD + "o", None, "abril"]
    assert [r.d for r in rows] == ["março 2008", "Mar" + BAD + "o 2008", None, None]


def test_fold_py_matches_spark(spark):
    words = ["São Paulo", "MARÇO", "m²", "Ｍａｉｏ", "março"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    from pricelake.functions.text import fold

    got = [r.f for r in df.select(fold(F.col("w")).alias("f")).collect()]
    assert got == [fold_py(w) for w in words]
