"""Positions in a total order, and checks that must stop a job."""

import re

import pytest
from pyspark.sql import functions as F

from pricelake.contracts import MEASURE_NAMES, RATE_NAMES
from pricelake.functions.measures import cast_measure, parse_numbers
from pricelake.operators.reshape import with_position
from pricelake.plans.bronze import STORED_COLUMNS, bind_lines, checked_layout, file_layout, later_lines, pos_col
from pricelake.plans.pipeline import current_bronze
from pricelake.plans.series import parsed_measures, series_long
from pricelake.sources.landing import Landing, unique_lines


def test_positions_have_no_gaps_and_follow_the_order(spark):
    rows = spark.range(0, 300_000, numPartitions=7).select(
        F.when(F.col("id") % 50 > 0, F.col("id") % 50).alias("period"), F.hash("id").alias("name"), F.col("id").alias("city"), F.lit("payload").alias("x")
    )
    got = with_position(rows, ["period", "name", "city"]).orderBy("pos").select("pos", "period", "name", "city").toPandas()
    assert (got["pos"] == range(1, 300_001)).all()
    ordered = got.fillna({"period": -1}).sort_values(["period", "name", "city"], kind="stable")
    assert (ordered["pos"] == range(1, 300_001)).all()


@pytest.mark.parametrize("missing, duplicated", [(["data"], []), ([], ["data"])])
def test_bad_headers_stop_the_job(spark, missing, duplicated):
    layout = spark.createDataFrame([(1, "made/up.csv", missing, duplicated)], "delivery_id long, path string, missing array<string>, duplicated array<string>")
    with pytest.raises(Exception, match="bad header in made/up.csv"):
        checked_layout(layout).select("delivery_id").collect()


def test_lines_join_their_files_without_moving_twice(spark):
    lines = spark.createDataFrame([(1, "a", 1, "x"), (1, "a", 1, "x"), (2, "b", 1, "y")], "delivery_id long, path string, line_no int, line string")
    files = spark.createDataFrame([(1,), (2,)], "delivery_id long")
    joined = unique_lines(lines).join(files.hint("merge"), "delivery_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert sorted(tuple(r) for r in joined.collect()) == [(1, "a", 1, "x"), (2, "b", 1, "y")]


def test_cells_with_any_white_space_are_numbers(spark):
    cells = spark.createDataFrame([("  1.234,5 \t", "."), (" -0,25", None), ("1 2", None), ("1e5", None), ("　", None)], "raw string, mark string")
    assert [r[0] for r in cells.select(cast_measure(F.col("raw"), F.col("mark"))).collect()] == [1234.5, -0.25, None, None, None]


def test_repeated_lines_are_dropped_where_their_file_is_joined(spark):
    rows = [(1, "a", 1, "head"), (1, "a", 2, "x"), (1, "a", 2, "x"), (1, "a", 3, ""), (2, "b", 2, "y")]
    lines = spark.createDataFrame(rows, "delivery_id long, path string, line_no int, line string")
    files = spark.createDataFrame([(1,), (2,)], "delivery_id long")
    joined = later_lines(lines).join(files.hint("merge"), "delivery_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert sorted(tuple(r) for r in joined.collect()) == [(1, 2, "x"), (2, 2, "y")]


def test_series_move_lines_by_file_alone(spark, tables_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        plan = series_long(Landing.read(spark, tables_dir))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "hashpartitioning(delivery_id" in plan
    assert not re.search(r"hashpartitioning\(delivery_id#\d+L, line_no#", plan)


def test_the_jvm_compiles_the_code_that_parses_all_measures(spark):
    numbers = [F.concat("id", F.lit(f"{i}.000,5")).alias(name) for i, name in enumerate(MEASURE_NAMES)]
    adaptive = "spark.sql.adaptive.enabled"
    spark.conf.set(adaptive, False)
    try:
        parsed = spark.range(3).select(F.lit(".").alias("thousands_mark"), *numbers).repartition(2).select(*parsed_measures())
        stages = parsed._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set(adaptive, True)
    assert sizes and max(sizes) < 8000  # longer methods are only interpreted
    assert parsed.columns == MEASURE_NAMES
    assert sorted(r[1] for r in parsed.collect()) == [1000.5, 11000.5, 21000.5]


def test_one_expression_binds_all_cells_of_a_line(spark):
    positions = [F.lit(i).alias(pos_col(n)) for i, n in enumerate(STORED_COLUMNS, 1)]
    files = spark.range(2).select(F.col("id").alias("delivery_id"), F.when(F.col("id") == 0, "venda").otherwise("aluguel").alias("market"), *positions)
    line = ";".join(f"cell {i}" for i in range(1, len(STORED_COLUMNS) + 1))
    lines = spark.range(2).select(F.col("id").alias("delivery_id"), F.concat(F.lit(line), F.lit(";")).alias("line"))
    bound = bind_lines(lines, files, STORED_COLUMNS)
    assert bound._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1
    sale, rent = bound.orderBy("delivery_id").select(*STORED_COLUMNS).collect()
    assert list(rent) == line.split(";")
    assert [n for n in STORED_COLUMNS if sale[n] is None] == RATE_NAMES


def test_headers_are_matched_where_their_lines_are_read(spark):
    stamp = "timestamp_ntz'2024-01-01 00:00:00'"
    feeds = spark.sql("SELECT 1L feed_id, 'sp' city_code, 'São Paulo' city_name, 'venda' market, 'sp' landing_dir, '' file_style, '' label_separator, '.' thousands_mark")
    listing = spark.sql(f"SELECT 7L delivery_id, 1L feed_id, 'sp/sp_venda.csv' path, 9L size_bytes, {stamp} modified_at, {stamp} listed_at")
    header = "\ufeffDATA; Número-Índice Total ;Outra ;Data;Numero-indice 1D"
    lines = spark.createDataFrame([(7, "sp/sp_venda.csv", 1, header)] * 2, "delivery_id long, path string, line_no int, line string")
    layout = file_layout(Landing(feeds, listing, lines))
    (row,) = layout.collect()
    assert [row["n_fields"], row["pos_data"], row["pos_numero_indice_total"], row["pos_numero_indice_1D"], row["pos_numero_indice_2D"]] == [5, 1, 2, 5, None]
    assert (row["duplicated"], row["unknown"], len(row["missing"])) == (["data"], ["Outra"], 18)
    plan = layout._jdf.queryExecution().executedPlan().toString()
    matching = plan[plan.index("translate(") :]
    assert "Exchange" not in matching[: matching.index("Scan")]


def test_cells_of_a_line_are_parsed_as_each_alone(spark):
    texts = ["", ".", "-", "1,5", " 2,5\t", "1.234,5", "+,5", "5,", "1e5", "NaN", "1d", "1 2", "--1", "1\n", "１", None]
    lines = spark.createDataFrame([([a, b], mark) for a in texts for b in ("3", "x") for mark in (".", None)], "cells array<string>, mark string")
    alone = F.array(*[cast_measure(F.col("cells")[i], F.col("mark")) for i in range(2)])
    both = lines.select(parse_numbers(F.col("cells"), F.col("mark")).alias("line"), alone.alias("alone")).collect()
    assert [r["line"] for r in both] == [r["alone"] for r in both]
    assert [1.5, 3.0] in [r["line"] for r in both]


def test_older_bronze_rows_are_dropped_before_rows_are_moved(spark):
    rows = [(1, 7, 2, "2024-01-01", "março, 2020", "old"), (1, 8, 2, "2024-02-01", "Marco/2020", "new"), (1, 8, 3, "2024-02-01", "total", "none")]
    bronze = spark.createDataFrame(rows, "feed_id long, delivery_id long, line_no int, modified_at string, data string, cell string")
    current = current_bronze(bronze, "cell")
    assert [(str(r["period"]), r["cell"]) for r in current.collect()] == [("2020-03-01", "new")]
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"feed_id"} and "partial_max_by" in plan
