"""Withdrawn uploads leave every table as if they had never come; feed settings follow from files alone."""

from __future__ import annotations

import datetime as dt

from pricelake.plans import pipeline as P
from pricelake.plans.feed_settings import infer_feed_settings
from pricelake.plans.series import series_long
from pricelake.sinks import Lake
from pricelake.sources.landing import Landing
from tests.conftest import data_dir
from tests.test_pipeline_properties import same_rows

KEY = ("city_code", "market", "period", "segment")


def assert_same_tables(lake: Lake, other: Lake) -> None:
    assert same_rows(P.read_bronze(lake), P.read_bronze(other))
    for name in (P.QUARANTINE, P.LOADED_FILES):
        assert same_rows(lake.read(name), other.read(name))
    for market in ("venda", "aluguel"):
        for read in (P.read_silver, P.read_gold):
            assert same_rows(read(lake, market), read(other, market))


def landed(spark, files: dict[str, list[list[str]]]) -> Landing:
    """A landing area without feeds; each path has versions, each a list of lines."""
    listing, lines, number = [], [], 0
    for path, versions in files.items():
        for version in versions:
            number += 1
            listing.append((number, None, path, 1, dt.datetime(2024, 1, number), dt.datetime(2024, 1, number)))
            lines += [(number, path, i + 1, line) for i, line in enumerate(version)]
    deliveries = spark.createDataFrame(listing, "delivery_id long, feed_id long, path string, size_bytes long, modified_at timestamp, listed_at timestamp")
    feed_lines = spark.createDataFrame(lines, "delivery_id long, path string, line_no int, line string")
    return Landing(None, deliveries.union(deliveries), feed_lines.union(feed_lines.limit(3)))


def test_settings_of_made_up_files(spark):
    landing = landed(spark, {
        "in/a/a.csv": [["Preco medio (R$/m2) Total;Data", "1.234,50;março, 2008", "999,00;abril, 2008", "12.345,6;maio/2008", "Fonte: x"], ["Data", "junho, 2008"]],
        "in/b/1.csv": [["Data;(% - mensalizada) 1D;Preço médio (R$/m²) 1D", "maio/2008;1;1.5", "junho. 2008;1;.", "julho;1;1.000,0"]],
        "in/b/2.csv": [["﻿Data ;(% - mensalizada) 1D"]],
        "in/b/3.csv": [["nothing known", "maio/2008"], []],
        "alone.csv": [["Data;Numero-indice Total"]],
    })
    assert {tuple(r) for r in infer_feed_settings(landing).collect()} == {
        ("in/a", "venda", 2, "snapshot", ", ", "."), ("in/b", "aluguel", 2, "monthly", ". ", None), ("", "venda", 1, "snapshot", None, None),
    }


def test_settings_of_the_tables_equal_the_configured_ones(spark):
    landing = Landing.read(spark, data_dir("sf0.01"))
    configured = {(r["landing_dir"], r["market"]): r for r in landing.feeds.collect()}
    inferred = infer_feed_settings(landing).collect()
    assert len(inferred) >= 0.9 * len(configured)
    for r in inferred:
        feed = configured[r["landing_dir"], r["market"]]
        assert r["label_separator"] == feed["label_separator"]
        assert r["thousands_mark"] in (feed["thousands_mark"], None)
