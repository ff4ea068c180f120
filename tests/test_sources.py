"""Readers and writers, checked by exact round trips through fresh folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from podtally.sources import reports as rs
from podtally.sources import tables

# Made-up text that stresses quoting: commas, quotes, line breaks, padding, non-ASCII.
AWKWARD = ['plain', 'a,b', 'say "hi"', 'two\nlines', '  padded  ', 'café 收听', '', '"', ',', 'tab\there']


def access_rows():
    base = ["e1", "Île", True, 2**40, "https", "", "FR", "idf", 2.5, 0, "Ag\n\"q\"", 1.25, "2019-07-22T10:00:00Z",
            "https://x.example/é.mp3", "1.2.3.4", "GET"]
    nulls = ["e2", None, False, None, "http", None, None, None, None, None, None, None, None, None, None, None]
    return [tuple(base), tuple(nulls)]


def test_report_csv_is_one_quoted_file(spark, scratch):
    rows = [(v, i) for i, v in enumerate(AWKWARD)]
    report = spark.createDataFrame(rows, "episode_id string, downloads long").repartition(4)
    path = f"{scratch}/episodes.csv"
    rs.write_report_csv(spark, report, path)
    assert os.path.isfile(path)
    text = open(path, encoding="utf-8").read()
    assert '"a,b",1\n' in text and '"say ""hi""",2\n' in text and '"two\nlines",3\n' in text
    assert "  padded  ,4\n" in text and "\n,6\n" in text and "plain,0\n" in text
    back = sorted(map(tuple, rs.read_report_csv(spark, path).collect()))
    assert back == sorted(rows)


def test_total_text(spark, scratch):
    total = spark.createDataFrame([(13751,)], "downloads long")
    rs.write_total_text(spark, total, f"{scratch}/count.txt")
    assert open(f"{scratch}/count.txt").read().strip() == "13751"
    empty = spark.createDataFrame([], "downloads long")
    rs.write_total_text(spark, empty, f"{scratch}/zero.txt")
    assert rs.read_total_text(spark, f"{scratch}/zero.txt").first().total == 0


def test_report_values_are_quoted_only_when_needed(spark, scratch):
    rows = [("#x", 1), ("a\rb", 2), ("a,b", 3), ("", 4), (" c ", 5)]
    path = os.path.join(scratch, "report.csv")
    rs.write_report_csv(spark, spark.createDataFrame(rows, "value string, count long"), path)
    with open(path, newline="") as file:
        assert "#x,1\n" in file.read()
    assert sorted(tuple(r) for r in rs.read_report_csv(spark, path).collect()) == sorted(rows)


def test_utc_texts_in_the_hour_that_a_zone_skips(spark):
    from podtally.functions.times import hour_label, rfc3339_utc, utc_date

    moment = F.timestamp_micros(F.lit(1_772_937_000_000_001))  # 2026-03-08 02:30 UTC
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(rfc3339_utc(moment), hour_label(moment), utc_date(moment).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2026-03-08T02:30:00.000001+00:00", "2026-03-08T02:00:00+00:00", "2026-03-08")


def test_only_inputs_of_a_few_splits_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    assert tables.spread_over_cores(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, 1, tables.FEW_SPLITS)
    assert tables.spread_over_cores(many) is many
