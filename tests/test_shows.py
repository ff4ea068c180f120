"""Shows, launch curves, handoffs, reconciled files and public lists on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podtally.functions.keys import show_and_episode
from podtally.operators.downloads import downloads
from podtally.operators.shows import (
    download_delay_quantiles, downloads_by_show, episode_launch_curve, handoff_double_counts, related_shows, show_audience_overlap,
)
from podtally.sources import catalogs
from podtally.streaming.download_stream import download_stream, exchange_event_stream, rejected_group_stream, start_download_stream

from .helpers import catalog, events, utc

PLAYER, OTHER = "Overcast/3.0", "Podcasts/1.0"


def requests(spark, *rows):
    """GET requests by (address, agent, time, episode)."""
    return events(spark, [(ip, ua, "GET", at, episode, None, None) for ip, ua, at, episode in rows])


@pytest.mark.parametrize("episode_id, expected", [
    ("https://track.example/x/https://host.example/caf\u00e9/7.mp3?a=1/2", ("caf\u00e9", "7.mp3")),
    ("ep-two-part-12?x", ("two-part", "12")),
    ("ep--12", (None, "ep--12")),
    ("ep-show-12\n", (None, "ep-show-12\n")),
    ("/7.mp3", ("", "7.mp3")),
    ("plain", (None, "plain")),
    ("", (None, "")),
])
def test_show_and_episode(spark, episode_id, expected):
    row = spark.createDataFrame([(episode_id,)], "e string").select(show_and_episode(F.col("e")).alias("x")).first()
    assert tuple(row.x) == expected


def test_variants_of_an_episode_are_one_download(spark):
    own = requests(
        spark, ("a", PLAYER, utc(1, 9), "https://h/s/1.mp3"), ("a", PLAYER, utc(1, 10), "https://t/https://h/s/1.mp3?x=1"),
        ("a", PLAYER, utc(2, 9), "https://h/s/1.mp3"), ("b", "curl/8", utc(1, 9), "https://h/s/1.mp3"), ("a", PLAYER, utc(1, 9), "odd"),
    )
    assert {tuple(r) for r in downloads_by_show(own, catalog(spark)).collect()} == {("s", 2), (None, 1)}


def test_audiences_that_overlap(spark):
    rows = [(f"hot{i}", PLAYER, utc(1, 9), f"ep-{show}-1") for i in range(30) for show in ("x", "y")]
    rows += [("a", PLAYER, utc(1, 9), "ep-x-2"), ("a", OTHER, utc(1, 9), "ep-y-1"), ("b", OTHER, utc(3, 9), "ep-z-1"), ("b", OTHER, utc(1, 9), "ep-x-1")]
    got = show_audience_overlap(downloads(requests(spark, *rows), catalog(spark))).collect()
    assert {tuple(r) for r in got} == {("x", "y", 32, 31, 30), ("x", "z", 32, 1, 1)}


def test_related_shows_share_most_of_their_audience(spark):
    audiences = {"x": range(40), "y": range(30), "big": range(400), "one": [0], "alone": [999]}
    rows = [(f"ip{i}", PLAYER, utc(1, 9), f"ep-{show}-1") for show, ips in audiences.items() for i in ips]
    got = related_shows(downloads(requests(spark, *rows), catalog(spark)), most=2).collect()
    assert {(r.show, r["rank"], r.related_show) for r in got} == {
        ("x", 1, "y"), ("x", 2, "big"), ("y", 1, "x"), ("y", 2, "big"), ("big", 1, "x"), ("big", 2, "y"), ("one", 1, "y"), ("one", 2, "x"),
    }
    assert {r.score for r in got if r.show == "x" and r.related_show == "y"} == {30 / (1200 ** 0.5 + 10)}


def test_delays_count_from_the_first_download_of_any_variant(spark):
    rows = [("a", PLAYER, utc(1, 9, 59), "ep-x-1"), ("b", PLAYER, utc(1, 10, 1), "ep-x-1?v=2"), ("c", PLAYER, utc(1, 14), "ep-x-1")]
    rows += [("a", PLAYER, utc(5, 9), "ep-x-2"), ("a", PLAYER, utc(5, 9), "ep-y-1"), ("a", PLAYER, utc(5, 9), "odd")]
    got = download_delay_quantiles(downloads(requests(spark, *rows), catalog(spark))).collect()
    # The delays of x are 0, 0, 1 and 5 hours.
    assert {r.show: (r.downloads, r.median_hours, round(r.p90_hours, 6)) for r in got} == {"x": (4, 0.5, 3.8), "y": (1, 0.0, 0.0)}


def test_launch_curve_counts_days_without_downloads(spark):
    rows = [("a", PLAYER, utc(1, 23), "e"), ("b", PLAYER, utc(1, 9), "e"), ("a", PLAYER, utc(4, 0), "e"), ("a", PLAYER, utc(9, 0), "f")]
    got = episode_launch_curve(downloads(requests(spark, *rows), catalog(spark))).collect()
    assert {tuple(r) for r in got} == {("e", 0, 2, 2), ("e", 3, 1, 3), ("f", 0, 1, 1)}


@pytest.mark.parametrize("seconds, handoffs", [(0, 0), (1, 1), (299, 1), (300, 0)])
@pytest.mark.parametrize("start", [utc(1, 9), utc(1, 9, 2, 31), utc(1, 23, 59, 59)])
def test_handoffs(spark, seconds, handoffs, start):
    media = "AppleCoreMedia/1.0 (iPhone)"
    rows = [("a", PLAYER, start, "e"), ("a", media, start + dt.timedelta(seconds=seconds), "e"), ("b", media, start, "e"), ("a", media, start, "f")]
    got = handoff_double_counts(downloads(requests(spark, *rows), catalog(spark))).collect()
    assert {tuple(r) for r in got} == {("e", 3, handoffs), ("f", 1, 0)}


def test_public_lists(spark, scratch):
    with open(f"{scratch}/agents.json", "w", encoding="utf-8") as f:
        f.write('[\n{"user_agents": ["^A\\\\d \\"\u00e9", null], "app": "A", "url": 1},\n {"user_agents": []}, {"user_agents": ["b"], "bot": true}]')
    rules = catalogs.load_ua_rules(catalogs.read_agent_list(spark, f"{scratch}/agents.json")).drop("pattern_pos").collect()
    assert [tuple(r) for r in rules] == [(0, 0, '^A\\d "\u00e9', "A", "Unknown", "Unknown", False), (1, 2, "b", "Unknown", "Unknown", "Unknown", True)]
    with open(f"{scratch}/ranges.csv", "w", encoding="utf-8", newline="") as f:
        f.write('1.0.0.0,1.0.0.9," A, ""B""\r\nC ",http://a\n1.0.1.0,1.0.1.0,,\n1.0.0.9,1.0.0.0,D,u\n#,1.0.0.0,E,u\n')
    ranges = catalogs.load_ip_ranges(catalogs.read_datacenter_list(spark, f"{scratch}/ranges.csv")).collect()
    assert [(r.range_start, r.hi - r.lo, r.provider) for r in ranges] == [("1.0.0.0", 9, ' A, "B"\r\nC '), ("1.0.1.0", 0, "")]


def test_late_events_count_until_their_day_closes(spark, scratch):
    cat = catalog(spark)
    rounds = [
        [("a", PLAYER, "HEAD", utc(1, 9), "e"), ("b", PLAYER, "HEAD", utc(6, 9), "e"), ("b", PLAYER, "GET", utc(9, 9), "e")],
        [("a", PLAYER, "GET", utc(1, 10), "e"), ("b", PLAYER, "GET", utc(6, 10), "e")],  # one behind a closed day, one in an open day
        [("c", PLAYER, "GET", utc(20, 9), "e")],
    ]
    for rows in rounds:
        batch = events(spark, [(*row, None, None) for row in rows])
        text = batch.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
        text.withColumns({c: F.col(c).cast("int") for c in ("byte_range_start", "byte_range_end")}).write.mode("append").parquet(f"{scratch}/source")
        for name, count in (("downloads", download_stream), ("rejected", rejected_group_stream)):
            start_download_stream(count(exchange_event_stream(spark, f"{scratch}/source"), cat), f"{scratch}/{name}", f"{scratch}/{name}-state").awaitTermination()
    found = lambda name: {(r.encoded_ip, r.window_start.day) for r in spark.read.parquet(f"{scratch}/{name}").collect()}
    assert found("rejected") == {("a", 1)}
    assert found("downloads") == {("b", 6), ("b", 9)}
