"""Sessions, outages, proposals for the lists, restated reports and new listeners on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podtally.operators.downloads import downloads
from podtally.operators.outages import log_outages
from podtally.operators.reports import downloads_by_episode_day
from podtally.operators.sessions import fixed_and_rolling_days, listening_sessions
from podtally.operators.suggestions import suggest_agent_patterns, suggest_datacenter_ranges
from podtally.plans.restatement import restate_reports
from podtally.sources.reports import read_report_csv, read_total_text
from podtally.streaming import audience_stream as au
from podtally.streaming.download_stream import download_stream, exchange_event_stream, start_download_stream

from .helpers import RULES, catalog, events, utc

PLAYER, OTHER = "Overcast/3.0", "Podcasts/1.0"


def requests(spark, *rows):
    """Requests by (address, agent, time, episode) with an open range, or a probe if a fifth value says so."""
    return events(spark, [(ip, ua, "GET", at, episode, 0, 1 if probe else None) for ip, ua, at, episode, *probe in rows])


def test_sessions_end_after_thirty_idle_minutes_and_cross_hours_and_days(spark):
    ev = requests(
        spark, ("a", PLAYER, utc(1, 22, 50), "e"), ("a", PLAYER, utc(1, 23, 20), "e"), ("a", PLAYER, utc(1, 23, 20), "e"), ("a", PLAYER, utc(1, 23, 50), "e"),
        ("a", PLAYER, utc(2, 0, 20), "e"), ("a", PLAYER, utc(2, 0, 50, 1), "e", "probe"), ("a", PLAYER, utc(2, 0, 55), "other"), ("b", "curl/1", utc(1, 1), "e"),
    )
    got = {(r.episode_id, r.session_start, r.session_end, r.requests, r.accepted) for r in listening_sessions(ev, catalog(spark)).collect()}
    assert got == {
        ("e", utc(1, 22, 50), utc(2, 0, 20), 5, True), ("e", utc(2, 0, 50, 1), utc(2, 0, 50, 1), 1, False), ("other", utc(2, 0, 55), utc(2, 0, 55), 1, True),
    }


def test_rolling_days_begin_with_the_first_request(spark):
    ev = requests(
        spark, ("a", PLAYER, utc(1, 23), "e"), ("a", PLAYER, utc(2, 1), "e"), ("a", PLAYER, utc(2, 23), "e", "probe"), ("a", PLAYER, utc(3, 22, 59), "e"),
        ("b", PLAYER, utc(1, 5), "probed", "probe"), ("c", PLAYER, utc(1, 5), "once"),
    )
    expected = {"e": (3, 2), "once": (1, 1)}
    for shifted in (0, 7):
        moved = ev.withColumn("timestamp", F.col("timestamp") + F.expr(f"interval {shifted} hours"))
        got = {r.episode_id: (r.fixed_downloads, r.rolling_downloads) for r in fixed_and_rolling_days(moved.union(moved), catalog(spark)).collect()}
        assert {e: n[1] for e, n in got.items()} == {"e": 2, "once": 1}
        assert shifted or got == expected


def test_outages_are_runs_of_low_hours(spark):
    start = dt.datetime(2026, 3, 1)
    lost = {start + dt.timedelta(days=2, hours=h) for h in (23, 24, 25)}  # across midnight
    hours = [start + dt.timedelta(hours=h) for h in range(5 * 24)]
    rows = [(f"{hour}-{n}", f"{hour + dt.timedelta(minutes=n):%Y-%m-%dT%H:%M:%S}Z") for hour in hours for n in range(1 if hour in lost else 8)]
    files = spark.createDataFrame(rows + rows[:50] + [("x", "never"), ("y", None)], "id string, timestamp string")
    quiet = files.where("id like '%-0' or id like '%-1'")  # what it lacks is too little
    got = [tuple(r) for r in log_outages({"host": files, "prefix": quiet}).select("provider", "outage_start", "outage_end", "downloads", "expected").collect()]
    assert got == [("host", min(lost), max(lost) + dt.timedelta(hours=1), 3, 24.0)]


def test_suspect_blocks_join_across_every_edge(spark):
    ranges = spark.createDataFrame([("10.1.1.0", "10.1.1.15", "p", "")], "range_start string, range_end string, provider string, provider_url string")
    bots = [f"10.0.{block}.7" for block in (3, 254, 255)] + ["10.1.0.9", "10.1.1.200", "10.9.0.1", "10.9.2.1"]
    rows = [(f"{ip}-{n}", ip, "curl/1") for ip in bots for n in range(5)]
    rows += rows[:3] + [("l", "10.1.1.3", "curl/1")] + [(f"few-{n}", "10.5.0.1", "curl/1") for n in range(4)]
    rows += [(f"people-{n}", "10.6.0.1", "curl/1" if n % 2 else PLAYER) for n in range(6)] + [("n", None, None), ("m", " 10.7.0.1", "")]
    log = spark.createDataFrame(rows, "eventId string, ipAddress string, userAgent string")
    got = suggest_datacenter_ranges(log, ranges, catalog(spark))
    expected = {("10.0.3.0", "10.0.3.255", 5), ("10.0.254.0", "10.1.1.255", 20), ("10.9.0.0", "10.9.0.255", 5), ("10.9.2.0", "10.9.2.255", 5)}
    assert {(r.range_start, r.range_end, r.requests) for r in got.collect()} == expected
    added = got.select("range_start", "range_end", F.lit("new").alias("provider"), F.lit("").alias("provider_url"))
    assert suggest_datacenter_ranges(log, ranges.union(added), catalog(spark)).count() == 0


def _greedy(counts, patterns):
    """Words by plain search over ``counts`` (agent to requests)."""
    matched = [a for a in counts if any(re.search(p, a) for p in patterns)]
    still = {a: n for a, n in counts.items() if a.strip() and a not in matched}
    words = {w for a in still for w in re.findall(r"[^\W\d_]+", a)}
    usable, out = {w for w in words if not any(w in a for a in matched)}, []
    while len(out) < 20:
        gains = {w: sum(n for a, n in still.items() if w in a) for w in usable}
        best = min(gains, key=lambda w: (-gains[w], w), default=None)
        if best is None or not gains[best]:
            return out
        held = [a for a in still if best in a]
        out.append((len(out) + 1, best, len(held), gains[best]))
        still = {a: n for a, n in still.items() if a not in held}
    return out


def test_proposed_patterns_are_those_of_a_plain_search(spark):
    pick = random.Random(2)
    parts = ["Pod", "PodRadio", "Radio", "Éire", "café", "a", "Cast", "castbox", "1.2", "/", " ", "(", "x86", "Overcast/", "okhttp", "Podcasts"]
    agents = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 5))) for _ in range(300)] + [" ", ""]
    ev = requests(spark, *[("a", agent, utc(1, 1), "e") for agent in agents for _ in range(1 + len(agent) % 3)])
    counts = Counter(r.user_agent for r in ev.collect())
    expected = _greedy(counts, [p for rule in RULES for p in rule[1]])
    assert [tuple(r) for r in suggest_agent_patterns(spark, ev, catalog(spark)).collect()] == expected and len(expected) > 3
    assert suggest_agent_patterns(spark, ev.limit(0), catalog(spark)).count() == 0


@pytest.fixture()
def plays(spark):
    return requests(
        spark, ("a", PLAYER, utc(1, 1), "x/show/1"), ("a", "New/1", utc(1, 1), "x/show/1"), ("b", "New/1", utc(1, 2), "x/show/2"), ("c", "Crawl/1", utc(2, 3), "x/other/1"),
    )


def test_reports_are_restated_where_the_new_list_changes_them(spark, plays, scratch):
    old = catalog(spark)
    new = catalog(spark, [*RULES, (10, ["^New/"], "Newplayer", None, None, None, None), (11, ["^Crawl"], None, None, None, True, None)])
    changes = {(r.report, r.value): (r.before, r.after) for r in restate_reports(spark, plays, old, new, f"{scratch}/new").collect()}
    assert changes == {
        ("apps", "Unknown.Unknown"): (3, 0), ("apps", "Newplayer"): (0, 2), ("episodes", "x/other/1"): (1, 0),
        ("hourly", "2019-07-02T03:00:00+00:00"): (1, 0), ("total", ""): (4, 3),
    }
    assert read_total_text(spark, f"{scratch}/new/count.txt").first().total == 3
    assert {r.value: r["count"] for r in read_report_csv(spark, f"{scratch}/new/apps.csv").collect()} == {"Overcast": 1, "Newplayer": 2}
    assert restate_reports(spark, plays, old, old, f"{scratch}/same").count() == 0


def _arrive(spark, rows, schema, source):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)


def test_providers_are_matched_once_the_day_closed_for_both(spark, scratch):
    at = lambda day, hour: f"2026-03-{day:02}T{hour:02}:00:00Z"
    schema = "id string, encoded_ip string, user_agent string, timestamp string, episode_id string, app string"
    row = lambda i, day, hour: (i, "ip", "ua", at(day, hour), "e", "app")
    rounds = [
        ([row("both", 1, 3), row("both", 1, 2), row("host", 1, 5)], [row("both", 1, 4)]),
        ([row("late", 9, 0)], [row("prefix", 2, 4), row("both", 1, 1)]),
        ([row("later", 20, 0)], [row("slow", 6, 0)]),
        ([], []),
    ]
    for host, prefix in rounds:  # each one starts anew from the checkpoint
        _arrive(spark, host, schema, f"{scratch}/host")
        _arrive(spark, prefix, schema, f"{scratch}/prefix")
        matched = au.matched_provider_stream(*(au.download_file_stream(spark, f"{scratch}/{side}") for side in ("host", "prefix")))
        start_download_stream(matched, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    mar = lambda day, hour: dt.datetime(2026, 3, day, hour)
    assert [r[0] for r in got] == ["both", "host", "prefix"]
    assert got[0] == ("both", mar(1, 0), mar(1, 2), mar(1, 1)) and got[1][3] is None and got[2][2] is None


def test_new_listeners_of_a_show_are_told_once(spark, scratch):
    schema = "encoded_ip string, user_agent string, http_method string, timestamp string, episode_id string, byte_range_start int, byte_range_end int"
    row = lambda ip, day, episode: (ip, PLAYER, "GET", f"2026-03-{day:02}T01:00:00Z", episode, None, None)
    rounds = [
        [row("a", 1, "x/show/2"), row("a", 1, "x/show/1"), row("a", 2, "x/show/1"), row("b", 3, "plain"), row("z", 8, "x/other/1")],
        [row("a", 9, "x/show/3"), row("a", 9, "x/other/1"), row("b", 9, "x/show/3"), row("z", 20, "x/other/1")],
        [row("y", 27, "x/other/1")],
    ]
    for rows in rounds:
        _arrive(spark, rows, schema, f"{scratch}/source")
        own = download_stream(exchange_event_stream(spark, f"{scratch}/source"), catalog(spark))
        au.start_new_listener_stream(own, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    got = {(r.show, r.encoded_ip, r.timestamp.day, r.episode_id) for r in au.read_new_listeners(spark, f"{scratch}/out").collect()}
    assert got == {("show", "a", 1, "x/show/1"), ("other", "z", 8, "x/other/1"), ("other", "a", 9, "x/other/1"), ("show", "b", 9, "x/show/3")}
    assert au.read_new_listeners(spark, f"{scratch}/out").count() == len(got) and os.path.isdir(f"{scratch}/checkpoint")
