"""Download counting on hand-built events: the acceptance rule, day windows,
earliest timestamps, app labels, rejected groups and the report laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podtally.operators import downloads as dl
from podtally.operators import reports as rp

from .helpers import catalog, events, utc

OVERCAST = "Overcast/3.0"
IPHONE = "AppleCoreMedia/1.0 (iPhone)"
PODCASTS = "Podcasts/1.0"

# (address, agent, method, time, episode, start, end)
GOLDEN = [
    ("a", OVERCAST, "GET", utc(22, 10, 5), "e1", None, None),      # download
    ("a", OVERCAST, "GET", utc(22, 15), "e1", None, None),         # same group as the first
    ("a", OVERCAST, "GET", utc(22, 10, 6), "e2", 0, 0),            # another episode: download
    ("a", OVERCAST, "GET", utc(23, 0), "e1", None, None),          # next day: download
    ("b", IPHONE, "GET", utc(22, 10, 59, 59), "e1", 0, 1),         # probe, gives the group its time
    ("b", IPHONE, "get", utc(22, 11, 0, 1), "e1", 0, 5000),        # download in hour 10
    ("c", PODCASTS, "GET", utc(22, 12), "e1", 0, 1),               # only a probe: no_bytes
    ("d", PODCASTS, "HEAD", utc(22, 12), "e1", None, None),        # no GET: no_get
    ("e", PODCASTS, "HEAD", utc(22, 8, 30), "e2", None, None),     # HEAD gives the time
    ("e", PODCASTS, "GET", utc(22, 9, 30), "e2", 0, None),         # download in hour 08
    ("f", PODCASTS, "GET", utc(22, 12), "e1", 500, 500),           # empty range: no_bytes
    ("g", "curl/7.64", "GET", utc(22, 12), "e1", None, None),      # bot
    ("h", "", "GET", utc(22, 12), "e1", None, None),               # blank agent: bot
    ("i", "NewPlayer/0.1", "GET", utc(22, 12), "e1", 900, 100),    # reversed range: download
    ("j", "Mozilla/5.0 Chrome/75.0 Googlebot/2.1", "GET", utc(22, 12, 30), "e2", None, None),  # browser rule wins
    ("k", "Dalvik/2.1", "GET", utc(22, 13), "e1", 1000, None),     # open-ended range: download
]


@pytest.fixture(scope="module")
def golden(spark):
    return events(spark, GOLDEN)


@pytest.fixture(scope="module")
def cat(spark):
    return catalog(spark)


def test_golden_downloads(golden, cat):
    rows = dl.downloads(golden, cat).collect()
    assert len(rows) == 8
    by_key = {(r.encoded_ip, r.episode_id, r.window_start.day): r for r in rows}
    assert by_key[("b", "e1", 22)].timestamp == utc(22, 10, 59, 59)
    assert by_key[("e", "e2", 22)].timestamp == utc(22, 8, 30)
    assert by_key[("a", "e1", 22)].timestamp == utc(22, 10, 5)
    assert by_key[("a", "e1", 22)].id == by_key[("a", "e1", 23)].id == "67eee1e9b9243300245457068bc03edf"
    assert by_key[("j", "e2", 22)].app == "Google Chrome"


def test_golden_reports(golden, cat):
    downloads = dl.downloads(golden, cat)
    episodes = {r.episode_id: r.downloads for r in rp.downloads_by_episode(downloads).collect()}
    assert episodes == {"e1": 5, "e2": 3}
    apps = {r.app: r.downloads for r in rp.downloads_by_app(downloads).collect()}
    assert apps == {
        "Overcast": 3, "Apple Podcasts": 1, "Google Chrome": 1, "phone.ios": 1,
        "Unknown.android": 1, "Unknown.Unknown": 1,
    }
    hours = {r.hour: r.downloads for r in rp.downloads_by_hour(downloads).collect()}
    assert hours == {utc(22, 8): 1, utc(22, 10): 3, utc(22, 12): 2, utc(22, 13): 1, utc(23, 0): 1}
    assert rp.total_downloads(downloads).first()[0] == 8


def test_offset_moves_the_day_boundary(golden, cat):
    rows = dl.downloads(golden, cat, offset_seconds=3600).collect()
    assert len(rows) == 7
    assert {r.window_start for r in rows} == {dt.datetime(2019, 7, 22, 1)}


def test_rejected_groups_and_their_reasons(golden, cat):
    rejected = {(r.encoded_ip, r.reason, r.events) for r in dl.rejected_groups(golden, cat).collect()}
    assert rejected == {("c", "no_bytes", 1), ("d", "no_get", 1), ("f", "no_bytes", 1)}


def test_rejected_groups_by_app(spark, golden, cat):
    extra = events(spark, [
        ("c2", PODCASTS + " extra", "GET", utc(22, 12), "e1", 0, 1),
        ("c3", OVERCAST, "HEAD", utc(22, 12), "e1", None, None),
        ("c3", OVERCAST, "HEAD", utc(22, 12, 1), "e1", None, None),
    ])
    got = {(r.app, r.reason): (r.groups, r.events, r.user_agents)
           for r in dl.rejected_groups_by_app(golden.unionByName(extra), cat).collect()}
    assert got == {("Apple Podcasts", "no_bytes"): (3, 3, 2), ("Apple Podcasts", "no_get"): (1, 1, 1),
                   ("Overcast", "no_get"): (1, 2, 1)}


@pytest.mark.parametrize(
    "start, end, accepted",
    [(None, None, True), (0, 0, True), (0, None, True), (None, 0, True), (5, 1, False), (0, 1, False),
     (7, 7, False), (0, 100, True), (100, 3, True), (1000, None, True), (None, 1000, True)],
)
def test_acceptance_rule_for_a_lone_get(spark, cat, start, end, accepted):
    ev = events(spark, [("x", OVERCAST, "GET", utc(22, 12), "e1", start, end)])
    assert (dl.downloads(ev, cat).count() == 1) is accepted


def test_unusable_events_are_skipped(spark, cat):
    ev = events(spark, [
        (None, OVERCAST, "GET", utc(22, 12), "e1", None, None),
        ("x", OVERCAST, "GET", utc(22, 12), None, None, None),
        ("x", OVERCAST, "GET", None, "e1", None, None),
        ("x", None, "GET", utc(22, 12), "e1", None, None),  # null agent is blank: a bot
    ])
    assert dl.downloads(ev, cat).count() == 0
    assert rp.total_downloads(dl.downloads(ev, cat)).first()[0] == 0


def test_repeats_and_order_change_nothing(golden, cat):
    cols = ["id", "encoded_ip", "user_agent", "episode_id", "timestamp", "window_start", "app"]
    base = dl.downloads(golden, cat).select(cols)
    shuffled = golden.unionByName(golden).orderBy(F.rand(7)).repartition(5)
    again = dl.downloads(shuffled, cat).select(cols)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_verdicts_partition_all_groups(golden, cat):
    groups = dl.event_groups(golden)
    kept = cat.drop_bots(groups)
    verdicts = dl.group_verdicts_by_day(golden, cat).agg(F.sum("groups")).first()[0]
    assert verdicts == kept.count()
    accepted = dl.group_verdicts_by_day(golden, cat).where("verdict = 'accepted'").agg(F.sum("groups")).first()[0]
    assert accepted == dl.downloads(golden, cat).count()


def test_reports_sum_to_the_total(spark, sf001):
    from podtally.plans.inputs import Inputs

    src = Inputs(spark, sf001)
    downloads = dl.downloads(src.prepared_events, src.catalog).cache()
    total = rp.total_downloads(downloads).first()[0]
    for report in (rp.downloads_by_hour, rp.downloads_by_episode, rp.downloads_by_app, rp.downloads_by_day,
                   rp.downloads_by_user_agent, rp.downloads_by_episode_day, rp.downloads_by_app_day):
        assert report(downloads).agg(F.sum("downloads")).first()[0] == total
    downloads.unpersist()
