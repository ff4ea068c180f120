"""User-agent labelling: rule order, blank agents, defaults and long
catalogs."""

from __future__ import annotations

from pyspark.sql import functions as F

from podtally.operators import agents as ag
from podtally.operators.agents import AgentCatalog
from podtally.sources.catalogs import load_ua_rules

from .helpers import RULES, catalog, rules

AGENTS = [
    "Mozilla/5.0 Chrome/75.0 Googlebot/2.1",
    "Googlebot/2.1",
    "AppleCoreMedia/1.0 (iPhone)",
    "Dalvik/2.1",
    "okhttp/3.12",
    "NewPlayer/0.1",
    "",
    " \t",
    "curl/7.64",
    "Spotify/8.5 Android/28",
]


def labels(spark, cat, agents=AGENTS):
    df = spark.createDataFrame([(a,) for a in agents], "user_agent string")
    return {r.user_agent: r for r in cat.with_labels(df).collect()}


def test_first_match_wins(spark):
    got = labels(spark, catalog(spark))
    assert got["Mozilla/5.0 Chrome/75.0 Googlebot/2.1"].app == "Google Chrome"
    assert not got["Mozilla/5.0 Chrome/75.0 Googlebot/2.1"].bot
    assert got["Googlebot/2.1"].bot
    assert got["AppleCoreMedia/1.0 (iPhone)"].app_label == "phone.ios"
    assert got["Dalvik/2.1"].app_label == "Unknown.android"
    assert got["Spotify/8.5 Android/28"].app == "Spotify"


def test_blank_and_unmatched_agents(spark):
    got = labels(spark, catalog(spark))
    for blank in ("", " \t"):
        assert got[blank].bot and got[blank].app == "Unknown"
    new = got["NewPlayer/0.1"]
    assert (new.app, new.device, new.os, new.bot, new.app_label) == ("Unknown", "Unknown", "Unknown", False, "Unknown.Unknown")
    assert got["okhttp/3.12"].app_label == "Unknown.Unknown" and not got["okhttp/3.12"].bot


def test_rule_without_attributes_still_ends_the_search(spark):
    rows = [(0, ["^Quiet/"], None, None, None, None, None), (1, ["Quiet"], "Loud", None, None, True, None)]
    got = labels(spark, catalog(spark, rows), ["Quiet/1.0", "xQuiet"])
    assert got["Quiet/1.0"].app == "Unknown" and not got["Quiet/1.0"].bot
    assert got["xQuiet"].bot


def test_patterns_are_case_sensitive_and_unanchored(spark):
    rows = [(0, ["bot"], None, None, None, True, None), (1, ["Fjörd"], "Fjörd", None, None, False, None)]
    got = labels(spark, catalog(spark, rows), ["Robot", "ROBOT", "xFjördx"])
    assert got["Robot"].bot and not got["ROBOT"].bot
    assert got["xFjördx"].app == "Fjörd"


def test_a_catalog_of_many_cases_gives_the_same_labels(spark):
    events = spark.createDataFrame([(a,) for a in AGENTS * 2], "user_agent string")
    whole, parts = catalog(spark), AgentCatalog.from_rules(rules(spark), per_case=2)
    assert labels(spark, parts) == labels(spark, whole)
    for job in (ag.rule_hits, ag.shadowed_rules, ag.filter_bots):
        assert sorted(job(events, parts).collect()) == sorted(job(events, whole).collect())


def test_load_ua_rules_numbers_patterns_in_order(spark):
    rows = [(1, ["b", None, "c"], "B", None, None, None, None), (0, ["a"], None, None, None, True, None),
            (2, [], "E", None, None, None, None), (3, None, "N", None, None, None, None)]
    flat = load_ua_rules(rules(spark, rows)).orderBy("priority").collect()
    assert [(r.priority, r.rule_pos, r.pattern) for r in flat] == [(0, 0, "a"), (1, 1, "b"), (2, 1, "c")]
    assert flat[1].device == "Unknown" and flat[0].bot and not flat[1].bot


def test_filter_bots_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([("curl/1", 1), ("Overcast/1", 2), ("Overcast/1", 2), (None, 3)], "user_agent string, n int")
    kept = ag.filter_bots(df, catalog(spark))
    assert kept.columns == ["user_agent", "n"]
    assert sorted(r.n for r in kept.collect()) == [2, 2]


def test_shadowed_and_hits(spark):
    rows = [(0, ["^Pod"], "Pod", None, None, None, None), (1, ["^Podcasts/", "casts"], "Casts", None, None, None, None)]
    df = spark.createDataFrame([("Podcasts/1",), ("Podcasts/1",), ("xcasts",), ("",)], "user_agent string")
    cat = catalog(spark, rows)
    shadowed = {(r.rule_pos, r.pattern_pos, r.agents_matched) for r in ag.shadowed_rules(df, cat).collect()}
    assert shadowed == {(1, 0, 1)}
    hits = {r.rule_pos: (r.agents, r.events) for r in ag.rule_hits(df, cat).collect()}
    assert hits == {0: (1, 2), 1: (1, 1)}


def test_all_rules_compile_for_spark(spark):
    assert len(RULES) == catalog(spark).table.count()
    assert catalog(spark).with_labels(spark.range(1).select(F.lit("x").alias("user_agent"))).count() == 1
