"""Look-back lists, pair counts, clusters and app hints on built events."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from podtally.operators import components as cc
from podtally.operators import lookback as lb
from podtally.operators import pairs as pa

from .helpers import catalog, events, utc

FIVE = [
    ("ip", "Overcast/3.0", 0),
    ("ip", "Podcasts/1.0", 1),
    ("ip", "okhttp/3.12", 200),
    ("ip", "Podcasts/1.0", 300),
    ("ip", "AppleCoreMedia/1.0 (iPhone)", 300),
]


def five(spark, bucket_offset=0):
    start = F.lit(utc(22, 12)).cast("timestamp")
    df = spark.createDataFrame([(ip, ua, s) for ip, ua, s in FIVE], "encoded_ip string, user_agent string, s long")
    return df.select(
        "encoded_ip", "user_agent", F.lit("GET").alias("http_method"),
        F.timestamp_seconds(F.unix_seconds(start) + F.col("s") + F.lit(bucket_offset)).alias("timestamp"),
        F.lit("e").alias("episode_id"), F.lit(None).cast("long").alias("byte_range_start"),
        F.lit(None).cast("long").alias("byte_range_end"),
    )


def test_lookback_edges(spark):
    for shift in (0, 3_600 - 150, 3_600 - 299):  # also across a bucket boundary
        got = lb.user_agent_lookback(five(spark, shift)).collect()
        lists = sorted(((r.timestamp, r.user_agent), [(e.user_agent, e.unix) for e in r.ip_user_agents]) for r in got)
        t0 = min(r.timestamp for r in got)
        rel = {(int((ts - t0).total_seconds()), ua): [(u, x - int(t0.timestamp())) for u, x in lst]
               for (ts, ua), lst in lists}
        assert rel[(0, "Overcast/3.0")] == []
        assert rel[(1, "Podcasts/1.0")] == [("Overcast/3.0", 0)]
        assert rel[(200, "okhttp/3.12")] == [("Podcasts/1.0", 1), ("Overcast/3.0", 0)]
        assert rel[(300, "Podcasts/1.0")] == []
        assert rel[(300, "AppleCoreMedia/1.0 (iPhone)")] == [("Podcasts/1.0", 1)]


def test_lookback_matches_brute_force_across_buckets(spark):
    import datetime as dt
    import random

    rng = random.Random(11)
    agents = ["Overcast/3.0", "Podcasts/1.0", "okhttp/3.12", "AppleCoreMedia/1.0 (iPhone)", "Pocket Casts", "X/1"]
    boundary = 1_700_002_800  # a whole hour in Unix seconds
    rows = []
    for _ in range(400):
        second = boundary + rng.choice([0, 3_600]) + rng.randint(-700, 700)
        rows.append((rng.choice(["a", "b"]), rng.choice(agents), "GET",
                     dt.datetime.fromtimestamp(second, dt.timezone.utc), "e1", None, None))
    rows += rows[:30]  # repeated rows
    got = sorted(
        (r.encoded_ip, r.user_agent, int(r.timestamp.timestamp()), tuple((x.user_agent, x.unix) for x in r.ip_user_agents))
        for r in lb.user_agent_lookback(events(spark, rows)).collect()
    )
    plain = [(ip, ua, int(ts.timestamp())) for ip, ua, _, ts, *_ in rows]
    expected = []
    for ip, ua, t in plain:
        seen = sorted(((u, other) for ip2, other, u in plain
                       if ip2 == ip and other != ua and t - 300 < u < t
                       and "okhttp" not in other and "AppleCoreMedia" not in other), reverse=True)
        expected.append((ip, ua, t, tuple((other, u) for u, other in seen)))
    assert got == sorted(expected)


def test_pairs_count_event_pairs(spark):
    got = {(r.user_agent_a, r.user_agent_b): r.pairs for r in pa.user_agent_pairs(five(spark)).collect()}
    assert len(got) == 12
    for (a, b), n in got.items():
        assert got[(b, a)] == n and a != b
        assert n == (2 if "Podcasts/1.0" in (a, b) else 1)


def brute_pairs(rows):
    out = {}
    by_ip = {}
    for ip, ua in rows:
        by_ip.setdefault(ip, []).append(ua)
    for uas in by_ip.values():
        for a, b in itertools.product(uas, uas):
            if a != b:
                out[(a, b)] = out.get((a, b), 0) + 1
    return out


def test_pairs_with_a_heavy_address_match_brute_force(spark):
    rows = [("hot", f"agent-{i % 37}") for i in range(400)] + [("cold", "agent-1"), ("cold", "agent-2"), ("cold", "agent-2")]
    df = spark.createDataFrame(rows, "encoded_ip string, user_agent string")
    got = {(r.user_agent_a, r.user_agent_b): r.pairs for r in pa.user_agent_pairs(df, chunk_agents=4).collect()}
    assert got == brute_pairs(rows)


def test_top_pairs_ranking(spark):
    rows = [("a", "x"), ("a", "y"), ("a", "y"), ("b", "x"), ("b", "z"), ("c", "w"), ("c", "v")]
    df = spark.createDataFrame(rows, "encoded_ip string, user_agent string")
    top = pa.top_user_agent_pairs(pa.user_agent_pairs(df), k=2).collect()
    assert [(r.rank, r.user_agent_a, r.user_agent_b, r.pairs) for r in top] == [(1, "x", "y", 2), (2, "v", "w", 1)]


def brute_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ip, ua in rows:
        parent[find(("ua", ua))] = find(("ip", ip))
    groups = {}
    for ip, ua in rows:
        groups.setdefault(find(("ua", ua)), set()).add(ua)
    return {ua: (min(g), len(g)) for g in groups.values() for ua in g}


def test_components_match_union_find(spark):
    rows = [("i1", "b"), ("i1", "c"), ("i2", "c"), ("i2", "d"), ("i3", "z"), ("i4", "y"), ("i4", "z"),
            ("i5", "q"), ("i6", "e"), ("i7", "e"), ("i7", "a")] + [(f"c{i}", f"n{i}") for i in range(6)] + \
           [(f"c{i}", f"n{i + 1}") for i in range(5)]
    df = spark.createDataFrame(rows, "encoded_ip string, user_agent string")
    got = {r.user_agent: (r.component, r.component_agents) for r in cc.ua_ip_components(df).collect()}
    assert got == brute_components(rows)


def test_long_chains_converge_in_few_rounds(spark):
    import random

    ascending = [f"n{i:04d}" for i in range(600)]
    shuffled = [f"m{i:04d}" for i in range(400)]
    random.Random(3).shuffle(shuffled)
    rows = []
    for chain, tag in ((ascending, "a"), (shuffled, "s")):
        rows += [(f"{tag}{i}", chain[i]) for i in range(len(chain))]
        rows += [(f"{tag}{i}", chain[i + 1]) for i in range(len(chain) - 1)]
    df = spark.createDataFrame(rows, "encoded_ip string, user_agent string")
    got = {r.user_agent: (r.component, r.component_agents) for r in cc.ua_ip_components(df, max_rounds=25).collect()}
    assert got == brute_components(rows)


def test_app_hints(spark):
    cat = catalog(spark)
    ev = events(spark, [
        ("ip", "Overcast/3.0", "GET", utc(22, 12, 0, 0), "e", None, None),
        ("ip", "Podcasts/1.0", "GET", utc(22, 12, 0, 10), "e", None, None),
        ("ip", "Aardvark/1", "GET", utc(22, 12, 0, 10), "e", None, None),
        ("ip", "AppleCoreMedia/1.0 (iPhone)", "GET", utc(22, 12, 0, 30), "e", None, None),
        ("ip2", "okhttp/3.12", "GET", utc(22, 12), "e", None, None),
    ])
    from podtally.operators.downloads import downloads

    got = {r.user_agent: (r.hint_user_agent, r.hint_app, r.app)
           for r in lb.lookback_app_hints(downloads(ev, cat), ev, cat).collect()}
    assert got == {"AppleCoreMedia/1.0 (iPhone)": ("Aardvark/1", "Unknown.Unknown", "phone.ios"),
                   "okhttp/3.12": (None, None, "Unknown.Unknown")}
