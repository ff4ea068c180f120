"""Datacenter denylist and raw-log preparation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podtally.operators import denylist as dn
from podtally.operators.prepare import MissingFieldError, normalize_columns, prepare_log, resolve_columns

RANGES = [
    ("3.120.0.0", "3.123.255.255", "Cloud A", "u"),
    ("3.121.0.0", "3.121.0.9", "Cloud B", "u"),
    ("3.121.0.5", "3.121.0.5", "Cloud B", "u"),
    ("3.121.0.5", "3.121.0.5", "Cloud B", "u"),
    ("10.0.0.9", "10.0.0.1", "Reversed", "u"),
    ("bad", "10.0.0.1", "Broken", "u"),
]


@pytest.fixture(scope="module")
def ranges(spark):
    return spark.createDataFrame(RANGES, "range_start string, range_end string, provider string, provider_url string")


def test_denylist_bounds_and_neighbours(spark, ranges):
    addresses = ["3.120.0.0", "3.123.255.255", "3.119.255.255", "3.124.0.0", "3.121.0.5", "10.0.0.5",
                 "test", "", None, " 3.120.0.1", "2001:db8::1", "3.120.0.1"]
    df = spark.createDataFrame([(a,) for a in addresses], "ip string")
    kept = {r.ip for r in dn.filter_ip_denylist(df, ranges, "ip").collect()}
    assert kept == {"3.119.255.255", "3.124.0.0", "10.0.0.5", "test", "", None, " 3.120.0.1", "2001:db8::1"}


def test_repeated_ranges_change_nothing(spark, ranges):
    df = spark.createDataFrame([("3.121.0.5",), ("3.121.0.5",), ("9.9.9.9",)], "ip string")
    doubled = ranges.unionByName(ranges)
    assert dn.filter_ip_denylist(df, doubled, "ip").count() == 1
    flagged = dn.denylisted_flag(df, doubled, "ip").collect()
    assert len(flagged) == 3 and sum(r.denylisted for r in flagged) == 2


def test_hits_per_provider(spark, ranges):
    df = spark.createDataFrame([("3.121.0.5",), ("3.121.0.5",), ("3.120.0.1",), ("9.9.9.9",)], "ipAddress string")
    hits = {r.provider: (r.rows, r.distinct_ips) for r in dn.denylist_hits_by_provider(df, ranges).collect()}
    assert hits == {"Cloud A": (3, 2), "Cloud B": (2, 1)}


def test_overlapping_ranges(spark, ranges):
    got = {(r.range_start, r.range_end, r.provider): (r.copies, r.overlaps)
           for r in dn.overlapping_ip_ranges(ranges).collect()}
    assert got == {
        ("3.120.0.0", "3.123.255.255", "Cloud A"): (1, 2),
        ("3.121.0.0", "3.121.0.9", "Cloud B"): (1, 2),
        ("3.121.0.5", "3.121.0.5", "Cloud B"): (2, 2),
    }


def test_overlap_counts_match_brute_force(spark):
    rows = [
        ("1.0.0.0", "1.0.0.9", "A"),
        ("1.0.0.9", "1.0.0.20", "B"),      # touches the first at one address
        ("1.0.0.21", "1.0.0.30", "A"),     # adjacent to the second, no overlap
        ("1.0.0.21", "1.0.0.30", None),    # same numbers, no provider
        ("1.0.0.21", "1.0.0.30", None),
        ("0.255.0.0", "2.0.0.0", "C"),     # spans many /16 buckets, covers all above
        ("5.5.5.5", "5.5.5.5", "D"),
        ("5.5.5.6", "5.5.5.4", "D"),       # start above end: left out
        ("x", "5.5.5.5", "D"),             # not an address: left out
        ("255.255.255.255", "255.255.255.255", "E"),
    ]
    df = spark.createDataFrame(rows, "range_start string, range_end string, provider string")

    def number(text):
        return sum(int(part) << shift for part, shift in zip(text.split("."), (24, 16, 8, 0)))

    valid = [r for r in rows if r[0] != "x" and number(r[0]) <= number(r[1])]
    distinct = set(valid)
    expected = {}
    for a in distinct:
        overlaps = sum(1 for b in distinct
                       if b != a and number(b[0]) <= number(a[1]) and number(b[1]) >= number(a[0]))
        if valid.count(a) > 1 or overlaps:
            expected[a] = (valid.count(a), overlaps)
    got = {(r.range_start, r.range_end, r.provider): (r.copies, r.overlaps)
           for r in dn.overlapping_ip_ranges(df).collect()}
    assert got == expected
    assert got[("0.255.0.0", "2.0.0.0", "C")] == (1, 4)
    plan = dn.overlapping_ip_ranges(df)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_denylist_plan_is_an_equi_join(spark, ranges, scratch):
    df = spark.createDataFrame([("3.121.0.5",)], "ip string")
    ranges.write.parquet(f"{scratch}/ranges")  # Spark knows a list's size from its files
    listed = spark.read.parquet(f"{scratch}/ranges")
    plan = dn.filter_ip_denylist(df, listed, "ip")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_column_resolution():
    fields = resolve_columns(["IPAddress", "UserAgent", "HTTPMethod", "Timestamp", "EnclosureURL",
                              "ByteRangeStart", "ByteRangeEnd", "StatusCode"])
    assert fields == {"ip": ["IPAddress"], "user_agent": ["UserAgent"], "http_method": ["HTTPMethod"],
                      "timestamp": ["Timestamp"], "episode_id": ["EnclosureURL"],
                      "byte_range_start": ["ByteRangeStart"], "byte_range_end": ["ByteRangeEnd"]}
    with pytest.raises(MissingFieldError):
        resolve_columns(["IPAddress", "UserAgent", "HTTPMethod", "Timestamp", "ByteRangeStart", "ByteRangeEnd"])
    aliased = resolve_columns(["ip", "User-Agent", "method", "when", "url", "s", "e"],
                              {"User-Agent": "user_agent", "when": "timestamp", "url": "episode_id",
                               "s": "byte_range_start", "e": "byte_range_end"})
    assert aliased["user_agent"] == ["User-Agent"]


def test_missing_field_fails_before_reading(spark):
    # The raising row would fail the job if any row were read.
    df = spark.range(1).select(F.raise_error(F.lit("read")).cast("string").alias("IPAddress"),
                               F.lit("x").alias("UserAgent"))
    with pytest.raises(MissingFieldError):
        normalize_columns(df)


# Raw rows in the access-log shape, made up for the test.
RAW = [
    # ip, agent, method, started, url, start, end
    ("1.2.3.4", " Overcast/3.0\t", "GET\n", "2019-07-22T22:59:59.987816949Z", "https://x.example/e1.mp3 ", 1212416, 1228799),
    ("10.0.0.1.1", "AppleCoreMedia/1.0 (iPod)", "GET", "2019-07-22T22:59:59Z", "e1", 0, 1),
    ("2001:db8::1", None, "get", "1563836399", "e1", None, None),
    ("3.120.0.7", "x", "GET", "garbage", "e1", None, None),
    ("", "x", "GET", "2019-07-22", "e1", None, None),
    ("5.5.5.5", "x", "  ", "2019-07-22", "e1", None, None),
    ("5.5.5.5", "x", "GET", "T18:00:00", "e1", None, None),
    ("5.5.5.5", "x", "GET", "2019-07-22", "\t", None, None),
    ("5.5.5.5", "x", "GET", "2019-07-22", "e1", 2**32, None),
    ("5.5.5.5", "x", "GET", "2019-07-22", "e1", 0, -(2**31) - 1),
]
RAW_SCHEMA = ("ipAddress string, userAgent string, method string, startedAt string, enclosureUrl string, "
              "byteRangeStart bigint, byteRangeEnd bigint")


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA).withColumn("eventId", F.monotonically_increasing_id().cast("string"))


def test_prepare_access_shape(spark, raw, ranges):
    out = prepare_log(raw, ranges, "test", aliases={"startedAt": "timestamp"}, keep={"eventId": "event_id"})
    events = out.events.collect()
    assert [f.name for f in out.events.schema.fields] == [
        "encoded_ip", "user_agent", "http_method", "timestamp", "episode_id", "byte_range_start", "byte_range_end"]
    assert len(events) == 3
    first = [e for e in events if e.byte_range_start == 1212416][0]
    assert first.encoded_ip == "1d3c0a247cf9bab5dbcfa1836cada43f"
    assert (first.user_agent, first.http_method, first.episode_id) == ("Overcast/3.0", "GET", "https://x.example/e1.mp3")
    assert first.timestamp == dt.datetime(2019, 7, 22, 22, 59, 59, 987816)
    ipv6 = [e for e in events if e.http_method == "get"][0]
    assert ipv6.user_agent == "" and ipv6.timestamp == dt.datetime(2019, 7, 22, 22, 59, 59)
    reasons = sorted(r.reason for r in out.rejected.collect())
    assert reasons == sorted(["ip", "http_method", "timestamp", "episode_id", "byte_range_start", "byte_range_end"])
    assert "ip" not in out.rejected.columns and "ipAddress" not in out.rejected.columns


def test_denylisted_row_with_bad_time_is_dropped_without_error(spark, ranges):
    row = spark.createDataFrame([("3.120.0.7", "x", "GET", "garbage", "e1", None, None)], RAW_SCHEMA)
    strict = prepare_log(row, ranges, "test", aliases={"startedAt": "timestamp"}, quarantine=False)
    assert strict.events.count() == 0


def test_strict_prepare_fails_on_invalid_rows(spark, raw, ranges):
    strict = prepare_log(raw, ranges, "test", aliases={"startedAt": "timestamp"}, quarantine=False)
    with pytest.raises(Exception, match="invalid log row"):
        strict.events.collect()


def test_no_choice_of_columns_avoids_the_strict_check(spark, raw, ranges):
    strict = prepare_log(raw, ranges, "test", aliases={"startedAt": "timestamp"}, quarantine=False)
    for job in (strict.events.count, strict.events.select("episode_id").collect):
        with pytest.raises(Exception, match="invalid log row"):
            job()


def test_an_address_that_ends_in_a_line_break_is_no_address(spark, ranges):
    logs = spark.createDataFrame([("3.120.0.7",), ("3.120.0.7\n",)], "ip string")
    assert [r.ip for r in dn.filter_ip_denylist(logs, ranges, "ip").collect()] == ["3.120.0.7\n"]


def test_text_byte_ranges(spark, ranges):
    rows = [("1.1.1.1", "a", "GET", "2019-07-22", "e", " 12 ", ""), ("1.1.1.1", "a", "GET", "2019-07-22", "e", "12.9", "1"),
            ("1.1.1.1", "a", "GET", "2019-07-22", "e", "0", "n/a")]
    df = spark.createDataFrame(rows, "IPAddress string, UserAgent string, HTTPMethod string, Timestamp string, "
                               "EnclosureURL string, ByteRangeStart string, ByteRangeEnd string")
    out = prepare_log(df, ranges, "test")
    assert [(e.byte_range_start, e.byte_range_end) for e in out.events.collect()] == [(12, None)]
    assert sorted(r.reason for r in out.rejected.collect()) == ["byte_range_end", "byte_range_start"]
