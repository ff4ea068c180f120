"""Column expressions: names, addresses, times, numbers and hashes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podtally.functions.keys import download_id, pseudonym
from podtally.functions.netaddr import with_ipv4_number
from podtally.functions.numbers import whole_number, whole_number_invalid
from podtally.functions.text import snake_case, strip_whitespace
from podtally.functions.times import hour_label, parse_instant, rfc3339_utc


@pytest.mark.parametrize(
    "name, snake",
    [
        ("IPAddress", "ip_address"),
        ("HTTPMethod", "http_method"),
        ("enclosureURL", "enclosure_url"),
        ("encodedIP", "encoded_ip"),
        ("RequestID", "request_id"),
        ("byteRangeStart", "byte_range_start"),
        ("User-Agent", "user-_agent"),
        ("timestamp", "timestamp"),
        ("ip2Address", "ip2_address"),
    ],
)
def test_snake_case(name, snake):
    assert snake_case(name) == snake


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_whitespace_removes_tabs_and_line_breaks(spark):
    assert one(spark, strip_whitespace(F.col("v")), "\t GET\n") == "GET"
    assert one(spark, strip_whitespace(F.col("v")), " a b \r\x0b\x0c") == "a b"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-07-22T18:00:00-05:00", dt.datetime(2019, 7, 22, 23, 0, 0)),
        ("2019-07-22T22:59:59.987816949Z", dt.datetime(2019, 7, 22, 22, 59, 59, 987816)),
        ("1563836399", dt.datetime(2019, 7, 22, 22, 59, 59)),
        ("2019-07-22", dt.datetime(2019, 7, 22)),
        ("2019-07-22T10:00:00", dt.datetime(2019, 7, 22, 10)),
        (" 2019-07-22T10:00:00.5+02:00\n", dt.datetime(2019, 7, 22, 8, 0, 0, 500000)),
        ("2019", dt.datetime(1970, 1, 1, 0, 33, 39)),
        ("garbage", None),
        ("T18:00:00", None),
        ("2019-13-01T00:00:00Z", None),
        ("2019-07-22T99:00:00Z", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    assert one(spark, parse_instant(F.col("v")), text) == expected


def test_offset_and_utc_forms_agree(spark):
    df = spark.createDataFrame([("2026-03-01T01:30:00+01:30",), ("2026-03-01T00:00:00Z",)], "v string")
    a, b = [r[0] for r in df.select(parse_instant(F.col("v"))).collect()]
    assert a == b


def test_rfc3339_text(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 7, 22, 23, 0, 0),), (dt.datetime(2019, 7, 22, 23, 0, 0, 5),)], "t timestamp")
    assert [r[0] for r in df.select(rfc3339_utc(F.col("t"))).collect()] == [
        "2019-07-22T23:00:00+00:00",
        "2019-07-22T23:00:00.000005+00:00",
    ]
    assert df.select(hour_label(F.col("t"))).first()[0] == "2019-07-22T23:00:00+00:00"


@pytest.mark.parametrize(
    "text, value, invalid",
    [(" 12 ", 12, False), ("", None, False), ("-3", -3, False), ("12.9", None, True), ("12.0", None, True),
     ("n/a", None, True), ("  ", None, True), ("99999999999999999999", None, True)],
)
def test_whole_numbers(spark, text, value, invalid):
    assert one(spark, whole_number(F.col("v")), text) == value
    assert one(spark, whole_number_invalid(F.col("v")), text) == invalid


def test_pseudonym_matches_known_hash(spark):
    assert one(spark, pseudonym(F.col("v"), "test"), "1.2.3.4") == "1d3c0a247cf9bab5dbcfa1836cada43f"
    assert one(spark, pseudonym(F.col("v"), "test"), "") is None
    assert one(spark, pseudonym(F.col("v"), "test"), " 1.2.3.4") != one(spark, pseudonym(F.col("v"), "test"), "1.2.3.4")


def test_download_id(spark):
    df = spark.createDataFrame([("a", "Overcast/3.0", "e1")], "i string, u string, e string")
    assert df.select(download_id(F.col("i"), F.col("u"), F.col("e"))).first()[0] == "67eee1e9b9243300245457068bc03edf"


@pytest.mark.parametrize(
    "text, number",
    [("3.120.0.0", 3 * 2**24 + 120 * 2**16), ("255.255.255.255", 2**32 - 1), ("0.0.0.0", 0),
     ("01.2.3.4", None), ("1.2.3.256", None), (" 1.2.3.4", None), ("1.2.3", None), ("2001:db8::1", None),
     ("test", None), ("", None), (None, None)],
)
def test_ipv4_numbers(spark, text, number):
    df = with_ipv4_number(spark.createDataFrame([(text,)], "ip string"), "ip", "n")
    assert df.first()["n"] == number
