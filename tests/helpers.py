"""Small helpers for building test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from podtally.operators.agents import AgentCatalog

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_pos", T.IntegerType()),
        T.StructField("user_agents", T.ArrayType(T.StringType())),
        T.StructField("app", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

# A small ordered catalog: blank agents, a system player, a browser rule that
# precedes a crawler also carrying "Chrome/", generic libraries and apps.
RULES = [
    (0, [r"^\s*$"], None, None, None, True, None),
    (1, ["^Dalvik/"], None, None, "android", False, None),
    (2, ["^Mozilla.*Chrome/"], "Google Chrome", None, None, False, None),
    (3, [r"^AppleCoreMedia/1\..*iPhone"], None, "phone", "ios", False, None),
    (4, ["okhttp"], None, None, None, False, None),
    (5, ["^Overcast/"], "Overcast", "phone", "ios", False, None),
    (6, ["^Podcasts/"], "Apple Podcasts", None, None, False, None),
    (7, ["^Spotify/.+Android"], "Spotify", "phone", "android", False, None),
    (8, ["^curl"], None, None, None, True, None),
    (9, ["Googlebot"], None, None, None, True, None),
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("encoded_ip", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("http_method", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("episode_id", T.StringType()),
        T.StructField("byte_range_start", T.LongType()),
        T.StructField("byte_range_end", T.LongType()),
    ]
)


def rules(spark: SparkSession, rows=RULES) -> DataFrame:
    return spark.createDataFrame(rows, RULES_SCHEMA)


def catalog(spark: SparkSession, rows=RULES) -> AgentCatalog:
    return AgentCatalog.from_rules(rules(spark, rows))


def utc(day: int, hh: int, mm: int = 0, ss: int = 0, month: int = 7, year: int = 2019) -> dt.datetime:
    return dt.datetime(year, month, day, hh, mm, ss)


def events(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA)
