"""Schemas of the tables podtally reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a prepared event (the exchange format between hosts and counters).
EVENT_FIELDS = [
    "encoded_ip",
    "user_agent",
    "http_method",
    "timestamp",
    "episode_id",
    "byte_range_start",
    "byte_range_end",
]

# Exchange event files: times as RFC 3339 text, byte ranges as 32-bit ints.
EXCHANGE_EVENT = T.StructType(
    [
        T.StructField("encoded_ip", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("http_method", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("episode_id", T.StringType()),
        T.StructField("byte_range_start", T.IntegerType()),
        T.StructField("byte_range_end", T.IntegerType()),
    ]
)

# Prepared events inside a job: times as instants, byte ranges as longs.
EVENT = T.StructType(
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

# One counted download.
DOWNLOAD_COLUMNS = ["id", "encoded_ip", "user_agent", "episode_id", "timestamp", "window_start", "app"]

# Download exchange files: six text fields.
DOWNLOAD_FILE = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["id", "encoded_ip", "user_agent", "timestamp", "episode_id", "app"]]
)

# The raw JSON-shaped host log.
ACCESS_LOG = T.StructType(
    [
        T.StructField("eventId", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("isByteRangeRequest", T.BooleanType()),
        T.StructField("byteRangeEnd", T.LongType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("byteRangeStart", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("startedAt", T.StringType()),
        T.StructField("enclosureUrl", T.StringType()),
        T.StructField("ipAddress", T.StringType()),
        T.StructField("method", T.StringType()),
    ]
)

# Look-back entries attached to each event.
LOOKBACK_ENTRY = T.StructType(
    [T.StructField("user_agent", T.StringType()), T.StructField("unix", T.LongType())]
)
