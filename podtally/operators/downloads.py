"""Download counting.

A download is one (listener address, user agent, episode, day) group whose
requests include a real GET: a GET with no byte range, a range ending at 0,
or a range that is neither the two-byte probe ``0-1`` (any range ending at 1)
nor empty (start equal to end).  Bots are removed.  The download carries the
group's earliest request time, HEAD and probes included.

Plan: one aggregation over the events, keyed by the raw group columns and the
day; ``min`` and ``bool_or`` combine map-side, so even a group holding a large
share of all rows costs one row per task in the shuffle.  Bot flags and app
labels depend only on the user agent, which is part of the key, so they are
computed on the (far fewer) group rows by the catalog expression: no join and
no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import download_id
from ..functions.times import day_start
from ..schemas import DOWNLOAD_COLUMNS
from .agents import AgentCatalog

GROUP_KEY = ["encoded_ip", "user_agent", "episode_id", "window_start"]


def is_get(method: Column) -> Column:
    return F.coalesce(F.lower(method) == "get", F.lit(False))


def requests_bytes(start: Column, end: Column) -> Column:
    """The byte-range part of the acceptance rule for one GET."""
    return (F.coalesce(end, F.lit(0)) == 0) | ((end != 1) & ~end.eqNullSafe(start))


def qualifies(method: Column, start: Column, end: Column) -> Column:
    """True for a request that alone makes its group a download."""
    return is_get(method) & F.coalesce(requests_bytes(start, end), F.lit(False))


def usable_events(events: DataFrame) -> DataFrame:
    """Events that can be counted: address, episode and time present."""
    return events.where(
        F.col("encoded_ip").isNotNull() & F.col("episode_id").isNotNull() & F.col("timestamp").isNotNull()
    )


def event_groups(events: DataFrame, offset_seconds: int = 0) -> DataFrame:
    """All listener-episode-day groups, bots included.

    Columns: the group key, ``timestamp`` (earliest event), ``accepted``,
    ``has_get`` and ``events`` (rows, repeats included)."""
    base = usable_events(events).select(
        "encoded_ip",
        F.coalesce(F.col("user_agent"), F.lit("")).alias("user_agent"),
        "episode_id",
        day_start(F.col("timestamp"), offset_seconds).alias("window_start"),
        "timestamp",
        is_get(F.col("http_method")).alias("_get"),
        "byte_range_start",
        "byte_range_end",
    )
    keyed = base.withColumn(
        "_ok",
        F.col("_get") & F.coalesce(requests_bytes(F.col("byte_range_start"), F.col("byte_range_end")), F.lit(False)),
    )
    return keyed.groupBy(*GROUP_KEY).agg(
        F.min("timestamp").alias("timestamp"),
        F.bool_or("_ok").alias("accepted"),
        F.bool_or("_get").alias("has_get"),
        F.count(F.lit(1)).alias("events"),
    )


def labelled_groups(events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0) -> DataFrame:
    """Non-bot groups with their app label and download id."""
    groups = catalog.with_labels(event_groups(events, offset_seconds))
    return groups.where(~F.col("bot")).withColumn(
        "id", download_id(F.col("encoded_ip"), F.col("user_agent"), F.col("episode_id"))
    )


def downloads(events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0) -> DataFrame:
    """One row per download: id, encoded_ip, user_agent, episode_id,
    timestamp (earliest request of the group), window_start, app."""
    groups = labelled_groups(events, catalog, offset_seconds)
    return groups.where("accepted").select(
        "id", "encoded_ip", "user_agent", "episode_id", "timestamp", "window_start",
        F.col("app_label").alias("app"),
    ).select(*DOWNLOAD_COLUMNS)


def verdict(accepted: Column, has_get: Column) -> Column:
    return F.when(accepted, F.lit("accepted")).when(has_get, F.lit("no_bytes")).otherwise(F.lit("no_get"))


def rejected_groups(events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0) -> DataFrame:
    """Groups that are not downloads, with the reason: ``no_get`` (no GET at
    all) or ``no_bytes`` (only probes and empty ranges)."""
    groups = labelled_groups(events, catalog, offset_seconds)
    return groups.where(~F.col("accepted")).select(
        "id", "encoded_ip", "user_agent", "episode_id", "window_start", "events",
        verdict(F.col("accepted"), F.col("has_get")).alias("reason"),
    )


def group_verdicts_by_day(events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0) -> DataFrame:
    """Per day and verdict (accepted, no_get, no_bytes): groups and events."""
    groups = labelled_groups(events, catalog, offset_seconds)
    return groups.groupBy(
        "window_start", verdict(F.col("accepted"), F.col("has_get")).alias("verdict")
    ).agg(F.count(F.lit(1)).alias("groups"), F.sum("events").alias("events"))


def rejected_groups_by_app(events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0) -> DataFrame:
    """Per app label and reason (``no_get``, ``no_bytes``): rejected groups,
    their events and distinct agents.

    An app with many ``no_bytes`` groups is a player whose requests look like
    probes only; its listeners are not counted, so its probe pattern is worth
    a look.  The aggregation runs on the group rows, with partial counts
    before the shuffle."""
    groups = labelled_groups(events, catalog, offset_seconds).where(~F.col("accepted"))
    return groups.groupBy(
        F.col("app_label").alias("app"), verdict(F.col("accepted"), F.col("has_get")).alias("reason")
    ).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("events").alias("events"),
        F.countDistinct("user_agent").alias("user_agents"),
    )
