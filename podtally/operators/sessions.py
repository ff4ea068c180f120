"""How a listener's requests for one episode follow one another in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import hour_start
from .agents import AgentCatalog
from .downloads import downloads, qualifies, usable_events
from .reports import downloads_by_episode

IDLE_SECONDS = 30 * 60
DAY_SECONDS = 86_400
LISTENER = ["encoded_ip", "user_agent", "episode_id"]
_MICROS = 1_000_000


def _moments(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Requests that aren't bots', one row for each listener, episode and instant:
    ``timestamp``, ``requests`` and whether one of them is ``accepted``.

    Repeated requests combine before the shuffle, and agents are labelled after it."""
    ok = qualifies(F.col("http_method"), F.col("byte_range_start"), F.col("byte_range_end"))
    agent = F.coalesce("user_agent", F.lit("")).alias("user_agent")
    keyed = usable_events(events).select("encoded_ip", agent, "episode_id", "timestamp", ok.alias("_ok"))
    return catalog.drop_bots(
        keyed.groupBy(*LISTENER, "timestamp").agg(F.count(F.lit(1)).alias("requests"), F.bool_or("_ok").alias("accepted"))
    )


def _joined(stretches: DataFrame, idle_seconds: int, *keys: str) -> DataFrame:
    """``stretches`` of requests, joined where no more than ``idle_seconds`` lie between two with the same ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    idle = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))
    marked = stretches.withColumn("_begins", F.coalesce(idle > idle_seconds * _MICROS, F.lit(True)))
    return marked.withColumn("_number", F.count_if("_begins").over(in_order)).groupBy(*keys, "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"), F.bool_or("accepted").alias("accepted"),
    ).drop("_number")


def listening_sessions(events: DataFrame, catalog: AgentCatalog, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Each listener's requests for an episode as sessions: a request more than
    ``idle_seconds`` after the one before begins a new one.

    ``accepted`` tells whether a session holds a request that makes a download; a
    session may cross midnight, so it can make two of them.  Requests are joined
    within each hour first and the stretches that this leaves, a few for each
    hour, across hours: however many requests one address sends, its hours are
    dealt over all tasks."""
    time = F.col("timestamp")
    moments = _moments(events, catalog).select(
        *LISTENER, hour_start(time).alias("_hour"), time.alias("session_start"), time.alias("session_end"), "requests", "accepted"
    )
    return _joined(_joined(moments, idle_seconds, *LISTENER, "_hour"), idle_seconds, *LISTENER)


def _rolling_downloads(moments: Column, day_seconds: int) -> Column:
    """How many rolling days of sorted ``moments`` (``at`` in microseconds, ``accepted``) are downloads."""
    nothing = F.struct(F.lit(None).cast("long").alias("start"), F.lit(False).alias("counted"), F.lit(0).cast("long").alias("days"))

    def follow(so_far: Column, moment: Column) -> Column:
        held = F.coalesce(moment["at"] - so_far["start"] < day_seconds * _MICROS, F.lit(False))
        counted = held & so_far["counted"]
        return F.struct(
            F.when(held, so_far["start"]).otherwise(moment["at"]).alias("start"),
            (counted | moment["accepted"]).alias("counted"),
            (so_far["days"] + (moment["accepted"] & ~counted).cast("long")).alias("days"),
        )

    return F.aggregate(moments, nothing, follow, lambda end: end["days"])


def fixed_and_rolling_days(events: DataFrame, catalog: AgentCatalog, day_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per episode its downloads by UTC days and by rolling days, 0 where a rule finds none.

    A rolling day begins with a listener's first request for the episode and holds
    all less than ``day_seconds`` later; the next request begins another.  Where a
    day begins depends on the day before, so the moments at which one listener
    asked for one episode are folded in order."""
    moments = F.sort_array(F.collect_list(F.struct(F.unix_micros("timestamp").alias("at"), "accepted")))
    per_listener = _moments(events, catalog).groupBy(*LISTENER).agg(moments.alias("moments"))
    rolling = per_listener.groupBy("episode_id").agg(F.sum(_rolling_downloads(F.col("moments"), day_seconds)).alias("rolling_downloads"))
    fixed = downloads_by_episode(downloads(events, catalog)).withColumnRenamed("downloads", "fixed_downloads")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rolling.where("rolling_downloads > 0").join(fixed, "episode_id", "full").select(
        "episode_id", zero("fixed_downloads"), zero("rolling_downloads")
    )
