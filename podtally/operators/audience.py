"""Who listens where, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import show_and_episode
from ..functions.times import day_start
from .agents import AgentCatalog
from .downloads import GROUP_KEY, qualifies, usable_events

PLACE = ["country", "region", "city"]
DAY_SECONDS = 86_400


def downloads_by_market(events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0) -> DataFrame:
    """Downloads and listeners (address and agent) by country, region and city of
    ``events``, which carry these columns, with totals at every level.

    A download's place is that of its earliest event; if several share that
    instant, the first in text order, nulls last.  It is found in the aggregation
    that counts the download, so places cost no further shuffle of events."""
    in_order = [column for name in PLACE for column in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    ok = qualifies(F.col("http_method"), F.col("byte_range_start"), F.col("byte_range_end"))
    agent = F.coalesce("user_agent", F.lit("")).alias("user_agent")
    groups = usable_events(events).select(
        "encoded_ip", agent, "episode_id", day_start(F.col("timestamp"), offset_seconds).alias("window_start"),
        F.struct("timestamp", *in_order).alias("first"), ok.alias("ok"),
    ).groupBy(*GROUP_KEY).agg(F.min("first").alias("first"), F.bool_or("ok").alias("accepted"))
    placed = catalog.drop_bots(groups.where("accepted")).select(
        *(F.col(f"first.{name}") for name in PLACE), F.struct("encoded_ip", "user_agent").alias("listener")
    )
    levels = placed.rollup(*PLACE).agg(
        F.count(F.lit(1)).alias("downloads"), F.count_distinct("listener").alias("listeners"), F.grouping_id().alias("level")
    )
    # Each column that a level leaves out sets a bit.
    name = F.when(F.col("level") == 0b111, "all").when(F.col("level") == 0b011, "country").when(F.col("level") == 0b001, "region").otherwise("city")
    return levels.withColumn("level", name).select("level", *PLACE, "downloads", "listeners")


def listener_retention(downloads: DataFrame) -> DataFrame:
    """For each show and week, how many of the listeners it won then downloaded
    from it again in every later week.

    Weeks begin on Monday, 00:00 UTC.  A listener (address and agent) belongs to
    the week of their first download of the show.  A listener's weeks form a small
    set, so each is one row however much they download."""
    day = F.floor(F.unix_seconds("window_start") / DAY_SECONDS)
    week = F.floor((day + 3) / 7)  # the first day of Unix time was a Thursday
    active = downloads.select("encoded_ip", "user_agent", show_and_episode(F.col("episode_id"))["show"].alias("show"), week.alias("week"))
    own = active.where("show is not null").groupBy("show", "encoded_ip", "user_agent").agg(F.collect_set("week").alias("weeks"))
    first = F.array_min("weeks")
    seen = own.select("show", first.alias("cohort"), F.explode(F.transform("weeks", lambda w: w - first)).alias("weeks_later"))
    returned = seen.groupBy("show", "cohort", "weeks_later").agg(F.count(F.lit(1)).alias("returned"))

    last = active.where("show is not null").agg(F.max("week").alias("last"), F.lit(0).cast("long").alias("weeks_later"))
    won = returned.where("weeks_later = 0").join(F.broadcast(last), "weeks_later")  # one row
    every = won.select("show", "cohort", F.col("returned").alias("listeners"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") - F.col("cohort"))).alias("weeks_later"))
    counted = every.join(returned, ["show", "cohort", "weeks_later"], "left").fillna(0, "returned")
    return counted.select(
        "show", F.timestamp_seconds((F.col("cohort") * 7 - 3) * DAY_SECONDS).alias("cohort_week"), F.col("weeks_later").cast("int").alias("weeks_later"),
        "listeners", "returned", (F.col("returned") / F.col("listeners")).alias("share"),
    )
