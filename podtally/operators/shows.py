"""Reports by show, and how episodes and shows do against one another.

The show of an episode comes from its id, see ``functions.keys.show_and_episode``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import show_and_episode
from .agents import AgentCatalog, is_generic_agent
from .downloads import event_groups
from .lookback import LOOKBACK_SECONDS


def downloads_by_show(events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0) -> DataFrame:
    """``show, downloads``; requests for variants of one episode are one download."""
    groups = event_groups(events.withColumn("episode_id", show_and_episode(F.col("episode_id"))), offset_seconds)
    accepted = catalog.drop_bots(groups.where("accepted"))
    return accepted.groupBy(F.col("episode_id.show").alias("show")).agg(F.count(F.lit(1)).alias("downloads"))


def show_audience_overlap(downloads: DataFrame) -> DataFrame:
    """``show_a, show_b, listeners_a, listeners_b, shared`` for every two shows
    with a common listener (address and agent), ``show_a`` first in text order.

    Listeners with the same shows are counted before pairs are built, so the
    number of pairs depends on the combinations of shows and not on listeners."""
    own = downloads.select("encoded_ip", "user_agent", show_and_episode(F.col("episode_id"))["show"].alias("show"))
    per_listener = own.where("show is not null").groupBy("encoded_ip", "user_agent").agg(F.sort_array(F.collect_set("show")).alias("shows"))
    tastes = per_listener.groupBy("shows").agg(F.count(F.lit(1)).alias("n"))
    audience = tastes.select(F.explode("shows").alias("show"), "n").groupBy("show").agg(F.sum("n").alias("listeners"))
    first = tastes.select("shows", "n", F.posexplode("shows").alias("at", "show_a"))
    later = F.slice("shows", F.col("at") + 2, F.size("shows"))
    pairs = first.select("show_a", F.explode(later).alias("show_b"), "n").groupBy("show_a", "show_b").agg(F.sum("n").alias("shared"))
    side = lambda x: audience.select(F.col("show").alias(f"show_{x}"), F.col("listeners").alias(f"listeners_{x}"))
    return pairs.join(side("a"), "show_a").join(side("b"), "show_b").select("show_a", "show_b", "listeners_a", "listeners_b", "shared")


def related_shows(downloads: DataFrame, most: int = 10, doubt: int = 10) -> DataFrame:
    """``show, rank, related_show, score``: up to ``most`` shows that the listeners of
    a show are likely to enjoy, best first, ties in text order.

    The score is the cosine between two audiences, with ``doubt`` added to its
    denominator, so that a few common listeners of small shows say little."""
    pairs = show_audience_overlap(downloads)
    size = F.sqrt(F.col("listeners_a").cast("double") * F.col("listeners_b"))
    scored = pairs.withColumn("score", F.col("shared") / (size + doubt))
    way = lambda a, b: F.struct(F.col(a).alias("show"), F.col(b).alias("related_show"))
    both = F.array(way("show_a", "show_b"), way("show_b", "show_a"))
    best = Window.partitionBy("show").orderBy(F.desc("score"), "related_show")
    ranked = scored.select(F.inline(both), "score").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select("show", "rank", "related_show", "score")


def download_delay_quantiles(downloads: DataFrame) -> DataFrame:
    """``show, downloads, median_hours, p90_hours``: how long after an episode's
    launch its downloads come, in clock hours since that of its first download.

    Downloads are counted by episode and hour first; the exact quantiles then take
    one row per episode and hour, however popular the show is.  Variants of an
    episode are one.  Quantiles between two delays are interpolated."""
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    hourly = downloads.groupBy(show_and_episode(F.col("episode_id")).alias("title"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    delay = F.col("hour") - F.min("hour").over(Window.partitionBy("title"))
    delays = hourly.where("title.show is not null").select("title.show", "n", delay.alias("delay"))
    return delays.groupBy("show").agg(
        F.sum("n").alias("downloads"), F.percentile("delay", 0.5, F.col("n")).alias("median_hours"), F.percentile("delay", 0.9, F.col("n")).alias("p90_hours")
    )


def episode_launch_curve(downloads: DataFrame) -> DataFrame:
    """``episode_id, day_number, downloads, cumulative``: an episode's downloads
    by days since the day of its first one.  Days without downloads have no row."""
    daily = downloads.groupBy("episode_id", "window_start").agg(F.count(F.lit(1)).alias("downloads"))
    own = Window.partitionBy("episode_id")
    since = F.unix_seconds("window_start") - F.unix_seconds(F.min("window_start").over(own))
    so_far = own.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "episode_id", (since / 86_400).cast("int").alias("day_number"), "downloads", F.sum("downloads").over(so_far).alias("cumulative")
    )


def handoff_double_counts(downloads: DataFrame, seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """``episode_id, downloads, handoffs``: how many downloads by generic media
    libraries follow one by an app at the same address less than ``seconds`` before.

    Time is cut into slots of ``seconds``.  An app's download lies shortly before
    ``t`` if the first one of ``t``'s slot is earlier than ``t``, or if the last
    one of the slot before is late enough: two times per slot are all that is
    compared, however many downloads an address has."""
    timed = downloads.select(
        "encoded_ip", "episode_id", F.unix_seconds("timestamp").alias("t"), is_generic_agent(F.col("user_agent")).alias("generic")
    ).withColumn("slot", F.floor(F.col("t") / seconds))
    by_app = timed.where("not generic").select("encoded_ip", "episode_id", "t", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    here = F.floor(F.col("t") / seconds) == F.col("slot")
    seen = by_app.groupBy("encoded_ip", "episode_id", "slot").agg(
        F.min(F.when(here, F.col("t"))).alias("first_here"), F.max(F.when(~here, F.col("t"))).alias("last_before")
    )
    shortly = (F.col("first_here") < F.col("t")) | (F.col("last_before") > F.col("t") - seconds)
    handoff = F.col("generic") & F.coalesce(shortly, F.lit(False))
    return timed.join(seen, ["encoded_ip", "episode_id", "slot"], "left").groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("downloads"), F.count_if(handoff).alias("handoffs")
    )
