"""Reports over downloads: counts by attribute, hour, day, episode and app.

Each is one aggregation with map-side partial counts, so the shuffle is one
row per value per task however skewed the values are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import hour_label, hour_start


def count_by_attribute(downloads: DataFrame, *attributes: str, name: str = "downloads") -> DataFrame:
    """Downloads per value of any column(s)."""
    return downloads.groupBy(*attributes).agg(F.count(F.lit(1)).alias(name))


def downloads_by_hour(downloads: DataFrame) -> DataFrame:
    """Downloads per UTC hour of their timestamp; empty hours have no row."""
    return downloads.groupBy(hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("downloads")
    )


def hourly_report(downloads: DataFrame) -> DataFrame:
    """The hourly ``value,count`` report: labels like
    ``2026-03-01T05:00:00+00:00``."""
    return downloads.groupBy(hour_label(F.col("timestamp")).alias("value")).agg(F.count(F.lit(1)).alias("count"))


def downloads_by_episode(downloads: DataFrame) -> DataFrame:
    return count_by_attribute(downloads, "episode_id")


def downloads_by_app(downloads: DataFrame) -> DataFrame:
    return count_by_attribute(downloads, "app")


def downloads_by_day(downloads: DataFrame) -> DataFrame:
    return count_by_attribute(downloads, "window_start")


def downloads_by_episode_day(downloads: DataFrame) -> DataFrame:
    return count_by_attribute(downloads, "episode_id", "window_start")


def downloads_by_app_day(downloads: DataFrame) -> DataFrame:
    return count_by_attribute(downloads, "app", "window_start")


def downloads_by_user_agent(downloads: DataFrame) -> DataFrame:
    return count_by_attribute(downloads, "user_agent")


def total_downloads(downloads: DataFrame) -> DataFrame:
    """Exactly one row: the number of downloads (0 for empty input)."""
    return downloads.agg(F.count(F.lit(1)).alias("downloads"))


# grouping_id of each set of ``report_counts`` over (hour, episode_id, app):
# a bit is set for every column left out of the set.
_HOURLY, _EPISODES, _APPS = 0b011, 0b101, 0b110


def report_counts(downloads: DataFrame) -> DataFrame:
    """The hourly, episode and app counts in one aggregation (grouping sets),
    so the downloads are read and shuffled once for all three reports.

    Columns: ``report`` (hourly, episodes or apps), ``value``, ``count``."""
    keyed = downloads.select(hour_label(F.col("timestamp")).alias("hour"), "episode_id", "app")
    grouped = keyed.groupingSets([["hour"], ["episode_id"], ["app"]], "hour", "episode_id", "app").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_set")
    )
    return grouped.select(
        F.when(F.col("_set") == _HOURLY, F.lit("hourly"))
        .when(F.col("_set") == _EPISODES, F.lit("episodes"))
        .otherwise(F.lit("apps"))
        .alias("report"),
        F.when(F.col("_set") == _HOURLY, F.col("hour"))
        .when(F.col("_set") == _EPISODES, F.col("episode_id"))
        .otherwise(F.col("app"))
        .alias("value"),
        "count",
    )
