"""Checking and correcting numbers that have been published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import download_id
from ..operators.agents import AgentCatalog
from ..operators.downloads import event_groups
from ..operators.reports import report_counts
from ..schemas import DOWNLOAD_COLUMNS
from ..session import stored
from ..sources.logs import read_csv_log
from .report_job import write_reports


def _labelled(groups: DataFrame, catalog: AgentCatalog) -> DataFrame:
    labelled = catalog.with_labels(groups).where("not bot").withColumn("app", F.col("app_label"))
    return labelled.withColumn("id", download_id(F.col("encoded_ip"), F.col("user_agent"), F.col("episode_id"))).select(*DOWNLOAD_COLUMNS)


def _figures(downloads: DataFrame, name: str) -> DataFrame:
    """Every published figure: the lines of the three reports and the total."""
    lines = report_counts(downloads).withColumnRenamed("count", name)
    total = lines.where("report = 'hourly'").agg(F.lit("total").alias("report"), F.lit("").alias("value"), F.sum(name).alias(name))
    return lines.unionByName(total)


def restate_reports(
    spark: SparkSession, events: DataFrame, before: AgentCatalog, after: AgentCatalog, out_dir: str, offset_seconds: int = 0
) -> DataFrame:
    """Count ``events`` by a new agent list, write the reports anew to ``out_dir``
    and return every figure that the old list gave otherwise.

    ``report`` is ``hourly``, ``episodes``, ``apps`` or ``total`` and ``value`` the
    line's value, empty for the total; a missing line counts 0.  A list only
    decides what agents are, so the events are grouped once for both."""
    with stored(event_groups(events, offset_seconds).where("accepted"), "groups") as groups:
        write_reports(spark, _labelled(groups, after), out_dir)
        figures = _figures(_labelled(groups, before), "before").join(_figures(_labelled(groups, after), "after"), ["report", "value"], "full")
        changed = figures.fillna(0, ["before", "after"]).where("before <> after").select("report", "value", "before", "after")
        changed.write.parquet(f"{out_dir.rstrip('/')}/changes")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/changes")


def verify_dashboard(spark: SparkSession, dashboard: str, by_episode_day: DataFrame) -> DataFrame:
    """Where a host's dashboard departs from a recount of its events.

    ``dashboard`` is a CSV file with the header ``episode_id,day,downloads``, and
    ``by_episode_day`` the recount.  One row for each episode and UTC day with two
    different numbers, 0 where a side has none; ``difference`` is what the
    dashboard reports too much.  Lines for one episode and day are added up."""
    lines = read_csv_log(spark, dashboard)
    day = F.concat("day", F.lit("T00:00:00Z")).cast("timestamp").alias("window_start")
    reported = lines.groupBy("episode_id", day).agg(F.sum(F.col("downloads").cast("long")).alias("reported"))
    counted = by_episode_day.select("episode_id", "window_start", F.col("downloads").alias("counted"))
    both = reported.join(counted, ["episode_id", "window_start"], "full").fillna(0, ["reported", "counted"])
    return both.where("reported <> counted").withColumn("difference", F.col("reported") - F.col("counted"))
