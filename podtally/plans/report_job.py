"""The report job: events in, downloads and four reports out.

Outputs under one folder:

* ``downloads/downloads-*.avro``: the downloads as six text fields
* ``hourly.csv``, ``episodes.csv``, ``apps.csv``: ``value,count`` lines
* ``count.txt``: the total

The downloads are computed once and stored in the shared folder; every output is
then written from there, so the events are read and grouped a single time however
many outputs there are.  The store is deleted at the end: the downloads that the
job returns are read from the download files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.agents import AgentCatalog
from ..operators.downloads import downloads as count_downloads
from ..operators.prepare import parse_exchange_events
from ..operators.reports import report_counts
from ..functions.times import day_start, with_instant
from ..schemas import DOWNLOAD_COLUMNS
from ..session import stored
from ..sources.exchange import read_download_files, read_exchange_events, write_download_files
from ..sources.reports import write_report_csv, write_total_text


@dataclass
class ReportPaths:
    """Where the report job's outputs go, below one folder."""

    root: str

    @property
    def downloads(self) -> str:
        return f"{self.root}/downloads"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly.csv"

    @property
    def episodes(self) -> str:
        return f"{self.root}/episodes.csv"

    @property
    def apps(self) -> str:
        return f"{self.root}/apps.csv"

    @property
    def total(self) -> str:
        return f"{self.root}/count.txt"


def write_reports(spark: SparkSession, downloads: DataFrame, out_dir: str) -> ReportPaths:
    """Write the download files, the three reports and the total.

    The three reports come from one grouping-sets aggregation (it has one row
    per hour, episode and app); each report file and the total are then cut
    from that small table."""
    paths = ReportPaths(out_dir.rstrip("/"))
    write_download_files(downloads, paths.downloads)
    with stored(report_counts(downloads), "report-counts") as counts:
        for name, path in (("hourly", paths.hourly), ("episodes", paths.episodes), ("apps", paths.apps)):
            write_report_csv(spark, counts.where(F.col("report") == name).select("value", "count"), path)
        total = counts.where(F.col("report") == "hourly").agg(F.sum("count").alias("downloads"))
        write_total_text(spark, total, paths.total)
    return paths


def reported_downloads(spark: SparkSession, paths: ReportPaths, offset_seconds: int = 0) -> DataFrame:
    """The downloads of a finished report job, read from its download files."""
    written = with_instant(read_download_files(spark, f"{paths.downloads}/downloads*"), "timestamp", "timestamp")
    return written.withColumn("window_start", day_start(F.col("timestamp"), offset_seconds)).select(*DOWNLOAD_COLUMNS)


def count_and_report(
    spark: SparkSession, events: DataFrame, catalog: AgentCatalog, out_dir: str, offset_seconds: int = 0
) -> DataFrame:
    """Count downloads of prepared events (times as instants), write every
    output, and return the downloads (read from their files)."""
    with stored(count_downloads(events, catalog, offset_seconds), "downloads") as counted:
        return reported_downloads(spark, write_reports(spark, counted, out_dir), offset_seconds)


def report_job(
    spark: SparkSession, events_pattern: str | list[str], ua_rules: DataFrame, out_dir: str, offset_seconds: int = 0
) -> DataFrame:
    """Read exchange event files through a path pattern, count downloads with
    days starting ``offset_seconds`` after UTC midnight, write all outputs to
    ``out_dir`` and return the downloads."""
    events = parse_exchange_events(read_exchange_events(spark, events_pattern))
    return count_and_report(spark, events, AgentCatalog.from_rules(ua_rules), out_dir, offset_seconds)
