"""Downloads of two providers matched as they arrive, and listeners new to a show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.keys import show_and_episode
from ..functions.times import with_instant
from ..schemas import DOWNLOAD_FILE
from .download_stream import WATERMARK_DELAY

LISTENER = ["show", "encoded_ip", "user_agent"]


def download_file_stream(spark: SparkSession, source: str, source_format: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A provider's downloads arriving as files in ``source``."""
    reader = spark.readStream.format(source_format).schema(DOWNLOAD_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def matched_provider_stream(host: DataFrame, prefix: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Each side's earliest time for every download id and UTC day, one row once
    the day has closed for both streams; null for a side that didn't count it.

    Both streams feed one aggregation, so state holds two times for each open id
    and day, not the rows of either side.  Spark advances the watermark with the
    slower stream.  Rows without a readable time are skipped."""

    def side(files: DataFrame, name: str) -> DataFrame:
        timed = with_instant(files.select("id", "timestamp"), "timestamp", "instant").where("instant is not null")
        return timed.select("id", "instant", F.lit(name).alias("side")).withWatermark("instant", delay)

    days = side(host, "host").unionByName(side(prefix, "prefix")).groupBy(F.window("instant", "1 day"), "id")
    earliest = [F.min(F.when(F.col("side") == name, F.col("instant"))).alias(f"{name}_timestamp") for name in ("host", "prefix")]
    return days.agg(*earliest).select("id", F.col("window.start").alias("day"), "host_timestamp", "prefix_timestamp")


def start_new_listener_stream(downloads: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every listener (address and agent) of a show once, with their first download.

    ``downloads`` is a stream of downloads of closed days.  A batch keeps the
    listeners that no earlier batch has written, in a folder of its own that a
    repeated batch replaces, so what is known survives restarts.  If one batch
    closes several days, the earliest download counts."""
    spark = downloads.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.withColumn("show", show_and_episode(F.col("episode_id"))["show"]).where("show is not null")
        first = own.groupBy(*LISTENER).agg(F.min(F.struct("timestamp", "episode_id")).alias("first")).select(*LISTENER, "first.*")
        if batch_id:
            known = read_new_listeners(spark, out).where(F.col("batch") < batch_id)
            first = first.join(known, LISTENER, "left_anti")
        first.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = downloads.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_new_listeners(spark: SparkSession, out: str) -> DataFrame:
    """The listeners appended so far, each with its ``batch``."""
    schema = "show string, encoded_ip string, user_agent string, timestamp timestamp, episode_id string, batch long"
    return spark.read.schema(schema).parquet(out)
