"""Download counting over a stream of prepared events.

Groups are kept in state per (listener, agent, episode, day window) with the
earliest event time and whether an event qualified, both combined
incrementally.  With a watermark on event time, a group is appended once,
when the watermark passes the end of its day.  A late event counts while its
day is open and is ignored afterwards.  State holds one small row per open group and is
checkpointed, so a restart resumes without loss or duplicates.

Bot flags and app labels come from the catalog expression applied to the
emitted groups, so the stream needs no join.

The hourly counts are computed per micro-batch from that batch's closed
days (with offset 0 an hour lies inside one day, so it is complete when its
day closes) and written to a folder named by the batch id, overwriting it
if the batch is replayed after a failure; each hour is thus appended once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.keys import download_id
from ..operators.agents import AgentCatalog
from ..operators.downloads import is_get, requests_bytes, usable_events, verdict
from ..operators.prepare import parse_exchange_events
from ..operators.reports import downloads_by_hour
from ..schemas import DOWNLOAD_COLUMNS, EXCHANGE_EVENT

WATERMARK_DELAY = "72 hours"


def _closed_groups(events: DataFrame, offset_seconds: int, delay: str, *facts: Column) -> DataFrame:
    """Groups of closed days with ``accepted`` and ``facts``, aggregates that may
    use ``timestamp`` and ``_get``."""
    usable = usable_events(events).withWatermark("timestamp", delay)
    keyed = usable.select(
        "encoded_ip",
        F.coalesce("user_agent", F.lit("")).alias("user_agent"),
        "episode_id",
        "timestamp",
        is_get(F.col("http_method")).alias("_get"),
        (is_get(F.col("http_method"))
         & F.coalesce(requests_bytes(F.col("byte_range_start"), F.col("byte_range_end")), F.lit(False))).alias("_ok"),
    )
    start = f"{offset_seconds % 86_400} seconds"
    return keyed.groupBy(
        F.window("timestamp", "1 day", startTime=start), "encoded_ip", "user_agent", "episode_id"
    ).agg(*facts, F.bool_or("_ok").alias("accepted"))


def rejected_group_stream(
    events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Groups of a stream of events that are not downloads, with the reason, one
    row each once its day closes (append mode); see ``operators.downloads.rejected_groups``."""
    facts = F.bool_or("_get").alias("has_get"), F.count(F.lit(1)).alias("events")
    rejected = _closed_groups(events, offset_seconds, delay, *facts).where("not accepted")
    return catalog.drop_bots(rejected.withColumn("window_start", F.col("window.start")).drop("window")).select(
        download_id(F.col("encoded_ip"), F.col("user_agent"), F.col("episode_id")).alias("id"),
        "encoded_ip", "user_agent", "episode_id", "window_start", "events",
        verdict(F.col("accepted"), F.col("has_get")).alias("reason"),
    )


def download_stream(
    events: DataFrame, catalog: AgentCatalog, offset_seconds: int = 0, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Downloads of a stream of events (times as instants), one row per
    accepted group once its day closes (append mode)."""
    groups = _closed_groups(events, offset_seconds, delay, F.min("timestamp").alias("first_time"))
    accepted = groups.where("accepted").select(
        "encoded_ip", "user_agent", "episode_id",
        F.col("first_time").alias("timestamp"),
        F.col("window.start").alias("window_start"),
    )
    labelled = catalog.with_labels(accepted)
    return labelled.where(~F.col("bot")).select(
        download_id(F.col("encoded_ip"), F.col("user_agent"), F.col("episode_id")).alias("id"),
        "encoded_ip", "user_agent", "episode_id", "timestamp", "window_start",
        F.col("app_label").alias("app"),
    ).select(*DOWNLOAD_COLUMNS)


def exchange_event_stream(
    spark: SparkSession, source: str, source_format: str = "parquet", schema: T.StructType = EXCHANGE_EVENT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Prepared exchange events arriving as files in ``source``."""
    reader = spark.readStream.format(source_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_exchange_events(reader.load(source))


def start_download_stream(
    downloads: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append downloads or rejected groups to a Parquet folder with exactly-once commits."""
    writer = (
        downloads.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_hourly_stream(
    downloads: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append hourly download counts of each closed day to ``out``
    (one folder per micro-batch, rewritten if the batch is replayed)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly = downloads_by_hour(batch)
        hourly.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = downloads.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly(spark: SparkSession, out: str) -> DataFrame:
    """The hourly counts appended so far."""
    return spark.read.parquet(out).groupBy("hour").agg(F.sum("downloads").cast("long").alias("downloads"))
