"""Prepare raw log files continuously as they arrive.

One stream reads and prepares each file once and appends events and quarantined
rows to one Parquet folder, in partitions of their own.  The file source records
which files a batch read and the file sink commits each batch once, so a stream
stopped at any point and restarted from its checkpoint neither loses nor repeats
rows.  The datacenter range list is a static side of the join that drops its
addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.denylist import Denylist
from ..operators.prepare import EVENT_FIELDS, PreparedLog, prepare_log
from ..schemas import ACCESS_LOG

EVENT, REJECTED = "event", "rejected"


@dataclass
class PrepareStreamPaths:
    """Folders of one continuous prepare job."""

    source: str
    prepared: str
    checkpoint: str


def prepared_stream(
    spark: SparkSession,
    source: str,
    ip_ranges: DataFrame | Denylist,
    salt: str,
    schema: T.StructType = ACCESS_LOG,
    aliases: dict[str, str] | None = None,
    keep: dict[str, str] | None = None,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The rows of arriving files with their ``outcome``: events without the kept
    columns, rejected rows with nothing but these and the reason."""
    reader = spark.readStream.format(source_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    prepared = prepare_log(reader.load(source), ip_ranges, salt, aliases=aliases, keep=keep)
    valid = F.col("_reason").isNull()
    return prepared.cleaned.select(
        *(F.when(valid, F.col(name)).alias(name) for name in EVENT_FIELDS),
        *(F.when(~valid, F.col(name)).alias(name) for name in prepared.kept),
        F.col("_reason").alias("reason"), F.when(valid, EVENT).otherwise(REJECTED).alias("outcome"),
    )


def start_prepare_stream(
    spark: SparkSession, paths: PrepareStreamPaths, ip_ranges: DataFrame | Denylist, salt: str, available_now: bool = True, **options
) -> StreamingQuery:
    """Start the stream; ``options`` are those of ``prepared_stream``.  With
    ``available_now`` it processes every file present and stops; otherwise it
    keeps running."""
    writer = (
        prepared_stream(spark, paths.source, ip_ranges, salt, **options)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", paths.prepared)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_prepared(spark: SparkSession, path: str) -> PreparedLog:
    """Events and quarantined rows written so far; each reads its own files only."""
    rows = spark.read.parquet(path)
    kept = tuple(name for name in rows.columns if name not in (*EVENT_FIELDS, "reason", "outcome"))
    return PreparedLog(
        rows.where(F.col("outcome") == EVENT).select(*EVENT_FIELDS),
        rows.where(F.col("outcome") == REJECTED).select(*kept, "reason"),
        kept=kept,
    )
