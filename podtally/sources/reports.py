"""Report files: ``value,count`` CSV reports and the one-line total.

Reports are small (one line per hour, episode or app), so each is written by a
single task into one file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _single_file(spark: SparkSession, write, path: str, suffix: str) -> None:
    """Run ``write(folder)`` into a new folder next to ``path``, then move its
    one data file to ``path`` and remove the folder this call created."""
    staging = f"{path.rstrip('/')}.{uuid.uuid4().hex[:8]}.staging"
    write(staging)
    fs, jvm = _hadoop_fs(spark, staging)
    parts = [
        s.getPath()
        for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
        if s.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in {staging}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move report to {path}")
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)


def write_report_csv(spark: SparkSession, report: DataFrame, path: str) -> None:
    """Write a two-column ``value,count`` report as one header-less CSV file.

    A value is quoted with ``"`` only when it holds a comma, quote or line
    break (quotes doubled); no whitespace is added or trimmed; the count is
    decimal.  ``report`` has the value first and the count second."""
    value, count = report.columns[:2]
    rows = report.select(F.col(value).cast("string").alias("value"), F.col(count).cast("long").alias("count"))

    def write(folder: str) -> None:
        (
            rows.coalesce(1)
            .write.option("header", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("comment", "\x01")  # a character that values don't start with; else '#' is quoted
            .option("emptyValue", "")
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .csv(folder)
        )

    _single_file(spark, write, path, ".csv")


REPORT_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``value,count`` report back; empty values read as ``''``."""
    df = (
        spark.read.schema(REPORT_SCHEMA)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(F.coalesce("value", F.lit("")).alias("value"), "count")


def write_total_text(spark: SparkSession, total: DataFrame, path: str) -> None:
    """Write a one-row, one-column total as a one-line decimal text file.

    An empty input writes ``0``."""
    column = total.columns[0]
    line = total.agg(F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0)).cast("string").alias("value"))

    def write(folder: str) -> None:
        line.coalesce(1).write.text(folder)

    _single_file(spark, write, path, ".txt")


def read_total_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a total text file back as one ``total bigint`` row."""
    return spark.read.text(path).select(F.trim("value").cast("long").alias("total"))
