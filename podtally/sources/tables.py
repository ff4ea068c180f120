"""Access to a folder of Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Inputs of fewer splits than this, about 2 GB, are small enough to deal anew.
FEW_SPLITS = 16


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    With ``spread``, see ``spread_over_cores``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_over_cores(df) if spread else df


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin an input of a few splits, so per-row work before the first
    shuffle runs on every core.

    Other inputs are returned unchanged: shuffling them whole would cost more
    than idle cores do, however many cores the cluster has."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df
