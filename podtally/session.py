"""Session settings and shared work locations.

Jobs that write side files (reports, exchange files, stream checkpoints,
the persistent downloads table) need a folder every executor can reach.  On a
cluster that is the shared folder named by ``spark.checkpoint.dir``; podtally
reads it from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every podtally job relies on: UTC session time, adaptive execution
# with skew-join splitting, and a broadcast limit for runtime conversions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings podtally expects to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``).

    Raises when it is unset: side outputs must not land on one machine."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; podtally needs a shared folder "
            "for checkpoints and side outputs"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/podtally-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder named by
    ``spark.checkpoint.dir`` and return it; raises when it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``new_work_dir`` earlier in the same run.

    Callers pass only folders they created themselves, never a path that
    came from an argument, a setting or the data."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    The files stay, because the returned frame reads them."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stored_copy``, but the files are deleted when the block ends."""
    path = new_work_dir(df.sparkSession, purpose)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_work_dir(df.sparkSession, path)
