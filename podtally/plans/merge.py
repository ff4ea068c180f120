"""A persistent downloads table fed by event batches (upsert by group key).

The table keeps per-group state, not just accepted downloads: for every
(listener, agent, episode, day) group it stores the earliest event time and
whether some event qualified.  Both combine with ``min`` and ``or``, which are
idempotent, commutative and associative, so merging batches late, twice or in
any order gives the same table as one run over all events; a group rejected
in one batch becomes a download when a later batch adds a qualifying event,
with the earliest time over all batches.

Storage is a Parquet table partitioned by day, to which a merge appends the
batch's groups: it writes nothing twice and reads nothing that is stored.  Rows
of one group are combined when the table is read.  ``compact`` replaces the rows
of given days by one per group, best once few late events still arrive for them.

A merge that dies half-way may leave some of its rows; merging the batch again
completes it.  ``compact`` keeps its result in a staging folder until the old
rows are replaced, and the next merge or ``compact`` finishes what one has left
undone.  One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import download_id
from ..functions.times import utc_date
from ..operators.agents import AgentCatalog
from ..operators.downloads import GROUP_KEY, event_groups
from ..schemas import DOWNLOAD_COLUMNS

DAY = "day"
STATE_SCHEMA = "encoded_ip string, user_agent string, episode_id string, window_start timestamp, timestamp timestamp, accepted boolean, day string"


class DownloadsTable:
    """Group state of downloads at ``path`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, path: str, catalog: AgentCatalog, offset_seconds: int = 0):
        self.spark = spark
        self.path = path.rstrip("/")
        self.catalog = catalog
        self.offset_seconds = offset_seconds

    # storage helpers -----------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _state_path(self) -> str:
        return f"{self.path}/state"

    def state(self) -> DataFrame | None:
        """One row per group of all batches, or None before the first merge."""
        fs, jvm = self._fs()
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(self._state_path())):
            return None
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(self._state_path())
        return rows.groupBy(*GROUP_KEY, DAY).agg(F.min("timestamp").alias("timestamp"), F.bool_or("accepted").alias("accepted"))

    # merging ---------------------------------------------------------------
    def _replace_days(self, staged_path: str) -> None:
        staged = self.spark.read.schema(STATE_SCHEMA).parquet(staged_path)
        replacing = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        replacing.partitionBy(DAY).parquet(self._state_path())

    def _recover(self) -> None:
        """Replace the days of staged results that may not have got there."""
        fs, jvm = self._fs()
        staging = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_staging")
        if not fs.exists(staging):
            return
        for status in fs.listStatus(staging):
            folder = status.getPath()
            ready = jvm.org.apache.hadoop.fs.Path(folder, "_READY")
            applied = jvm.org.apache.hadoop.fs.Path(folder, "_APPLIED")
            if fs.exists(ready) and not fs.exists(applied):
                self._replace_days(folder.toString())
                fs.create(applied, True).close()

    def merge(self, events: DataFrame) -> None:
        """Add one batch of prepared events (times as instants)."""
        self._recover()
        groups = self.catalog.drop_bots(event_groups(events, self.offset_seconds))
        batch = groups.select(*GROUP_KEY, "timestamp", "accepted", utc_date(F.col("window_start")).cast("string").alias(DAY))
        batch.write.mode("append").partitionBy(DAY).parquet(self._state_path())

    def compact(self, days: list[str]) -> None:
        """Keep one row per group of ``days``, UTC dates such as ``2019-07-22``."""
        self._recover()
        state = self.state()
        if state is None:
            return
        fs, jvm = self._fs()
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        state.where(F.col(DAY).isin(days)).write.partitionBy(DAY).parquet(staged)
        fs.create(jvm.org.apache.hadoop.fs.Path(staged, "_READY"), True).close()
        self._replace_days(staged)
        fs.delete(jvm.org.apache.hadoop.fs.Path(staged), True)

    def downloads(self) -> DataFrame:
        """The downloads the stored state accepts."""
        state = self.state()
        if state is None:
            raise FileNotFoundError(f"no downloads table at {self.path}")
        accepted = state.where("accepted").select(*GROUP_KEY, "timestamp")
        labelled = self.catalog.with_labels(accepted)
        return labelled.select(
            download_id(F.col("encoded_ip"), F.col("user_agent"), F.col("episode_id")).alias("id"),
            "encoded_ip", "user_agent", "episode_id", "timestamp", "window_start",
            F.col("app_label").alias("app"),
        ).select(*DOWNLOAD_COLUMNS)
