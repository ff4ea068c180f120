"""Hours in which a provider's log lost traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import hour_start, with_instant

LOW_SHARE = 0.5
LEAST_LOSS = 15


def log_outages(download_files: dict[str, DataFrame], low_share: float = LOW_SHARE, least_loss: float = LEAST_LOSS) -> DataFrame:
    """Outages in the download files of each provider (name to rows), judged alone.

    An hour should have as many downloads as the median hour at that time of day,
    hours without any included.  It is low with less than ``low_share`` of that,
    and a run of low hours that lacks ``least_loss`` downloads in all is an outage:
    ``downloads`` and ``expected`` are its sums.  Rows without a readable time are
    skipped, and a download (id and instant) counts once.

    After the count per hour only hours are left, at most 8,766 a year and
    provider, so the windows over them are small."""
    counted = None
    for name, files in download_files.items():
        timed = with_instant(files.select("id", "timestamp"), "timestamp", "instant").where("instant is not null")
        own = timed.select(F.lit(name).alias("provider"), "id", "instant").distinct()
        counted = own if counted is None else counted.unionByName(own)
    hourly = counted.groupBy("provider", hour_start(F.col("instant")).alias("hour")).agg(F.count(F.lit(1)).alias("downloads"))

    hour = F.expr("interval 1 hour")
    span = hourly.groupBy("provider").agg(F.explode(F.sequence(F.min("hour"), F.max("hour"), hour)).alias("hour"))
    every = span.join(hourly, ["provider", "hour"], "left").fillna(0, "downloads")
    alike = Window.partitionBy("provider", F.pmod(F.floor(F.unix_seconds("hour") / 3_600), F.lit(24)))
    judged = every.withColumn("expected", F.median("downloads").over(alike)).withColumn("low", F.col("downloads") < low_share * F.col("expected"))
    # Low hours in a row share the number of other hours before them.
    so_far = Window.partitionBy("provider").orderBy("hour")
    runs = judged.withColumn("run", F.count_if(~F.col("low")).over(so_far)).where("low").groupBy("provider", "run")
    outages = runs.agg(
        F.min("hour").alias("outage_start"), (F.max("hour") + hour).alias("outage_end"),
        F.sum("downloads").alias("downloads"), F.sum("expected").alias("expected"),
    )
    return outages.where(F.col("expected") - F.col("downloads") >= least_loss).drop("run")
