"""The two lookup lists: the user-agent rule catalog and the datacenter
address ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import UNKNOWN
from ..functions.netaddr import BUCKET_BITS, with_ipv4_number


AGENT_LIST = "array<struct<user_agents:array<string>,app:string,device:string,os:string,bot:boolean,description:string>>"
DATACENTER_LIST = "range_start string, range_end string, provider string, provider_url string"


def read_agent_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a public user-agent list, one JSON file with an array of rules, as
    the table that ``load_ua_rules`` takes; ``rule_pos`` is a rule's place in it.

    Keys other than the rule's fields are ignored; text that isn't such an array
    fails the job."""
    rules = F.from_json("value", AGENT_LIST, {"mode": "FAILFAST"})
    placed = spark.read.text(path, wholetext=True).select(F.posexplode(rules).alias("rule_pos", "rule"))
    return placed.select("rule_pos", "rule.*")


def read_datacenter_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a public datacenter list, CSV without a header line, as the table
    that ``load_ip_ranges`` takes.  An empty provider is ``''``, never null."""
    rows = spark.read.csv(
        path, schema=DATACENTER_LIST, sep=",", quote='"', escape='"', multiLine=True, lineSep="\n", encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST",
    )
    return rows.withColumn("provider", F.coalesce("provider", F.lit("")))


def load_ua_rules(ua_rules: DataFrame) -> DataFrame:
    """Flatten the rule catalog into one row per pattern.

    Input: ``rule_pos int, user_agents array<string>, app, device, os string,
    bot boolean``.  Patterns are ordered by ascending ``rule_pos`` and then by
    position in ``user_agents``; ``priority`` numbers them from 0 without gaps
    (null patterns are skipped and take no number).  Missing ``app``,
    ``device`` and ``os`` become ``Unknown`` and a missing ``bot`` false.

    The catalog is a small lookup list that does not grow with the traffic,
    so numbering it with one ordered window is cheap.
    """
    exploded = ua_rules.select(
        "rule_pos",
        F.posexplode("user_agents").alias("pattern_pos", "pattern"),
        F.coalesce("app", F.lit(UNKNOWN)).alias("app"),
        F.coalesce("device", F.lit(UNKNOWN)).alias("device"),
        F.coalesce("os", F.lit(UNKNOWN)).alias("os"),
        F.coalesce("bot", F.lit(False)).alias("bot"),
    ).where(F.col("pattern").isNotNull())
    order = Window.orderBy("rule_pos", "pattern_pos")
    return exploded.select(
        (F.row_number().over(order) - 1).cast("int").alias("priority"),
        F.col("rule_pos").cast("int").alias("rule_pos"),
        F.col("pattern_pos").cast("int").alias("pattern_pos"),
        "pattern",
        "app",
        "device",
        "os",
        "bot",
    )


def load_ip_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Turn ``range_start``/``range_end`` address text into numbers.

    Rows whose bounds are not both dotted quads, or whose start lies above
    the end, are left out; repeats are kept."""
    numbered = with_ipv4_number(with_ipv4_number(ip_ranges, "range_start", "lo"), "range_end", "hi")
    return numbered.select("range_start", "range_end", "lo", "hi", "provider").where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
    )


def range_buckets(ranges: DataFrame, *keep: str) -> DataFrame:
    """Split numeric ranges (``lo``, ``hi``) at /16 boundaries.

    Each output row lies inside one bucket, so a lookup can equi-join on the
    bucket and check ``between`` only against that bucket's pieces."""
    first = F.shiftright("lo", BUCKET_BITS)
    last = F.shiftright("hi", BUCKET_BITS)
    exploded = ranges.select(*keep, "lo", "hi", F.explode(F.sequence(first, last)).alias("bucket"))
    base = F.shiftleft(F.col("bucket"), BUCKET_BITS)
    return exploded.select(
        *keep,
        "bucket",
        F.greatest("lo", base).alias("lo"),
        F.least("hi", base + F.lit((1 << BUCKET_BITS) - 1)).alias("hi"),
    )


def merge_bucket_pieces(pieces: DataFrame, *by: str) -> DataFrame:
    """Merge overlapping or adjacent pieces within each bucket (and each
    ``by`` group) into disjoint intervals, so that an address matches at most
    one interval per group.  Classic gaps-and-islands over a window that is
    partitioned by bucket, never global."""
    keys = [*by, "bucket"]
    order = Window.partitionBy(*keys).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    flagged = pieces.withColumn("_reach", F.max("hi").over(order)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("lo") > F.col("_reach") + 1), 1).otherwise(0)
    )
    island = Window.partitionBy(*keys).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.withColumn("_island", F.sum("_new").over(island))
        .groupBy(*keys, "_island")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .drop("_island")
    )
