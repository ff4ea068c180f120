"""Datacenter address denylist: a range anti-join and its audits.

Ranges are cut at /16 boundaries so that the lookup is an equi-join on the
bucket plus a ``between`` check, never a nested-loop join.  The range list is
a published lookup list of a few thousand rows that does not grow with the
traffic.  Spark knows its size from its files and broadcasts it up to
``spark.sql.autoBroadcastJoinThreshold``; a longer list is joined by bucket.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.netaddr import BUCKET_BITS, bucket_of, with_ipv4_number
from ..sources.catalogs import load_ip_ranges, merge_bucket_pieces, range_buckets

def coverage_intervals(ip_ranges: DataFrame) -> DataFrame:
    """Disjoint covered intervals per /16 bucket (``bucket, lo, hi``).

    Repeated and overlapping ranges merge, so each address matches at most
    one interval."""
    return merge_bucket_pieces(range_buckets(load_ip_ranges(ip_ranges)))


def _as_sides(pieces: DataFrame, *keep: str) -> DataFrame:
    return pieces.select(*keep, F.col("bucket").alias("_b"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))


class Denylist:
    """The datacenter range list prepared for lookups.

    Loading it runs no job.  ``pieces`` (ranges cut at /16 boundaries, possibly
    overlapping) serve the anti-join, where any covering piece drops the row;
    ``intervals`` (merged, disjoint) serve lookups that must not duplicate rows."""

    def __init__(self, ip_ranges: DataFrame):
        self.ip_ranges = ip_ranges

    @cached_property
    def pieces(self) -> DataFrame:
        return _as_sides(range_buckets(load_ip_ranges(self.ip_ranges)))

    @cached_property
    def intervals(self) -> DataFrame:
        return _as_sides(coverage_intervals(self.ip_ranges))

    @staticmethod
    def _keyed(df: DataFrame, ip_col: str) -> DataFrame:
        return with_ipv4_number(df, ip_col, "_n").withColumn("_nb", bucket_of(F.col("_n")))

    @staticmethod
    def _covers() -> Column:
        return (F.col("_nb") == F.col("_b")) & F.col("_n").between(F.col("_lo"), F.col("_hi"))

    def drop_listed(self, df: DataFrame, ip_col: str) -> DataFrame:
        """Rows whose address is not covered (see ``filter_ip_denylist``)."""
        return self._keyed(df, ip_col).join(self.pieces, self._covers(), "left_anti").drop("_n", "_nb")

    def flag_listed(self, df: DataFrame, ip_col: str, flag: str = "denylisted") -> DataFrame:
        """Add a boolean column telling whether the address is covered."""
        joined = self._keyed(df, ip_col).join(self.intervals, self._covers(), "left")
        return joined.withColumn(flag, F.col("_b").isNotNull()).drop("_n", "_nb", "_b", "_lo", "_hi")


def as_denylist(ip_ranges: "DataFrame | Denylist") -> Denylist:
    return ip_ranges if isinstance(ip_ranges, Denylist) else Denylist(ip_ranges)


def filter_ip_denylist(df: DataFrame, ip_ranges: "DataFrame | Denylist", ip_col: str) -> DataFrame:
    """Drop rows whose address (exactly as given) lies in a listed range.

    Null, empty, padded, malformed and IPv6 values are kept: they have no
    number and so never match.  ``ip_ranges`` is the range table or a loaded
    ``Denylist``."""
    return as_denylist(ip_ranges).drop_listed(df, ip_col)


def denylisted_flag(df: DataFrame, ip_ranges: "DataFrame | Denylist", ip_col: str, flag: str = "denylisted") -> DataFrame:
    """Add a boolean column telling whether the address is denylisted."""
    return as_denylist(ip_ranges).flag_listed(df, ip_col, flag)


def denylist_hits_by_provider(log: DataFrame, ip_ranges: DataFrame, ip_col: str = "ipAddress") -> DataFrame:
    """Per provider: rows and distinct addresses its ranges remove.

    Ranges are merged per provider first, so a row covered by two ranges of
    one provider counts once, and a row covered by two providers counts for
    both."""
    per_provider = merge_bucket_pieces(range_buckets(load_ip_ranges(ip_ranges), "provider"), "provider")
    pieces = _as_sides(per_provider, "provider")
    keyed = (
        with_ipv4_number(log.select(F.col(ip_col).alias("_ip")), "_ip", "_n")
        .where(F.col("_n").isNotNull())
        .withColumn("_nb", bucket_of(F.col("_n")))
    )
    cond = (F.col("_nb") == F.col("_b")) & F.col("_n").between(F.col("_lo"), F.col("_hi"))
    hits = keyed.join(pieces, cond, "inner")
    per_ip = hits.groupBy("provider", "_ip").agg(F.count(F.lit(1)).alias("_rows"))
    return per_ip.groupBy("provider").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_ips")
    )


def _marks_before(marks: DataFrame, queries: DataFrame, strict: bool) -> DataFrame:
    """For each query row (``_key``, ``_v``), ``_below``: the number of mark
    values (``_v``) below it, strictly (``<``) or not (``<=``).

    Exact rank counting without pairs: a running sum of marks per /16 bucket
    of the value, ordered so that ties fall on the right side, plus the
    marks of all lower buckets.  The per-bucket totals have at most one row
    per /16 bucket of the address space (65,536), so their prefix sum runs
    in one small window and the result is broadcast."""
    both = marks.select(F.lit(None).cast("struct<range_start:string,range_end:string,provider:string>").alias("_key"),
                        "_v", F.lit(1).alias("_mark")).unionByName(
        queries.select("_key", "_v", F.lit(0).alias("_mark"))
    ).withColumn("_vb", F.shiftright("_v", BUCKET_BITS))
    tie = F.col("_mark").asc() if strict else F.col("_mark").desc()
    running = Window.partitionBy("_vb").orderBy(F.col("_v").asc(), tie).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_in_bucket", F.sum("_mark").over(running)).where(F.col("_mark") == 0)
    totals = both.groupBy("_vb").agg(F.sum("_mark").alias("_marks"))
    lower = totals.select(
        "_vb", F.coalesce(F.sum("_marks").over(Window.orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("_lower")
    )
    return within.join(F.broadcast(lower), "_vb").select(
        "_key", (F.col("_lower") + F.col("_in_bucket")).alias("_below")
    )


def overlapping_ip_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Ranges listed more than once or sharing an address with another
    distinct range, with their copy count and number of overlapping ranges.

    A range is a distinct (range_start, range_end, provider).  Range b shares
    an address with a exactly when ``b.lo <= a.hi`` and ``b.hi >= a.lo``, and
    every b with ``b.hi < a.lo`` also has ``b.lo <= a.hi``, so

        overlaps(a) = #{b: b.lo <= a.hi} - #{b: b.hi < a.lo} - 1

    (the 1 is a itself).  Both counts are ranks, found by sorting, so no pair
    of ranges is ever built, however many ranges share a bucket."""
    valid = load_ip_ranges(ip_ranges)
    ranges = valid.groupBy("range_start", "range_end", "provider", "lo", "hi").agg(
        F.count(F.lit(1)).alias("copies")
    ).withColumn("_key", F.struct("range_start", "range_end", "provider"))
    starts_upto_end = _marks_before(
        ranges.select(F.col("lo").alias("_v")), ranges.select("_key", F.col("hi").alias("_v")), strict=False
    ).withColumnRenamed("_below", "_reach")
    ends_before_start = _marks_before(
        ranges.select(F.col("hi").alias("_v")), ranges.select("_key", F.col("lo").alias("_v")), strict=True
    ).withColumnRenamed("_below", "_clear")
    counted = ranges.join(starts_upto_end, "_key").join(ends_before_start, "_key")
    return counted.select(
        "range_start", "range_end", "provider", "copies",
        (F.col("_reach") - F.col("_clear") - 1).cast("long").alias("overlaps"),
    ).where((F.col("copies") > 1) | (F.col("overlaps") > 0))
