"""Five-minute user-agent look-back at one address.

For each event, the other informative agents seen at the same address in the
previous five minutes: candidates have a different agent that is not a
generic media library (``okhttp``, ``AppleCoreMedia``) and Unix seconds ``u``
with ``t - 300 < u < t``.

Plan: a range-framed window partitioned by (address, time bucket) and ordered
by seconds.  Partitioning by address alone would put a gateway address that
carries a large share of all traffic into one task; with buckets of five minutes
every window partition holds little more than what a single row may have to list,
so an address spreads over as many tasks as its requests have five-minute spans.
Informative events in the last 299 seconds of a bucket are also copied into the
next bucket as candidates only, so frames that cross a bucket boundary are
complete.  A copy carries its agent and time, nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import EVENT_FIELDS
from .agents import AgentCatalog, is_generic_agent

LOOKBACK_SECONDS = 300
BUCKET_SECONDS = LOOKBACK_SECONDS
# App hints keep one candidate for each second, so their buckets can be longer.
HINT_BUCKET_SECONDS = 3_600


def _bucketed(rows: DataFrame, candidates: DataFrame, bucket_seconds: int) -> DataFrame:
    """Union of query rows (``_query`` true) and candidate rows, each keyed
    by (address, bucket); candidates near a bucket end also enter the next
    bucket."""
    reach = LOOKBACK_SECONDS - 1
    bucket = F.floor(F.col("_t") / bucket_seconds)
    cand = candidates.withColumn("_bucket", bucket)
    spill = cand.where(F.col("_t") - F.col("_bucket") * bucket_seconds >= bucket_seconds - reach).withColumn(
        "_bucket", F.col("_bucket") + 1
    )
    return rows.withColumn("_bucket", bucket).unionByName(cand.unionByName(spill), allowMissingColumns=True)


def user_agent_lookback(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every event (unreadable times skipped) with ``ip_user_agents``: the
    candidate (user_agent, unix) entries, newest first, repeats kept; the list
    is empty, never null, when there are none.

    Each event is read once and is both a query row (in its own bucket) and a
    candidate for later rows; an informative event in the last 299 seconds of
    its bucket is also copied, as a candidate only, into the next bucket."""
    reach = LOOKBACK_SECONDS - 1
    timed = events.where(F.col("timestamp").isNotNull()).withColumn("_t", F.unix_seconds("timestamp"))
    own = F.floor(F.col("_t") / bucket_seconds)
    informative = ~is_generic_agent(F.col("user_agent"))
    spills = informative & (F.col("_t") - own * bucket_seconds >= bucket_seconds - reach)
    spread = timed.select(
        *EVENT_FIELDS,
        "_t",
        informative.alias("_informative"),
        own.alias("_own"),
        F.explode(F.when(spills, F.array(own, own + 1)).otherwise(F.array(own))).alias("_bucket"),
    ).withColumn("_query", F.col("_bucket") == F.col("_own"))
    needed = ["encoded_ip", "user_agent"]
    only_queries = [F.when(F.col("_query"), F.col(name)).alias(name) for name in EVENT_FIELDS if name not in needed]
    both = spread.select(*needed, *only_queries, "_t", "_informative", "_bucket", "_query")
    frame = Window.partitionBy("encoded_ip", "_bucket").orderBy("_t").rangeBetween(-reach, -1)
    seen = F.collect_list(
        F.when(F.col("_informative"), F.struct(F.col("_t").alias("unix"), F.col("user_agent").alias("user_agent")))
    ).over(frame)
    listed = both.withColumn("_seen", seen).where(F.col("_query"))
    others = F.filter(F.col("_seen"), lambda x: ~x["user_agent"].eqNullSafe(F.col("user_agent")))
    newest_first = F.sort_array(others, asc=False)
    entries = F.transform(
        newest_first, lambda x: F.struct(x["user_agent"].alias("user_agent"), x["unix"].cast("long").alias("unix"))
    )
    return listed.select(*EVENT_FIELDS, entries.alias("ip_user_agents"))


def lookback_app_hints(
    downloads: DataFrame, events: DataFrame, catalog: AgentCatalog, bucket_seconds: int = HINT_BUCKET_SECONDS
) -> DataFrame:
    """For downloads by generic media libraries, the informative agent that
    requested most recently at the same address within the five minutes
    before the download's timestamp (ties: the smallest agent), and its app
    label; null when there is none."""
    generic = downloads.where(is_generic_agent(F.col("user_agent"))).withColumn(
        "_t", F.unix_seconds("timestamp")
    )
    rows = generic.select("id", "encoded_ip", "window_start", "user_agent", "app", "_t", F.lit(True).alias("_query"))
    # One candidate for each second is enough: the smallest agent.
    candidates = (
        events.where(F.col("timestamp").isNotNull() & ~is_generic_agent(F.col("user_agent")))
        .groupBy("encoded_ip", F.unix_seconds("timestamp").alias("_t"))
        .agg(F.min(F.coalesce("user_agent", F.lit(""))).alias("_cand_ua"))
        .withColumn("_query", F.lit(False))
    )
    both = _bucketed(rows, candidates, bucket_seconds)
    # The latest candidate so far is carried forward; its age is checked afterwards.
    frame = Window.partitionBy("encoded_ip", "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(~F.col("_query"), F.struct(F.col("_t").alias("t"), F.col("_cand_ua").alias("ua")))).over(frame)
    recent = F.when(F.col("_latest.t") > F.col("_t") - LOOKBACK_SECONDS, F.col("_latest.ua"))
    hinted = both.withColumn("_latest", latest).where(F.col("_query")).select(
        "id", "window_start", "user_agent", F.col("app").alias("_download_app"), recent.alias("hint_user_agent")
    )
    labelled = catalog.with_labels(hinted.withColumn("_hint", F.coalesce("hint_user_agent", F.lit(""))), "_hint")
    return labelled.select(
        "id",
        "window_start",
        "user_agent",
        F.col("_download_app").alias("app"),
        "hint_user_agent",
        F.when(F.col("hint_user_agent").isNotNull(), F.col("app_label")).alias("hint_app"),
    )
