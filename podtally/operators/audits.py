"""Audits of raw logs, addresses and the counting funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import day_start
from .agents import AgentCatalog
from .denylist import denylisted_flag
from .downloads import qualifies
from .prepare import normalize_columns, prepare_log


def repeated_log_rows(log: DataFrame, id_col: str = "eventId") -> DataFrame:
    """Request ids held by more than one row, with the number of copies and
    whether all copies are equal in every column (nulls equal nulls).

    Ids are counted first, so that whole rows are read only for the few that
    repeat.  Their copies are compared through the smallest and largest row of
    each id, which combine map-side like any other aggregate."""
    row = F.struct(*[F.col(f"`{c}`") for c in log.columns])
    again = log.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(id_col)
    return (
        log.join(again, id_col, "left_semi")
        .groupBy(F.col(id_col).alias("event_id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") > 1)
        .select("event_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def bot_share_by_day(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Per UTC day: requests, bot requests and their share.

    Requests are counted per (day, agent) first, so the catalog expression
    runs once per agent and day instead of once per request."""
    per_agent = (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(day_start(F.col("timestamp")).alias("day"), F.coalesce("user_agent", F.lit("")).alias("user_agent"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labelled = catalog.with_labels(per_agent)
    return (
        labelled.groupBy("day")
        .agg(F.sum("n").alias("events"), F.sum(F.when(F.col("bot"), F.col("n")).otherwise(0)).alias("bot_events"))
        .withColumn("bot_share", F.col("bot_events") / F.col("events"))
    )


def ip_agent_fanout(events: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per pseudonymised address: requests, distinct agents, distinct
    episodes and downloads (0 when none).

    Requests are counted per address, agent and episode first, and all other
    counts come from that table, so a gateway address costs one row per agent
    and episode rather than one task holding all its requests."""
    agent = F.coalesce("user_agent", F.lit("")).alias("ua")
    grouped = events.where(F.col("encoded_ip").isNotNull()).groupBy("encoded_ip", agent, "episode_id").agg(F.count(F.lit(1)).alias("n"))
    requests = grouped.groupBy("encoded_ip").agg(
        F.sum("n").alias("events"), F.count_distinct("ua").alias("agents"), F.count_distinct("episode_id").alias("episodes")
    )
    counted = downloads.groupBy("encoded_ip").agg(F.count(F.lit(1)).alias("downloads"))
    return (
        requests.join(counted, "encoded_ip", "left")
        .select(
            "encoded_ip",
            "events",
            "agents",
            "episodes",
            F.coalesce("downloads", F.lit(0)).cast("long").alias("downloads"),
        )
    )


FUNNEL_STAGES = ["raw", "not_denylisted", "valid", "not_bot", "groups", "downloads"]


def filter_funnel(
    raw: DataFrame,
    ip_ranges: DataFrame,
    catalog: AgentCatalog,
    salt: str,
    aliases: dict[str, str] | None = None,
    offset_seconds: int = 0,
) -> DataFrame:
    """Rows surviving each step from raw request to counted download.

    Every raw row is tagged with the first step that drops it.  One grouping then
    counts the valid rows by listener, episode and day and all others by tag, and
    the stages are sums over its rows."""
    log = normalize_columns(raw, aliases).withColumn("_denylisted", F.lit(False))
    if "ip" in log.columns:
        # Without an address a row fails validation; the tag tells why.
        log = denylisted_flag(log.drop("_denylisted"), ip_ranges, "ip", "_denylisted").withColumn("ip", F.when(~F.col("_denylisted"), F.col("ip")))
    cleaned = prepare_log(log, None, salt, keep={"_denylisted": "_denylisted"}).cleaned
    stage = F.when(F.col("_denylisted"), "denylisted").when(F.col("_reason").isNotNull(), "invalid").otherwise("valid")
    keys = ["encoded_ip", "user_agent", "episode_id", day_start(F.col("timestamp"), offset_seconds).alias("window_start")]
    valid = F.col("_stage") == "valid"
    ok = qualifies(F.col("http_method"), F.col("byte_range_start"), F.col("byte_range_end"))
    tagged = cleaned.withColumn("_stage", stage).select(
        "_stage", F.when(valid, F.struct(*keys)).alias("_group"), ok.alias("_ok"),
    )
    groups = tagged.groupBy("_stage", "_group").agg(F.count(F.lit(1)).alias("events"), F.bool_or("_ok").alias("accepted"))
    labelled = catalog.with_labels(groups, "_group.user_agent")
    listener = valid & ~F.col("bot")
    totals = labelled.agg(
        F.sum("events").alias("raw"),
        F.sum(F.when(F.col("_stage") != "denylisted", F.col("events"))).alias("not_denylisted"),
        F.sum(F.when(valid, F.col("events"))).alias("valid"),
        F.sum(F.when(listener, F.col("events"))).alias("not_bot"),
        F.count_if(listener).alias("groups"),
        F.count_if(listener & F.col("accepted")).alias("downloads"),
    )
    stack = ", ".join(f"'{s}', coalesce(`{s}`, 0)" for s in FUNNEL_STAGES)
    return totals.selectExpr(f"stack({len(FUNNEL_STAGES)}, {stack}) AS (stage, rows)").select(
        "stage", F.col("rows").cast("long").alias("rows")
    )
