"""Proposals for the two public lists, learned from traffic that they don't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.netaddr import with_ipv4_number
from ..functions.text import is_blank, strip_whitespace
from ..session import stored
from .agents import AgentCatalog, agent_counts
from .denylist import Denylist, filter_ip_denylist

LEAST_REQUESTS = 5
PATTERNS = 20
#: A word finds the texts that may hold it by its first letters.
KEY_LETTERS = 4
LETTERS = r"\p{L}+"


def _adjoining(ranges: DataFrame, *by: str) -> DataFrame:
    """Ranges of blocks (``first`` to ``last`` and counts), joined where one follows another with the same ``by``."""
    in_order = Window.partitionBy(*by).orderBy("first")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + 1, F.lit(True))
    numbered = ranges.withColumn("_begins", begins).withColumn("_range", F.count_if("_begins").over(in_order))
    counts = [F.sum(name).alias(name) for name in ("requests", "bot_requests", "addresses")]
    return numbered.groupBy(*by, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"), *counts).drop("_range")


def _dotted(number: Column) -> Column:
    return F.concat_ws(".", *(F.shiftright(number, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)))


def suggest_datacenter_ranges(
    log: DataFrame, ip_ranges: DataFrame | Denylist, catalog: AgentCatalog,
    id_col: str = "eventId", ip_col: str = "ipAddress", agent_col: str = "userAgent", least_requests: int = LEAST_REQUESTS,
) -> DataFrame:
    """Address ranges that no listed range covers and whose requests come mostly from bots.

    A block of 256 addresses is suspect with ``least_requests`` requests or more of
    which over half are bots'; suspect blocks that adjoin form one range.  Copies
    of a request count once.  Blocks are joined within each /16 first, so that the
    last step only sees ranges that touch the edge of one: two for each /16 at most."""
    agent = strip_whitespace(F.coalesce(F.col(agent_col), F.lit(""))).alias("user_agent")
    unlisted = filter_ip_denylist(log.select(F.col(id_col).alias("id"), F.col(ip_col).alias("ip"), agent), ip_ranges, "ip")
    numbered = with_ipv4_number(unlisted, "ip", "number").where("number is not null")
    once = numbered.groupBy("id").agg(F.min(F.struct("number", "user_agent")).alias("row")).select("row.*")
    sent = once.groupBy("number", "user_agent").agg(F.count(F.lit(1)).alias("n"))
    addresses = catalog.with_labels(sent).groupBy("number").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.col("bot"), F.col("n")).otherwise(0)).alias("bot_requests")
    )
    blocks = addresses.groupBy(F.shiftright("number", 8).alias("first")).agg(
        F.sum("requests").alias("requests"), F.sum("bot_requests").alias("bot_requests"), F.count(F.lit(1)).alias("addresses")
    )
    suspect = blocks.where((F.col("requests") >= least_requests) & (2 * F.col("bot_requests") > F.col("requests")))
    near = _adjoining(suspect.withColumn("last", F.col("first")).withColumn("wide", F.shiftright("first", 8)), "wide")
    edge = (F.col("first") % 256 == 0) | (F.col("last") % 256 == 255)
    # All edges share one group.
    far = _adjoining(near.where(edge).withColumn("wide", F.lit(0).cast("long")), "wide")
    return near.where(~edge).unionByName(far).select(
        _dotted(F.col("first") * 256).alias("range_start"), _dotted(F.col("last") * 256 + 255).alias("range_end"), "requests", "bot_requests", "addresses"
    )


def _holding(words: DataFrame, agents: DataFrame, how: str) -> DataFrame:
    """Join ``words`` (``word``) to ``agents`` (``user_agent``) that hold them, also inside a longer word.

    Every place in an agent's words is listed by the one to four letters that
    follow, and a word by its first ones, so that only likely pairs are compared."""
    places = F.flatten(F.transform(
        F.regexp_extract_all("user_agent", F.lit(f"({LETTERS})")),
        lambda run: F.flatten(F.transform(F.sequence(F.lit(1), F.length(run)), lambda at: F.transform(
            F.sequence(F.lit(1), F.lit(KEY_LETTERS)), lambda size: F.substring(run, at, size)))),
    ))
    listed = agents.select("*", F.explode(F.array_distinct(places)).alias("key"))
    keyed = words.withColumn("word_key", F.substring("word", 1, KEY_LETTERS))
    return keyed.join(listed, (F.col("word_key") == F.col("key")) & F.col("user_agent").contains(F.col("word")), how).drop("word_key", "key")


def suggest_agent_patterns(spark: SparkSession, events: DataFrame, catalog: AgentCatalog, patterns: int = PATTERNS) -> DataFrame:
    """The words that would name the most requests by agents that no pattern matches.

    Words are chosen one by one; each time the one whose agents, without those of
    earlier words, sent the most requests (of equals the first in text order).  A
    word that a matched agent holds is no candidate: added to the end of the list,
    the proposals change no label.  Which agents hold a word is stored once; a step
    then sums the agents that none of the chosen words is found in, and only the
    best word of each step reaches the driver."""
    known = agent_counts(events).where(~is_blank(F.col("user_agent"))).withColumn("_agent", F.col("user_agent"))
    labelled = known.select("user_agent", "events", catalog.first_match().isNotNull().alias("matched"))
    chosen: list[tuple[int, str, int, int]] = []
    with stored(labelled, "agents") as agents:
        unmatched = agents.where("not matched").select("user_agent", "events")
        words = unmatched.select(F.explode(F.regexp_extract_all("user_agent", F.lit(f"({LETTERS})"))).alias("word")).distinct()
        usable = _holding(words, agents.where("matched").select("user_agent"), "left_anti")
        with stored(_holding(usable, unmatched, "inner"), "agent-words") as holding:
            while len(chosen) < patterns:
                free = F.lit(True)
                for _, word, _, _ in chosen:
                    free = free & ~F.col("user_agent").contains(F.lit(word))
                gains = holding.where(free).groupBy("word").agg(F.count(F.lit(1)).alias("agents"), F.sum("events").alias("events"))
                best = gains.orderBy(F.col("events").desc(), "word").first()
                if best is None:
                    break
                chosen.append((len(chosen) + 1, *best))
    return spark.createDataFrame(chosen, "rank int, pattern string, agents long, events long")
