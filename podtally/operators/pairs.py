"""User agents that share an address: ordered event-pair counts.

For each address, ``n(a)`` is its number of requests with agent ``a``; a pair
of different agents (a, b) scores the sum over addresses of ``n(a) * n(b)``.

Plan: requests are first counted per (address, agent), so pair generation is
quadratic in distinct agents per address, not in requests.  The counts are
stored once, because both sides of the self-join and the list of crowded
addresses read them.  A gateway address
can still carry many agents; its agents are split into chunks of at most
``CHUNK_AGENTS`` (by a hash of the agent) on one side of the self-join and its
full agent list is repeated once per chunk on the other, so no task builds
more than ``CHUNK_AGENTS`` times that address's agent count pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored_copy

CHUNK_AGENTS = 256
TOP_PAIRS = 20


def user_agent_pairs(events: DataFrame, chunk_agents: int = CHUNK_AGENTS) -> DataFrame:
    """One row per ordered pair of different agents seen at a common
    address: ``user_agent_a, user_agent_b, pairs``."""
    known = events.where(F.col("encoded_ip").isNotNull())
    counts = stored_copy(known.groupBy("encoded_ip", "user_agent").agg(F.count(F.lit(1)).alias("n")), "agent-counts")
    # Only addresses with many agents need chunks: a short list, joined back.
    chunks = F.ceil(F.count(F.lit(1)) / F.lit(chunk_agents))
    crowded = counts.groupBy("encoded_ip").agg(chunks.alias("_chunks")).where("_chunks > 1")
    sized = counts.join(crowded, "encoded_ip", "left").withColumn("_chunks", F.coalesce("_chunks", F.lit(1).cast("long")))
    left = sized.select(
        "encoded_ip",
        F.col("user_agent").alias("user_agent_a"),
        F.col("n").alias("na"),
        F.pmod(F.xxhash64("user_agent"), F.col("_chunks")).alias("_chunk"),
    )
    right = sized.select(
        "encoded_ip",
        F.col("user_agent").alias("user_agent_b"),
        F.col("n").alias("nb"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_chunks") - 1)).alias("_chunk"),
    )
    joined = left.join(right, ["encoded_ip", "_chunk"]).where(
        ~F.col("user_agent_a").eqNullSafe(F.col("user_agent_b"))
    )
    return joined.groupBy("user_agent_a", "user_agent_b").agg(F.sum(F.col("na") * F.col("nb")).alias("pairs"))


def top_user_agent_pairs(pairs: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` unordered pairs (a before b in code-point order) with the
    most co-occurrences, ranked 1..k; ties by a then b ascending.

    ``orderBy(...).limit(k)`` runs as a per-task top-k followed by a merge of
    k rows per task, never a global sort."""
    unordered = pairs.where(F.col("user_agent_a") < F.col("user_agent_b"))
    top = unordered.orderBy(F.col("pairs").desc(), "user_agent_a", "user_agent_b").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("pairs").desc(), "user_agent_a", "user_agent_b"))
    return top.select(rank.cast("int").alias("rank"), "user_agent_a", "user_agent_b", "pairs")
