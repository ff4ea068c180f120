"""Clusters of user agents linked through shared addresses.

Two agents are linked when they occur at one address.  Each agent is labelled
with the smallest agent (code-point order) of its connected component.

The graph holds agents only: each address links its agents to the smallest of
them.  Addresses that share their agents give the same few links, so the graph
grows with the number of agents and not with the traffic.

Plan: the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014), which reaches a
forest of stars, each star one component with its smallest node at the
centre, in O(log^2 n) rounds and in practice about log n, whatever the
graph's shape.

Every step is one aggregation of each node's smallest neighbour (map-side
partial minima, so a star centre with millions of edges costs one row per
task in the shuffle) and one join of the edges with
those minima; the edges emitted are never more than the edges read, and no
pairs of neighbours are built.  Each round's edges are written as a table in
a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``)
and read back, so neither lineage nor plan grows with the rounds and a lost
executor only recomputes one round.  A round's folder is removed once the
next round is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir, remove_work_dir

MAX_ROUNDS = 200


def _node_minima(edges: DataFrame) -> DataFrame:
    """``u, m``: each node and the smallest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum.

    ``edges`` holds each undirected edge once as ``hi > lo``; the result too."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    larger = both.where(F.col("v") > F.col("u"))
    return larger.join(_node_minima(both), "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    keyed = down.join(_node_minima(down), "u")
    moved = keyed.where(F.col("v") != F.col("m")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    own = keyed.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one parent and every parent is a
    centre (has no parent itself); one aggregation over the edges."""
    roles = edges.select(F.col("hi").alias("node"), F.lit(1).alias("_child"), F.lit(False).alias("_parent")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("_child"), F.lit(True).alias("_parent"))
    )
    per_node = roles.groupBy("node").agg(F.sum("_child").alias("_parents"), F.bool_or("_parent").alias("_is_parent"))
    broken = per_node.where((F.col("_parents") > 1) | ((F.col("_parents") == 1) & F.col("_is_parent")))
    return broken.limit(1).count() == 0


def star_forest(edges: DataFrame, work: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Contract ``edges`` (``hi > lo``, each once) to one star per component.

    Returns ``hi, lo``: each node but the centres with its component's
    smallest node.  Rounds are written below ``work``, a folder made by
    ``new_work_dir``."""
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    edges = stored(edges, "round-0")
    for round_ in range(1, max_rounds + 1):
        if _is_star_forest(edges):
            return edges
        edges = stored(_small_star(_large_star(edges)), f"round-{round_}")
        remove_work_dir(spark, f"{work}/round-{round_ - 1}")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def ua_ip_components(events: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per distinct agent: ``user_agent, component,
    component_agents``."""
    seen = events.where(F.col("encoded_ip").isNotNull()).select("encoded_ip", F.coalesce("user_agent", F.lit("")).alias("hi")).distinct()
    smallest = seen.groupBy("encoded_ip").agg(F.min("hi").alias("lo"))
    edges = seen.join(smallest, "encoded_ip").where("hi > lo").select("hi", "lo").distinct()
    forest = star_forest(edges, new_work_dir(events.sparkSession, "components"), max_rounds)
    agents = seen.select(F.col("hi").alias("user_agent")).distinct()
    labels = agents.join(forest.select(F.col("hi").alias("user_agent"), "lo"), "user_agent", "left").select(
        "user_agent", F.coalesce("lo", "user_agent").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_agents"))
    return labels.join(sizes, "label").select(
        "user_agent", F.col("label").alias("component"), "component_agents"
    )
