"""Friendship graph of the loaded user profiles: connected groups and PageRank.

Nodes are every loaded user and every friend id a profile lists; edges come
from the friends lists (``reports.friend_edges``).  Both algorithms iterate
joins and aggregates over the edge list, so every step is a distributed
job; aggregates combine map-side, so a user with thousands of friends costs
one partial row per task.  Lineage is cut every round with a reliable
checkpoint in the cluster's checkpoint folder, so a lost executor only
recomputes the current round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import components
from quarry.plans import current
from quarry.plans.reports import friend_edges
from quarry.session import checkpoint_dir


def _nodes(users: DataFrame, edges: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))
    ).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id reachable from each node."""
    linked = components.connected_components(edges.select("src", "dst"))
    return nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def friend_graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and directed friend edges of the loaded profiles, computed once and checkpointed."""
    checkpoint_dir(spark)
    users = current.upsert_users_latest(spark, base_dir, ("friends",)).select("user_id", "friends").checkpoint()
    edges = friend_edges(users).select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst")).checkpoint()
    return _nodes(users, edges).checkpoint(), edges


def friend_graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node of the friendship graph with its component (smallest id) and the component's size."""
    nodes, edges = friend_graph(spark, base_dir)
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``node, rank``: PageRank with dangling rank spread evenly over all nodes.

    Each round joins ranks to out-links, sums the inflow per node and adds
    the rank of dangling nodes spread over all nodes.  Power iteration
    contracts by ``damping``, so once the L1 change of a round is at most
    ``tolerance * (1 - damping) / damping`` the ranks are within
    ``tolerance`` of the fixed point.

    Nodes have numbers meanwhile, and links stay in place by their source, so that a round
    shuffles no more than a number and a sum per link.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("src", "dst").distinct()
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    numbered = nodes.select("node").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    sources = numbered.join(out_degree.withColumnRenamed("src", "node"), "node", "left").select("node", "id", "deg").checkpoint()
    counts = sources.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("deg").isNull()).alias("d")).first()
    if not counts["n"]:
        return sources.select("node", F.lit(None).cast("double").alias("rank"))
    from_ids = sources.select(F.col("node").alias("src"), F.col("id").alias("source"), (1.0 / F.col("deg")).alias("share"))
    to_ids = numbered.select(F.col("node").alias("dst"), F.col("id").alias("target"))
    links = edges.join(from_ids, "src").join(to_ids, "dst").select("source", "target", "share")
    links = links.repartition(tasks, "source").checkpoint()
    n, spread = counts["n"], counts["d"] / counts["n"]
    stop_at = tolerance * (1.0 - damping) / damping
    ranks = sources.select("id", F.col("deg").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank"))
    max_rounds = max(1, math.ceil(math.log(tolerance / 2) / math.log(damping)))
    for _ in range(max_rounds):
        inflow = links.join(ranks.select(F.col("id").alias("source"), "rank"), "source").groupBy("target").agg(
            F.sum(F.col("rank") * F.col("share")).alias("inflow")
        )
        base = (1.0 - damping + damping * spread) / n
        ranks = ranks.join(inflow.withColumnRenamed("target", "id"), "id", "left").select(
            "id",
            "dangling",
            F.col("rank").alias("before"),
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
        ).checkpoint()
        change, spread = ranks.agg(
            F.sum(F.abs(F.col("rank") - F.col("before"))), F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))
        ).first()
        if change <= stop_at:
            break
    return numbered.join(ranks, "id").select("node", "rank")


def user_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every node in the directed friends graph."""
    nodes, edges = friend_graph(spark, base_dir)
    return pagerank(nodes, edges).select(F.col("node").alias("user_id"), "rank")
