"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

#: A small graph takes few tasks a round, and leaves few files behind.
LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; the component is its lowest node.

    ``links`` has two columns of one type.  Every round ties each node's
    neighbours to the lowest one, first the higher neighbours, then the lower
    ones.  Paths shrink by half or more, so rounds grow with the logarithm of the
    longest path; they end when every node is tied to its component's lowest one alone.
    """
    checkpoint_dir(links.sparkSession)
    links = links.toDF("high", "low").where("high != low")
    links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct().checkpoint()
    while True:
        ends = [F.struct(F.col(end).alias("node"), F.lit(up).alias("up")) for end, up in (("high", 1), ("low", 0))]
        nodes = links.select(F.inline(F.array(*ends))).groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
        # A node on the way to a lower one has links both up and down, or several down.
        between = F.count_if((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("least") == 0)))
        total, open_nodes = nodes.agg(F.coalesce(F.sum("up"), F.lit(0)), between).first()
        if not open_nodes:
            break
        tasks = 1 + total // LINKS_PER_TASK
        around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        lowest = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("least", "node").alias("least"))
        upper = around.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        lowest = upper.groupBy("node").agg(F.min("other").alias("least"))
        lower = upper.join(lowest, "node").where("other != least").select("other", "least")
        links = lower.union(lowest).toDF("high", "low").distinct().coalesce(tasks).checkpoint()
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").unionByName(roots)
