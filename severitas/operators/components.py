"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from severitas.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) from links ``a``, ``b``.

    Every node keeps a label, at first itself. In each round a node and the node
    that its label names take the smallest label next to them, then labels skip
    ahead to their own labels, so long chains shrink by halves. Labels only
    fall; their sum stands still when all components are found.
    """
    links = links.filter(F.col("a") != F.col("b"))
    # Turned around in place, since a union would compute the links twice.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = checkpointed(links.select(F.inline(ways)).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")))
    total = None
    while total != (total := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]):
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        moved = checkpointed(labels.join(near, "node").select("node", "label", F.least("label", "near").alias("near")))
        # Few rows leave a task here, even if most nodes share one label.
        hooks = moved.groupBy(F.col("label").alias("node")).agg(F.min("near").alias("hook"))
        hooked = checkpointed(
            moved.join(hooks, "node", "left").select("node", F.least("near", "hook").alias("label"))
        )
        ahead = hooked.select(F.col("node").alias("label"), F.col("label").alias("ahead"))
        # Both sides come from storage, so Spark can split a label that most nodes share.
        labels = checkpointed(hooked.join(ahead, "label").select("node", F.col("ahead").alias("label")))
    return labels.withColumnRenamed("label", "component")
