"""Connected components of a graph of links, by iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Every round, each node takes the smallest name among its neighbours and then the name that this
    node bears itself, so the rounds grow with the logarithm of a component's width. Each round is
    written to the checkpoint folder. Links with a NULL end are ignored.
    """
    spark = links.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    one_way = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    both = one_way.unionByName(one_way.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    names = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = (
            both.join(names.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node").agg(F.min("component").alias("near"))
        )
        lowered = names.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("lower"))
        heads = names.select(F.col("node").alias("lower"), F.col("component").alias("head"))
        moved = lowered.join(heads, "lower").select("node", "before", F.least("lower", "head").alias("component")).checkpoint()
        names = moved.select("node", "component")
        if moved.where(F.col("before") != F.col("component")).isEmpty():
            return names
