"""Connected components of a link table, found with joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: ``(node, component)``.

    ``links`` holds node pairs in its columns ``a`` and ``b``; their order,
    repeats and self-links do not matter. Each round ties the neighbours of a
    node to the smallest one, first the larger neighbours and then the smaller
    ones, until only stars around the smallest nodes are left.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    state = None
    while True:
        around = edges.union(edges.select("v", "u"))
        lowest = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = around.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(lowest.select("u", F.col("low").alias("v")).union(small).distinct(), "edges")
        found = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", F.col("v").alias("component")).distinct()
    )
