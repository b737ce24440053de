"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandspark.llm.common import stored


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the smallest node of the component.

    Union-find on tables: in each round every node hooks on to the smallest root
    among its neighbours, then takes its root's root.  Chains halve in each round,
    so the rounds grow with the logarithm of a component's longest path.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root"))
    roots = stored(roots.withColumn("changed", F.lit(True)), "roots")
    while roots.filter("changed").limit(1).count():
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        hooked = roots.select("node", "root").join(near, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        roots = stored(hooked.join(jump, "via", "left").select(
            "node", F.least("via", "far").alias("root"),
            (F.least("via", "far") != F.col("old")).alias("changed")), "roots")
    return roots.select("node", "root")
