"""Transitive closure with shortest distances, as a level-by-level join.

Each round joins only the pairs found in the previous round (the frontier)
with the edges and keeps the pairs not seen before, so the loop ends after
as many rounds as the longest shortest chain, also when the edges contain
cycles. Every round is written out, which keeps the plan short and lets a
lost executor recompute from the last round only.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkg.session import cut_lineage


def shortest_closure(edges: DataFrame, child: str, parent: str) -> DataFrame:
    """(child, parent, steps): every ``parent`` reachable from ``child`` by one
    or more edges, with the fewest steps."""
    e = cut_lineage(edges.select(F.col(child).alias("_x"), F.col(parent).alias("_y")).distinct(), "closure_edges")
    frontier = cut_lineage(e.select("_x", "_y", F.lit(1).alias("steps")), "closure")
    seen = frontier
    levels = [frontier]
    for k in count(2):
        step = (
            frontier.select("_x", F.col("_y").alias("_m"))
            .join(e.select(F.col("_x").alias("_m"), "_y"), "_m")
            .select("_x", "_y")
            .distinct()
            .join(seen.select("_x", "_y"), ["_x", "_y"], "left_anti")
            .withColumn("steps", F.lit(k))
        )
        frontier = cut_lineage(step, "closure")
        if frontier.limit(1).count() == 0:
            break
        levels.append(frontier)
        seen = cut_lineage(seen.unionByName(frontier), "closure_seen")
    allk = reduce(DataFrame.unionByName, levels)
    return allk.select(F.col("_x").alias(child), F.col("_y").alias(parent), F.col("steps").cast("int"))
