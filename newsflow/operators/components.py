"""Connected components of a graph too large for one machine.

Two steps alternate until the edges stop changing.  In the large-star step every vertex
links its larger neighbours to the smallest vertex it knows; in the small-star step it
does the same with itself and its smaller neighbours.  Both keep the components as they
are, and the number of rounds grows with the logarithm of the longest path, so chains of
any length are resolved.  No vertex's neighbours are ever collected: each step is a
minimum per vertex joined back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.session import store


def _star(links: DataFrame) -> DataFrame:
    """``(u, v, m)``: ``links (u, v)`` with the smallest of u and all its v."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least.select("u", F.least("u", "m").alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges (src, dst)``; component is the smallest id reachable.

    Edges have no direction; repeated edges, loops and edges with a null end are allowed,
    the last are ignored.  A vertex with only a loop is its own component.
    """
    loops = edges.where("src = dst").select(F.col("src").alias("id"))
    now = store(edges.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _star(large)
        joined = small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v"))
        ).distinct()
        now = store(joined, "edges")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("v").alias("id")).unionByName(loops).distinct().join(now.select(F.col("u").alias("id")), "id", "left_anti")
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots.select("id", F.col("id").alias("component")))
