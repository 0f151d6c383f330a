"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.staging import stored


def _hang(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours v of each node u to the smallest node around u."""
    # The minima are written so that the join has two plain sides: adaptive
    # execution can then split a node with very many neighbours.
    least = stored(neighbours.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "components")
    moved = neighbours.join(least, "u").where("v > u" if larger_only else "v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger_only:
        moved = moved.union(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for every node with an edge.

    `edges` has two columns of long node ids; direction, repeats and loops do
    not matter.  Each turn hangs the neighbours of every node under the smallest
    one, first the larger neighbours, then the smaller ones, until all edges
    point to the smallest node of their component.  The number of turns grows
    with the logarithm of the longest chain; no component is ever gathered in
    one place.
    """
    a, b = edges.columns
    now = stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "components"
    )
    seal = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")))
    before = now.select(seal).first()
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = stored(_hang(stored(_hang(both, True), "components"), False), "components")
        after = now.select(seal).first()
        if after == before:
            break
        before = after
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
