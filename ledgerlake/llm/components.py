"""Connected components by alternating large-star and small-star steps.

A large-star step links every node's larger neighbours to its smallest neighbour, a
small-star step links its smaller neighbours and itself there.  Alternated, they turn each
component into a star around its smallest node in about log**2 of its size steps, without
ever gathering a component in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest of u and its neighbours as ``m``.

    The minimum is combined before the shuffle, and the join back is one that adaptive
    execution can split, so a node with very many neighbours is no bottleneck.
    """
    return edges.join(edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    found = _smallest(edges)
    links = F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))
    return found.select(F.inline(links)).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node it is linked with) for the links in
    the first two columns of ``edges``.

    Holds every node that is linked to a smaller one; a component's smallest node, like a
    node without links, is its own component and has no row.  Links to itself, repeated
    links and links with a null are harmless.  Each step ends in a reliable checkpoint, so
    lost executors cost at most one step.
    """
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        # The same links after a step mean that all components are stars.
        found = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 2**40)).first()
        if found == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = found
