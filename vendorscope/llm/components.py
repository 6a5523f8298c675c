"""Connected components of a graph given as links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorscope.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that has a link to another; a component is named by its least node.

    Each pass points the larger neighbours of a node to its least neighbour and
    then the smaller ones too, until every node points straight at the least one
    of its component.  The number of passes grows with the logarithm of the
    longest chain.  Minima are aggregated before they are joined, so a node with
    very many links is never gathered in one place.
    """
    node, other = F.col("node"), F.col("other")
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(node != other).distinct()
    stars, seen = cut_lineage(stars), None
    while True:
        both = stars.union(stars.select(other, node))
        least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
        upward = both.where(other > node).join(least, "node").select(other.alias("node"), F.col("least").alias("other"))
        upward = upward.distinct()
        least = upward.groupBy("node").agg(F.min("other").alias("least"))
        downward = upward.join(least, "node").where(other > F.col("least")).select(other.alias("node"), F.col("least").alias("other"))
        stars = cut_lineage(downward.union(least).distinct())
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == seen:
            break
        seen = now
    roots = stars.select(other.alias("node"), other.alias("component")).distinct()
    return stars.select("node", other.alias("component")).union(roots)
