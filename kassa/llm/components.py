"""Connected components of a link table, computed by joins and aggregations only.

Alternates the two star steps of MapReduce connected components: each node
hands its larger neighbours (then its smaller ones) to the smallest node it
knows, until every node points straight at the smallest node of its component.
Each step is one aggregation with map-side combining and one join, so a node
with very many links never gathers them in one task, and the number of rounds
grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.session import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Replace each edge (node, other) by (other, smallest neighbour of node)."""
    smallest = edges.groupBy("node").agg(F.min(F.least("node", "other")).alias("low"))
    return edges.join(smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _towards_smallest(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # After a large star every edge runs from a larger node to a smaller one.
    linked = _towards_smallest(edges)
    moved = linked.select(F.col("other").alias("node"), F.col("low").alias("other"))
    own = linked.select("node", F.col("low").alias("other"))
    return moved.union(own).where("node > other").distinct()


def _state(edges: DataFrame) -> tuple:
    """A digest of the edge set; two equal states in a row end the rounds."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is the smallest node reachable.

    ``links`` has two bigint columns, read by position; direction, repeats and
    links from a node to itself do not matter, and rows with a null end are
    ignored. Nodes without a link to another node are not in the result.
    """
    a, b = links.columns[:2]
    edges = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    before = _state(edges)
    while before[0]:
        edges = materialize(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
