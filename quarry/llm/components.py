"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _to_smallest_of_all(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node it knows."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
    smallest = both.groupBy("node").agg(F.min("other").alias("known"))
    return (
        both.where("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("hi"), F.least("node", "known").alias("lo"))
        .distinct()
    )


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("known"))
    moved = edges.join(smallest, "hi").where("lo > known").select(F.col("lo").alias("hi"), F.col("known").alias("lo"))
    return moved.union(smallest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links``.

    ``links`` has two columns of one orderable type; ``component`` is the
    smallest node reachable.  Every round is a few grouped minima and joins on
    edge rows, and only its row count and checksum reach the driver.  Links of
    a node to itself and links with a null end are ignored.
    """
    one, two = (F.col(c) for c in links.columns)
    edges = links.where(one != two).select(F.greatest(one, two).alias("hi"), F.least(one, two).alias("lo")).distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = cut_lineage(_to_smallest_below(_to_smallest_of_all(edges)))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct()
    )
