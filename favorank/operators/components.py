"""Connected components of a graph given as an edge table.

The large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014): each step links every node to the smallest
neighbour it knows, until every component is a star around its smallest node.
Both steps are a partial minimum per node and an equi-join with it.  The minima
are saved before the join, so Spark knows their size and can split the links of a
node with very many neighbours over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favorank.sources.sinks import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``) that is not its component's smallest.

    Self-links and edges with a null end say nothing and are left out; an empty
    edge table gives an empty result.
    """
    links = saved(_oriented(edges.select(F.col("a").alias("node"), F.col("b").alias("parent"))), "links")
    seen = _digest(links)
    while seen[0]:
        links = saved(_small_star(_large_star(links)), "links")
        now = _digest(links)
        if now == seen:
            break
        seen = now
    return links.select("node", F.col("parent").alias("component"))


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links with the larger end as node."""
    return (
        links.where("node <> parent")
        .select(F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.union(links.select("parent", "node"))
    smallest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("smallest"))
    smallest = saved(smallest, "smallest-neighbours")
    return _oriented(both.where("parent > node").join(smallest, "node").select(F.col("parent").alias("node"), F.col("smallest").alias("parent")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = saved(links.groupBy("node").agg(F.min("parent").alias("smallest")), "smallest-parents")
    others = links.join(smallest, "node").select(F.col("parent").alias("node"), F.col("smallest").alias("parent"))
    return _oriented(others.union(smallest))


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
    return tuple(row)
