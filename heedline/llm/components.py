"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import stored


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and its neighbours; stored, so that skewed joins with it can be split."""
    return stored(links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least")))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that links to no other: then each component is a finished star."""
    ends = (links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(links.select(F.col("other").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 or (up = 1 and down = 1)").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (node, other) links; the component is its smallest node.

    Alternates two steps until all components are stars: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are.  Both keep
    the components as they are, and the number of rounds grows with the
    logarithm of the longest path, not with its length.  Groups are only ever
    aggregated, so a node with very many links isn't gathered in one place.
    """
    edge = [F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")]
    links = stored(links.where("node <> other").select(*edge).distinct())
    while not _settled(links):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _smallest_neighbours(both)
        large = stored(both.where("other > node").join(least, "node")
                       .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = _smallest_neighbours(large)
        links = stored(large.join(least, "node").where("other <> least").select("other", "least")
                       .unionByName(least.select(F.col("node").alias("other"), "least"))
                       .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
