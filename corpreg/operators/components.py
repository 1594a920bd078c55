"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpreg.session import staged


def _toward_smaller_nodes(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low")))


def _toward_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of these."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two columns of node ids; direction, repeats and self-links do
    not matter, null ends are ignored. Two kinds of step alternate until no edge
    moves, about as many as the logarithm of the longest chain. Minima are
    taken before the shuffle, so a node with very many links is no hot key there.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    edges = staged(edges, "components")
    while True:
        after = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")) \
                .unionByName(edges.select(F.col("low"), F.col("low")).distinct()
                             .toDF("node", "component"))
        before = after
        edges = staged(_toward_smallest_neighbour(
            _toward_smaller_nodes(edges).distinct()).distinct(), "components")
