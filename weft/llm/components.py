"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.common import staged
from weft.session import materialize


def lowest(pairs: DataFrame) -> DataFrame:
    """Per ``node``, the ``low``-est node that it is paired with."""
    return pairs.groupBy("node").agg(F.min("to").alias("low"))


def pointed(pairs: DataFrame, low: DataFrame, where: str) -> DataFrame:
    """The pairs that meet ``where``, turned round: the other node, and this one's lowest."""
    return pairs.join(low, "node").where(where).select(F.col("to").alias("node"), F.col("low").alias("to"))


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link to another one; ``component`` is the
    smallest node reachable from it.

    Alternates two steps until nothing changes: every node first points its larger neighbours,
    then its smaller ones, at the smallest neighbour it knows. Distances to the smallest node
    shrink by halves, so few rounds suffice. Minima are aggregated partially and written before they
    are joined back to the links. Spark then splits the links of a node that has very many of them
    over several tasks, which it cannot do where an aggregation by node shares the join's stage.
    """
    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())

    pairs = materialize(links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("to")).distinct())
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = staged(lowest(both).select("node", F.least("node", "low").alias("low")), "lowest-neighbours")
        outer = staged(pointed(both, low, "to > node"), "links-to-lowest")
        low = staged(lowest(outer), "lowest-neighbours")
        pairs = materialize(pointed(outer, low, "to > low").unionByName(
            low.select("node", F.col("low").alias("to"))).distinct())
        before, now = now, state(pairs)
    roots = pairs.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return pairs.select("node", F.col("to").alias("component")).unionByName(roots)
