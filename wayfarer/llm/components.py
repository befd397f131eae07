"""Connected components of large graphs by alternating star contraction.

Every round first hangs a node's larger neighbours, then its smaller ones, on the smallest node
it sees. The edges end as stars around each component's smallest node after a number of rounds
that grows with the logarithm of the graph. Nothing but one row of counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as (node, root).

    ``edges`` has two columns of comparable values; direction, repeats and loops don't matter.
    Nodes that are their own root, and those without edges, have no row.
    """
    a, b = edges.columns
    stars = materialize(_down(edges.select(F.col(a).alias("node"), F.col(b).alias("root"))))
    before = None
    while (now := _digest(stars)) != before and now[0]:
        before = now
        stars = materialize(_small_star(_large_star(stars)))
    return stars


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    return edges.where("node != root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of its neighbours and itself."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("smallest")).withColumnRenamed("node", "root")
    return _down(edges.join(smallest, "root", "left").select("node", F.coalesce("smallest", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    linked = edges.join(smallest, "node").select(F.explode(F.array(F.struct("node", "smallest"), F.struct(F.col("root").alias("node"), "smallest"))).alias("edge"))
    return _down(linked.select("edge.node", F.col("edge.smallest").alias("root")))
