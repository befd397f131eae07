"""Connected components by contraction: which nodes a chain of links joins.

Every node joins the smallest node it is linked to, if that is smaller than itself. Those that
joined are then replaced by the node they ended at, and the links left between different ones form
the next, smaller graph. Of two linked nodes at least one joins another, so each graph has at most
half the linked nodes of the one before, and chains of any length end after few rounds. The driver
sees only whether links are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import materialize


def _followed(steps: DataFrame) -> DataFrame:
    """Steps (node, root) followed to their ends, each time twice as far."""
    while True:
        ends = steps.select(F.col("node").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(ends, "root").select("node", F.col("next").alias("root"), (F.col("root") != F.col("next")).alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that links lead to from each linked node, itself included: (node, root).

    ``links`` has two columns of comparable values. Direction and repeats don't matter, and nulls
    link nothing. Nodes linked to themselves at most have no row.
    """
    a, b = (F.col(c) for c in links.columns)
    both = F.explode(F.array(F.struct(a.alias("node"), b.alias("other")), F.struct(b.alias("node"), a.alias("other"))))
    links = materialize(links.where(a != b).select(both.alias("link")).select("link.*").distinct())
    found = None
    while found is None or not links.isEmpty():
        steps = _followed(links.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root")))
        ends = steps.select(F.col("node").alias("other"), F.col("root").alias("other_root"))
        links = materialize(links.join(steps, "node").join(ends, "other").where("root != other_root").select(F.col("root").alias("node"), F.col("other_root").alias("other")).distinct())
        if found is None:
            found = steps
        else:
            later = steps.select(F.col("node").alias("root"), F.col("root").alias("last"))
            found = materialize(found.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
    return found
