"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semtab.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root``: every node of ``edges`` (``a``, ``b``) with the smallest node of its component.

    Each round gives a node the smallest root among its neighbours and then the
    root of that root, so chains halve from round to round. Only joins and
    partial minima are used: a node with very many neighbours is no task of its own.
    """
    both = materialize(edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct())
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                        .select("node", F.least("node", "root").alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        hooked = materialize(roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        above = hooked.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = materialize(hooked.join(above, hooked["root"] == above["up"])
                             .select("node", F.least("root", "top").alias("root"), (F.least("root", "top") != F.col("old")).alias("moved")))
        roots = jumped.select("node", "root")
        if not jumped.where("moved").limit(1).count():
            return roots.union(alone).groupBy("node").agg(F.min("root").alias("root"))
