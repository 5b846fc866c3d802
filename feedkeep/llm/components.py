"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.session import shared_dir


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the smallest node among them and ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(smallest, "a")
    if only_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m"))


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``node`` and ``root``, the component's smallest node.

    ``links`` has long columns ``a`` and ``b``. Nodes link to their smallest
    neighbour's neighbours until only stars are left, which takes about as
    many steps as the logarithm of the longest path. Each step is kept in the
    shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = links.agg(mark).first()[0]
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(_to_smallest(both, True).distinct(), False).distinct().checkpoint()
        now = links.agg(mark).first()[0]
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
