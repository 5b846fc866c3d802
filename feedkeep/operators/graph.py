"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.session import shared_dir


def _step(links: DataFrame) -> DataFrame:
    """Link each node, and all that it links to, to the smallest node among them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).filter("a <> b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked node: ``node`` and ``root``, the group's smallest node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; NULLs link
    nothing. Links are rewritten until each node points at its root alone.
    Every step is a shuffle over single links, so a large group is spread over
    tasks like any other, and is kept in the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    links = links.filter("a <> b").select("a", "b").distinct().checkpoint()
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := links.agg(mark).first()[0]) != before:
        links, before = _step(links).checkpoint(), now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
