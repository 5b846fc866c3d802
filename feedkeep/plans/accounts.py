"""Customer accounts and mistyped ids: which rows belong together though their ids differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeep.operators.graph import connected_groups
from feedkeep.sources.landing import (
    CURRENT_ORDERS_SQL, FILES_SQL, ITEM_LINES_SQL, ITEMS_BASE_SQL, ORDER_LINES_SQL, with_views,
)


def linked_customers(order_lines: DataFrame, item_lines: DataFrame) -> DataFrame:
    """Customers that orders link, over any number of steps: ``user_id``, ``group_id`` and ``group_size``.

    Each order links its customers to the smallest of them, not all pairs.
    """
    named = (order_lines.select("order_id", "user_id").unionByName(item_lines.select("order_id", "user_id"))
             .filter("order_id is not null and user_id is not null").distinct())
    least = named.groupBy("order_id").agg(F.min("user_id").alias("b"), F.max("user_id").alias("most")).filter("b <> most")
    groups = connected_groups(named.join(least, "order_id").select(F.col("user_id").alias("a"), "b"))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("user_id"), F.col("root").alias("group_id"), "group_size")


def _with_one_left_out(text: Column) -> Column:
    """The text, and every text that leaves out one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)),
                          lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(text == "", F.array().cast("array<string>")).otherwise(shorter)))


def relink_mistyped_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orphaned items with each order of the same customer whose id is one typing error away.

    Two ids that differ in one character inserted, deleted or replaced become
    equal when one or both leave a character out. Only such pairs are compared.
    """
    orphans = (items.filter("user_id is not null").join(orders.select("order_id"), "order_id", "left_anti")
               .select("user_id", "order_item_id", "order_id", F.col("order_timestamp").alias("item_time")))
    known = orders.join(orphans.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", F.col("order_id").alias("matched_order_id"), "order_timestamp")
    left = orphans.withColumn("shorter", F.explode(_with_one_left_out(F.col("order_id"))))
    right = known.withColumn("shorter", F.explode(_with_one_left_out(F.col("matched_order_id"))))
    return (left.join(right, ["user_id", "shorter"]).filter(F.levenshtein("order_id", "matched_order_id") == 1)
            .select("order_item_id", "order_id", "matched_order_id",
                    (F.col("item_time") == F.col("order_timestamp")).alias("same_time"))
            .distinct())


# -- expected results as DuckDB SQL --------------------------------------------------

LINKED_CUSTOMERS_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, ITEM_LINES_SQL, """
named AS (
  SELECT order_id, user_id FROM order_flagged WHERE NOT bad AND user_id IS NOT NULL
  UNION SELECT order_id, user_id FROM item_flagged WHERE NOT bad AND user_id IS NOT NULL),
links AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM named x JOIN named y USING (order_id)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a HAVING count(*) > 1
""").replace("WITH", "WITH RECURSIVE", 1)

RELINK_MISTYPED_ITEMS_SQL = with_views(*ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL, """
orphans AS (
  SELECT * FROM current_items i WHERE NOT EXISTS (SELECT 1 FROM current_orders o WHERE o.order_id = i.order_id))
SELECT i.order_item_id, i.order_id, o.order_id AS matched_order_id, i.order_timestamp = o.order_timestamp AS same_time
FROM orphans i JOIN current_orders o ON i.user_id = o.user_id AND levenshtein(i.order_id, o.order_id) = 1""")
