"""Market-basket mining over current order items.

A basket is the set of distinct product ids of one order's current items.
Frequent sets come from Spark ML's FP-Growth, a parallel algorithm that never
enumerates all pairs of a basket: items below the support threshold are
dropped first, and each basket only ships conditional prefixes of frequent
items to the task owning each item. Rules are then derived by joins between
the frequent sets and their subsets, which are frequent as well.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.session import shared_dir


def baskets(items: DataFrame) -> DataFrame:
    """One row per order with at least one product: ``basket`` (distinct product ids)."""
    return (items.filter(F.col("product_id").isNotNull())
            .groupBy("order_id").agg(F.collect_set("product_id").alias("basket")))


def frequent_itemsets(items: DataFrame, min_support: float = 0.02,
                      max_size: int | None = None) -> DataFrame:
    """Product sets contained in at least ``min_support`` of baskets.

    Columns: items (sorted ascending), size, baskets, support. The sets are
    kept in the shared folder, so using them again does not mine them again.
    """
    shared_dir(items.sparkSession)
    b = baskets(items).cache()
    n = b.count()
    model = FPGrowth(itemsCol="basket", minSupport=min_support, minConfidence=1.0).fit(b)
    sets = model.freqItemsets
    if max_size is not None:
        sets = sets.filter(F.size("items") <= max_size)
    out = sets.select(F.array_sort("items").alias("items"),
                      F.size("items").cast("int").alias("size"),
                      F.col("freq").alias("baskets"),
                      (F.col("freq") / F.lit(float(n))).alias("support")).checkpoint()
    b.unpersist()
    return out


def product_pair_counts(items: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_support`` of baskets.

    Only products that are frequent themselves can form such a pair. Pairs are
    made within each basket of those and counted before they are shuffled.
    """
    bought = items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    n = bought.agg(F.count_distinct("order_id")).first()[0]
    least = F.lit(math.ceil(min_support * n))
    frequent = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= least)
    kept = (bought.join(frequent.select("product_id"), "product_id", "left_semi")
            .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket")))
    after = F.slice("basket", F.col("at") + 2, F.size("basket"))
    return (kept.select(F.posexplode("basket").alias("at", "product_a"), "basket")
            .select("product_a", F.explode(after).alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
            .filter(F.col("baskets") >= least)
            .withColumn("support", F.col("baskets") / F.lit(float(n))))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rules ``X -> y`` from frequent sets: confidence = baskets(S) / baskets(S - y).

    Every subset of a frequent set is frequent, so both lookups are joins with
    the itemset table itself; lift divides by the consequent's own support.
    """
    big = itemsets.filter(F.col("size") >= 2)
    split = big.select(F.col("items").alias("_s"), "baskets", "support",
                       F.explode("items").alias("consequent"))
    split = split.withColumn("antecedent", F.array_remove("_s", F.col("consequent")))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("_ab"))
    single = itemsets.filter(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_cs"))
    rules = (split.join(ante, "antecedent").join(single, "consequent")
             .withColumn("confidence", F.col("baskets") / F.col("_ab")))
    return (rules.filter(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", "support", "confidence",
                    (F.col("confidence") / F.col("_cs")).alias("lift")))
