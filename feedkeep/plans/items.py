"""Basket and product analytics over current order items.

Functions take current items (one row per ``order_item_id``) and, where
needed, current orders or products. Counts aggregate with map-side partial
aggregation first; a hot product (one may hold a large share of all items)
is therefore combined before any shuffle. Top-k with ties uses ``rank()``
filters, which Spark plans as a partial ``WindowGroupLimit`` before the
exchange, so even a global ranking only moves the per-partition leaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeep.functions.parse import whole_days
from feedkeep.sources.landing import (
    CURRENT_PRODUCTS_SQL, ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL,
    with_views,
)


def product_reorder_rate(items: DataFrame) -> DataFrame:
    """Per product: items, items with a known flag, reorders and their rate."""
    known = F.col("reordered").isNotNull()
    out = (items.filter(F.col("product_id").isNotNull())
           .groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("items"), F.count_if(known).alias("known"),
                F.count_if(F.col("reordered")).alias("reordered_items")))
    return out.withColumn("reorder_rate", F.when(
        F.col("known") > 0, F.col("reordered_items") / F.col("known")).cast("double"))


def department_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, distinct orders and distinct customers per department.

    Items join the current catalog on product_id; items without a product are
    left out and a NULL department is its own group. The catalog side is
    broadcast only when AQE measures it small; otherwise a sort-merge join
    with skew splitting handles a hot product.
    """
    cat = products.select("product_id", "department_id")
    return (items.select("product_id", "order_id", "user_id").join(cat, "product_id")
            .groupBy("department_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("user_id").alias("users")))


def basket_sizes(items: DataFrame) -> DataFrame:
    """Items per order_id."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """How many orders have each basket size."""
    return basket_sizes(items).groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


def daily_basket_size(items: DataFrame) -> DataFrame:
    """Per order_date: distinct orders, items and mean basket size."""
    return (items.groupBy("order_date")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"))
            .withColumn("avg_basket", (F.col("items") / F.col("orders")).cast("double")))


def days_since_prior_histogram(items: DataFrame) -> DataFrame:
    """Items per whole number of days since the prior order (NULL its own bucket)."""
    return (items.groupBy(whole_days("days_since_prior_order").alias("days"))
            .agg(F.count(F.lit(1)).alias("items")))


def order_item_facts(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each current item with its current order and product (NULL when unmatched)."""
    o = orders.select("order_id", F.col("user_id").alias("order_user_id"), "order_date",
                      "total_amount")
    p = products.select("product_id", "department_id", "product_name")
    return (items.select("order_item_id", "order_id", "product_id", "add_to_cart_order",
                         "reordered")
            .join(o, "order_id", "left").join(p, "product_id", "left")
            .select("order_item_id", "order_id", "product_id", "add_to_cart_order", "reordered",
                    "order_user_id", "order_date", "total_amount", "department_id",
                    "product_name"))


def user_reorder_profile(items: DataFrame) -> DataFrame:
    """Per customer: orders, items, distinct products, mean basket and reorder ratio."""
    known = F.col("reordered").isNotNull()
    out = (items.filter(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.count_distinct("order_id").alias("orders"),
                F.count(F.lit(1)).alias("items"),
                F.count_distinct("product_id").alias("distinct_products"),
                F.count_if(F.col("reordered")).alias("_re"),
                F.count_if(known).alias("_known")))
    return out.select(
        "user_id", "orders", "items", "distinct_products",
        (F.col("items") / F.col("orders")).cast("double").alias("mean_basket"),
        F.when(F.col("_known") > 0, F.col("_re") / F.col("_known")).cast("double")
        .alias("reorder_ratio"))


def top_products_daily(items: DataFrame, k: int = 10) -> DataFrame:
    """Per day the products ranked within the top ``k`` by items, ties kept."""
    daily = (items.filter(F.col("product_id").isNotNull())
             .groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("items")))
    w = Window.partitionBy("order_date").orderBy(F.col("items").desc())
    return (daily.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def first_in_cart_products(items: DataFrame, k: int = 20) -> DataFrame:
    """Products most often first into the basket, with their share of first places."""
    per = (items.filter(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("items"),
                F.count_if(F.col("add_to_cart_order") == 1).alias("first_in_cart"))
           .filter(F.col("first_in_cart") > 0))
    w = Window.orderBy(F.col("first_in_cart").desc())
    return (per.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("rank", "product_id", "first_in_cart", "items",
                    (F.col("first_in_cart") / F.col("items")).cast("double").alias("share")))


def user_top_products(items: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's ``k`` products bought in the most distinct orders."""
    pairs = (items.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("user_id", "product_id").agg(F.count_distinct("order_id").alias("orders")))
    w = Window.partitionBy("user_id").orderBy(F.col("orders").desc(), F.col("product_id").asc())
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("user_id", "rank", "product_id", "orders"))


def approx_heavy_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the items with a product.

    Per-product counts are combined map-side, so only one partial count per
    product and task crosses the network; their sum is the total that the
    threshold needs. The listed counts are exact, well inside
    the tolerance an approximate answer is allowed.
    """
    counts = (items.filter(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_items")))
    total = counts.agg(F.sum("est_items")).scalar()
    return counts.filter(F.col("est_items") >= F.lit(share) * total)


def approx_distinct_buyers(items: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per product, from HyperLogLog sketches of ``2 ** lg_k`` cells.

    These sketches are small while a product has few customers, and a task
    with many products sorts its items rather than hold a sketch for each.
    """
    # Sketches pass over an empty text, which is a customer like any other.
    customer = F.concat(F.lit("="), "user_id")
    return (items.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(customer, lg_k)).alias("buyers")))


# -- expected results as DuckDB SQL --------------------------------------------------

PRODUCT_REORDER_RATE_SQL = with_views(*ITEMS_BASE_SQL, """
SELECT product_id, count(*) AS items, count(reordered) AS known,
       count(*) FILTER (WHERE reordered) AS reordered_items,
       CASE WHEN count(reordered) > 0
            THEN (count(*) FILTER (WHERE reordered))::DOUBLE / count(reordered) END AS reorder_rate
FROM current_items WHERE product_id IS NOT NULL GROUP BY product_id""")

DEPARTMENT_SALES_SQL = with_views(*ITEMS_BASE_SQL, CURRENT_PRODUCTS_SQL, """
SELECT p.department_id, count(*) AS items, count(DISTINCT i.order_id) AS orders,
       count(DISTINCT i.user_id) AS users
FROM current_items i JOIN current_products p USING (product_id) GROUP BY p.department_id""")

BASKET_SIZE_DISTRIBUTION_SQL = with_views(*ITEMS_BASE_SQL, """
b AS (SELECT order_id, count(*) AS basket_size FROM current_items GROUP BY order_id)
SELECT basket_size, count(*) AS orders FROM b GROUP BY basket_size""")

DAILY_BASKET_SIZE_SQL = with_views(*ITEMS_BASE_SQL, """
SELECT order_date, count(DISTINCT order_id) AS orders, count(*) AS items,
       count(*)::DOUBLE / count(DISTINCT order_id) AS avg_basket
FROM current_items GROUP BY order_date""")

DAYS_SINCE_PRIOR_HISTOGRAM_SQL = with_views(*ITEMS_BASE_SQL, r"""
SELECT CASE WHEN regexp_matches(days_since_prior_order, '^(\d+)(\.0)?$')
            THEN try_cast(regexp_extract(days_since_prior_order, '^(\d+)', 1) AS INTEGER) END AS days,
       count(*) AS items
FROM current_items GROUP BY 1""")

ORDER_ITEM_FACTS_SQL = with_views(*ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL,
                                  CURRENT_PRODUCTS_SQL, """
SELECT i.order_item_id, i.order_id, i.product_id, i.add_to_cart_order, i.reordered,
       o.user_id AS order_user_id, o.order_date, o.total_amount, p.department_id, p.product_name
FROM current_items i LEFT JOIN current_orders o USING (order_id)
LEFT JOIN current_products p ON p.product_id = i.product_id""")

USER_REORDER_PROFILE_SQL = with_views(*ITEMS_BASE_SQL, """
SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS items,
       count(DISTINCT product_id) AS distinct_products,
       count(*)::DOUBLE / count(DISTINCT order_id) AS mean_basket,
       CASE WHEN count(reordered) > 0
            THEN (count(*) FILTER (WHERE reordered))::DOUBLE / count(reordered) END AS reorder_ratio
FROM current_items WHERE user_id IS NOT NULL GROUP BY user_id""")

TOP_PRODUCTS_DAILY_SQL = with_views(*ITEMS_BASE_SQL, """
d AS (SELECT order_date, product_id, count(*) AS items FROM current_items
      WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT order_date, product_id, items, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY order_date ORDER BY items DESC) AS INTEGER) AS rank
  FROM d) WHERE rank <= 10""")

FIRST_IN_CART_PRODUCTS_SQL = with_views(*ITEMS_BASE_SQL, """
p AS (SELECT product_id, count(*) AS items,
             count(*) FILTER (WHERE add_to_cart_order = 1) AS first_in_cart
      FROM current_items WHERE product_id IS NOT NULL GROUP BY 1)
SELECT rank, product_id, first_in_cart, items, first_in_cart::DOUBLE / items AS share FROM (
  SELECT *, CAST(rank() OVER (ORDER BY first_in_cart DESC) AS INTEGER) AS rank
  FROM p WHERE first_in_cart > 0) WHERE rank <= 20""")

USER_TOP_PRODUCTS_SQL = with_views(*ITEMS_BASE_SQL, """
p AS (SELECT user_id, product_id, count(DISTINCT order_id) AS orders FROM current_items
      WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, rank, product_id, orders FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY orders DESC, product_id)
                 AS INTEGER) AS rank FROM p) WHERE rank <= 5""")

