"""Reports that depend on when things happened: catalogs as they were, bursts of uploads, drifting amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeep.sources.landing import (
    FILES_SQL, ITEMS_BASE_SQL, LINE_TABLES, ORDERS_BASE_SQL, LandingTables, with_views,
)

# Parts that a product's items are dealt into; each gets the product's catalog lines.
PRODUCT_PARTS = 32
# Quiet time that ends a burst of uploads.
QUIET_MINUTES = 60
# Days whose amounts a day is compared with, and the amounts that are added up together.
PRIOR_DAYS = 28
AMOUNT_BLOCK = 10


def department_sales_as_sold(items: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Items and orders per date and department, by the catalog line valid when each item was ordered.

    ``catalog_lines`` has every line with its file's ``landed_at``. Items and
    lines of a product are put in one order of time, where each item takes the
    last line before it. ``moved`` counts the items whose product is in another
    department by its last line.
    """
    line = F.struct("landed_at", "file_id", "line_no", "department_id")
    parts = F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_PARTS - 1)))
    catalog = catalog_lines.filter("product_id is not null and landed_at is not null").select(
        "product_id", F.col("landed_at").alias("at"), F.lit(False).alias("is_item"), line.alias("line"), parts.alias("part"))
    sold = items.select(
        "product_id", F.col("order_timestamp").alias("at"), F.lit(True).alias("is_item"),
        F.pmod(F.hash("order_item_id"), F.lit(PRODUCT_PARTS)).alias("part"), "order_id", "order_date")
    product = Window.partitionBy("product_id", "part")
    so_far = product.orderBy("at", "is_item", "line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    then, now = F.col("then.department_id"), F.col("now.department_id")
    return (sold.unionByName(catalog, allowMissingColumns=True)
            .withColumn("then", F.last("line", ignorenulls=True).over(so_far))
            .withColumn("now", F.max("line").over(product))
            .filter("is_item")
            .withColumn("has_moved", F.col("now").isNotNull() & ~then.eqNullSafe(now))
            .groupBy("order_date", then.alias("department_id"))
            .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"),
                 F.count_if("has_moved").alias("moved")))


def upload_bursts(landing: LandingTables) -> DataFrame:
    """File arrivals grouped into bursts that quiet time parts, with their files per feed and data lines.

    Session windows find the bursts of each day; those few rows are then
    joined over midnight.
    """
    lines = reduce(DataFrame.unionByName, [landing.raw_lines(d).select("file_id") for d in LINE_TABLES])
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    names = {"orders": "order_files", "order_items": "item_files", "products": "product_files"}
    of_day = (landing.files().join(per_file, "file_id", "left")
              .groupBy(F.to_date("landed_at").alias("day"), F.session_window("landed_at", f"{QUIET_MINUTES} minutes"))
              .agg(F.min("landed_at").alias("started_at"), F.max("landed_at").alias("ended_at"),
                   *[F.count_if(F.col("dataset") == dataset).alias(name) for dataset, name in names.items()],
                   F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")))
    in_order = Window.orderBy("started_at")
    quiet = F.col("started_at") > F.lag("ended_at").over(in_order) + F.expr(f"interval {QUIET_MINUTES} minutes")
    return (of_day.withColumn("begins", F.coalesce(quiet, F.lit(True)).cast("int"))
            .withColumn("burst", F.sum("begins").over(in_order))
            .groupBy("burst")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 *[F.sum(name).alias(name) for name in (*names.values(), "lines")])
            .drop("burst"))


def daily_amount_drift(orders: DataFrame) -> DataFrame:
    """How far each date's amounts differ, as a distribution, from those of the four weeks before.

    ``distance`` is the largest difference between the shares of both that are
    at most some amount. Equal amounts of a date are counted first; running
    sums go over blocks of amounts, and within each.
    """
    counted = (orders.filter("total_amount is not null").groupBy("order_date", "total_amount")
               .agg(F.count(F.lit(1)).alias("n")))
    # A date's amounts count for itself and for each of the dates that they come before.
    later = F.explode(F.sequence(F.lit(0), F.lit(PRIOR_DAYS)))
    both = (counted.select("order_date", "total_amount", "n", later.alias("days"))
            .select(F.date_add("order_date", F.col("days")).alias("order_date"), "total_amount",
                    F.floor(F.col("total_amount") / AMOUNT_BLOCK).alias("block"),
                    F.when(F.col("days") == 0, F.col("n")).otherwise(0).alias("own"),
                    F.when(F.col("days") > 0, F.col("n")).otherwise(0).alias("prior"))
            .groupBy("order_date", "block", "total_amount").agg(F.sum("own").alias("own"), F.sum("prior").alias("prior")))
    date = Window.partitionBy("order_date")
    before = date.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (both.groupBy("order_date", "block").agg(F.sum("own").alias("own"), F.sum("prior").alias("prior"))
              .select("order_date", "block",
                      *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("own", "prior")],
                      F.sum("own").over(date).alias("orders"), F.sum("prior").over(date).alias("prior_orders"))
              .filter("orders > 0 and prior_orders > 0"))
    in_block = Window.partitionBy("order_date", "block").orderBy("total_amount").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: (F.col(f"{c}_before") + F.sum(c).over(in_block)) / F.col(total)
             for c, total in (("own", "orders"), ("prior", "prior_orders"))}
    return (both.join(blocks, ["order_date", "block"])
            .withColumn("difference", F.abs(share["own"] - share["prior"]))
            .groupBy("order_date", "orders", "prior_orders").agg(F.max("difference").alias("distance")))


# -- expected results as DuckDB SQL --------------------------------------------------

DEPARTMENT_SALES_AS_SOLD_SQL = with_views(*ITEMS_BASE_SQL, """
catalog AS (
  SELECT p.product_id, p.department_id, p.line_no, f.file_id, f.landed_at
  FROM product_rows p JOIN files f USING (file_id) WHERE p.product_id IS NOT NULL),
last_lines AS (
  SELECT product_id, department_id FROM catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1),
sold AS (
  SELECT i.order_item_id, i.order_id, i.order_date, i.product_id, c.department_id
  FROM current_items i LEFT JOIN catalog c ON c.product_id = i.product_id AND c.landed_at <= i.order_timestamp
  QUALIFY row_number() OVER (PARTITION BY i.order_item_id
          ORDER BY c.landed_at DESC NULLS LAST, c.file_id DESC NULLS LAST, c.line_no DESC NULLS LAST) = 1)
SELECT order_date, s.department_id, count(*) AS items, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE l.product_id IS NOT NULL AND l.department_id IS DISTINCT FROM s.department_id) AS moved
FROM sold s LEFT JOIN last_lines l USING (product_id) GROUP BY ALL""")

UPLOAD_BURSTS_SQL = with_views(FILES_SQL, """
all_lines AS (SELECT file_id FROM order_rows UNION ALL SELECT file_id FROM order_item_rows
              UNION ALL SELECT file_id FROM product_rows),
arrivals AS (
  SELECT f.*, (SELECT count(*) FROM all_lines l WHERE l.file_id = f.file_id) AS lines,
         coalesce(landed_at > lag(landed_at) OVER (ORDER BY landed_at) + INTERVAL 60 MINUTE, true) AS begins
  FROM files f),
numbered AS (SELECT *, sum(begins::INT) OVER (ORDER BY landed_at) AS burst FROM arrivals)
SELECT min(landed_at) AS started_at, max(landed_at) AS ended_at,
       count(*) FILTER (WHERE dataset = 'orders') AS order_files,
       count(*) FILTER (WHERE dataset = 'order_items') AS item_files,
       count(*) FILTER (WHERE dataset = 'products') AS product_files, sum(lines)::BIGINT AS lines
FROM numbered GROUP BY burst""")

DAILY_AMOUNT_DRIFT_SQL = with_views(*ORDERS_BASE_SQL, """
amounts AS (SELECT order_date, total_amount AS x FROM current_orders WHERE total_amount IS NOT NULL),
dates AS (SELECT DISTINCT order_date AS d FROM amounts),
tagged AS (
  SELECT d, x, (order_date = d)::INT AS own, (order_date < d)::INT AS prior
  FROM dates JOIN amounts ON order_date BETWEEN d - 28 AND d),
totals AS (SELECT d, sum(own) AS orders, sum(prior) AS prior_orders FROM tagged GROUP BY d),
shares AS (
  SELECT d, sum(own) OVER upto AS own, sum(prior) OVER upto AS prior FROM tagged
  WINDOW upto AS (PARTITION BY d ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT d::DATE AS order_date, orders::BIGINT AS orders, prior_orders::BIGINT AS prior_orders,
       max(abs(own / orders - prior / prior_orders)) AS distance
FROM shares JOIN totals USING (d) WHERE prior_orders > 0 GROUP BY ALL""")
