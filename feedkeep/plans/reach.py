"""Distinct customers over any range of dates, from small summaries stored day by day.

A summary is a sketch of the customers active on one order date. Sketches can
be merged, and merging what overlaps changes nothing. So any range is two
blocks, each as long as the largest power of two that fits into the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeep.session import fresh_work_dir
from feedkeep.sources.landing import FILES_SQL, ORDER_LINES_SQL, with_views

# 2 ** 14 counters, for a standard error of 0.8%.
SKETCH_SIZE = 14


def extend_customer_days(lines: DataFrame, store: str, batch: str) -> None:
    """Add the customers of one batch of valid lines to the store; a batch that runs again replaces itself."""
    (lines.groupBy("order_date").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("customers"))
     .coalesce(1).write.mode("overwrite").parquet(f"{store}/batch={batch}"))


def customers_in_range(spark: SparkSession, store: str) -> DataFrame:
    """For each pair of stored dates, about how many customers were active from one to the other."""
    stored = spark.read.schema("order_date date, customers binary, batch string").parquet(store)
    days = (stored.groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))
            .withColumn("at", F.row_number().over(Window.orderBy("order_date"))).checkpoint())  # one row a date
    n_days = days.count()
    level, blocks, size = days.select(F.lit(1).alias("size"), "at", "customers"), [], 1
    while True:
        blocks.append(level)
        if size * 2 > n_days:
            break
        after = level.select((F.col("at") - size).alias("at"), F.col("customers").alias("more"))
        size *= 2
        level = (level.join(after, "at").select(F.lit(size).alias("size"), "at", F.hll_union("customers", "more").alias("customers")))
    every = blocks[0]
    for block in blocks[1:]:
        every = every.unionByName(block)
    length = F.col("last") - F.col("at") + 1
    ranges = (days.select("at", F.explode(F.sequence(F.col("at"), F.lit(n_days))).alias("last"))
              .withColumn("size", F.expr("shiftleft(1, int(floor(log2(last - at + 1 + 0.5))))"))
              .select(F.col("at").alias("first"), "last", "size",
                      F.explode(F.array_distinct(F.array(F.col("at"), F.col("at") + length - F.col("size")))).alias("at")))
    dates = days.select("at", "order_date")
    return (ranges.join(every, ["size", "at"]).groupBy("first", "last")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("users"))
            .join(dates.select(F.col("at").alias("first"), F.col("order_date").alias("first_date")), "first")
            .join(dates.select(F.col("at").alias("last"), F.col("order_date").alias("last_date")), "last")
            .select("first_date", "last_date", "users"))


def customers_by_landing_day(lines: DataFrame) -> DataFrame:
    """Extend a new store with each landing day's valid order lines, then answer every range from it."""
    spark = lines.sparkSession
    folder = fresh_work_dir(spark, "customer-days")
    # Written by day once, so that a day's run reads its own lines only.
    (lines.filter("landed_at is not null").select("order_date", "user_id", F.to_date("landed_at").alias("day"))
     .repartition("day").write.partitionBy("day").parquet(f"{folder}/landed"))
    landed = spark.read.schema("order_date date, user_id string, day date").parquet(f"{folder}/landed")
    for (day,) in sorted(landed.select("day").distinct().collect()):
        extend_customer_days(landed.filter(F.col("day") == day), f"{folder}/store", str(day))
    return customers_in_range(spark, f"{folder}/store")


# -- expected results as DuckDB SQL --------------------------------------------------

# Exact counts, which the estimates come close to.
CUSTOMERS_IN_RANGE_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, """
active AS (SELECT DISTINCT order_date, user_id FROM order_flagged WHERE NOT bad),
dates AS (SELECT DISTINCT order_date AS d FROM active)
SELECT f.d AS first_date, l.d AS last_date, count(DISTINCT user_id) AS users
FROM dates f JOIN dates l ON f.d <= l.d JOIN active ON order_date BETWEEN f.d AND l.d GROUP BY ALL""")
