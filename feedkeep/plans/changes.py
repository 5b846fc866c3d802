"""What day-by-day merges changed, so that copies kept elsewhere can follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeep.operators.dedup import keep_latest
from feedkeep.operators.validate import BAD
from feedkeep.sources.landing import FILES_SQL, ORDER_LINES_SQL, with_views

ORDER_DATA = ("order_num", "user_id", "total_amount", "order_timestamp")


def _merge_steps(valid_order_lines: DataFrame) -> DataFrame:
    """The row that each daily merge writes for an order, with the row it replaces as ``_before``.

    A run merges the files landed on one UTC date. Its row for an order
    replaces the table's even if it is older, so the row before a run is the
    one of the order's previous run; no table has to be built to compare them.
    """
    lines = (valid_order_lines.filter(F.col("landed_at").isNotNull())
             .withColumn("run_date", F.to_date("landed_at")))
    rows = keep_latest(lines.select("run_date", "order_id", *ORDER_DATA, "landed_at", "file_id", "line_no"),
                       ["run_date", "order_id"],
                       [F.col(c).desc() for c in ("order_timestamp", "landed_at", "file_id", "line_no")])
    before = F.lag(F.struct(*ORDER_DATA)).over(Window.partitionBy("order_id").orderBy("run_date"))
    return rows.withColumn("_before", before)


def orders_change_feed(valid_order_lines: DataFrame) -> DataFrame:
    """Every order that a daily merge inserts or changes, with its amount and time before."""
    steps = _merge_steps(valid_order_lines)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in ORDER_DATA])
    return (steps.filter(F.col("_before").isNull() | ~same)
            .select("run_date", "order_id",
                    F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change"),
                    *ORDER_DATA,
                    F.col("_before.total_amount").alias("previous_amount"),
                    F.col("_before.order_timestamp").alias("previous_timestamp")))


def revenue_restatements(valid_order_lines: DataFrame) -> DataFrame:
    """How each daily merge changed the orders and revenue reported for a date.

    A merge takes an order's earlier row from its date and adds the new row to
    its own, so the figures are running sums of these steps. A date whose
    figures stay equal has no row for that run.
    """
    amount = F.coalesce("row.total_amount", F.lit(0))
    steps = (_merge_steps(valid_order_lines)
             .select("run_date", F.explode(F.array(
                 F.struct(F.lit(1).alias("sign"), F.struct("order_timestamp", "total_amount").alias("row")),
                 F.struct(F.lit(-1).alias("sign"),
                          F.struct("_before.order_timestamp", "_before.total_amount").alias("row")))).alias("step"))
             .select("run_date", "step.*").filter("row.order_timestamp is not null"))
    changes = (steps.groupBy("run_date", F.to_date("row.order_timestamp").alias("order_date"))
               .agg(F.sum("sign").alias("orders"), F.sum(F.col("sign") * amount).alias("revenue"))
               .filter("orders <> 0 or revenue <> 0"))
    so_far = Window.partitionBy("order_date").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    after = changes.select("run_date", "order_date", "orders", "revenue", F.sum("orders").over(so_far).alias("orders_after"),
                           F.sum("revenue").over(so_far).alias("revenue_after"))
    return after.select("run_date", "order_date",
                        (F.col("orders_after") - F.col("orders")).alias("orders_before"),
                        (F.col("revenue_after") - F.col("revenue")).cast("decimal(20,2)").alias("revenue_before"),
                        "orders_after", F.col("revenue_after").cast("decimal(20,2)").alias("revenue_after"))


def missing_order_numbers(flagged_order_lines: DataFrame, block: int = 65536) -> DataFrame:
    """Gaps in each customer's running order numbers, and how many of their orders were rejected.

    A number has arrived once a valid line carries it. Numbers are ordered
    within blocks of ``block``, and blocks by their last arrived number, so a
    customer with very many orders is spread over tasks. Text other than 1 to
    18 digits, and the number 0, are ignored.
    """
    number = F.when(F.col("order_num").rlike(r"\A[0-9]{1,18}\z"), F.col("order_num").try_cast("long"))
    numbers = (flagged_order_lines.select("user_id", number.alias("number"), BAD)
               .filter("user_id is not null and number > 0")
               .groupBy("user_id", "number").agg(F.bool_or(~F.col(BAD)).alias("arrived"))
               .withColumn("block", F.floor(F.col("number") / block)))
    arrived = F.when(F.col("arrived"), F.col("number"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = earlier.partitionBy("user_id", "block").orderBy("number")
    over_blocks = earlier.partitionBy("user_id").orderBy("block")
    blocks = (numbers.groupBy("user_id", "block").agg(F.max(arrived).alias("last"))
              .select("user_id", "block", F.max("last").over(over_blocks).alias("carried")))
    placed = (numbers.withColumn("before", F.max(arrived).over(in_block)).join(blocks, ["user_id", "block"])
              .withColumn("before", F.coalesce("before", "carried", F.lit(0))))
    # Each arrived number closes the gap that began after the arrived number before it.
    return (placed.groupBy("user_id", "before")
            .agg(F.min(arrived).alias("next"), F.count_if(~F.col("arrived")).alias("rejected"))
            .filter("next > before + 1")
            .select("user_id", (F.col("before") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"),
                    "rejected"))


# -- expected results as DuckDB SQL --------------------------------------------------

ORDERS_CHANGE_FEED_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, """
runs AS (
  SELECT *, CAST(landed_at AS DATE) AS run_date FROM order_flagged
  WHERE NOT bad AND landed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, CAST(landed_at AS DATE)
          ORDER BY order_timestamp DESC, landed_at DESC, file_id DESC, line_no DESC) = 1),
steps AS (
  SELECT *, lag(run_date) OVER w AS was_run, lag(order_num) OVER w AS was_num, lag(user_id) OVER w AS was_user,
         lag(total_amount) OVER w AS was_amount, lag(order_timestamp) OVER w AS was_time
  FROM runs WINDOW w AS (PARTITION BY order_id ORDER BY run_date))
SELECT run_date, order_id, CASE WHEN was_run IS NULL THEN 'insert' ELSE 'update' END AS change,
       order_num, user_id, total_amount, order_timestamp,
       was_amount AS previous_amount, was_time AS previous_timestamp
FROM steps
WHERE was_run IS NULL OR was_num IS DISTINCT FROM order_num OR was_user IS DISTINCT FROM user_id
   OR was_amount IS DISTINCT FROM total_amount OR was_time IS DISTINCT FROM order_timestamp""")

REVENUE_RESTATEMENTS_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, """
runs AS (
  SELECT *, CAST(landed_at AS DATE) AS run_date FROM order_flagged
  WHERE NOT bad AND landed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, CAST(landed_at AS DATE)
          ORDER BY order_timestamp DESC, landed_at DESC, file_id DESC, line_no DESC) = 1),
held AS (
  SELECT *, lead(run_date) OVER (PARTITION BY order_id ORDER BY run_date) AS replaced_on FROM runs),
days AS (SELECT DISTINCT run_date FROM runs),
figures AS (
  SELECT d.run_date, h.order_date, count(*) AS orders, coalesce(sum(h.total_amount), 0) AS revenue
  FROM days d JOIN held h ON h.run_date <= d.run_date AND (h.replaced_on IS NULL OR h.replaced_on > d.run_date)
  GROUP BY ALL),
every AS (
  SELECT d.run_date, o.order_date, coalesce(f.orders, 0) AS orders, coalesce(f.revenue, 0) AS revenue
  FROM days d CROSS JOIN (SELECT DISTINCT order_date FROM runs) o
  LEFT JOIN figures f ON f.run_date = d.run_date AND f.order_date = o.order_date),
compared AS (
  SELECT run_date, order_date, lag(orders, 1, 0) OVER w AS orders_before, lag(revenue, 1, 0) OVER w AS revenue_before,
         orders, revenue
  FROM every WINDOW w AS (PARTITION BY order_date ORDER BY run_date))
SELECT run_date, order_date, orders_before, CAST(revenue_before AS DECIMAL(20,2)) AS revenue_before,
       orders AS orders_after, CAST(revenue AS DECIMAL(20,2)) AS revenue_after
FROM compared WHERE orders <> orders_before OR revenue <> revenue_before""")

MISSING_ORDER_NUMBERS_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, """
numbered AS (
  SELECT user_id, try_cast(order_num AS BIGINT) AS number, bool_or(NOT bad) AS arrived FROM order_flagged
  WHERE user_id IS NOT NULL AND regexp_full_match(order_num, '[0-9]{1,18}') AND try_cast(order_num AS BIGINT) > 0
  GROUP BY ALL),
gaps AS (
  SELECT user_id, lag(number, 1, 0) OVER (PARTITION BY user_id ORDER BY number) AS before, number
  FROM numbered WHERE arrived)
SELECT user_id, before + 1 AS first_missing, number - 1 AS last_missing,
       (SELECT count(*) FROM numbered n WHERE n.user_id = g.user_id AND n.number > g.before AND n.number < g.number) AS rejected
FROM gaps g WHERE number > before + 1""")
