"""Revenue and customer analytics over current orders.

Every function takes current orders (one row per ``order_id`` with
``user_id``, ``total_amount``, ``order_timestamp`` and ``order_date``).
Per-customer figures aggregate first and join afterwards, so a very large
customer is pre-aggregated on the map side instead of landing in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeep.operators.ranking import global_position, group_quantiles, ntile_of
from feedkeep.sources.landing import ORDERS_BASE_SQL, with_views

MONEY = "decimal(20,2)"


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per order_date: orders, revenue (NULL when no amount), NULL and negative amounts."""
    amt = F.col("total_amount")
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(amt).cast(MONEY).alias("revenue"),
        F.count_if(amt.isNull()).alias("null_amounts"),
        F.count_if(amt < 0).alias("negative_amounts"),
    )


def per_user(orders: DataFrame) -> DataFrame:
    """Per user: orders, revenue (0 when no amount), last order date."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.max("order_date").alias("last_date"),
    )


def rfm_segments(orders: DataFrame, as_of: _dt.date = _dt.date(2024, 3, 31), groups: int = 5
                 ) -> DataFrame:
    """Recency, frequency and monetary quintile scores per user.

    Each score splits the users, sorted by its measure and then user_id, into
    ``groups`` consecutive groups whose sizes differ by at most one. Recency
    sorts descending so the most recent users score highest.
    """
    users = per_user(orders).select(
        "user_id",
        F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    scored = users
    for score, measure, asc in (("r_score", "recency_days", False),
                                ("f_score", "frequency", True),
                                ("m_score", "monetary", True)):
        order = [F.col(measure).asc() if asc else F.col(measure).desc(), F.col("user_id").asc()]
        scored = global_position(scored, order, name="_pos", total="_n")
        scored = scored.withColumn(score, ntile_of("_pos", "_n", groups)).drop("_pos", "_n")
    return scored.select("user_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active users per first-order week (Monday, UTC) and week offset."""
    weeks = orders.select("user_id",
                          F.to_date(F.date_trunc("week", F.col("order_timestamp"))).alias("week")
                          ).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "user_id")
              .withColumn("week_offset",
                          (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size")


def promo_code_usage(orders: DataFrame) -> DataFrame:
    """Orders and revenue per promotion code, codes trimmed and upper-cased."""
    code = F.upper(F.trim(F.col("promo_code")))
    return (orders.filter(F.col("promo_code").isNotNull())
            .groupBy(code.alias("promo_code"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast(MONEY).alias("revenue")))


def first_orders_per_day(orders: DataFrame) -> DataFrame:
    """Per order_date: users whose first order falls that day, and returning users."""
    first = orders.groupBy("user_id").agg(
        F.to_date(F.min("order_timestamp")).alias("first_date"))
    days = orders.select("order_date", "user_id").distinct()
    return (days.join(first, "user_id")
            .groupBy("order_date")
            .agg(F.count_if(F.col("order_date") == F.col("first_date")).alias("new_users"),
                 F.count_if(F.col("order_date") != F.col("first_date")).alias("returning_users")))


def amount_outliers(orders: DataFrame, min_orders: int = 8, fence: float = 3.0) -> DataFrame:
    """Orders whose amount exceeds the user's Q3 + fence * IQR.

    Only users with at least ``min_orders`` non-NULL amounts are scored;
    quartiles interpolate linearly between closest ranks. Amounts are ranked
    in blocks of 1,000, so a customer with very many orders is spread over tasks.
    """
    priced = orders.filter(F.col("total_amount").isNotNull())
    amount = F.col("total_amount").cast("double")
    quart = group_quantiles(priced, "user_id", "total_amount", {"q1": 0.25, "q3": 0.75},
                            block=F.floor(F.col("total_amount") / 1000)).filter(F.col("rows") >= min_orders)
    return (priced.join(quart, "user_id")
            .filter(amount > F.col("q3") + F.lit(fence) * (F.col("q3") - F.col("q1")))
            .select("order_id", "user_id", "total_amount", "q1", "q3"))


def revenue_top_users(orders: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest revenue, ties by user_id; ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once.
    """
    top = per_user(orders).orderBy(F.col("revenue").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "user_id", "orders", "revenue")


def user_order_intervals(orders: DataFrame) -> DataFrame:
    """Per user: orders, first and last order time, mean days between consecutive orders.

    The gaps between consecutive orders telescope, so their mean is
    ``(last - first) / (orders - 1)``: a plain aggregate, no window.
    """
    micros = F.unix_micros(F.col("order_timestamp"))
    agg = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
        (F.max(micros) - F.min(micros)).alias("_span"),
    )
    gap = F.when(F.col("orders") > 1,
                 F.col("_span") / F.lit(1_000_000.0) / F.lit(86400.0) / (F.col("orders") - 1))
    return agg.select("user_id", "orders", "first_order_at", "last_order_at",
                      gap.cast("double").alias("mean_gap_days"))


def hourly_order_profile(orders: DataFrame) -> DataFrame:
    """Orders by weekday (1 = Monday .. 7 = Sunday) and hour of day."""
    ts = F.col("order_timestamp")
    return (orders.groupBy((F.weekday(ts) + 1).cast("int").alias("day_of_week"),
                           F.hour(ts).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


def rolling_revenue(orders: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day order count and revenue for each date with orders.

    Each day's totals are sent to the ``days`` dates they count toward and
    summed there: no single-partition window over the calendar.
    """
    daily = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev"))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "_n", "_rev", "order_date"
    ).select(F.date_add("order_date", F.col("_k")).alias("order_date"), "_n", "_rev")
    rolled = spread.groupBy("order_date").agg(
        F.sum("_n").alias("orders_7d"), F.sum("_rev").cast(MONEY).alias("revenue_7d"))
    return rolled.join(daily.select("order_date"), "order_date", "left_semi")


def user_cumulative_revenue(orders: DataFrame) -> DataFrame:
    """Running revenue and position of each order within its user's history.

    Orders are chunked by (user, order_date): chunk totals are prefix-summed
    per user over the (small) chunk table, and the running sum inside a chunk
    is added to its chunk's offset. A very active user is thus spread over
    one task per day instead of one task in all.
    """
    base = orders.select("order_id", "user_id", "order_timestamp", "order_date",
                         F.coalesce(F.col("total_amount"), F.lit(0)).cast(MONEY).alias("_amt"))
    chunks = base.groupBy("user_id", "order_date").agg(
        F.count(F.lit(1)).alias("_cn"), F.sum("_amt").alias("_cs"))
    prior = Window.partitionBy("user_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "user_id", "order_date",
        F.coalesce(F.sum("_cn").over(prior), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_cs").over(prior), F.lit(0)).alias("_off_s"))
    inside = Window.partitionBy("user_id", "order_date").orderBy("order_timestamp", "order_id")
    run = base.withColumns({
        "_rn": F.row_number().over(inside),
        "_rs": F.sum("_amt").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
    })
    return run.join(offsets, ["user_id", "order_date"]).select(
        "order_id", "user_id", "order_timestamp",
        (F.col("_off_n") + F.col("_rn")).cast("int").alias("order_index"),
        (F.col("_off_s") + F.col("_rs")).cast(MONEY).alias("cumulative_revenue"))


def approx_daily_users(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per order_date (HyperLogLog++, ~1% error)."""
    return orders.groupBy("order_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per order_date.

    ``percentile_approx`` returns values from the data with rank error at
    most ``1/accuracy`` of the day's count, from mergeable per-task summaries.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"),
                            [0.5, 0.9, 0.99], accuracy)
    return (orders.filter(F.col("total_amount").isNotNull())
            .groupBy("order_date").agg(q.alias("_q"))
            .select("order_date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# -- expected results as DuckDB SQL over the landing tables ----------------------------

DAILY_REVENUE_SQL = with_views(*ORDERS_BASE_SQL, """
SELECT order_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE total_amount < 0) AS negative_amounts
FROM current_orders GROUP BY order_date""")

RFM_SEGMENTS_SQL = with_views(*ORDERS_BASE_SQL, """
users AS (
  SELECT user_id, CAST(DATE '2024-03-31' - max(order_date) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS monetary
  FROM current_orders GROUP BY user_id)
SELECT user_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, user_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, user_id) AS INTEGER) AS m_score
FROM users""")

COHORT_RETENTION_SQL = with_views(*ORDERS_BASE_SQL, """
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', order_timestamp) AS DATE) AS week
          FROM current_orders),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM weeks w JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2""")

PROMO_CODE_USAGE_SQL = with_views(*ORDERS_BASE_SQL, """
SELECT upper(trim(promo_code)) AS promo_code, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM current_orders WHERE promo_code IS NOT NULL GROUP BY 1""")

FIRST_ORDERS_PER_DAY_SQL = with_views(*ORDERS_BASE_SQL, """
firsts AS (SELECT user_id, CAST(min(order_timestamp) AS DATE) AS first_date
           FROM current_orders GROUP BY user_id),
days AS (SELECT DISTINCT order_date, user_id FROM current_orders)
SELECT order_date, count(*) FILTER (WHERE order_date = first_date) AS new_users,
       count(*) FILTER (WHERE order_date <> first_date) AS returning_users
FROM days JOIN firsts USING (user_id) GROUP BY order_date""")

AMOUNT_OUTLIERS_SQL = with_views(*ORDERS_BASE_SQL, """
q AS (SELECT user_id, quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3
      FROM current_orders WHERE total_amount IS NOT NULL
      GROUP BY user_id HAVING count(*) >= 8)
SELECT o.order_id, o.user_id, o.total_amount, q.q1, q.q3
FROM current_orders o JOIN q USING (user_id)
WHERE CAST(o.total_amount AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)""")

REVENUE_TOP_USERS_SQL = with_views(*ORDERS_BASE_SQL, """
u AS (SELECT user_id, count(*) AS orders,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
      FROM current_orders GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank,
       user_id, orders, revenue
FROM u ORDER BY revenue DESC, user_id LIMIT 100""")

USER_ORDER_INTERVALS_SQL = with_views(*ORDERS_BASE_SQL, """
g AS (SELECT user_id, order_timestamp,
             epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER (
                 PARTITION BY user_id ORDER BY order_timestamp, order_id)) AS gap
      FROM current_orders)
SELECT user_id, count(*) AS orders, min(order_timestamp) AS first_order_at,
       max(order_timestamp) AS last_order_at, avg(gap / 1e6 / 86400.0) AS mean_gap_days
FROM g GROUP BY user_id""")

HOURLY_ORDER_PROFILE_SQL = with_views(*ORDERS_BASE_SQL, """
SELECT CAST(isodow(order_timestamp) AS INTEGER) AS day_of_week,
       CAST(hour(order_timestamp) AS INTEGER) AS hour, count(*) AS orders
FROM current_orders GROUP BY 1, 2""")

ROLLING_7DAY_REVENUE_SQL = with_views(*ORDERS_BASE_SQL, """
d AS (SELECT order_date, count(*) AS n, sum(total_amount) AS rev FROM current_orders GROUP BY 1)
SELECT a.order_date, sum(b.n) AS orders_7d, CAST(sum(b.rev) AS DECIMAL(20,2)) AS revenue_7d
FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY a.order_date""")

USER_CUMULATIVE_REVENUE_SQL = with_views(*ORDERS_BASE_SQL, """
SELECT order_id, user_id, order_timestamp,
       CAST(row_number() OVER w AS INTEGER) AS order_index,
       CAST(coalesce(sum(total_amount) OVER w, 0) AS DECIMAL(20,2)) AS cumulative_revenue
FROM current_orders
WINDOW w AS (PARTITION BY user_id ORDER BY order_timestamp, order_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")
