"""Data-quality audits of the landing zone: what breaks, where, and why.

All audits are joins and aggregates over the line tables; nothing pairs rows
within a group. Resent files are matched by a per-file content fingerprint
and then verified line by line against one candidate original only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeep.functions.parse import csv_decimal, strict_timestamp
from feedkeep.functions.paths import file_name
from feedkeep.operators.lineage import split_source_path as _split_path
from feedkeep.operators.validate import check_range, check_types
from feedkeep.sources.landing import (
    CURRENT_ORDERS_SQL, FILES_SQL, ITEM_LINES_SQL, ITEMS_BASE_SQL, ORDER_LINES_SQL, ORDERS_BASE_SQL,
    CURRENT_PRODUCTS_SQL, LandingTables, with_views,
)
from feedkeep.spec import spec_for

KEY_TEXT = {"orders": "order_id", "order_items": "id", "products": "product_id"}


def split_source_path(files: DataFrame) -> DataFrame:
    """Per landed file: its URI split into path, bucket and file name."""
    return _split_path(files.select("file_id", "path"), "path").select(
        "file_id", "source_path", "source_bucket", "source_file_name")


def check_types_orders(order_rows: DataFrame) -> DataFrame:
    """Orders lines whose present time or amount text does not convert."""
    ts, amt = check_types({
        "order_timestamp_str": strict_timestamp("order_timestamp_str"),
        "total_amount": csv_decimal("total_amount"),
    })
    flagged = order_rows.select("file_id", "line_no", ts.violated.alias("bad_timestamp"),
                                amt.violated.alias("bad_amount"))
    return (flagged.filter(F.col("bad_timestamp") | F.col("bad_amount"))
            .withColumn("type_errors", F.concat_ws(
                ";", F.when(F.col("bad_timestamp"), F.lit(ts.name)),
                F.when(F.col("bad_amount"), F.lit(amt.name)))))


def check_range_amount(order_rows: DataFrame, lo="0.00", hi="99999999.99") -> DataFrame:
    """Orders lines whose typed amount lies outside ``[lo, hi]``; NULL passes."""
    typed = order_rows.select("file_id", "line_no", "order_id",
                              csv_decimal("total_amount").alias("total_amount"))
    rule = check_range("total_amount", F.lit(lo).cast("decimal(10,2)"),
                       F.lit(hi).cast("decimal(10,2)"))
    return typed.filter(rule.violated)


def rejection_summary(landing: LandingTables) -> DataFrame:
    """Failing lines per dataset, file and rule; a line failing several rules counts under each."""
    parts = []
    for dataset in ("orders", "order_items", "products"):
        spec = spec_for(dataset)
        lines = landing.lines(dataset)
        failed = F.filter(F.array(*[F.when(F.col(r).isNull(), F.lit(r))
                                    for r in spec.rule_names]), lambda x: x.isNotNull())
        parts.append(lines.select(F.lit(dataset).alias("dataset"), "file_id",
                                  F.explode(failed).alias("rule")))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("dataset", "file_id", "rule").agg(F.count(F.lit(1)).alias("lines")))


def _digest(texts: list[Column]) -> Column:
    """A short stand-in for several texts that differs wherever one of them does; NULL equals only NULL."""
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*marked)))


def duplicate_key_report(landing: LandingTables) -> DataFrame:
    """Keys held by more than one valid line, with distinct versions and files.

    Most keys have one line, so versions are compared for the others only, by a digest of their fields.
    """
    parts = []
    for dataset, key in KEY_TEXT.items():
        # Typed columns replace some texts; the untouched ones tell versions apart.
        valid = landing.lines(dataset, text_as="_version").filter(~F.col("_bad"))
        fields = [F.col(f"_version.{name}") for name in valid.schema["_version"].dataType.names]
        lines = valid.select("file_id", F.col(f"_version.{key}").alias("_key"), _digest(fields).alias("_digest"))
        repeated = lines.groupBy("_key").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
        parts.append(lines.join(repeated.select("_key"), "_key", "left_semi")
                     .groupBy("_key").agg(F.count(F.lit(1)).alias("copies"),
                                          F.count_distinct("_digest").alias("versions"),
                                          F.count_distinct("file_id").alias("files"))
                     .select(F.lit(dataset).alias("dataset"), F.col("_key").alias("key_value"),
                             "copies", "versions", "files"))
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(valid_order_lines: DataFrame, hours: int = 48) -> DataFrame:
    """Valid orders lines whose file landed more than ``hours`` after the order time."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("order_timestamp")) / F.lit(3.6e9)
    return (valid_order_lines.select("file_id", "line_no", "order_id", "order_timestamp",
                                     "landed_at", delay.alias("delay_hours"))
            .filter(F.col("delay_hours") > hours))


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Current items whose order_id matches no current order."""
    return (items.join(orders.select("order_id"), "order_id", "left_anti")
            .select("order_item_id", "order_id", "product_id"))


def relink_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orphaned items with each current order whose id differs only in outer spaces or leading zeros."""
    bare = F.regexp_replace(F.trim("order_id"), "^0+", "").alias("_bare")
    orphans = (items.join(orders.select("order_id"), "order_id", "left_anti")
               .select("order_item_id", "order_id", F.col("user_id").alias("_item_user"), bare)
               .filter("_bare <> ''"))
    found = orders.select(F.col("order_id").alias("matched_order_id"), F.col("user_id").alias("_order_user"), bare)
    return orphans.join(found, "_bare").select(
        "order_item_id", "order_id", "matched_order_id",
        (F.col("_item_user") == F.col("_order_user")).alias("same_user"))


def orphan_product_refs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids named by current items but missing from the current catalog."""
    return (items.filter(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
            .join(products.select("product_id"), "product_id", "left_anti"))


def file_lineage_audit(landing: LandingTables) -> DataFrame:
    """Per orders file: lines read, valid lines and lines chosen as current orders."""
    files = landing.files("orders").select(
        "file_id", file_name("path").alias("source_file_name"), "landed_at")
    lines = landing.lines("orders")
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"),
                                          F.count_if(~F.col("_bad")).alias("rows_valid"))
    current = landing.current_orders().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_current"))
    return (files.join(counts, "file_id", "left").join(current, "file_id", "left")
            .select("file_id", "source_file_name", "landed_at",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("rows_read", "rows_valid", "rows_current")]))


def moved_order_dates(landing: LandingTables) -> DataFrame:
    """Orders whose current date differs from the date of their first valid version."""
    from feedkeep.operators.dedup import keep_latest
    first = keep_latest(landing.valid_lines("orders"), ["order_id"],
                        [F.col("landed_at").asc(), F.col("file_id").asc(),
                         F.col("line_no").asc()])
    cur = landing.current_orders()
    return (cur.select("order_id", F.col("order_date").alias("current_date"),
                       F.col("file_id").alias("current_file_id"))
            .join(first.select("order_id", F.col("order_date").alias("first_date"),
                               F.col("file_id").alias("first_file_id")), "order_id")
            .filter(F.col("first_date") != F.col("current_date"))
            .select("order_id", "first_date", "current_date", "first_file_id",
                    "current_file_id"))


def user_mismatch_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Current items whose customer differs from their current order's customer."""
    return (items.select("order_item_id", "order_id", F.col("user_id").alias("item_user_id"))
            .join(orders.select("order_id", F.col("user_id").alias("order_user_id")), "order_id")
            .filter(F.col("item_user_id").isNotNull() & F.col("order_user_id").isNotNull()
                    & (F.col("item_user_id") != F.col("order_user_id")))
            .select("order_item_id", "order_id", "item_user_id", "order_user_id"))


def item_time_mismatch(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Current items whose order time differs from their current order's time."""
    joined = (items.select("order_item_id", "order_id",
                           F.col("order_timestamp").alias("item_timestamp"))
              .join(orders.select("order_id", "order_timestamp"), "order_id")
              .filter(F.col("item_timestamp") != F.col("order_timestamp")))
    diff = (F.unix_micros("item_timestamp") - F.unix_micros("order_timestamp")) / F.lit(1_000_000)
    return joined.select("order_item_id", "order_id", "item_timestamp", "order_timestamp",
                         diff.cast("long").alias("diff_seconds"))


def item_date_offset_mismatch(items: DataFrame) -> DataFrame:
    """Current items whose written date differs from the UTC date of their parsed time."""
    utc = F.to_date("order_timestamp")
    return (items.filter(F.col("order_date") != utc)
            .select("order_item_id", "order_date", utc.alias("utc_date")))


def duplicate_events(events: DataFrame) -> DataFrame:
    """File arrival events delivered more than once."""
    return (events.groupBy("file_id").agg(F.first("path").alias("path"),
                                          F.count(F.lit(1)).alias("deliveries"))
            .filter(F.col("deliveries") > 1))


def _fingerprints(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Per file: line count and two independent 64-bit sums of per-line hashes.

    Each line hashes its line_no and fields as JSON (NULL-safe and positional),
    so equal fingerprints mean equal content with overwhelming probability.
    """
    doc = F.to_json(F.struct(*(["line_no"] + fields)))
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(F.lit("a"), doc).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.lit("b"), doc).cast("decimal(38,0)")).alias("_h2"))


def resent_files(landing: LandingTables) -> DataFrame:
    """Files whose lines repeat an earlier-landed file of the same feed exactly.

    Files group by fingerprint; each later file is compared with the earliest
    file of its group only (a join on line_no with NULL-safe field equality),
    so the work stays linear in the number of lines.
    """
    from pyspark.sql import Window
    parts = []
    for dataset in ("orders", "order_items", "products"):
        raw = landing.raw_lines(dataset)
        fields = [c for c in raw.columns if c not in ("file_id", "line_no")]
        files = landing.files(dataset).select("file_id", "landed_at")
        fp = _fingerprints(raw, fields).join(files, "file_id")
        grp = Window.partitionBy("lines", "_h1", "_h2").orderBy("landed_at", "file_id")
        cand = (fp.withColumn("original_file_id", F.first("file_id").over(grp))
                .filter(F.col("file_id") != F.col("original_file_id"))
                .select("file_id", "original_file_id", "lines"))
        a = raw.alias("a")
        b = raw.alias("b")
        same = reduce(lambda x, y: x & y,
                      [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in fields])
        matched = (cand.alias("c")
                   .join(a, F.col("a.file_id") == F.col("c.file_id"))
                   .join(b, (F.col("b.file_id") == F.col("c.original_file_id"))
                         & (F.col("b.line_no") == F.col("a.line_no")) & same)
                   .groupBy("c.file_id", "c.original_file_id", "c.lines")
                   .agg(F.count(F.lit(1)).alias("_matched"))
                   .filter(F.col("_matched") == F.col("lines")))
        parts.append(matched.select(F.lit(dataset).alias("dataset"), "file_id",
                                    "original_file_id", "lines"))
    return reduce(DataFrame.unionByName, parts)


# -- expected results as DuckDB SQL --------------------------------------------------

SPLIT_SOURCE_PATH_SQL = """
SELECT DISTINCT file_id, path AS source_path, regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)', 1)
       AS source_bucket, regexp_extract(path, '[^/]*$') AS source_file_name
FROM landed_files"""

CHECK_TYPES_ORDERS_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, """
t AS (SELECT l.file_id, l.line_no,
             l.order_timestamp_str IS NOT NULL AND l.order_timestamp IS NULL AS bad_timestamp,
             r.total_amount IS NOT NULL AND l.total_amount IS NULL AS bad_amount
      FROM order_lines l JOIN order_rows r ON r.file_id = l.file_id AND r.line_no = l.line_no)
SELECT file_id, line_no, bad_timestamp, bad_amount,
       concat_ws(';', CASE WHEN bad_timestamp THEN 'order_timestamp_str' END,
                      CASE WHEN bad_amount THEN 'total_amount' END) AS type_errors
FROM t WHERE bad_timestamp OR bad_amount""")

CHECK_RANGE_AMOUNT_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, """
SELECT file_id, line_no, order_id, total_amount FROM order_lines
WHERE total_amount < 0 OR total_amount > 99999999.99""")

LATE_ARRIVALS_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, """
SELECT file_id, line_no, order_id, order_timestamp, landed_at,
       (epoch_us(landed_at) - epoch_us(order_timestamp)) / 3.6e9 AS delay_hours
FROM order_flagged WHERE NOT bad
  AND (epoch_us(landed_at) - epoch_us(order_timestamp)) / 3.6e9 > 48""")

ORPHAN_ORDER_ITEMS_SQL = with_views(*ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL, """
SELECT order_item_id, order_id, product_id FROM current_items i
WHERE NOT EXISTS (SELECT 1 FROM current_orders o WHERE o.order_id = i.order_id)""")

ORPHAN_PRODUCT_REFS_SQL = with_views(*ITEMS_BASE_SQL, CURRENT_PRODUCTS_SQL, """
SELECT product_id, count(*) AS items FROM current_items i
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_products p WHERE p.product_id = i.product_id)
GROUP BY product_id""")

FILE_LINEAGE_AUDIT_SQL = with_views(*ORDERS_BASE_SQL, """
SELECT f.file_id, regexp_extract(f.path, '[^/]*$') AS source_file_name, f.landed_at,
       (SELECT count(*) FROM order_flagged l WHERE l.file_id = f.file_id) AS rows_read,
       (SELECT count(*) FROM order_flagged l WHERE l.file_id = f.file_id AND NOT bad) AS rows_valid,
       (SELECT count(*) FROM current_orders c WHERE c.file_id = f.file_id) AS rows_current
FROM files f WHERE f.dataset = 'orders'""")

MOVED_ORDER_DATES_SQL = with_views(*ORDERS_BASE_SQL, """
firsts AS (SELECT * FROM order_flagged WHERE NOT bad
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_id, line_no) = 1)
SELECT c.order_id, f.order_date AS first_date, c.order_date AS current_date,
       f.file_id AS first_file_id, c.file_id AS current_file_id
FROM current_orders c JOIN firsts f USING (order_id) WHERE f.order_date <> c.order_date""")

USER_MISMATCH_ITEMS_SQL = with_views(*ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL, """
SELECT i.order_item_id, i.order_id, i.user_id AS item_user_id, o.user_id AS order_user_id
FROM current_items i JOIN current_orders o USING (order_id)
WHERE i.user_id IS NOT NULL AND o.user_id IS NOT NULL AND i.user_id <> o.user_id""")

ITEM_TIME_MISMATCH_SQL = with_views(*ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL, """
SELECT i.order_item_id, i.order_id, i.order_timestamp AS item_timestamp, o.order_timestamp,
       CAST(trunc((epoch_us(i.order_timestamp) - epoch_us(o.order_timestamp)) / 1e6) AS BIGINT)
       AS diff_seconds
FROM current_items i JOIN current_orders o USING (order_id)
WHERE i.order_timestamp <> o.order_timestamp""")

ITEM_DATE_OFFSET_MISMATCH_SQL = with_views(*ITEMS_BASE_SQL, """
SELECT order_item_id, order_date, CAST(order_timestamp AS DATE) AS utc_date
FROM current_items WHERE order_date <> CAST(order_timestamp AS DATE)""")

DUPLICATE_EVENTS_SQL = """
SELECT file_id, any_value(path) AS path, count(*) AS deliveries
FROM landed_files GROUP BY file_id HAVING count(*) > 1"""

REJECTION_SUMMARY_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, ITEM_LINES_SQL, """
fails AS (
  SELECT 'orders' AS dataset, file_id, unnest(list_filter([
      CASE WHEN order_id IS NULL THEN 'order_id' END,
      CASE WHEN user_id IS NULL THEN 'user_id' END,
      CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END], lambda x: x IS NOT NULL)) AS rule
  FROM order_flagged
  UNION ALL
  SELECT 'order_items', file_id, unnest(list_filter([
      CASE WHEN order_item_id IS NULL THEN 'order_item_id' END,
      CASE WHEN order_id IS NULL THEN 'order_id' END,
      CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END], lambda x: x IS NOT NULL))
  FROM item_flagged
  UNION ALL
  SELECT 'products', file_id, 'product_id' FROM product_rows WHERE product_id IS NULL)
SELECT dataset, file_id, rule, count(*) AS lines FROM fails GROUP BY ALL""")

DUPLICATE_KEY_REPORT_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, ITEM_LINES_SQL, """
keyed AS (
  SELECT 'orders' AS dataset, r.order_id AS key_value, r.file_id,
         to_json(struct_pack(r.order_num, r.order_id, r.user_id, r.order_timestamp_str,
                             r.total_amount, r.date_str, r.promo_code)) AS version
  FROM order_rows r JOIN order_flagged f USING (file_id, line_no) WHERE NOT f.bad
  UNION ALL
  SELECT 'order_items', r.id, r.file_id,
         to_json(struct_pack(r.id, r.order_id, r.user_id, r.product_id, r.add_to_cart_order,
                             r.reordered, r.order_timestamp, r.days_since_prior_order))
  FROM order_item_rows r JOIN item_flagged f USING (file_id, line_no) WHERE NOT f.bad
  UNION ALL
  SELECT 'products', product_id, file_id,
         to_json(struct_pack(product_id, department_id, department, product_name))
  FROM product_rows WHERE product_id IS NOT NULL)
SELECT dataset, key_value, count(*) AS copies, count(DISTINCT version) AS versions,
       count(DISTINCT file_id) AS files
FROM keyed GROUP BY dataset, key_value HAVING count(*) >= 2""")

RELINK_ORPHAN_ITEMS_SQL = with_views(*ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL, """
bare_orders AS (SELECT *, regexp_replace(trim(order_id, ' '), '^0+', '') AS bare FROM current_orders)
SELECT i.order_item_id, i.order_id, o.order_id AS matched_order_id, i.user_id = o.user_id AS same_user
FROM current_items i JOIN bare_orders o ON o.bare = regexp_replace(trim(i.order_id, ' '), '^0+', '')
WHERE o.bare <> '' AND i.order_id NOT IN (SELECT order_id FROM current_orders)""")

RESENT_FILES_SQL = with_views(FILES_SQL, """
content AS (
  SELECT 'orders' AS dataset, file_id, count(*) AS lines,
         string_agg(to_json(struct_pack(line_no, order_num, order_id, user_id, order_timestamp_str,
                                        total_amount, date_str, promo_code)), '|' ORDER BY line_no) AS body
  FROM order_rows GROUP BY file_id
  UNION ALL
  SELECT 'order_items', file_id, count(*),
         string_agg(to_json(struct_pack(line_no, id, order_id, user_id, product_id, add_to_cart_order,
                                        reordered, order_timestamp, days_since_prior_order)), '|'
                    ORDER BY line_no)
  FROM order_item_rows GROUP BY file_id
  UNION ALL
  SELECT 'products', file_id, count(*),
         string_agg(to_json(struct_pack(line_no, product_id, department_id, department, product_name)),
                    '|' ORDER BY line_no)
  FROM product_rows GROUP BY file_id),
c AS (SELECT c.*, f.landed_at FROM content c JOIN files f USING (file_id))
SELECT a.dataset, a.file_id, arg_min(b.file_id, (b.landed_at, b.file_id)) AS original_file_id,
       any_value(a.lines) AS lines
FROM c a JOIN c b ON a.dataset = b.dataset AND a.body = b.body
 AND (b.landed_at, b.file_id) < (a.landed_at, a.file_id)
GROUP BY a.dataset, a.file_id""")
