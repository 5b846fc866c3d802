"""The landing zone held as tables: file arrival events plus one row per CSV line.

``landed_files`` records each file's arrival (events may repeat), and
``order_rows``, ``order_item_rows`` and ``product_rows`` hold every data line
of every file as text, keyed by ``(file_id, line_no)``. This module types and
validates those lines under the same rules as a CSV load and picks each key's
current version, so analytical jobs can run straight off the landing zone.

Current version of a key: among valid lines, the latest event time, then the
later-landed file (``landed_at``, then ``file_id``), then the higher
``line_no``. This order is total, so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.operators.dedup import keep_latest
from feedkeep.operators.normalize import normalise, type_text_lines
from feedkeep.operators.validate import BAD, flag_rules, rules_for
from feedkeep.spec import ORDER_ITEMS, ORDERS, PRODUCTS, DatasetSpec, spec_for

LINE_TABLES = {"orders": "order_rows", "order_items": "order_item_rows",
               "products": "product_rows"}
FILES_TABLE = "landed_files"


class LandingTables:
    """Lazy views over a folder holding the landing-zone tables as Parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    # -- files -------------------------------------------------------------
    def events(self) -> DataFrame:
        """Arrival events as delivered, repeats included."""
        return self.table(FILES_TABLE)

    def files(self, dataset: str | None = None) -> DataFrame:
        """One row per landed file (repeated events collapse; they are copies)."""
        df = self.events()
        if dataset is not None:
            df = df.filter(F.col("dataset") == dataset)
        return df.dropDuplicates(["file_id"])

    # -- lines -------------------------------------------------------------
    def raw_lines(self, dataset: str) -> DataFrame:
        """The text lines of a dataset's files, exactly as stored."""
        return self.table(LINE_TABLES[dataset])

    def lines(self, dataset: str, spec: DatasetSpec | None = None, text_as: str | None = None) -> DataFrame:
        """Typed, normalised and flagged lines with their file's arrival data.

        Adds ``landed_at``, ``path`` and ``_source_file`` from the file and a
        ``_bad`` flag from the dataset's rules; every line is kept. With
        ``text_as``, a column of that name holds the fields as written.
        """
        spec = spec or spec_for(dataset)
        files = self.files(dataset).select("file_id", "landed_at", "path")
        raw = self.raw_lines(dataset)
        if text_as:
            raw = raw.withColumn(text_as, F.struct(*[c for c in raw.columns if c not in ("file_id", "line_no")]))
        raw = raw.join(files, "file_id", "left")
        typed = normalise(type_text_lines(raw, spec), spec).withColumn("_source_file", F.col("path"))
        return flag_rules(typed, rules_for(typed, spec))

    def valid_lines(self, dataset: str) -> DataFrame:
        return self.lines(dataset).filter(~F.col(BAD)).drop(BAD)

    def current(self, dataset: str) -> DataFrame:
        """One row per key: the current version among valid lines."""
        spec = spec_for(dataset)
        order = []
        if spec.event_time is not None:
            order.append(F.col(spec.event_time.name).desc())
        order += [F.col("landed_at").desc_nulls_last(), F.col("file_id").desc(),
                  F.col("line_no").desc()]
        return keep_latest(self.valid_lines(dataset), spec.keys, order)

    def current_orders(self) -> DataFrame:
        return self.current(ORDERS.name)

    def current_items(self) -> DataFrame:
        return self.current(ORDER_ITEMS.name)

    def current_products(self) -> DataFrame:
        return self.current(PRODUCTS.name)


# -- expected results as DuckDB SQL --------------------------------------------------
# DuckDB statements over the same tables (registered as views under their
# names) that state what the current-version views above return. Tests compare
# the Spark plans with them; each is a CTE list item, joined with commas after
# one WITH.

FILES_SQL = """files AS (
  SELECT file_id, any_value(dataset) AS dataset, any_value(path) AS path,
         any_value(landed_at) AT TIME ZONE 'UTC' AS landed_at
  FROM landed_files GROUP BY file_id)"""

ORDER_LINES_SQL = r"""order_lines AS (
  SELECT r.file_id, r.line_no, r.order_num, r.order_id, r.user_id, r.order_timestamp_str,
         r.date_str, r.promo_code,
         CASE WHEN regexp_matches(replace(r.total_amount, ',', ''), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
              THEN try_cast(replace(r.total_amount, ',', '') AS DECIMAL(10,2)) END AS total_amount,
         CASE WHEN regexp_matches(r.order_timestamp_str, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
              THEN try_strptime(r.order_timestamp_str, '%Y-%m-%dT%H:%M:%S') END AS order_timestamp,
         f.landed_at, f.path
  FROM order_rows r LEFT JOIN files f USING (file_id)),
order_flagged AS (
  SELECT *, CAST(order_timestamp AS DATE) AS order_date,
         (order_id IS NULL OR user_id IS NULL OR order_timestamp IS NULL) AS bad
  FROM order_lines)"""

CURRENT_ORDERS_SQL = """current_orders AS (
  SELECT * FROM order_flagged WHERE NOT bad
  QUALIFY row_number() OVER (PARTITION BY order_id
          ORDER BY order_timestamp DESC, landed_at DESC, file_id DESC, line_no DESC) = 1)"""

ITEM_LINES_SQL = r"""item_lines AS (
  SELECT r.file_id, r.line_no, r.id AS order_item_id, r.order_id, r.user_id, r.product_id,
         CASE WHEN regexp_matches(r.add_to_cart_order, '^[+-]?\d+$')
              THEN try_cast(r.add_to_cart_order AS INTEGER) END AS add_to_cart_order,
         CASE WHEN try_cast(trim(r.reordered) AS DECIMAL(18,6)) = 1 THEN true
              WHEN try_cast(trim(r.reordered) AS DECIMAL(18,6)) = 0 THEN false END AS reordered,
         r.order_timestamp AS order_timestamp_raw,
         CASE WHEN regexp_matches(r.order_timestamp, '^\s*\d{4}-\d{1,2}-\d{1,2}([T ].*)?\s*$')
              THEN try_cast(r.order_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS order_timestamp,
         CASE WHEN regexp_matches(r.order_timestamp, '^\s*\d{4}-\d{1,2}-\d{1,2}([T ].*)?\s*$')
              THEN try_cast(regexp_extract(r.order_timestamp, '(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE)
              END AS order_date,
         r.days_since_prior_order, f.landed_at, f.path
  FROM order_item_rows r LEFT JOIN files f USING (file_id)),
item_flagged AS (
  SELECT *, (order_item_id IS NULL OR order_id IS NULL OR order_timestamp IS NULL) AS bad
  FROM item_lines)"""

CURRENT_ITEMS_SQL = """current_items AS (
  SELECT * FROM item_flagged WHERE NOT bad
  QUALIFY row_number() OVER (PARTITION BY order_item_id
          ORDER BY order_timestamp DESC, landed_at DESC, file_id DESC, line_no DESC) = 1)"""

CURRENT_PRODUCTS_SQL = """current_products AS (
  SELECT p.*, f.landed_at FROM product_rows p LEFT JOIN files f USING (file_id)
  WHERE p.product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.product_id
          ORDER BY f.landed_at DESC, p.file_id DESC, p.line_no DESC) = 1)"""


def with_views(*parts: str) -> str:
    """Join CTE items and a final statement into one query.

    The final part may open with more CTE items of its own before its SELECT.
    """
    *ctes, body = parts
    if not ctes:
        return body
    joiner = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return "WITH " + ",\n".join(ctes) + joiner + body.lstrip()


ORDERS_BASE_SQL = (FILES_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL)
ITEMS_BASE_SQL = (FILES_SQL, ITEM_LINES_SQL, CURRENT_ITEMS_SQL)
