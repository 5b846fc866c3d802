"""Product catalog history: name changes, versions, department hygiene.

Catalog lines are ordered per product by their file's landing (``landed_at``,
then ``file_id``) and ``line_no``. A product has at most one line per file
in practice, so per-product windows stay small however large the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeep.sources.landing import CURRENT_PRODUCTS_SQL, FILES_SQL, with_views

_ATTRS = ("department_id", "department", "product_name")


def department_name_conflicts(product_lines: DataFrame) -> DataFrame:
    """Department ids written with more than one department name (exact text)."""
    lines = product_lines.filter(F.col("product_id").isNotNull()
                                 & F.col("department_id").isNotNull()
                                 & F.col("department").isNotNull())
    return (lines.groupBy("department_id")
            .agg(F.count_distinct("department").alias("names"),
                 F.count_distinct(F.lower(F.trim("department"))).alias("normalized_names"),
                 F.count(F.lit(1)).alias("lines"))
            .filter(F.col("names") > 1))


def _ordered(valid_lines: DataFrame):
    return Window.partitionBy("product_id").orderBy("landed_at", "file_id", "line_no")


def product_name_changes(valid_lines: DataFrame) -> DataFrame:
    """Every valid catalog line whose name differs from the product's previous line."""
    w = _ordered(valid_lines)
    prev = valid_lines.select("product_id", "file_id", "line_no", "landed_at", "product_name",
                              F.lag("product_name").over(w).alias("old_name"),
                              F.row_number().over(w).alias("_n"))
    return (prev.filter((F.col("_n") > 1)
                        & ~F.col("product_name").eqNullSafe(F.col("old_name")))
            .select("product_id", "file_id", "line_no", "landed_at", "old_name",
                    F.col("product_name").alias("new_name")))


def product_versions(valid_lines: DataFrame) -> DataFrame:
    """Validity intervals of each product's (department_id, department, product_name).

    Per product and file the last line counts; a version starts where the
    attributes differ (NULL-safe) from the previous file's.
    """
    last_in_file = Window.partitionBy("product_id", "file_id").orderBy(F.col("line_no").desc())
    per_file = (valid_lines.withColumn("_r", F.row_number().over(last_in_file))
                .filter(F.col("_r") == 1).drop("_r"))
    w = Window.partitionBy("product_id").orderBy("landed_at", "file_id")
    changed = F.lit(False)
    for a in _ATTRS:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = (per_file.withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_start", F.col("_first") | changed)
              .filter(F.col("_start")))
    nxt = Window.partitionBy("product_id").orderBy("landed_at", "file_id")
    return starts.select(
        "product_id", *_ATTRS, F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(nxt).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def products_per_department(products: DataFrame) -> DataFrame:
    """Current products per department_id (NULL its own group)."""
    return products.groupBy("department_id").agg(F.count(F.lit(1)).alias("products"))


# -- expected results as DuckDB SQL --------------------------------------------------

DEPARTMENT_NAME_CONFLICTS_SQL = """
SELECT department_id, count(DISTINCT department) AS names,
       count(DISTINCT lower(trim(department))) AS normalized_names, count(*) AS lines
FROM product_rows
WHERE product_id IS NOT NULL AND department_id IS NOT NULL AND department IS NOT NULL
GROUP BY department_id HAVING count(DISTINCT department) > 1"""

_VALID_PRODUCT_LINES = """valid_products AS (
  SELECT p.*, f.landed_at FROM product_rows p LEFT JOIN files f USING (file_id)
  WHERE p.product_id IS NOT NULL)"""

PRODUCT_NAME_CHANGES_SQL = with_views(FILES_SQL, _VALID_PRODUCT_LINES, """
l AS (SELECT *, lag(product_name) OVER w AS old_name, row_number() OVER w AS n
      FROM valid_products WINDOW w AS (PARTITION BY product_id ORDER BY landed_at, file_id, line_no))
SELECT product_id, file_id, line_no, landed_at, old_name, product_name AS new_name
FROM l WHERE n > 1 AND product_name IS DISTINCT FROM old_name""")

PRODUCT_VERSIONS_SQL = with_views(FILES_SQL, _VALID_PRODUCT_LINES, """
per_file AS (SELECT * FROM valid_products
             QUALIFY row_number() OVER (PARTITION BY product_id, file_id ORDER BY line_no DESC) = 1),
marked AS (SELECT *, row_number() OVER w = 1
                  OR department_id IS DISTINCT FROM lag(department_id) OVER w
                  OR department IS DISTINCT FROM lag(department) OVER w
                  OR product_name IS DISTINCT FROM lag(product_name) OVER w AS start
           FROM per_file WINDOW w AS (PARTITION BY product_id ORDER BY landed_at, file_id)),
v AS (SELECT product_id, department_id, department, product_name, landed_at AS valid_from,
             lead(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at, file_id) AS valid_to
      FROM marked WHERE start)
SELECT *, valid_to IS NULL AS is_current FROM v""")

PRODUCTS_PER_DEPARTMENT_SQL = with_views(FILES_SQL, CURRENT_PRODUCTS_SQL, """
SELECT department_id, count(*) AS products FROM current_products GROUP BY department_id""")
