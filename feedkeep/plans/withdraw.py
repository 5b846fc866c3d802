"""Taking faulty files back out of a loaded table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.operators.dedup import keep_latest
from feedkeep.operators.lineage import tag_ingestion_time
from feedkeep.operators.normalize import project_output
from feedkeep.operators.validate import split_valid
from feedkeep.plans.ingest import batch_order, flag_batch, rejects_schema
from feedkeep.session import shared_dir
from feedkeep.sinks.tables import (
    REJECT_CSV_OPTIONS, recover_swap, register_table, replace_partitions, replace_rejects, write_overwrite,
)
from feedkeep.sources.landing import FILES_SQL, ORDER_LINES_SQL, with_views
from feedkeep.sources.tables import path_exists, table_scan
from feedkeep.spec import DatasetSpec


def withdraw_files(spark: SparkSession, spec: DatasetSpec, target: str, rejected: str, files: DataFrame,
                   lines: DataFrame, run: str, at: dt.datetime | None = None, register: bool = True) -> DataFrame:
    """Make the table at ``target`` what it would be had ``files`` never been loaded.

    ``files`` names the files in ``_source_file``. ``lines`` holds the scanned
    lines of all files, with the column ``run`` that orders the runs which
    loaded them. A row from a withdrawn file gives way to the row that the
    last run with another file wrote for its key, or goes. Other rows stay
    untouched, and only partitions that lose or gain a row are written. The
    files' lines leave the quarantine at ``rejected``, whose earlier content is
    kept beside it. Returns the table with the column ``restored``, true on
    rows whose key had a row from a withdrawn file.
    """
    shared_dir(spark)
    recover_swap(spark, target)
    keys, places = list(spec.keys), list(spec.partition_by)
    files = files.select("_source_file").distinct()
    table = table_scan(spark, target)
    # Kept, as the table is overwritten below.
    lost = table.join(files, "_source_file", "left_semi").select(*dict.fromkeys([*keys, *places])).checkpoint()
    valid, _ = split_valid(flag_batch(lines.join(files, "_source_file", "left_anti"), spec))
    others = valid.join(lost.select(*keys), keys, "left_semi")
    latest = keep_latest(others, keys, [F.col(run).desc(), *batch_order(others, spec)])
    restored = project_output(tag_ingestion_time(latest, at), spec.output).checkpoint()
    stay = table.join(lost.select(*keys), keys, "left_anti")
    if places:
        touched = {tuple(r) for r in lost.select(*places).union(restored.select(*places)).distinct().collect()}
        if touched:
            replace_partitions(stay.unionByName(restored, allowMissingColumns=True), target, places, touched)
    else:
        write_overwrite(stay.unionByName(restored, allowMissingColumns=True), target)
    _withdraw_rejects(spark, spec, rejected, files)
    if register:
        register_table(spark, spec.database, spec.name, target, partitioned=bool(places), partition_by=places)
    marks = restored.select(*keys, F.lit(True).alias("restored"))
    return table_scan(spark, target).join(marks, keys, "left").select(
        *spec.output, F.coalesce("restored", F.lit(False)).alias("restored"))


def _withdraw_rejects(spark: SparkSession, spec: DatasetSpec, rejected: str, files: DataFrame) -> None:
    """Drop the files' lines from the quarantine, which keeps its folders by batch."""
    recover_swap(spark, rejected)
    if not path_exists(spark, rejected):
        return
    rows = spark.read.schema(rejects_schema(spark, spec)).options(**REJECT_CSV_OPTIONS).csv(rejected)
    if not rows.join(files, "_source_file", "left_semi").isEmpty():
        left = rows.join(files, "_source_file", "left_anti").select(*rows.columns)
        replace_rejects(left, rejected, [c for c in rows.columns if c == "batch_id"])


# -- expected results as DuckDB SQL --------------------------------------------------

#: The orders left, with the name of each row's file, after the files landed from 2024-02-01 to 2024-02-14 are withdrawn.
WITHDRAWN_ORDERS_SQL = with_views(FILES_SQL, ORDER_LINES_SQL, """
dated AS (
  SELECT *, CAST(landed_at AS DATE) AS run_date,
         CAST(landed_at AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-14' AS faulty
  FROM order_flagged WHERE NOT bad AND landed_at IS NOT NULL),
loaded AS (
  SELECT order_id, faulty FROM dated
  QUALIFY row_number() OVER (PARTITION BY order_id
          ORDER BY run_date DESC, order_timestamp DESC, landed_at DESC, file_id DESC, line_no DESC) = 1),
left_over AS (
  SELECT * FROM dated WHERE NOT faulty
  QUALIFY row_number() OVER (PARTITION BY order_id
          ORDER BY run_date DESC, order_timestamp DESC, landed_at DESC, file_id DESC, line_no DESC) = 1)
SELECT order_num, order_id, user_id, total_amount, order_timestamp, order_date,
       regexp_extract(path, '[^/]*$') AS file_name, loaded.faulty AS restored
FROM left_over JOIN loaded USING (order_id)""")
