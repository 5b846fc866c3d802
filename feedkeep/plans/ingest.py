"""Loading CSV feeds into keyed tables.

``load_batch`` is the whole job for one batch of rows, shared by batch loads
and streaming micro-batches::

    scan -> normalise -> validate -+-> dedup by key -> lineage -> merge/append/overwrite -> register
                                   +-> rejected rows + reason -> CSV quarantine

The flagged batch is cached once, so the CSV is parsed once; the counts,
the quarantine and the table write all read that cache. Validation runs
before deduplication, so an invalid copy never displaces a valid row.
"""

from __future__ import annotations

import datetime as _dt
import logging
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedkeep.operators.dedup import keep_latest
from feedkeep.operators.lineage import split_source_path, tag_ingestion_time
from feedkeep.operators.normalize import normalise, project_output
from feedkeep.operators.validate import (
    BAD, Rule, flag_rules, rejection_reason, rules_for, split_valid,
)
from feedkeep.session import task_per_core
from feedkeep.sinks.tables import (
    archive_files, register_table, write_append, write_merge, write_overwrite, write_rejects,
)
from feedkeep.sources.csv import csv_scan
from feedkeep.sources.tables import is_table
from feedkeep.spec import DEFAULT_REJECTION_REASON, SOURCE_LINEAGE, DatasetSpec

log = logging.getLogger(__name__)

#: A batch of up to so many rows is dealt out in partitions of so many, as each partition costs every later step a task.
SMALL_BATCH, ROWS_PER_PARTITION = 1_000_000, 50_000

METRICS_SCHEMA = StructType([
    StructField("dataset", StringType()), StructField("status", StringType()),
    StructField("rows_read", LongType()), StructField("rows_rejected", LongType()),
    StructField("rows_valid", LongType()), StructField("duplicates_removed", LongType()),
    StructField("rows_kept", LongType()),
])


@dataclass
class LoadReport:
    dataset: str
    status: str = "succeeded"
    rows_read: int | None = None
    rows_rejected: int | None = None
    rows_valid: int | None = None
    duplicates_removed: int | None = None
    rows_kept: int | None = None
    write: dict | None = None

    def row(self):
        return (self.dataset, self.status, self.rows_read, self.rows_rejected, self.rows_valid,
                self.duplicates_removed, self.rows_kept)

    def run_row(self, batch_id):
        w = self.write or {}
        return (batch_id, self.dataset, w.get("action"), self.rows_read, self.rows_rejected,
                self.rows_valid, self.duplicates_removed, self.rows_kept,
                len(w.get("partitions") or []), len(w.get("emptied") or []))


def flag_batch(raw: DataFrame, spec: DatasetSpec, extra_rules=None) -> DataFrame:
    """Normalise a scanned batch and add the ``_bad`` flag from the spec's rules."""
    typed = normalise(raw, spec)
    return flag_rules(typed, rules_for(typed, spec, extra_rules))


def batch_order(valid: DataFrame, spec: DatasetSpec) -> list:
    """Which of a key's rows counts: the latest event time, then the later file and line as far as they are known."""
    order = [] if spec.event_time is None else [F.col(spec.event_time.name).desc()]
    order += [F.col(c).desc_nulls_last() for c in ("landed_at", "file_id", "line_no", "_source_file") if c in valid.columns]
    return order or [F.lit(0)]


def dedup_batch(valid: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One row per key within the batch, by :func:`batch_order`."""
    return keep_latest(valid, spec.keys, batch_order(valid, spec))


def scan_batch(spark: SparkSession, spec: DatasetSpec, source, columns: str = "drop"
               ) -> tuple[DataFrame, DatasetSpec]:
    """Scan a batch's CSV files with the spec's fixed schema.

    ``columns`` says what happens when lines fill the spec's optional
    trailing columns: ``drop`` (default) ignores them, ``evolve``
    binds them, ``fail`` raises before anything is written. Returns the rows
    (header lines removed) and the spec they follow.
    """
    if columns not in ("drop", "evolve", "fail"):
        raise ValueError(f"columns must be drop, evolve or fail, not {columns!r}")
    if columns == "drop" or not spec.optional.fields:
        return csv_scan(spark, source, spec.schema), spec
    # The header is skipped by place, so no data line can be taken for one.
    return settle_columns(csv_scan(spark, source, spec.with_optional_columns().schema), spec, columns)


def settle_columns(rows: DataFrame, spec: DatasetSpec, columns: str) -> tuple[DataFrame, DatasetSpec]:
    """Decide by the lines of one batch, read with the optional columns, which columns it has.

    A batch whose optional columns are all empty follows the plain spec.
    """
    extra = [f.name for f in spec.optional]
    seen = rows.agg(*[F.count(c).alias(c) for c in extra]).first()
    found = [c for c in extra if seen[c]]
    if found and columns == "fail":
        raise ValueError(f"{spec.name}: files add columns {found}; enable evolution to load them")
    if found:
        return rows, spec.with_optional_columns()
    return rows.drop(*extra), spec


def load_batch(spark: SparkSession, spec: DatasetSpec, raw: DataFrame, target: str,
               rejected: str, *, at: _dt.datetime | None = None, batch_id=None,
               mode: str | None = None, evolve: bool = False, register: bool = True,
               reason: str | None = DEFAULT_REJECTION_REASON,
               extra_rules: list[Rule] | None = None) -> LoadReport:
    """Validate, quarantine, deduplicate and write one batch; return its counts.

    ``mode`` (default ``spec.mode``): ``merge`` upserts by key, ``append`` adds
    the batch, ``overwrite`` replaces the table. ``batch_id`` keys the
    quarantine so a rerun replaces rather than repeats it; ``at`` fixes the
    ingestion instant (one per run otherwise). ``extra_rules`` (types, ranges
    or a caller's own) reject rows too; they name columns of the normalised
    batch. ``reason=None`` lists the failed rules of each rejected row.
    """
    mode = mode or spec.mode
    if mode not in ("merge", "append", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}")
    flagged = flag_batch(raw, spec, extra_rules).persist(StorageLevel.MEMORY_AND_DISK)
    batch = None
    try:
        counts = flagged.agg(F.count(F.lit(1)).alias("read"),
                             F.count_if(F.col(BAD)).alias("rejected")).first()
        report = LoadReport(spec.name, rows_read=counts["read"], rows_rejected=counts["rejected"])
        report.rows_valid = report.rows_read - report.rows_rejected
        reject_cols = [c for c in spec.reject_columns if c in flagged.columns]
        rules = rules_for(flagged, spec, extra_rules) if reason is None else []
        valid, bad = split_valid(flagged)
        rejects = bad.select(*reject_cols, rejection_reason(rules, reason).alias("rejection_reason"))
        write_rejects(rejects, rejected, batch_id=batch_id, rows=report.rows_rejected)
        if report.rows_valid <= SMALL_BATCH:  # a cached frame keeps its partitions, however few rows they hold
            parts = report.rows_valid // ROWS_PER_PARTITION + 1
            valid = valid.repartition(parts, *spec.keys) if parts > 1 else valid.coalesce(1)
        kept = tag_ingestion_time(dedup_batch(valid, spec), at)
        if set(SOURCE_LINEAGE) & set(spec.output):
            kept = split_source_path(kept, "_source_file").withColumn(
                "ingestion_timestamp", F.col("_ingestion_timestamp_utc"))
        batch = project_output(kept, spec.output)
        partitions, there = None, is_table(spark, target)
        # A table that is written whole takes its batch once and tells how many rows it got, so the batch need not be kept.
        whole = mode == "overwrite" or (mode == "merge" and not there)
        if not whole:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        if not whole and (report.rows_valid > SMALL_BATCH or mode != "merge" or not spec.partition_by):
            # Counting per partition gives the kept rows and the batch's
            # partitions (which a merge needs) in one job.
            parts = (batch.groupBy(*spec.partition_by).agg(F.count(F.lit(1)).alias("_n")).collect()
                     if spec.partition_by else batch.agg(F.count(F.lit(1)).alias("_n")).collect())
            report.rows_kept = int(sum(r["_n"] for r in parts))
            partitions = {tuple(r[c] for c in spec.partition_by): r["_n"] for r in parts} if spec.partition_by else None
            flagged.unpersist()
        if report.rows_valid == 0 and mode != "overwrite" and there:
            log.info("%s: nothing valid in this batch; table unchanged", spec.name)
            report.write, report.rows_kept = {"action": "none"}, 0
        elif mode == "merge":
            # A batch of one partition is small beside any shuffle, which then needs no more tasks than there are cores.
            few = task_per_core(spark, "spark.sql.shuffle.partitions") if report.rows_valid < ROWS_PER_PARTITION else nullcontext()
            with few:
                report.write = write_merge(batch, target, spec.keys, spec.partition_by, evolve=evolve, batch_partitions=partitions)
            if report.write["action"] != "created" and report.rows_kept is None:  # counted along with the table
                report.rows_kept = report.write["rows"] if "rows" in report.write else batch.count()
        elif mode == "append":
            write_append(batch, target, spec.partition_by)
            report.write = {"action": "appended"}
        else:
            write_overwrite(batch, target, spec.partition_by)
            report.write = {"action": "overwritten"}
        if report.rows_kept is None:
            report.rows_kept = spark.read.schema(batch.schema).parquet(target).count()
        report.duplicates_removed = report.rows_valid - report.rows_kept
    finally:
        if batch is not None:
            batch.unpersist()
        flagged.unpersist()
    if register and report.write.get("action") != "none":
        w = report.write
        register_table(spark, spec.database, spec.name, target,
                       partitioned=bool(spec.partition_by),
                       refresh_schema=bool(w.get("added")), partition_by=spec.partition_by,
                       written=w.get("partitions"), emptied=w.get("emptied"))
    log.info("%s: read %s, rejected %s, valid %s, duplicates removed %s, kept %s",
             spec.name, report.rows_read, report.rows_rejected, report.rows_valid,
             report.duplicates_removed, report.rows_kept)
    return report


def ingest(spark: SparkSession, spec: DatasetSpec, source, target: str, rejected: str,
           **options) -> LoadReport:
    """Load every CSV file under ``source`` as one batch into the table at ``target``.

    A read or table-write error fails the run. ``columns`` is passed to
    :func:`scan_batch`; with ``archive_dir``, the files that were read are
    moved there after the load, keeping their path below ``archive_root``.
    ``on_loaded`` is called with the report before they move; if it raises,
    they stay. See :func:`load_batch` for the other options.
    """
    columns, archive_dir = options.pop("columns", "drop"), options.pop("archive_dir", None)
    archive_root, on_loaded = options.pop("archive_root", None), options.pop("on_loaded", None)
    raw, bound = scan_batch(spark, spec, source, columns)
    files = raw.inputFiles() if archive_dir else []
    report = load_batch(spark, bound, raw, target, rejected, evolve=(columns == "evolve"), **options)
    if on_loaded:
        on_loaded(report)
    archive_files(spark, files, archive_dir, archive_root)
    return report


def ingest_all(spark: SparkSession, loads, **options) -> DataFrame:
    """Run loads in order, stopping at the first failure; report counts per dataset.

    ``loads`` is a sequence of ``(spec, source, target, rejected)``. Tables
    written by earlier loads stay; later loads are marked ``skipped``.
    """
    reports, failed = [], False
    for spec, source, target, rejected in loads:
        if failed:
            reports.append(LoadReport(spec.name, status="skipped"))
            continue
        try:
            reports.append(ingest(spark, spec, source, target, rejected, **options))
        except Exception as e:  # the failure is reported and stops the run
            log.error("load of %s failed: %s", spec.name, e)
            reports.append(LoadReport(spec.name, status="failed"))
            failed = True
    return spark.createDataFrame([r.row() for r in reports], METRICS_SCHEMA)


def landing_days(files: DataFrame, landing_dir: str) -> list[tuple[_dt.date, list[str]]]:
    """Group landed files into batches by the UTC date they landed, in date order.

    ``files`` has one row per file with ``path`` and ``landed_at``; each batch
    lists the file paths under ``landing_dir`` (by the last path segment), in
    landing order. Only this file listing reaches the driver, as it would for
    any file scan.
    """
    rows = (files.select(F.to_date("landed_at").alias("day"),
                         F.substring_index("path", "/", -1).alias("name"), "landed_at", "file_id")
            .orderBy("landed_at", "file_id").collect())
    days: dict = {}
    for r in rows:
        days.setdefault(r["day"], []).append(f"{landing_dir.rstrip('/')}/{r['name']}")
    return sorted(days.items())


def load_in_batches(spark: SparkSession, spec: DatasetSpec, batches, target: str,
                    rejected: str, columns: str = "drop", **options) -> list[LoadReport]:
    """Run :func:`load_batch` over ``(batch_id, paths)`` batches in order.

    Each run reads only its own files and quarantines under its batch id;
    in merge mode the last batch holding a valid row for a key wins.
    """
    reports = []
    for batch_id, paths in batches:
        raw, bound = scan_batch(spark, spec, list(paths), columns)
        reports.append(load_batch(spark, bound, raw, target, rejected, batch_id=batch_id,
                                  evolve=(columns == "evolve"), **options))
    return reports


def rejects_schema(spark: SparkSession, spec: DatasetSpec) -> StructType:
    """The quarantine's columns and types for a dataset (to read it back)."""
    empty = spark.createDataFrame([], spec.schema).withColumn("_source_file", F.lit(""))
    flagged = flag_batch(empty, spec)
    cols = [c for c in spec.reject_columns if c in flagged.columns]
    return flagged.select(*cols, F.lit("").alias("rejection_reason")).schema


def catalog_report(spark: SparkSession, specs) -> DataFrame:
    """What SQL sees of each registered table: rows and distinct partition values."""
    rows = []
    for spec in specs:
        part = spec.partition_by[0] if spec.partition_by else None
        sel = "count(*)" + (f", count(DISTINCT {part})" if part else ", 0")
        n, parts = spark.sql(f"SELECT {sel} FROM {spec.table_name}").first()
        rows.append((spec.database, spec.name, int(n), int(parts)))
    return spark.createDataFrame(
        rows, "database string, table_name string, row_count bigint, partition_count bigint")


RUNS_SCHEMA = ("batch_id bigint, dataset string, action string, rows_read bigint, "
               "rows_rejected bigint, rows_valid bigint, duplicates_removed bigint, "
               "rows_kept bigint, partitions_written int, partitions_emptied int")


def run_report(spark: SparkSession, batches, reports) -> DataFrame:
    """One row per batch run: its counts, the write action and the partitions
    it wrote and emptied (a first load reports the partitions it created as 0)."""
    return spark.createDataFrame(
        [r.run_row(b) for (b, _), r in zip(batches, reports)], RUNS_SCHEMA)
