"""Writing keyed Parquet tables, the CSV quarantine, and catalog entries.

Parquet has no MERGE, so a merge rewrites only the partitions it touches:
those of the batch, plus those holding a batch key whose row moves away.
The rewrite is a dynamic partition overwrite of ``target - batch keys + batch``
restricted to those partitions, so untouched partitions are never read or
written. A partition that loses all its rows is moved aside and dropped.

Limits: one writer per table at a time, and a merge is not atomic across
partitions (a reader during the commit may see some partitions new and some
old). Unpartitioned tables are replaced by writing a new copy beside the old
one and swapping the two by rename.
"""

from __future__ import annotations

import heapq
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.operators.merge import evolve_schema, upsert
from feedkeep.session import task_per_core
from feedkeep.sources.tables import (
    SCHEMA_FILE, _fs_and_path, is_table, list_files, path_exists, store_schema, table_schema,
)

log = logging.getLogger(__name__)

# Quarantine CSV: text byte for byte (no trimming), timestamps to the microsecond.
REJECT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Partitions of up to so many rows are written as one file each by a merge.
ROWS_PER_FILE = 1_000_000


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _balanced(df: DataFrame, partition_by) -> DataFrame:
    """Ask AQE to rebalance rows before a partitioned write: small partitions
    merge and a very large date is split over several files."""
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


def _spread(df: DataFrame, partition_by, rows: dict) -> DataFrame:
    """Deal partitions of known size out to all cores for a write; one above ``ROWS_PER_FILE`` is left to AQE to split.

    AQE would hand many small partitions to one task, which writes their files one after another, and a hash of
    their values would leave some tasks with several large ones. Here each goes to the task with the fewest rows so far.
    """
    if max(rows.values(), default=0) > ROWS_PER_FILE:
        return _balanced(df, partition_by)
    cores = min(len(rows), _spark(df).sparkContext.defaultParallelism)
    tasks = [(0, number, []) for number in range(max(cores, sum(rows.values()) // ROWS_PER_FILE + 1))]
    for values, n in sorted(rows.items(), key=lambda item: -item[1]):
        held, number, mine = heapq.heappop(tasks)
        heapq.heappush(tasks, (held + n, number, [*mine, values]))
    task = F.lit(0)
    for _, number, mine in tasks:
        if number and mine:
            task = F.when(_in_partitions(partition_by, mine), number).otherwise(task)
    return df.repartitionById(len(tasks), task)


def _rows_by_partition(partition_by, stored: DataFrame, batch: DataFrame, keys, count_batch: bool) -> tuple[dict, dict, dict]:
    """By partition values: rows of a table, those whose key a batch holds and, if asked for, rows of the batch.

    One query reads the table's keys once for all of them.
    """
    hits = batch.select(*keys, F.lit(True).alias("_hit"))
    counts = (stored.join(hits, keys, "left").groupBy(*partition_by)
              .agg(F.count(F.lit(1)).alias("_held"), F.count("_hit").alias("_replaced"), F.lit(0).alias("_arriving")))
    if count_batch:
        counts = counts.unionByName(batch.groupBy(*partition_by).agg(
            F.lit(0).alias("_held"), F.lit(0).alias("_replaced"), F.count(F.lit(1)).alias("_arriving")))
    found: tuple[dict, dict, dict] = ({}, {}, {})
    for *values, held, replaced, arriving in counts.collect():
        for rows, n in zip(found, (held, replaced, arriving)):
            if n:
                rows[tuple(values)] = n
    return found


def create_table(df: DataFrame, path: str, partition_by=()) -> None:
    """First load: write data and schema, partitioned where the dataset has a column.

    Refuses a path that already holds anything, so it never replaces other data.
    """
    if path_exists(_spark(df), path):
        raise FileExistsError(f"{path} already exists; merge, append or overwrite instead")
    # A load that dies before the rename leaves no table behind, so it can be run again.
    _replace(df, path, partition_by)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _drop_retired(spark: SparkSession, retired: str) -> None:
    """Delete a folder this run moved aside (never a caller's path)."""
    fs, p = _fs_and_path(spark, retired)
    fs.delete(p, True)


def _in_partitions(partition_by, values) -> Column:
    """Whether a row's partition is one of the given value tuples; NULL is a value."""
    if len(partition_by) == 1:
        column, present = F.col(partition_by[0]), [v for (v,) in values if v is not None]
        found = column.isin(present) if present else F.lit(False)
        return found | column.isNull() if len(present) < len(values) else found
    found = F.lit(False)
    for row in values:
        same = F.lit(True)
        for name, value in zip(partition_by, row):
            same = same & F.col(name).eqNullSafe(F.lit(value))
        found = found | same
    return found


def write_merge(batch: DataFrame, path: str, keys, partition_by=(), evolve: bool = False,
                batch_partitions=None) -> dict:
    """Create the table if absent, otherwise upsert ``batch`` by key.

    ``batch`` must hold unique, non-NULL keys. With ``evolve``, new batch
    columns are added to the table (older rows read NULL); a changed column
    type always fails before anything is written. ``batch_partitions`` may
    pass the batch's rows by partition values when the caller already has them.
    Returns what was done; for a partitioned table that was there, with the
    batch's number of ``rows``.
    """
    spark = _spark(batch)
    keys = [keys] if isinstance(keys, str) else list(keys)
    partition_by = list(partition_by)
    recover_swap(spark, path)
    if not is_table(spark, path):
        create_table(batch, path, partition_by)
        return {"action": "created", "partitions": None, "emptied": []}
    # The stored schema is the whole table's, whichever partitions this batch touches.
    schema = table_schema(spark, path)
    with task_per_core(spark, LISTING_TASKS):  # by default each partition folder is listed by a task of its own
        stored = target = spark.read.schema(schema).parquet(path)
    added = [c for c in batch.columns if c not in schema.names]
    target, batch = evolve_schema(target, batch, allow_new_columns=evolve)
    if not partition_by:
        _replace(upsert(target, batch, keys), path)
        return {"action": "merged", "partitions": None, "emptied": [], "added": added}
    # The partitions holding batch keys: only the key column is read. All steps
    # share one listing of the table's files.
    held, replaced, arriving = _rows_by_partition(partition_by, stored, batch, keys, count_batch=batch_partitions is None)
    arriving = arriving if batch_partitions is None else batch_partitions
    changed = arriving.keys() | replaced.keys()
    # A partition that only loses rows empties unless it has others.
    emptied = sorted((p for p, n in replaced.items() if p not in arriving and n == held[p]), key=str)
    gone = _partition_files(stored, partition_by, emptied)
    rows = {p: held.get(p, 0) - replaced.get(p, 0) + arriving.get(p, 0) for p in changed}
    written_parts = sorted(changed - set(emptied), key=str)
    # Only the partitions being rewritten are read in full.
    affected = target.filter(_in_partitions(partition_by, sorted(changed, key=str)))
    if added:
        store_schema(spark, path, target.schema)
    (_spread(upsert(affected, batch, keys), partition_by, rows).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    _retire_partitions(spark, path, gone)
    return {"action": "merged", "partitions": written_parts, "emptied": emptied, "added": added, "rows": sum(arriving.values())}


def _partition_files(rows: DataFrame, partition_by, values) -> list:
    """One file of each of the given partitions of a table, to find their folders by."""
    if not values:
        return []
    return (rows.filter(_in_partitions(partition_by, sorted(values, key=str)))
            .groupBy(*partition_by).agg(F.min("_metadata.file_path").alias("_file")).collect())


def _retire_partitions(spark: SparkSession, path: str, files: list) -> None:
    """Move the partition folders that hold these files aside, then drop them."""
    if not files:
        return
    jvm = spark.sparkContext._jvm
    retired = f"{path.rstrip('/')}.__retired-{uuid.uuid4().hex[:12]}"
    for number, row in enumerate(files):
        folder = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["_file"])).getParent()
        _rename(spark, folder.toString(), f"{retired}/{number}")
    _drop_retired(spark, retired)


def replace_partitions(df: DataFrame, path: str, partition_by, values) -> None:
    """Make ``df`` the whole content of the given partitions; those without rows in it go.

    ``values`` are tuples for ``partition_by``. Rows of ``df`` in other
    partitions are left out, so those partitions are neither read nor written.
    """
    spark, partition_by = _spark(df), list(partition_by)
    recover_swap(spark, path)
    df = df.filter(_in_partitions(partition_by, sorted(values, key=str)))
    if not is_table(spark, path):
        return create_table(df, path, partition_by)
    filled = {tuple(r) for r in df.select(*partition_by).distinct().collect()}
    old = spark.read.schema(table_schema(spark, path)).parquet(path)
    gone = _partition_files(old, partition_by, set(values) - filled)
    (_balanced(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    _retire_partitions(spark, path, gone)


def recover_swap(spark: SparkSession, path: str) -> str | None:
    """Finish or undo a table swap that a crash interrupted between its renames.

    A swap writes ``<path>.__staging-<tag>`` completely, renames the table to
    ``<path>.__previous-<tag>``, then the staging copy to ``<path>``. If the
    table is missing but a previous copy exists, the swap rolls forward when
    its staging copy was committed, and back otherwise. Returns what was done.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.__previous-*"))
    if not found:
        return None

    def staged(earlier):
        """The new copy that belongs to an earlier one, and whether it is complete and still waits."""
        new = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.__staging-{earlier.getName().rsplit('-', 1)[-1]}")
        return new, fs.exists(jvm.org.apache.hadoop.fs.Path(new, "_SUCCESS"))

    # A finished swap may have left its earlier copy behind; only the interrupted one has a new copy waiting.
    prev = max((s.getPath() for s in found), key=lambda q: (staged(q)[1], q.getName()))
    tag = prev.getName().rsplit("-", 1)[-1]
    staging, complete = staged(prev)
    if complete:
        _rename(spark, staging.toString(), path)
        # Another run made the earlier copy, so it is kept, under a name that no later recovery takes up.
        kept = f"{path.rstrip('/')}.__superseded-{tag}"
        _rename(spark, prev.toString(), kept)
        log.warning("finished an interrupted swap of %s; the earlier copy is %s", path, kept)
        return "forward"
    _rename(spark, prev.toString(), path)
    log.warning("undid an interrupted swap of %s", path)
    return "back"


def _replace(df: DataFrame, path: str, partition_by=()) -> None:
    """Put ``df`` at ``path`` without ever leaving a table missing before the
    new copy is complete: write beside it, then swap by rename."""
    spark = _spark(df)
    tag = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.__staging-{tag}"
    previous = f"{path.rstrip('/')}.__previous-{tag}"
    w = _balanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staging)
    store_schema(spark, staging, df.schema)
    if path_exists(spark, path):
        _rename(spark, path, previous)
    _rename(spark, staging, path)
    if path_exists(spark, previous):
        _drop_retired(spark, previous)


def write_append(df: DataFrame, path: str, partition_by=()) -> None:
    """Add the batch with no key matching (at-least-once if a batch is replayed)."""
    spark = _spark(df)
    if not path_exists(spark, path):
        return create_table(df, path, partition_by)
    w = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_overwrite(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the whole table with the batch; the old table stays until the new one is written."""
    recover_swap(_spark(df), path)
    _replace(df, path, partition_by)


def write_rejects(df: DataFrame, path: str, batch_id=None, rows: int | None = None) -> bool:
    """Write rejected rows as CSV with a header; nothing when there are none.

    Without ``batch_id`` the rows are appended. With it they go to
    ``batch_id=<id>/`` under ``path`` and replace that batch's earlier output,
    so a rerun of the same batch does not repeat them. A failed write raises.
    Returns whether anything was written.
    """
    if rows is None:
        rows = 0 if df.isEmpty() else 1
    if rows == 0:
        folder = f"{path.rstrip('/')}/batch_id={batch_id}"
        if batch_id is not None and path_exists(_spark(df), folder):
            # This batch had rejects in an earlier run and has none now.
            df.limit(0).write.mode("overwrite").options(**REJECT_CSV_OPTIONS).csv(folder)
        return False
    if batch_id is None:
        df.write.mode("append").options(**REJECT_CSV_OPTIONS).csv(path)
    else:
        (df.write.mode("overwrite").options(**REJECT_CSV_OPTIONS)
         .csv(f"{path.rstrip('/')}/batch_id={batch_id}"))
    return True


def replace_rejects(df: DataFrame, path: str, partition_by=()) -> str:
    """Make ``df`` the quarantine at ``path``; return where its earlier content is kept.

    The names are those of a table swap, so :func:`recover_swap` mends one that a crash interrupted.
    """
    spark, tag = _spark(df), uuid.uuid4().hex[:12]
    staging, previous, earlier = (f"{path.rstrip('/')}.__{kind}-{tag}" for kind in ("staging", "previous", "earlier"))
    df.write.mode("errorifexists").options(**REJECT_CSV_OPTIONS).partitionBy(*partition_by).csv(staging)
    _rename(spark, path, previous)
    _rename(spark, staging, path)
    _rename(spark, previous, earlier)
    return earlier


def _qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p))


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r["col_name"]: r["data_type"] for r in rows if r["col_name"] in ("Location", "Type")}


def _columns(spark: SparkSession, path: str, partition_by) -> str:
    """Column list and partitioning of a new catalog entry, from the whole table's schema."""
    if not path_exists(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}"):
        return ""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema(spark, path))
    parts = ", ".join(f"`{c}`" for c in partition_by)
    return f"({columns}) USING parquet" + (f" PARTITIONED BY ({parts})" if parts else "")


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   partitioned: bool = True, refresh_schema: bool = False,
                   partition_by=(), written=None, emptied=None) -> bool:
    """Expose the table at ``path`` to SQL as ``database.table`` and sync its partitions.

    Creates the database and an external table if absent (the schema and
    partition columns are read from the files) and synchronises all
    partitions. For a table already registered at ``path``, the partitions a
    write touched can be passed instead (``written`` and ``emptied`` value
    tuples for ``partition_by``): they are added and dropped directly rather
    than listing every partition folder. ``refresh_schema`` registers the
    table again, e.g. after a column was added. Problems are logged as
    warnings and reported by the return value; they never fail a load.
    """
    name = f"{database}.{table}"
    try:
        parent = path.rstrip("/").rsplit("/", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{parent}/{database}.db'")
        exists = spark.catalog.tableExists(name)
        if exists:
            entry = _described(spark, name)
            elsewhere = entry.get("Location") != _qualified(spark, path)
            if entry.get("Type") != "EXTERNAL" and (elsewhere or refresh_schema):
                log.warning("%s is a managed table of its own; it stays and %s is not registered", name, path)
                return False
            if elsewhere or refresh_schema:
                spark.sql(f"DROP TABLE {name}")  # external: the data stays
                exists = False
        if not exists:
            columns = _columns(spark, path, partition_by) if partition_by or not partitioned else ""
            spark.sql(f"CREATE TABLE {name} {columns or 'USING parquet'} LOCATION '{path}'")
            if partitioned:
                spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        elif partitioned and written is None and emptied is None:
            spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        elif partitioned:
            def spec(values):
                text = [None if v is None else str(v).replace("\\", "\\\\").replace("'", "\\'") for v in values]
                return ", ".join(f"`{c}` = " + ("NULL" if v is None else f"'{v}'")
                                 for c, v in zip(partition_by, text))
            if written:
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS "
                          + " ".join(f"PARTITION ({spec(v)})" for v in written))
            if emptied:
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS "
                          + ", ".join(f"PARTITION ({spec(v)})" for v in emptied))
        spark.sql(f"REFRESH TABLE {name}")
        return True
    except Exception as e:  # registration is best effort by design
        log.warning("could not register %s at %s: %s", name, path, e)
        return False


def archive_files(spark: SparkSession, files, archive_dir: str | None, root: str | None = None) -> int:
    """Move files, given by URI, below ``archive_dir``, each keeping its path below ``root``; return how many.

    A file that is no longer in its place, as after an earlier move, is left out.
    """
    jvm, moved = spark.sparkContext._jvm, 0
    above = _fs_and_path(spark, root)[1].toUri().getPath().rstrip("/") if root else ""
    for file in files:
        source = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        if path_exists(spark, source.toString()):
            place = source.toUri().getPath()
            if not place.startswith(above + "/"):
                raise ValueError(f"{place} is not below {root}")
            _rename(spark, source.toString(), archive_dir.rstrip("/") + place[len(above):])
            moved += 1
    return moved


def replace_files(spark: SparkSession, copies: dict[str, str]) -> None:
    """Put a new copy in the place of each file, given by URI; its only data file is in the folder named with it.

    Each file is replaced by one rename, so a reader finds either copy whole.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    parts = {file: list_files(spark, folder) for file, folder in copies.items()}
    wrong = [file for file, found in parts.items() if len(found) != 1]
    if wrong:
        raise OSError(f"no single new copy of {wrong[0]}")
    for file, (part,) in parts.items():
        place = jvm.java.net.URI(file)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(place, conf)
        context.rename(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(part)), jvm.org.apache.hadoop.fs.Path(place), overwrite)
