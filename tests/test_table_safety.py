"""Merges keep every row, registration keeps other tables, and reruns leave nothing stale."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedkeep.operators.validate import check_range
from feedkeep.plans.ingest import ingest, load_in_batches
from feedkeep.sinks.tables import create_table, register_table, write_merge, write_rejects
from feedkeep.sources.tables import table_scan
from feedkeep.spec import ORDERS

HEADER = "order_num,order_id,user_id,order_timestamp,total_amount,date"


def write_file(folder, name, lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join([header, *lines]) + "\n")
    return path


def test_merge_keeps_rows_of_any_partition_value(spark, scratch_dir):
    path, schema = f"{scratch_dir}/t", "k int, v string, p string"
    parts = ["a:b", "a b", "007", None, "x=y%20", "it's"]
    create_table(spark.createDataFrame([(2 * i + j, "old", p) for i, p in enumerate(parts) for j in (0, 1)], schema), path, ["p"])
    write_merge(spark.createDataFrame([(2 * i, "new", p) for i, p in enumerate(parts)], schema), path, ["k"], ["p"])
    rows = {(r.k, r.v, r.p) for r in table_scan(spark, path).collect()}
    assert rows == {(2 * i + j, "old" if j else "new", p) for i, p in enumerate(parts) for j in (0, 1)}
    # Keys that move empty their partitions, whatever those are called.
    done = write_merge(spark.createDataFrame([(0, "moved", "z"), (1, "moved", "z"), (4, "moved", "z")], schema), path, ["k"], ["p"])
    assert done["emptied"] == [("a:b",)] and ("007",) in done["partitions"]
    rows = {r.k: (r.v, r.p) for r in table_scan(spark, path).collect()}
    assert len(rows) == 12 and rows[0] == ("moved", "z") and rows[5] == ("old", "007")


def test_type_change_is_refused_whichever_partition_a_batch_touches(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    create_table(spark.createDataFrame([(1, "a")], "k int, p string"), path, ["p"])
    write_merge(spark.createDataFrame([(2, "x", "b")], "k int, extra string, p string"), path, ["k"], ["p"], evolve=True)
    with pytest.raises(ValueError, match="extra"):
        write_merge(spark.createDataFrame([(1, 5, "a")], "k int, extra int, p string"), path, ["k"], ["p"], evolve=True)


def test_registration_keeps_a_managed_table_and_shows_added_columns(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS safetydb")
    spark.range(3).write.mode("overwrite").saveAsTable("safetydb.own")
    path = f"{scratch_dir}/own"
    create_table(spark.createDataFrame([(1, "a")], "k int, p string"), path, ["p"])
    assert not register_table(spark, "safetydb", "own", path, partition_by=["p"])
    assert spark.table("safetydb.own").count() == 3
    assert register_table(spark, "safetydb", "other", path, partition_by=["p"])
    write_merge(spark.createDataFrame([(2, "x", "b")], "k int, extra string, p string"), path, ["k"], ["p"], evolve=True)
    assert register_table(spark, "safetydb", "other", path, partition_by=["p"], refresh_schema=True)
    assert {(r.k, r.extra) for r in spark.table("safetydb.other").collect()} == {(1, None), (2, "x")}


def test_clean_rerun_clears_the_rejects_of_its_batch(spark, scratch_dir):
    bad = spark.createDataFrame([("x",)], "line string")
    assert write_rejects(bad, scratch_dir, batch_id=1, rows=1) and write_rejects(bad, scratch_dir, batch_id=2, rows=1)
    assert not write_rejects(bad.limit(0), scratch_dir, batch_id=1, rows=0)
    left = spark.read.option("header", "true").schema("line string, batch_id int").csv(scratch_dir).collect()
    assert [(r.line, r.batch_id) for r in left] == [("x", 2)]


def test_header_is_skipped_by_place_when_columns_evolve(spark, scratch_dir):
    # Made up: a key that reads like a header, and a header in capitals.
    one = write_file(f"{scratch_dir}/in", "1.csv", ["1,order_id,u1,2024-01-01T10:00:00,5.00,2024-01-01"])
    wide = HEADER.upper() + ",PROMO_CODE"
    two = write_file(f"{scratch_dir}/in", "2.csv", ["2,o2,u2,2024-03-02T10:00:00,6.00,2024-03-02,SPRING"], wide)
    load_in_batches(spark, ORDERS, [(1, [one]), (2, [two])], f"{scratch_dir}/t", f"{scratch_dir}/r", columns="evolve", register=False)
    rows = {r.order_id: r.promo_code for r in table_scan(spark, f"{scratch_dir}/t").collect()}
    assert rows == {"order_id": None, "o2": "SPRING"}


def test_load_takes_rules_lists_reasons_and_archives_what_it_read(spark, scratch_dir):
    source = f"{scratch_dir}/in"
    write_file(source, "1.csv", [
        "1,o1,u1,2024-01-01T10:00:00,5.00,2024-01-01",
        "2,,u2,yesterday,5.00,2024-01-01",
        "3,o3,u3,2024-01-01T10:00:00,-5.00,2024-01-01",
    ])
    report = ingest(
        spark, ORDERS, source, f"{scratch_dir}/t", f"{scratch_dir}/r", reason=None, register=False,
        extra_rules=[check_range("total_amount", 0)], archive_dir=f"{scratch_dir}/archive",
        at=dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc),
    )
    assert (report.rows_read, report.rows_rejected, report.rows_kept) == (3, 2, 1)
    reasons = spark.read.option("header", "true").csv(f"{scratch_dir}/r").select("order_num", "rejection_reason").collect()
    assert {tuple(r) for r in reasons} == {("2", "order_id;order_timestamp"), ("3", "total_amount")}
    assert [f for f in os.listdir(source) if f.endswith(".csv")] == []
    assert os.path.exists(f"{scratch_dir}/archive{source}/1.csv")
    assert table_scan(spark, f"{scratch_dir}/t").select(F.max("order_id")).first()[0] == "o1"


def test_small_batch_is_written_from_few_partitions(spark, scratch_dir, monkeypatch):
    parts = []

    def merge(batch, *args, **options):
        parts.append(batch.rdd.getNumPartitions())
        return write_merge(batch, *args, **options)

    monkeypatch.setattr("feedkeep.plans.ingest.write_merge", merge)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        lines = [f"{n},o{n % 3},u1,2024-01-0{n}T10:00:00,1.00,2024-01-0{n}" for n in range(1, 7)]
        path = write_file(f"{scratch_dir}/in", "a.csv", lines)
        report = ingest(spark, ORDERS, path, f"{scratch_dir}/orders", f"{scratch_dir}/rejected", register=False)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts == [1] and report.rows_kept == 3
    assert {r.order_num for r in table_scan(spark, f"{scratch_dir}/orders").collect()} == {"4", "5", "6"}


def test_a_merge_writes_small_partitions_in_parallel_and_large_ones_rebalanced(spark, tmp_path, monkeypatch):
    import feedkeep.sinks.tables as tables
    path, schema = str(tmp_path / "t"), "k int, v string, p int"
    write_merge(spark.createDataFrame([(i, "old", i % 8) for i in range(80)], schema), path, ["k"], ["p"])
    shuffled, spread = [], tables._spread

    def watched(df, partition_by, rows):
        out = spread(df, partition_by, rows)
        shuffled.append((dict(rows), out._jdf.queryExecution().optimizedPlan().toString()))
        return out

    monkeypatch.setattr(tables, "_spread", watched)
    done = write_merge(spark.createDataFrame([(i, "new", 0 if i == 1 else i % 8) for i in range(8)] + [(80, "new", None)], schema),
                       path, ["k"], ["p"])
    assert shuffled[0][0] == {(p,): {0: 11, 1: 9, None: 1}.get(p, 10) for p in [*range(8), None]}
    assert "RepartitionByExpression" in shuffled[0][1] and len(done["partitions"]) == 9 and done["emptied"] == []
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 5)
    write_merge(spark.createDataFrame([(0, "newer", 0)], schema), path, ["k"], ["p"])
    assert "RebalancePartitions" in shuffled[1][1]
    rows = {r["k"]: (r["v"], r["p"]) for r in spark.read.schema(schema).parquet(path).collect()}
    assert len(rows) == 81 and rows[0] == ("newer", 0) and rows[1] == ("new", 0) and rows[80] == ("new", None) and rows[9] == ("old", 1)


def test_a_small_batch_merges_in_few_queries(spark, scratch_dir):
    def load(name, *orders):
        lines = [f"{n},{order},u1,{day}T10:00:00,1.00,{day}" for n, (order, day) in enumerate(orders)]
        path = write_file(f"{scratch_dir}/{name}", "a.csv", lines)
        return ingest(spark, ORDERS, path, f"{scratch_dir}/t", f"{scratch_dir}/r", register=False)

    load("first", ("o1", "2024-01-01"), ("o2", "2024-01-02"), ("o3", "2024-01-02"))
    spark.sparkContext.setJobGroup("second load", "")
    try:
        report = load("second", ("o1", "2024-01-03"), ("o1", "2024-01-02"), ("o4", "2024-01-03"), ("o2", "2024-01-02"))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("second load")
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert (report.rows_valid, report.rows_kept, report.duplicates_removed) == (4, 3, 1)
    assert report.write["emptied"] == [(dt.date(2024, 1, 1),)] and len(report.write["partitions"]) == 2
    assert len(jobs) <= 13, len(jobs)
    found = table_scan(spark, f"{scratch_dir}/t").select("order_id", F.col("order_date").cast("string")).collect()
    assert {tuple(r) for r in found} == {("o1", "2024-01-03"), ("o2", "2024-01-02"), ("o3", "2024-01-02"), ("o4", "2024-01-03")}


def test_partitions_of_one_size_are_dealt_evenly_to_the_tasks_of_a_write(spark):
    from feedkeep.sinks import tables

    days = [*(dt.date(2024, 1, day) for day in range(1, 8)), None]
    rows = spark.createDataFrame([(day, n) for day in days for n in range(5)], "order_date date, n int")
    dealt = tables._spread(rows, ["order_date"], {(day,): 5 for day in days}).withColumn("task", F.spark_partition_id())
    assert sorted(r["count"] for r in dealt.groupBy("task").count().collect()) == [10, 10, 10, 10]
    assert dealt.select("order_date", "task").distinct().count() == len(days)


def test_a_first_load_counts_its_rows_without_keeping_them_in_memory(spark, scratch_dir, monkeypatch):
    from feedkeep.plans import ingest as loads

    kept, merge = [], loads.write_merge

    def watched(batch, *args, **options):
        kept.append(batch.storageLevel.useMemory)
        return merge(batch, *args, **options)

    monkeypatch.setattr(loads, "write_merge", watched)
    path = write_file(f"{scratch_dir}/in", "a.csv", [f"{n},o{n % 2},u1,2024-01-0{n}T10:00:00,1.00,2024-01-0{n}" for n in range(1, 6)])
    reports = [ingest(spark, ORDERS, path, f"{scratch_dir}/orders", f"{scratch_dir}/rejected", register=False) for _ in range(2)]
    assert kept == [False, True]
    assert [(r.write["action"], r.rows_kept, r.duplicates_removed) for r in reports] == [("created", 2, 3), ("merged", 2, 3)]
