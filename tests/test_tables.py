"""Table writes: merge scenarios, replay, evolution, append and overwrite.

Batches are small hand-built rows; keys, times and amounts are made up.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedkeep.plans.ingest import ingest, load_in_batches
from feedkeep.sinks.tables import create_table, write_merge, write_overwrite
from feedkeep.spec import ORDERS, PRODUCTS

HEADER6 = "order_num,order_id,user_id,order_timestamp,total_amount,date"
HEADER7 = HEADER6 + ",promo_code"


def _csv(folder, name, header, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join([header] + lines) + "\n")
    return path


def _rows(spark, path, cols=("order_id", "user_id", "total_amount", "order_date")):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*cols).collect())


def _dirs(path):
    return sorted(d for d in os.listdir(path) if d.startswith("order_date="))


def test_merge_moves_key_empties_partition_and_takes_nulls(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    a = _csv(src + "1", "a.csv", HEADER6, [
        "1,k1,u1,2024-01-04T10:00:00,10.00,2024-01-04",
        "2,k2,u2,2024-01-05T10:00:00,20.00,2024-01-05",
        "3,k3,u3,2024-01-06T10:00:00,30.00,2024-01-06"])
    b = _csv(src + "2", "b.csv", HEADER6, [
        "1,k1,u1,2024-01-05T11:00:00,11.00,2024-01-05",     # moves out of 01-04
        "3,k3,u3,2024-01-06T10:00:00,n/a,2024-01-06",       # NULL amount replaces 30.00
        "4,k4,u4,2024-01-02T10:00:00,40.00,2024-01-02",     # older data is still inserted
        ",k5,,bad,1,2024-01-02"])                           # rejected
    target, rejected = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "rej")
    load_in_batches(spark, ORDERS, [(1, [a]), (2, [b])], target, rejected)
    assert _dirs(target) == ["order_date=2024-01-02", "order_date=2024-01-05",
                             "order_date=2024-01-06"]
    assert _rows(spark, target) == [
        ("k1", "u1", 11.0, dt.date(2024, 1, 5)), ("k2", "u2", 20.0, dt.date(2024, 1, 5)),
        ("k3", "u3", None, dt.date(2024, 1, 6)), ("k4", "u4", 40.0, dt.date(2024, 1, 2))]
    rej = spark.read.option("header", True).csv(os.path.join(rejected, "batch_id=2")).collect()
    assert [r.order_id for r in rej] == ["k5"]
    assert rej[0].rejection_reason == "Null key or invalid timestamp"
    assert spark.sql("SELECT count(*) FROM ordersdb.orders").first()[0] == 4


def test_replay_with_same_batch_id_changes_nothing(spark, scratch_dir):
    a = _csv(os.path.join(scratch_dir, "in"), "a.csv", HEADER6, [
        "1,k1,u1,2024-01-04T10:00:00,10.00,2024-01-04",
        "1,k1,u1,2024-01-04T09:00:00,9.00,2024-01-04",       # older copy of the key
        "2,,u2,2024-01-05T10:00:00,20.00,2024-01-05"])
    target, rejected = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "r")
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    load_in_batches(spark, ORDERS, [(1, [a])], target, rejected, at=at)
    first = spark.read.parquet(target).collect()
    load_in_batches(spark, ORDERS, [(1, [a])], target, rejected, at=at)
    assert sorted(spark.read.parquet(target).collect()) == sorted(first)
    assert [r.total_amount for r in first] == [10.0]
    assert spark.read.option("header", True).csv(rejected).count() == 1


def test_evolution_adds_column_and_strict_mode_fails(spark, scratch_dir):
    old = _csv(os.path.join(scratch_dir, "old"), "a.csv", HEADER6,
               ["1,k1,u1,2024-01-04T10:00:00,10.00,2024-01-04"])
    new = _csv(os.path.join(scratch_dir, "new"), "b.csv", HEADER7,
               ["2,k2,u2,2024-03-04T10:00:00,20.00,2024-03-04, Spring-1 "])
    strict_t = os.path.join(scratch_dir, "strict")
    ingest(spark, ORDERS, old, strict_t, os.path.join(scratch_dir, "r1"))
    with pytest.raises(ValueError):
        ingest(spark, ORDERS, new, strict_t, os.path.join(scratch_dir, "r1"), columns="fail")
    assert _rows(spark, strict_t, ("order_id",)) == [("k1",)]
    t = os.path.join(scratch_dir, "evolving")
    load_in_batches(spark, ORDERS, [(1, [old]), (2, [new])], t, os.path.join(scratch_dir, "r2"),
                    columns="evolve")
    got = sorted(tuple(r) for r in spark.read.option("mergeSchema", True).parquet(t)
                 .select("order_id", "promo_code").collect())
    assert got == [("k1", None), ("k2", " Spring-1 ")]


def test_type_change_is_refused_before_writing(spark, scratch_dir):
    t = os.path.join(scratch_dir, "t")
    create_table(spark.createDataFrame([("a", 1)], "k string, v int"), t)
    with pytest.raises(ValueError):
        write_merge(spark.createDataFrame([("a", "x")], "k string, v string"), t, ["k"])
    assert spark.read.parquet(t).collect()[0].v == 1


def test_create_refuses_existing_path(spark, scratch_dir):
    with pytest.raises(FileExistsError):
        create_table(spark.createDataFrame([("a",)], "k string"), scratch_dir)


def test_unpartitioned_merge_and_overwrite_swap(spark, scratch_dir):
    t = os.path.join(scratch_dir, "p")
    write_merge(spark.createDataFrame([("a", "1"), ("b", "2")], "product_id string, x string"),
                t, ["product_id"])
    write_merge(spark.createDataFrame([("b", None), ("c", "3")], "product_id string, x string"),
                t, ["product_id"])
    assert sorted(tuple(r) for r in spark.read.parquet(t).collect()) == [
        ("a", "1"), ("b", None), ("c", "3")]
    write_overwrite(spark.createDataFrame([("z", "9")], "product_id string, x string"), t)
    assert [tuple(r) for r in spark.read.parquet(t).collect()] == [("z", "9")]
    assert not [d for d in os.listdir(scratch_dir) if "__" in d]


def test_nothing_valid_first_load_reads_back_empty(spark, scratch_dir):
    a = _csv(os.path.join(scratch_dir, "in"), "a.csv", HEADER6, [])
    t = os.path.join(scratch_dir, "t")
    report = ingest(spark, ORDERS, a, t, os.path.join(scratch_dir, "r"))
    assert (report.rows_read, report.rows_kept) == (0, 0)
    assert spark.read.schema("order_id string").parquet(t).count() == 0
    assert not os.path.exists(os.path.join(scratch_dir, "r"))


def test_products_keep_quoted_text_byte_for_byte(spark, scratch_dir):
    # Made-up catalog lines with commas, doubled quotes, accents and padding.
    src = _csv(os.path.join(scratch_dir, "in"), "p.csv", "product_id,department_id,department,product_name", [
        '1,3,bakery,"Pell\'s ""Best"" Pesto, 1 kg"',
        '2 ,4, Dairy ,  Açaí Bowl  ',
        ',5,misc,No key'])
    t = os.path.join(scratch_dir, "t")
    report = ingest(spark, PRODUCTS, src, t, os.path.join(scratch_dir, "r"))
    got = sorted(tuple(r) for r in spark.read.parquet(t)
                 .select("product_id", "department", "product_name").collect())
    assert got == [("1", "bakery", "Pell's \"Best\" Pesto, 1 kg"),
                   ("2 ", " Dairy ", "  Açaí Bowl  ")]
    assert (report.rows_read, report.rows_rejected, report.rows_kept) == (3, 1, 2)
    assert spark.read.parquet(t).filter(F.col("_source_file").endswith("/p.csv")).count() == 2


def test_interrupted_swap_is_recovered(spark, scratch_dir):
    """A crash between the two renames of a swap leaves the table path missing."""
    from feedkeep.sinks.tables import recover_swap
    t = os.path.join(scratch_dir, "p")
    schema = "product_id string, x string"
    write_merge(spark.createDataFrame([("a", "1")], schema), t, ["product_id"])
    # Roll back: only the previous copy is left.
    os.rename(t, t + ".__previous-aaaa")
    assert recover_swap(spark, t) == "back"
    assert [tuple(r) for r in spark.read.parquet(t).collect()] == [("a", "1")]
    # Roll forward: the staging copy was complete when the crash came.
    spark.createDataFrame([("b", "2")], schema).write.parquet(t + ".__staging-bbbb")
    os.rename(t, t + ".__previous-bbbb")
    write_merge(spark.createDataFrame([("c", "3")], schema), t, ["product_id"])
    assert sorted(tuple(r) for r in spark.read.parquet(t).collect()) == [("b", "2"), ("c", "3")]
    # The copy that the interrupted run replaced is kept aside, and nothing else.
    assert [d for d in os.listdir(scratch_dir) if "__" in d] == ["p.__superseded-bbbb"]
    assert [tuple(r) for r in spark.read.parquet(t + ".__superseded-bbbb").collect()] == [("a", "1")]


def test_table_scan_and_append(spark, scratch_dir):
    from feedkeep.sinks.tables import write_append
    from feedkeep.sources.tables import table_scan
    t = os.path.join(scratch_dir, "t")
    assert table_scan(spark, t) is None
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1))], "k string, d date")
    write_append(rows, t, ["d"])
    write_append(rows, t, ["d"])
    assert table_scan(spark, t).count() == 2
    assert table_scan(spark, t, schema="k string, d date").columns == ["k", "d"]


def test_inferred_csv_types_are_opt_in(spark, scratch_dir):
    from feedkeep.sources.csv import csv_infer_schema
    path = _csv(os.path.join(scratch_dir, "in"), "a.csv", "id,amount,name",
                ["007,1.50,x", "8,2.25,y"])
    df = csv_infer_schema(spark, path)
    types = dict(df.dtypes)
    # Inference turns the key 007 into the number 7: why it is not the default.
    assert types["id"] == "int" and types["amount"] == "double"
    assert sorted(r.id for r in df.collect()) == [7, 8]
