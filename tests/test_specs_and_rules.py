"""Dataset specs, row rules, the valid/rejected split, batch counts and dedup.

Rows are small made-up examples.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedkeep.operators import (
    batch_metrics, check_range, check_required, check_types, flag_rules, keep_latest,
    normalise, rejection_reason, rules_for, split_valid, tag_ingestion_time, tag_source_file,
)
from feedkeep.plans.ingest import flag_batch
from feedkeep.spec import ORDER_ITEMS, ORDERS, PRODUCTS, spec_for


def test_specs_describe_the_feeds():
    assert ORDERS.required == ("order_id", "user_id")
    assert ORDERS.partition_by == ("order_date",)
    assert PRODUCTS.partition_by == ()
    assert ORDER_ITEMS.output == (
        "order_item_id", "order_id", "user_id", "product_id", "add_to_cart_order", "reordered",
        "order_timestamp", "order_date", "days_since_prior_order", "_ingestion_timestamp_utc",
        "_source_file")
    assert ORDER_ITEMS.keys == ("order_item_id",)
    assert ORDERS.table_name == "ordersdb.orders"
    with pytest.raises(ValueError):
        spec_for("customers")


def test_orders_need_keys_and_a_readable_time(spark):
    # Made-up lines: only NULL keys and unreadable times are invalid; blanks are text.
    lines = {
        "fine": ("7", "a-17", "400", "2024-02-29T23:59:59", Decimal("12.50"), "2024-02-29"),
        "blank key": ("8", " ", "", "2024-02-10T08:15:00", Decimal("3.00"), "2024-02-10"),
        "no key": ("9", None, "401", "2024-02-11T08:15:00", Decimal("3.00"), "2024-02-11"),
        "space in time": ("10", "a-20", "402", "2024-02-12 08:15:00", Decimal("3.00"), "2024-02-12"),
        "impossible date": ("11", "a-21", None, "2023-02-29T08:15:00", Decimal("3.00"), "2023-02-29"),
    }
    df = spark.createDataFrame(list(lines.values()), ORDERS.schema).withColumn("_source_file", F.lit("f"))
    valid, rejected = split_valid(flag_batch(df, ORDERS))
    assert {r.order_num for r in valid.collect()} == {"7", "8"}
    assert {r.order_num for r in rejected.collect()} == {"9", "10", "11"}
    assert valid.filter("order_id = 'a-17'").first().order_date == dt.date(2024, 2, 29)


def test_rules_name_failures_and_skip_missing_columns(spark):
    df = spark.createDataFrame([("a", None, "-1"), (None, "x", "5"), ("b", "y", "z")],
                               "k string, v string, n string")
    df = df.withColumn("n_int", F.col("n").try_cast("int"))
    rules = check_required(df, ["k", "missing"]) + check_types({"n": "int"}) + \
        [check_range("n_int", 0, 10)]
    assert [r.name for r in rules] == ["k", "n", "n_int"]
    reasons = flag_rules(df, rules).select(
        "k", "_bad", rejection_reason(rules, text=None).alias("why")).collect()
    assert [(r.k, r._bad, r.why) for r in reasons] == [
        ("a", True, "n_int"), (None, True, "k"), ("b", True, "n")]


def test_batch_metrics_laws(spark):
    rows = [("k1", False), ("k1", False), ("k2", False), (None, True), ("k3", True)]
    m = batch_metrics(spark.createDataFrame(rows, "k string, _bad boolean"), ["k"]).first()
    assert (m.rows_read, m.rows_rejected, m.rows_valid, m.duplicates_removed, m.rows_kept) == \
        (5, 2, 3, 1, 2)


def test_lineage_and_dedup(spark, scratch_dir):
    path = f"{scratch_dir}/x.csv"
    with open(path, "w") as f:
        f.write("a\n1\n")
    df = tag_source_file(spark.read.option("header", True).csv(path))
    df = tag_ingestion_time(df, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))
    row = df.first()
    assert row._source_file.endswith("/x.csv")
    assert row._ingestion_timestamp_utc == dt.datetime(2024, 5, 1)
    keyed = spark.createDataFrame([("1", 1), ("1", 3), ("2", 2)], "id string, t int")
    kept = keep_latest(keyed, ["id"], [F.col("t").desc()]).collect()
    assert sorted(tuple(r) for r in kept) == [("1", 3), ("2", 2)]


def test_items_normalise_keeps_raw_time_and_written_date(spark):
    row = ("i1", "o1", "u1", "p1", 2, " 1", "2024-01-05T23:30:00-05:00", "7.0")
    df = normalise(spark.createDataFrame([row], ORDER_ITEMS.schema), ORDER_ITEMS)
    r = df.first()
    assert (r.order_item_id, r.reordered, r.order_timestamp_raw) == \
        ("i1", True, "2024-01-05T23:30:00-05:00")
    assert (r.order_timestamp, r.order_date) == (dt.datetime(2024, 1, 6, 4, 30), dt.date(2024, 1, 5))
    assert [x.name for x in rules_for(df, ORDER_ITEMS)] == ["order_item_id", "order_id",
                                                           "order_timestamp"]
