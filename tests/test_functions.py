"""Parsing functions: edge cases under ANSI mode, and agreement with the CSV reader."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from feedkeep.functions import (
    csv_decimal, csv_int, decode_flag, file_name, loose_timestamp, path_bucket,
    strict_timestamp, whole_days, written_date,
)
from feedkeep.sources.csv import csv_scan


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("text,want", [
    ("2024-01-05T09:03:00", dt.datetime(2024, 1, 5, 9, 3)),
    ("2024-01-05 09:03:00", None),          # space for T
    ("2024-01-05T09:03:00Z", None),         # zone
    ("2024-01-05T09:03:00.250", None),      # fraction
    ("2024-1-5T9:03:00", None),             # unpadded
    ("2024-02-30T01:00:00", None),          # impossible date
    ("tomorrow", None), (None, None),
])
def test_strict_timestamp(spark, text, want):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert _one(spark, strict_timestamp, text) == want


@pytest.mark.parametrize("text,ts,day", [
    ("2024-01-05T09:03:00", dt.datetime(2024, 1, 5, 9, 3), dt.date(2024, 1, 5)),
    ("2024-01-05 09:03:00", dt.datetime(2024, 1, 5, 9, 3), dt.date(2024, 1, 5)),
    ("2024-1-5T9:03:00", dt.datetime(2024, 1, 5, 9, 3), dt.date(2024, 1, 5)),
    ("2024-01-05T09:03:00Z", dt.datetime(2024, 1, 5, 9, 3), dt.date(2024, 1, 5)),
    # An offset is applied to the time but the written date stays.
    ("2024-01-05T23:30:00-05:00", dt.datetime(2024, 1, 6, 4, 30), dt.date(2024, 1, 5)),
    ("2024-01-05", dt.datetime(2024, 1, 5), dt.date(2024, 1, 5)),
    ("10:00:00", None, None),               # a bare time would take today's date
    ("2024", None, None),
    ("31/01/2024 10:00", None, None), ("N/A", None, None), (None, None, None),
])
def test_loose_timestamp_and_written_date(spark, text, ts, day):
    assert _one(spark, loose_timestamp, text) == ts
    assert _one(spark, written_date, text) == day


@pytest.mark.parametrize("text,want", [
    ("1", True), ("1.0", True), (" 0", False), ("0.0", False), ("yes", None), ("2", None),
    ("1.9", None), ("", None), (None, None),
])
def test_decode_flag_never_raises(spark, text, want):
    assert _one(spark, decode_flag, text) is want


@pytest.mark.parametrize("text,want", [
    ("7.0", 7), ("30", 30), ("0.0", 0), ("NaN", None), ("7.5", None), ("-1", None), (None, None),
])
def test_whole_days(spark, text, want):
    assert _one(spark, whole_days, text) == want


def test_bucket_and_file_name_keep_odd_characters(spark):
    path = "s3://shop_landing_legacy/raw/orders/manual upload/2024/01/09/orders_1.csv"
    df = spark.createDataFrame([(path,)], "p string")
    row = df.select(path_bucket("p"), file_name("p")).first()
    assert tuple(row) == ("shop_landing_legacy", "orders_1.csv")


# Amount texts of every shape the feeds carry, plus odd ones.
AMOUNTS = ["12.50", "31.135", "-125.21", "1,018.21", "n/a", "12345678.99", "123456789.99",
           "1e3", " 5.5", "+3.1", ".5", "5.", "1,2,3", "0.005", "-2.345", "NaN", "", "abc"]
INTS = ["1", "42", "+5", " 5", "x", "1.0", "99999999999", "-3", ""]


def test_text_typing_equals_the_csv_reader(spark, scratch_dir):
    """csv_decimal and csv_int give what the CSV reader gives for the same text."""
    path = os.path.join(scratch_dir, "typed")
    os.makedirs(path)
    rows = list(zip(AMOUNTS, INTS + [""] * (len(AMOUNTS) - len(INTS))))
    with open(os.path.join(path, "a.csv"), "w") as f:
        f.write("amount,n\n")
        for a, n in rows:
            f.write(f'"{a}","{n}"\n')
    typed = csv_scan(spark, path, "amount decimal(10,2), n int", source_file=None).collect()
    text = csv_scan(spark, path, "amount string, n string", source_file=None).select(
        csv_decimal("amount"), csv_int("n")).collect()
    assert [tuple(r) for r in typed] == [tuple(r) for r in text]
    assert typed[1][0] == decimal.Decimal("31.14")   # half up
    assert typed[6][0] is None                        # over 8 integer digits
