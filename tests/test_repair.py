"""Repairing quarantined rows, and archiving below a root folder."""

from __future__ import annotations

import datetime as dt

import pytest

from feedkeep.plans.ingest import ingest, rejects_schema
from feedkeep.plans.repair import repair_times
from feedkeep.sinks.tables import REJECT_CSV_OPTIONS
from feedkeep.spec import ORDERS

# Invented orders: times in several forms, some of them beyond repair.
LINES = """order_num,order_id,user_id,order_timestamp,total_amount,date
1,known,u1,2024-01-05T10:00:00,5.00,2024-01-05
1,known,u1,2024-01-05 09:00:00,6.00,2024-01-05
2,later,u2,2024-01-05T10:00:00,5.00,2024-01-05
2,later,u2,2024-01-06T01:30:00+02:00,7.00,2024-01-06
3,new,u3,2024-1-7 8:05:09.25,8.00,2024-01-07
3,new,u3,2024-01-07 08:00:00Z,9.00,2024-01-07
4,never,u4,2024-02-30 10:00:00,1.00,2024-02-30
5,never,u5,2024-01-08,1.00,2024-01-08
6,never,,2024-01-08 10:00:00,1.00,2024-01-08
"""


def test_repaired_rows_join_the_table_and_leave_the_quarantine(spark, tmp_path):
    source = tmp_path / "raw" / "orders"
    source.mkdir(parents=True)
    (source / "one.csv").write_text(LINES)
    table, rejected = str(tmp_path / "orders"), str(tmp_path / "rejected")
    ingest(spark, ORDERS, str(source), table, rejected, register=False,
           archive_dir=str(tmp_path / "archive"), archive_root=str(tmp_path / "raw"))
    assert (tmp_path / "archive" / "orders" / "one.csv").read_text() == LINES
    assert not list(source.glob("*.csv"))
    for _ in range(2):  # a second run finds nothing more to do
        rows = repair_times(spark, ORDERS, table, rejected, register=False).collect()
        assert {r["order_id"]: (r["order_timestamp"], float(r["total_amount"]), r["repaired"]) for r in rows} == {
            "known": (dt.datetime(2024, 1, 5, 10), 5.0, False),
            "later": (dt.datetime(2024, 1, 5, 23, 30), 7.0, True),
            "new": (dt.datetime(2024, 1, 7, 8, 5, 9, 250000), 8.0, True),
        }
        left = spark.read.schema(rejects_schema(spark, ORDERS)).options(**REJECT_CSV_OPTIONS).csv(rejected)
        assert sorted(r["order_num"] for r in left.collect()) == ["4", "5", "6"]


def test_a_failed_hook_leaves_the_files(spark, tmp_path):
    source = tmp_path / "raw" / "orders"
    source.mkdir(parents=True)
    (source / "one.csv").write_text(LINES)

    def refuse(report):
        raise RuntimeError(f"{report.rows_read} rows")

    with pytest.raises(RuntimeError, match="9 rows"):
        ingest(spark, ORDERS, str(source), str(tmp_path / "orders"), str(tmp_path / "rejected"), register=False,
               archive_dir=str(tmp_path / "archive"), on_loaded=refuse)
    assert (source / "one.csv").exists()
