"""Withdrawn files: the table and its quarantine are as if those had never landed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedkeep import jobs
from feedkeep.plans.ingest import rejects_schema
from feedkeep.plans.withdraw import WITHDRAWN_ORDERS_SQL
from feedkeep.sinks.tables import REJECT_CSV_OPTIONS, recover_swap, replace_rejects
from feedkeep.sources.landing import LandingTables
from feedkeep.spec import ORDERS
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_orders_are_as_if_the_files_had_never_landed(spark, scale, monkeypatch):
    made, make = [], jobs.fresh_work_dir
    monkeypatch.setattr(jobs, "fresh_work_dir", lambda *a: made.append(make(*a)) or made[-1])
    table = jobs.withdraw_bad_files(spark, data_dir(scale))
    name = F.url_decode(F.element_at(F.split("_source_file", "/"), -1)).alias("file_name")
    columns = ["order_num", "order_id", "user_id", "total_amount", "order_timestamp", "order_date"]
    assert_same_rows(table.select(*columns, name, "restored"), duck_over(data_dir(scale)), WITHDRAWN_ORDERS_SQL)
    assert spark.table("ordersdb.orders").count() == table.count()
    left = spark.read.schema(rejects_schema(spark, ORDERS)).options(**REJECT_CSV_OPTIONS).csv(f"{made[0]}/rejected")
    bad = LandingTables(spark, data_dir(scale)).lines("orders").filter("_bad and landed_at is not null")
    assert left.count() == bad.filter("to_date(landed_at) not between '2024-02-01' and '2024-02-14'").count()
    assert "batch_id" in left.columns


def test_an_interrupted_swap_of_the_quarantine_is_finished(spark, tmp_path):
    path = tmp_path / "rejected"
    frames = [spark.createDataFrame([(text,)], "line string") for text in ("first", "second")]
    frames[0].write.options(**REJECT_CSV_OPTIONS).csv(str(path))
    earlier = replace_rejects(frames[1], str(path))
    # As a crash between the two renames leaves it, beside an earlier copy that a finished swap left.
    (tmp_path / "rejected.__previous-zz").mkdir()
    path.rename(tmp_path / "rejected.__staging-aa")
    (tmp_path / earlier.rsplit("/", 1)[-1]).rename(tmp_path / "rejected.__previous-aa")
    assert recover_swap(spark, str(path)) == "forward"
    assert [r[0] for r in spark.read.options(**REJECT_CSV_OPTIONS).csv(str(path)).collect()] == ["second"]
