"""Plan shape: what would hurt at scale must not appear in the physical plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedkeep import jobs
from feedkeep.sinks.tables import create_table, write_merge
from feedkeep.sources.landing import LandingTables

# Jobs that build ML models or write tables are checked by their own tests.
SKIP = {"reorder_prediction", "next_basket_recommendation", "order_item_facts",
        "frequent_itemsets", "association_rules", "product_pair_counts", "rfm_segments",
        "approx_heavy_products", "withdraw_bad_files"}
JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and n not in SKIP
              and getattr(getattr(jobs, n), "__module__", "") == "feedkeep.jobs")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_rows_or_pair_explosion(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    assert not [f for f in FORBIDDEN if f in plan]


def test_key_rules_and_column_pruning_reach_the_scan(spark, tables_dir):
    text = jobs.orders_daily_revenue(spark, tables_dir)._jdf.queryExecution() \
        .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(user_id)]" in text
    assert "promo_code" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_dedup_limits_before_the_shuffle(spark, tables_dir):
    plan = _plan(LandingTables(spark, tables_dir).current_orders())
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_reads_only_touched_partitions(spark, scratch_dir):
    """A merge lists and reads only the partitions it rewrites."""
    t = os.path.join(scratch_dir, "t")
    rows = [(f"k{i}", dt.date(2024, 1, 1 + i % 5), "old") for i in range(20)]
    create_table(spark.createDataFrame(rows, "k string, d date, v string"), t, ["d"])
    stamps = {d: os.path.getmtime(os.path.join(t, d)) for d in os.listdir(t) if d.startswith("d=")}
    # k1 moves from 01-02 to 01-05; k2 is updated in place on 01-03.
    batch = spark.createDataFrame([("k1", dt.date(2024, 1, 5), "new"),
                                   ("k2", dt.date(2024, 1, 3), "new")], "k string, d date, v string")
    report = write_merge(batch, t, ["k"], ["d"])
    assert sorted(str(p[0]) for p in report["partitions"]) == ["2024-01-02", "2024-01-03", "2024-01-05"]
    untouched = {"d=2024-01-01", "d=2024-01-04"}
    assert all(os.path.getmtime(os.path.join(t, d)) == stamps[d] for d in untouched)
    got = {r.k: (r.d, r.v) for r in spark.read.parquet(t).collect()}
    assert len(got) == 20 and got["k1"] == (dt.date(2024, 1, 5), "new")
    assert got["k2"] == (dt.date(2024, 1, 3), "new") and got["k6"] == (dt.date(2024, 1, 2), "old")
