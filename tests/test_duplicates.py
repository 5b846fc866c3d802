"""Keys that several lines hold, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from feedkeep.plans.quality import duplicate_key_report
from feedkeep.sources.landing import LandingTables

ITEM = "file_id long, line_no int, id string, order_id string, user_id string, product_id string, add_to_cart_order string, " \
       "reordered string, order_timestamp string, days_since_prior_order string"


def test_versions_differ_by_any_field_and_no_field_text_is_shuffled(spark, tmp_path):
    at, time = dt.datetime(2024, 1, 1), "2024-01-01T10:00:00"
    tables = {
        "landed_files": ([(n, kind, f"b/{kind}_{n}.csv", at) for n in (1, 2) for kind in ("orders", "order_items", "products")],
                         "file_id long, dataset string, path string, landed_at timestamp"),
        "order_rows": ([(1, 1, "1", "o1", "u", time, "1.00", None, None), (2, 1, "1", "o1", "u", time, "1.0", None, None),
                        (2, 2, "1", "o1", "u", "no time", "1.0", None, None), (2, 3, "2", "o2", "u", time, "1.0", None, None)],
                       "file_id long, line_no int, order_num string, order_id string, user_id string, order_timestamp_str string, "
                       "total_amount string, date_str string, promo_code string"),
        "order_item_rows": ([(1, 1, "i1", "o1", "u", "p", "1", "0", time, "3"), (1, 2, "i1", "o1", "u", "p", "1", "0", time, "3"),
                             (2, 1, "i1", "o1", "u", "p", "1", "0", time, None), (1, 3, "i2", "o1", "u", "p", "1", "0", time, "3")], ITEM),
        # Texts that would read the same if they were only written one after another.
        "product_rows": ([(1, 1, "p", "ab", "c", None), (1, 2, "p", "a", "bc", None), (1, 3, "p", "a", None, "bc"),
                          (2, 1, "p", "a", "", "bc"), (2, 2, "p", "a", None, "bc"), (2, 3, None, "a", None, "bc"), (2, 4, None, "a", None, "bc")],
                         "file_id long, line_no int, product_id string, department_id string, department string, product_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    report = duplicate_key_report(LandingTables(spark, str(tmp_path)))
    assert {tuple(r) for r in report.collect()} == {
        ("orders", "o1", 2, 2, 2), ("order_items", "i1", 3, 2, 2), ("products", "p", 5, 4, 2)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "_version" not in plan
