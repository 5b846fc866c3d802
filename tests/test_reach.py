"""Distinct customers over ranges of dates: close to the exact counts, from stored summaries."""

from __future__ import annotations

import pytest

from feedkeep import jobs
from feedkeep.plans import reach
from tests.conftest import data_dir, duck_over


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_range_is_close_to_the_exact_count(spark, scale):
    got = {(r.first_date, r.last_date): r.users for r in jobs.customers_in_range(spark, data_dir(scale)).collect()}
    want = {(a, b): n for a, b, n in duck_over(data_dir(scale)).execute(reach.CUSTOMERS_IN_RANGE_SQL).fetchall()}
    assert got.keys() == want.keys() and len(want) > 1000
    assert all(abs(got[k] - n) <= (2 if n < 40 else 0.05 * n) for k, n in want.items())


def test_a_batch_that_runs_again_changes_nothing(spark, scratch_dir):
    lines = spark.sql("select date'2024-01-01' + int(id % 3) as order_date, concat('u', id % 7) as user_id from range(50)")
    reach.extend_customer_days(lines, f"{scratch_dir}/s", "a")
    reach.extend_customer_days(lines.filter("user_id = 'u1'"), f"{scratch_dir}/s", "b")
    first = sorted(map(tuple, reach.customers_in_range(spark, f"{scratch_dir}/s").collect()))
    reach.extend_customer_days(lines, f"{scratch_dir}/s", "a")
    assert sorted(map(tuple, reach.customers_in_range(spark, f"{scratch_dir}/s").collect())) == first
    assert len(first) == 6 and all(users == 7 for _, _, users in first)
