"""Approximate and learned jobs against exact answers and their quality bars."""

from __future__ import annotations

import math

import pytest

from feedkeep import jobs
from feedkeep.sources.landing import ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL, \
    ORDERS_BASE_SQL, with_views
from tests.conftest import data_dir, duck_over


@pytest.fixture(scope="module")
def mid():
    folder = data_dir("sf0.01")
    return folder, duck_over(folder)


def test_approx_daily_users_within_five_percent(spark, mid):
    folder, duck = mid
    exact = dict(duck.execute(with_views(*ORDERS_BASE_SQL, """
        SELECT order_date, count(DISTINCT user_id) FROM current_orders GROUP BY 1""")).fetchall())
    got = {r.order_date: r.users for r in jobs.approx_daily_users(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_rank_tolerance(spark, mid):
    folder, duck = mid
    amounts = {}
    for d, a in duck.execute(with_views(*ORDERS_BASE_SQL, """
            SELECT order_date, CAST(total_amount AS DOUBLE) FROM current_orders
            WHERE total_amount IS NOT NULL""")).fetchall():
        amounts.setdefault(d, []).append(a)
    got = {r.order_date: r for r in jobs.approx_amount_quantiles(spark, folder).collect()}
    assert got.keys() == amounts.keys()
    for d, values in amounts.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            k = max(1, math.ceil(q * n))
            exact = values[k - 1]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert (ranks and min(abs(r - k) for r in ranks) <= 0.01 * n) or \
                abs(v - exact) <= 0.05 * abs(exact)


def test_approx_heavy_products(spark, mid):
    folder, duck = mid
    counts = dict(duck.execute(with_views(*ITEMS_BASE_SQL, """
        SELECT product_id, count(*) FROM current_items WHERE product_id IS NOT NULL
        GROUP BY 1""")).fetchall())
    total = sum(counts.values())
    got = {r.product_id: r.est_items for r in jobs.approx_heavy_products(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_approx_distinct_buyers(spark, mid):
    folder, duck = mid
    exact = dict(duck.execute(with_views(*ITEMS_BASE_SQL, """
        SELECT product_id, count(DISTINCT user_id) FROM current_items
        WHERE product_id IS NOT NULL GROUP BY 1""")).fetchall())
    got = {r.product_id: r.buyers for r in jobs.approx_distinct_buyers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for p, e in exact.items():
        assert abs(got[p] - e) <= (2 if e < 40 else 0.05 * e)


LAST_ORDERS = with_views(*ITEMS_BASE_SQL, ORDER_LINES_SQL, CURRENT_ORDERS_SQL, """
last AS (SELECT user_id, arg_max(order_id, (order_timestamp, order_id)) AS order_id
         FROM current_orders GROUP BY user_id)""")


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = 0.0
    neg.sort()
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg, p)
        hi = bisect.bisect_right(neg, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_reorder_prediction_beats_the_bar(spark, mid):
    folder, duck = mid
    flags = dict(duck.execute(LAST_ORDERS + """
        SELECT i.order_item_id, i.reordered FROM current_items i
        WHERE i.reordered IS NOT NULL AND i.order_id IN (SELECT order_id FROM last)""").fetchall())
    rows = jobs.reorder_prediction(spark, folder).collect()
    got = {r.order_item_id: r.probability for r in rows}
    assert len(rows) == len(got)
    assert got.keys() == flags.keys()
    assert all(0.0 <= p <= 1.0 for p in got.values())
    assert _auc([(got[k], flags[k]) for k in flags]) >= 0.65


def test_next_basket_hit_rate(spark, mid):
    folder, duck = mid
    recs = jobs.next_basket_recommendation(spark, folder).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, set()).add(r.product_id)
    assert all(len(v) == 10 for v in by_user.values())
    held = {}
    for u, p in duck.execute(LAST_ORDERS + """
            SELECT l.user_id, i.product_id FROM last l JOIN current_items i USING (order_id)
            WHERE i.product_id IS NOT NULL""").fetchall():
        held.setdefault(u, set()).add(p)
    hits = sum(1 for u, ps in by_user.items() if ps & held.get(u, set()))
    assert hits / len(by_user) >= 0.45


def test_sketches_of_buyers_are_small_and_count_an_empty_text(spark):
    from feedkeep.plans.items import approx_distinct_buyers
    rows = [("p1", "a"), ("p1", "a"), ("p1", ""), ("p1", None), ("p2", None), (None, "a")]
    found = approx_distinct_buyers(spark.createDataFrame(rows, "product_id string, user_id string"))
    assert {tuple(r) for r in found.collect()} == {("p1", 2), ("p2", 0)}
    # Such an aggregate sorts its rows once a task has many groups; others keep a whole sketch for each in memory.
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
