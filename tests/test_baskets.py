"""Frequent product sets and rules against exhaustive counting on small baskets."""

from __future__ import annotations

import itertools
import random

from feedkeep.plans.baskets import association_rules, frequent_itemsets, product_pair_counts


def _items(spark):
    rnd = random.Random(7)
    rows, n = [], 0
    for order in range(300):
        k = rnd.randint(1, 6)
        prods = rnd.sample([f"p{j}" for j in range(12)], k) + (["p0"] if order % 3 == 0 else [])
        for p in prods:
            n += 1
            rows.append((f"i{n}", f"o{order}", p))
    # An order with only a missing product is not a basket.
    rows.append(("i-null", "o-null", None))
    return spark.createDataFrame(rows, "order_item_id string, order_id string, product_id string")


def _brute(items_rows, min_support):
    baskets = {}
    for _, o, p in items_rows:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    n = len(baskets)
    counts = {}
    for b in baskets.values():
        for size in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), size):
                counts[s] = counts.get(s, 0) + 1
    return n, {s: c for s, c in counts.items() if c >= min_support * n}


def test_frequent_itemsets_and_rules(spark):
    items = _items(spark)
    n, want = _brute(items.collect(), 0.05)
    got = {tuple(r["items"]): (r["baskets"], r["size"]) for r in
           frequent_itemsets(items, 0.05).collect()}
    assert got == {s: (c, len(s)) for s, c in want.items()}
    sets = frequent_itemsets(items, 0.05)
    rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift, r.support)
             for r in association_rules(sets, 0.3).collect()}
    want_rules = {}
    for s, c in want.items():
        if len(s) < 2:
            continue
        for y in s:
            a = tuple(x for x in s if x != y)
            conf = c / want[a]
            if conf >= 0.3:
                want_rules[(a, y)] = (conf, conf / (want[(y,)] / n), c / n)
    assert rules.keys() == want_rules.keys()
    for k, v in want_rules.items():
        assert all(abs(a - b) < 1e-12 for a, b in zip(rules[k], v))


def test_pairs_are_the_frequent_two_sets(spark):
    items = _items(spark)
    n, want = _brute(items.collect(), 0.01)
    got = {(r.product_a, r.product_b): r.baskets for r in product_pair_counts(items, 0.01).collect()}
    assert got == {s: c for s, c in want.items() if len(s) == 2}
