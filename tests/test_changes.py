"""Changes between daily merges, on small made-up rows."""

from __future__ import annotations

from feedkeep.plans.changes import missing_order_numbers


def test_gaps_reach_over_blocks(spark):
    arrived = {"a": [1, 2, 5, 17, 18, 40], "b": [9], "c": [1, 2, 3]}
    rejected = {"a": [3, 5, 16, 19, 30, 31, 50], "b": [2, 8], "d": [1]}
    lines = [(user, str(n), False) for user, numbers in arrived.items() for n in numbers * 2]
    lines += [(user, str(n), True) for user, numbers in rejected.items() for n in numbers]
    lines += [("a", text, False) for text in ("0", "-3", "x4", None, " 4", "4\n", "9" * 19)] + [(None, "4", True)]
    frame = spark.createDataFrame(lines, "user_id string, order_num string, _bad boolean")
    want = set()
    for user, numbers in arrived.items():
        for before, after in zip([0, *numbers], numbers):
            if after > before + 1:
                want.add((user, before + 1, after - 1, sum(before < n < after for n in rejected.get(user, []))))
    for block in (4, 65536):
        assert {tuple(r) for r in missing_order_numbers(frame, block).collect()} == want
