"""Classes of near duplicates are the same whether all pairs of a group are compared or not. All texts are made up."""

from __future__ import annotations

import random

from feedkeep.llm import similar
from tests.llm.test_operators import prose


def drifting(seed: int, n: int, changes: list[int]) -> list[str]:
    """Texts of which each changes a few words of the one before it."""
    pick, words, out = random.Random(seed), prose(seed, 100).split(), []
    for i in range(n):
        for at in pick.sample(range(0, 100, 6), pick.choice(changes)):
            words[at] = f"new{seed}x{i}x{at}"
        out.append(" ".join(words))
    return out


def test_classes_do_not_depend_on_how_groups_are_cut(spark, monkeypatch):
    texts = drifting(1, 60, [1, 2]) + drifting(2, 80, [1, 2, 3, 4]) + [prose(3, 50), None, "", "  "]
    center = prose(4, 100).split()
    texts += [" ".join(center[:i] + [f"other{i}"] + center[i + 1 :]) for i in range(80)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {r.row: r.root for r in similar.similar_rows(docs).collect()}
    for block, pivots in ((2048, 32), (8, 2), (5, 1)):
        monkeypatch.setattr(similar, "BLOCK", block)
        monkeypatch.setattr(similar, "PIVOTS", pivots)
        got = {r.row: r.root for r in similar.similar_classes(docs).collect()}
        assert got.keys() == want.keys() and len(set(got.values())) > 5
        assert len(set(zip(got.values(), (want[k] for k in got)))) == len(set(got.values())) == len(set(want.values()))
