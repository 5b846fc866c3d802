"""Mined phrases against plain counting. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from feedkeep.llm import filters, phrases


def plain_phrases(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3, 4):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: n for p, n in found.items() if len(p) > 1 and n >= min_count}
        scored = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * n >= 80 * a and inside(q) for q, n in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    pick, rows = random.Random(8), []
    common = ["new york", "new york city hall", "of the", "é à", "as soon as", "THE end", "日 本", "x"]
    for i in range(900):
        words = [pick.choice(common) if pick.random() < 0.5 else pick.choice("abcdefgh") for _ in range(pick.randint(0, 30))]
        rows.append((["en", "de", None][i % 3], "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in words)))
    rows += [("en", None), ("en", ""), ("fr", " ,. "), rows[0], ("en", "again and " * 3000)]
    docs = spark.createDataFrame([(*r, 0, "w") for r in rows], "lang string, text string, n int, words string").repartition(5)
    for min_count, top in ((30, 2000), (12, 7)):
        got = sorted(tuple(r) for r in phrases.mine_phrases(docs, min_count=min_count, top=top).collect())
        assert got == plain_phrases(rows, min_count, top) and len(got) > 15
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_filters_pass_all_known_keys_and_few_others(spark):
    keys = spark.range(50_000).selectExpr("xxhash64(id) as key")
    made = filters.key_filter(keys)
    own = np.array([r.key for r in keys.collect()])
    assert made.passes(own).all() and len(made.bits) * 8 >= 16 * len(own)
    others = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 100_000)
    assert made.passes(others).mean() < 0.1
    assert not filters.key_filter(keys.limit(0)).passes(own).any()
