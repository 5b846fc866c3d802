"""Repairs of conversations against a plain search. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from feedkeep.llm import repair

BLANK = re.compile(r"[^\x20\x09-\x0D]")


def plain_repair(turns: list[tuple[str, str]]) -> tuple:
    """Counts, cost, audit and repaired lines of one conversation, by trying every edit of every turn."""
    seen, faults = set(), []
    for role, text in turns:
        visible = BLANK.findall(text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = {"": (0, "", ())}  # by the roles so far: what matters is the last one, and whether a pair is complete

    def put(into, roles, found):
        last = roles[-1:] if len(roles) < 2 or roles[-1] != "s" else "x"
        if last not in into or found[:2] < into[last][:2]:
            into[last] = found

    fits = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(states):
        out = dict(states)
        for state, (cost, audit, said) in states.items():
            for n in (1, 2):
                state = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
                said = (*said, ({"u": "user", "a": "assistant"}[state], ""))
                put(out, state, (cost + 5 * n, audit + "I" * n, said))
        return out

    for (role, text), fault in zip(turns, faults):
        after = {}
        for state, (cost, audit, said) in with_inserts(best).items():
            put(after, state, (cost + 2, audit + "D", said))
            if fault in ("", "truncated"):
                extra = 5 * bool(fault)
                if role[:1] and role[0] in fits[state]:
                    put(after, role[0], (cost + extra, audit + "K", (*said, (role, text))))
                forced = "a" if state == "u" else "u"
                put(after, forced, (cost + extra + 1, audit + "R", (*said, ({"u": "user", "a": "assistant"}[forced], text))))
        best = after
    cost, audit, said = min(v for k, v in with_inserts(best).items() if k in ("", "a"))
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    lines = "\n".join(f"{role}:{text}" for role, text in said)
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def conversations() -> list[tuple]:
    pick, rows = random.Random(4), []
    for conv in range(300):
        for turn in range(pick.randint(1, 9)):
            role = pick.choice(["system"] * (turn == 0) + ["user", "assistant"] * 4 + ["tool", ""])
            text = pick.choice(["Yes.", "No!", "cut of", " \t", "", f"text {turn}?", f"text {turn}\n. \n", f"unfinished {turn}"])
            rows += [(conv, turn * pick.choice([1, 1, 2]), role, text)] * pick.choice([1] * 9 + [2])
    long = [(1000, turn, ["user", "assistant"][turn % 2], f"line {turn}" + "." * (turn % 7 > 0)) for turn in range(9000)]
    odd = [(None, None, None, None), (None, None, "user", "Hi."), (None, 3, "assistant", "Ho."), (2000, None, "user", None)]
    return rows + long + odd


def test_repairs_equal_a_plain_search(spark):
    rows = conversations()
    by_id = defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((turn is not None, turn or 0, role or "", text or ""))
    made = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn int, role string, text string, conv string, mark int")
    got = {r.conv_id: r for r in repair.repair_conversations(made.repartition(7)).collect()}
    assert got.keys() == by_id.keys()
    for conv, turns in by_id.items():
        turns.sort()
        numbers = [n for known, n, _, _ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        assert tuple(got[conv])[1:] == (gaps, *plain_repair([t[2:] for t in turns])), conv


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_conversations(none).count() == 0


def test_rules_give_the_sequence_back():
    pick = np.random.default_rng(3)
    codes = np.concatenate([pick.integers(1, 4, 3000), np.full(101, 2), [0], np.full(64, 3)])
    left, rules = repair.re_pair(codes, 4)
    assert len(rules) > 20 and len(left) < len(codes) / 2

    def spelt(code):
        return [code] if code < 4 else [x for part in rules[code - 4] for x in spelt(part)]

    assert [x for code in left.tolist() for x in spelt(code)] == codes.tolist()


def test_ropes_sort_as_their_text_does():
    pick = random.Random(5)
    made = []
    for _ in range(60):
        rope = ""
        for _ in range(pick.randint(0, 6)):
            rope = repair.joined(rope, pick.choice(["K" * 60, "K" * 61, "D", "R", "KD" * 30]))
        made.append((rope, "".join(repair.leaves(rope))))
    assert all(repair.before(a, b) == (s < t) for a, s in made for b, t in made)
