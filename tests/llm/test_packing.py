"""Packing into sequences: nothing is lost, and few sequences are used. All texts here are made up for the tests."""

from __future__ import annotations

import random
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedkeep.llm import packing
from feedkeep.llm.jobs import word_path


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aBé\u0301ÀŞİßΣσς.,'*$ \n\t\x1c1½日-ŉ") | st.characters(codec="utf-8"), max_size=30))
def test_ids_of_words_are_those_of_the_text(text):
    plain, own = tokenizers()
    assert np.frombuffer(own.of(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@cache
def tokenizers() -> tuple[Tokenizer, packing.WordIds]:
    plain = Tokenizer.from_file(word_path())
    plain.encode_special_tokens = True
    with open(word_path(), encoding="utf-8") as f:
        return plain, packing.WordIds(f.read())


def fewest(sizes: list[int], room: int) -> int:
    """The least number of bins, by trying every distribution."""
    return min(
        len(set(places)) for places in product(range(len(sizes)), repeat=len(sizes))
        if all(sum(s for s, p in zip(sizes, places) if p == b) <= room for b in set(places))
    )


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6))
def test_small_packings_are_as_small_as_can_be(sizes):
    bins = packing.search(packing.best_fit(sizes, 12), sizes, 12)
    assert sorted(i for items in bins for i in items) == list(range(len(sizes)))
    assert len(bins) == fewest(sizes, 12)


def test_exchanges_empty_bins_that_best_fit_leaves():
    pick, saved = random.Random(2), 0
    for _ in range(200):
        sizes = [pick.randint(15, 60) for _ in range(60)]
        first = packing.best_fit(sizes, 100)
        found = packing.search([list(items) for items in first], sizes, 100)
        assert all(sum(sizes[i] for i in items) <= 100 for items in found)
        assert sorted(i for items in found for i in items) == list(range(60)) and len(found) <= len(first)
        poor = packing.search([[i] for i in range(60)], sizes, 100)
        saved += len(first) - len(found)
        assert len(poor) <= len(first) + 1
    assert saved > 10


def made_texts() -> list[str | None]:
    pick = random.Random(1)
    odd = [None, "", " ", "It's a test\x1cof\x85white\tspace", "é É ΣΑΣ ıİ", "日本語テキスト", "a" * 9000, "<|endoftext|> x"]
    return odd + [" ".join(pick.choice(["an", "Old", "word,", "it's", "é́", "42nd\n"]) for _ in range(pick.randint(1, 900))) for _ in range(300)]


@pytest.mark.parametrize("group", [1 << 16, 40])
def test_sequences_hold_all_tokens(spark, group, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", group)
    texts = made_texts()
    docs = spark.createDataFrame([(i // 2, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, key int, ids string")
    room = 1000
    packed = packing.pack(packing.token_pieces(docs, word_path(), room=room), room=room)
    plain, _ = tokenizers()
    want = sorted((i // 2, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in enumerate(texts))
    ids = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert all(len(x) <= room for x in ids.values())
    total = sum(len(x) for _, x in want)
    assert len(ids) <= -(-total // room) + 2
    assert sum(map(len, ids.values())) == total
    pieces = [r for r in packed.collect()]
    assert all(r.length == room or r.start + r.length in {len(x) for d, x in want if d == r.doc_id} for r in pieces)
    firsts = sorted((r.doc_id, ids[r.sequence_id][r.offset : r.offset + r.length]) for r in pieces if r.piece == 0)
    assert firsts == [(d, x[:room]) for d, x in want]
    ends = packed.groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")).alias("end"), F.sum("length").alias("sum"))
    assert ends.where("end <> sum").count() == 0
    assert packing.pack(packing.token_pieces(docs.limit(0), word_path())).count() == 0
