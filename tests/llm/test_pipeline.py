"""The pipeline from raw documents to tokens. All texts here are made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from feedkeep.llm import leaks, quality, similar, suffixes
from tests.llm.test_operators import prose

COLUMNS = "doc_id long, text string, _row long, _ranges string, _leaking int, row long"


def documents() -> list[tuple]:
    shared = prose(1, 70)
    texts = [prose(10 + i, 120) for i in range(6)]
    texts += [f"{prose(20, 120)} {shared}", f"{shared} {prose(21, 130)}"]  # a passage that two share
    texts += [texts[0], texts[1] + " more", f"{prose(22, 90)} {prose(50, 30)}"]  # copies, and one that quotes the benchmark
    texts += [None, "", "too short", "again and again " * 80]
    return [(i, text, i, "a", 1, -i) for i, text in enumerate(texts)] + [(2, texts[2], 2, "a", 1, -2)]


def test_stages_take_tables_with_any_column_names(spark):
    docs = spark.createDataFrame(documents(), COLUMNS)
    items = spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string")
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == set(range(11))
    one = similar.keep_one(good)
    assert one.columns == docs.columns and sorted(r.doc_id for r in one.collect()) == [*range(8), 10]
    cut = suffixes.cut_passages(one, n_words=51)
    assert cut.columns == docs.columns
    assert {r.doc_id: len(r.text.split()) for r in cut.collect()} == dict.fromkeys(range(6), 120) | {6: 120, 7: 130, 10: 120}
    clean = leaks.drop_leaks(cut, items)
    assert clean.columns == docs.columns
    assert Counter(tuple(r)[2:] for r in clean.collect()) == Counter((i, "a", 1, -i) for i in range(8))


def test_the_whole_pipeline(spark, scratch_dir):
    docs = spark.createDataFrame(documents(), COLUMNS).withColumnsRenamed({"row": "n_chars"})
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in found) == list(range(8)) and all(len(r.tokens) == r.n_tokens > 100 for r in found)
