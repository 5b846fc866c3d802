"""Each operator against a plain version of itself, on small rows with odd ones among them.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from feedkeep.llm import bpe, chat, language_model, leaks, licenses, quality, shards, similar, suffixes, warc
from feedkeep.llm.jobs import rank_path

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, row long, id string, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["", "é"]) + "".join(pick.choice("aeionrst") for _ in range(pick.randint(2, 7))) for _ in range(n))


def texts() -> dict[int | None, str | None]:
    long, shared = prose(1, 4000), prose(2, 90)
    near = prose(3, 200).split()
    return {
        1: long, 2: long, 3: long + " end", 4: None, 5: "", 6: " \n\t", 7: "one two three", 8: "one two three",
        9: " ".join(near), 10: " ".join([*near[:100], "changed", *near[101:]]), 11: prose(4, 80) + " " + shared,
        12: shared + "\n" + prose(5, 80), 13: "same line\n" * 60, 14: "a" * 3000, 15: "日本語 ½ ok\u0085 #$%", None: prose(6, 70),
    }


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, the first row twice, with columns whose names operators use inside."""
    rows = [(i, t, 0, "x", 1) for i, t in texts().items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_tokens_equal_those_of_the_reference_encoder(spark, docs, rows):
    with open(rank_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in f)}
    encoder = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = Counter((r.doc_id, tuple(r.tokens)) for r in bpe.encode_texts(docs, rank_path()).collect())
    assert got == Counter((i, tuple(encoder.encode_ordinary(t))) for i, t in rows)
    digests = {r.doc_id: r.decoded_sha256 for r in bpe.round_trip(docs, rank_path()).collect()}
    assert all(digests[i] == hashlib.sha256(t.encode()).hexdigest() for i, t in rows)


def test_shards_are_even_and_an_edit_moves_few_slots(spark, docs, scratch_dir):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    placed = shards.put_in_shards(many, 16, map_path=scratch_dir)
    loads = placed.groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("place").alias("p"), F.countDistinct("place").alias("d")).collect()
    assert len(loads) == 16 and max(r.b for r in loads) - min(r.b for r in loads) < 50
    assert all(r.p == r.n - 1 == r.d - 1 for r in loads)
    stored = shards.SlotMap.load(spark, scratch_dir)
    grown = stored.balanced(dict.fromkeys(range(shards.N_SLOTS), 10), 17)
    assert grown.version == stored.version + 1 and set(grown.shards) == set(range(17))
    assert sum(a != b for a, b in zip(stored.shards, grown.shards)) < shards.N_SLOTS / 3
    assert shards.put_in_shards(docs, 3).count() == docs.count()


def test_chat_windows_give_back_all_turns_and_each_target_once(spark):
    tricky = "\\### <turn user> </turn>\n\\\\ \\t"
    said = [(1, 0, "system", "be brief"), *((1, i, ["assistant", "user"][i % 2], f"{tricky} {i} " * 9) for i in range(1, 30))]
    said += [(2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 1, "a>b\\", tricky), (3, 1, "r>" * 20_000, tricky)]
    made = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(made, budget=200, history=120)
    assert windows.where("conv_id = 1").count() > 3 and windows.agg(F.sum("n_repeated")).first()[0] > 5
    assert windows.where("conv_id = 1 and not startswith(formatted, '<turn system>')").count() == 0
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in (1, 2, 3, None):
        turns = [(r or "", t or "") for c, _, r, t in said if c == conv]
        targets = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(targets)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(targets.encode()).hexdigest()


def test_windows_keep_their_budget(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 40)
    pick = random.Random(6)
    said = [(conv, turn, "system" if conv % 2 and not turn else ["user", "assistant"][turn % 2], "w " * (pick.choice([0, 3, 20, 60, 150]) if turn else 5))
            for conv in range(8) for turn in range(100)]
    said.append((3, 200, "assistant", "long " * 900))
    windows = chat.chat_windows(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"), budget=200, history=80).collect()
    over = [w for w in windows if w.tokens > 200]
    assert [(w.conv_id, w.n_turns - w.n_repeated, w.n_repeated) for w in over] == [(3, 1, 1)]
    # Nothing more would fit: a window and the next one's first new turn exceed the budget, unless a block ends there.
    windows.sort(key=lambda w: (w.conv_id, w.window))
    new_turn = lambda w: w.formatted.split(chat.END)[w.n_repeated].count("w ") + chat.TURN_TOKENS
    same_block = [(a, b) for a, b in zip(windows, windows[1:]) if a.conv_id == b.conv_id and a.window + 1 == b.window]
    assert len(same_block) > 100 and all(a.tokens + new_turn(b) > 200 for a, b in same_block)
    assert all(w.formatted.startswith("<turn system>") == bool(w.conv_id % 2) for w in windows)
    assert sum(w.n_turns - w.n_repeated for w in windows) == len(said)
    assert any(w.n_repeated > 1 for w in windows)


def test_model_beats_frequencies_on_held_out_texts(spark):
    # Each word fixes the next one's half of the vocabulary, which single frequencies cannot show.
    pick, lines = random.Random(5), []
    for i in range(1500):
        half = i % 2
        lines.append((i, " ".join(f"w{2 * pick.randint(0, 30) + half}" for _ in range(60))))
    scored = language_model.score_texts(spark.createDataFrame(lines, "doc_id long, text string")).where("held_out")
    base, model = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert base < model * 1.05 < 0


def test_scores_of_odd_and_empty_tables(spark, docs):
    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    assert found[4].n_tokens == found[5].n_tokens == found[6].n_tokens == 1 and found[4].score == found[5].score < 0
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_licenses_named_and_quoted(spark):
    made = [(1, "The MIT License; cc-by CC BY"), (2, None), (3, "x " * 500 + "licensed under the big Apache License, Version 2.0"), (4, "mit")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (7, 3, 1, 5, "cc-by,mit")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert (got[3].n_base, got[3].first_word, got[3].labels) == (1, 504, "apache,apache-2.0")
    assert got[4].n_words == 1 and got[4].n_base == 0


def test_notices_with_a_changed_word(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program"
    made = {
        1: ("Licensed under an Apache License, Version 2.0", "apache,apache-2.0"),
        2: (f"x y {mit} and", "mit"),
        3: ("licensed under CC BY-SA 4.0", "cc-by,cc-by-sa"),
        4: ("licensed under the Apache License, Version 1.1", "apache"),
        5: ("licensed under the GNU General Public License, version 3", "gpl,gpl-3.0"),
        6: ("redistribution of any person is granted under the version 2.0 of a general copy", ""),
        7: ("licensed under the terms of the software, free of charge", ""),
    }
    got = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in made.items()], "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in got.collect()} == {i: labels for i, (_, labels) in made.items()}


@pytest.mark.parametrize("compressed", [True, False])
def test_archives_are_whole_however_files_are_split(spark, scratch_dir, compressed):
    # Ids repeat and are missing; some pages hold the text that begins a record.
    made = spark.range(3000).selectExpr(
        "if(id % 50 = 0, null, id div 2) as page_id", "'u' as url", "concat(repeat('<p>', id % 9), id % 1500, if(id % 7 = 0, 'WARC/1.1\\r\\n x', '')) as html"
    )
    warc.write_archives(made.repartition(3), f"{scratch_dir}/w")
    path = f"{scratch_dir}/w"
    if not compressed:
        path = f"{scratch_dir}/plain"
        os.mkdir(path)
        for n, archive in enumerate(glob.glob(f"{scratch_dir}/w/*.gz")):
            with gzip.open(archive) as packed, open(f"{path}/{n}.warc", "wb") as plain:
                plain.write(packed.read())
    want = Counter((r.page_id, len(r.html), base64.b32encode(hashlib.sha1(r.html.encode()).digest()).decode()) for r in made.collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    records = warc.read_archives(spark, path)
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", 37)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        report = warc.payload_report(records)
        assert Counter(tuple(r)[:3] for r in report.collect()) == want
        assert warc.payload_report(warc.read_archives(spark, path)).count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    warc.write_archives(made.limit(0), f"{scratch_dir}/none")
    assert warc.payload_report(warc.read_archives(spark, f"{scratch_dir}/none")).count() == 0


def test_archives_survive_records_inside_payloads(spark, scratch_dir):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: inner + "tail", 2: "WARC/1.1\r\n", 3: "x" + inner + inner, 4: None, 5: "", 6: "ü" + inner, 7: "ü" + inner, 8: "WARC/1.1\r\n" * 2 + "\r\n\r\n"}
    made = spark.createDataFrame([(i, "a\r\nb", h) for i, h in pages.items()], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(made, f"{scratch_dir}/w")
    got = {r.page_id: tuple(r)[1:] for r in warc.payload_report(warc.read_archives(spark, f"{scratch_dir}/w")).collect()}
    first = {}
    for i, html in pages.items():
        payload = (html or "").encode()
        at = first.setdefault(payload, i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i] == (len(payload), digest, "response" if at == i else "revisit", None if at == i else at)


def test_quality_counts(docs, rows):
    def plain(text):
        words, seen, repeated_lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)

    got = quality.quality_rules(docs).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((i, *plain(t)) for i, t in rows)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {1, 2, 3, 9, 10, 11, 12, None}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept


@pytest.mark.parametrize("group", [4096, 2])
def test_repeated_passages_are_exact(docs, rows, group, monkeypatch):
    monkeypatch.setattr(suffixes, "GROUP", group)
    size = suffixes.LENGTH
    whole = [t.encode() for _, t in rows]
    often = Counter(t[p : p + size] for t in whole for p in range(len(t) - size + 1))
    want = Counter()
    for (i, _), text in zip(rows, whole):
        stays = bytearray(b"k" * len(text))
        for p in range(len(text) - size + 1):
            if often[text[p : p + size]] > 1:
                stays[p : p + size] = b"-" * size
        kept = bytes(b for b, s in zip(text, stays) if s == ord("k"))
        want[i, len(text), stays.count(b"-"), len(re.findall(b"-+", stays)), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(tuple(r) for r in suffixes.passage_report(docs).collect()) == want


@pytest.mark.parametrize("group", [4096, 2])
def test_passages_of_many_words_are_cut_and_no_others(spark, group, monkeypatch):
    monkeypatch.setattr(suffixes, "GROUP", group)
    exact, short, other, tiny = prose(20, 51), prose(21, 50), prose(22, 50), " ".join("abcdefghijklmnopqrstuvwxyzéABCDEFGHIJKLMNOPQRSTUVWX")
    own = [prose(30 + i, 60) for i in range(12)]
    made = [f"{own[0]} {exact} {own[1]}", f"{own[2]}\n{exact}\n{own[3]}", f"{own[4]} {short} {other} {own[5]}", f"{short} {own[6]}"]
    made += [f"{own[7]} {other}", f"{tiny} {own[8]}", f"{own[9]} {tiny}", f"{own[10]} x{exact}", None, ""]
    left = [t and t.replace(exact, "").replace(tiny, "") for t in made]
    left[7] = made[7]  # its first word is another one
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id int, text string")
    assert {r.doc_id: r.text for r in corpus_pipeline.without_passages(spark, docs, "").collect()} == dict(enumerate(left))


def test_suffixes_are_sorted():
    pick = random.Random(3)
    start = b"p" * suffixes.ANCHOR
    made = [start + bytes(pick.choice(b"\0ab") for _ in range(pick.randint(0, 40))) for _ in range(300)]
    made += [start + b"z" * 200 + bytes([c]) for c in b"bca"] + [start + b"z" * 200] * 2
    order = suffixes.deep_shallow(made, list(range(len(made))))
    assert [made[i] for i in order] == sorted(made)


def test_leaks_with_replaced_words(spark, docs):
    items = spark.createDataFrame([(1, prose(50, 40)), (2, prose(51, 18)), (3, "too short"), (4, None), (5, "")], "item_id long, text string")
    changed = prose(50, 40).split()
    changed[7] = changed[19] = changed[30] = "replaced"
    quoting = [(100, prose(9, 300) + " " + " ".join(changed)), (101, prose(51, 18).upper().replace("É", "é")), (102, prose(50, 8) + " too short")]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(quoting, "doc_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word) for r in leaks.find_leaks(every, items).collect()} == {(100, 1, 300), (101, 2, 0), (102, 3, 8)}
    assert leaks.drop_leaks(every, items).count() == every.count() - 3
    assert leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_in_texts_that_share_an_id(spark):
    item = prose(60, 20)
    items = spark.createDataFrame([(1, item), (2, prose(61, 20))], "item_id long, text string")
    # The first half of the item, then unlike words, at the same place in each text but one.
    half = " ".join(item.split()[:10])
    made = [(i, f"{half} {prose(70 + n, 30)}") for n in range(12) for i in (None, 7)]
    quoting = [(None, f"{item} {prose(90, 20)}"), (7, f"{item} {prose(91, 20)}")]
    docs = spark.createDataFrame([*made, *quoting], "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.item_id, r.n_equal) for r in leaks.find_leaks(docs, items).collect()} == {(None, 1, 20), (7, 1, 20)}
    assert Counter(map(tuple, leaks.drop_leaks(docs, items).collect())) == Counter(made)


def test_links_and_classes_equal_brute_force(docs, rows):
    def shingles(text):
        words = WORD.findall(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    links = [{j for j, b in enumerate(sets) if j != i and alike(a, b)} for i, a in enumerate(sets)]
    want = Counter()
    for i, (doc, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        want[doc, min((rows[j][0] for j in seen if rows[j][0] is not None), default=None), len(links[i])] += 1
    assert Counter(tuple(r) for r in similar.near_duplicates(docs).collect()) == want
    kept = similar.keep_one(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for _, c, _ in want}


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (quality.quality_rules, licenses.scan_licenses, suffixes.passage_report, similar.near_duplicates, shards.put_in_shards):
        assert operator(none).count() == 0
    assert os.path.exists(rank_path()) and bpe.encode_texts(none, rank_path()).count() == 0
