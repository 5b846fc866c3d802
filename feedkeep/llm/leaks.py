"""Benchmark decontamination by spaced seeds.

A seed hashes some words of a short window and ignores the others, so it also
matches where an ignored word was replaced. An item shorter than a window has
one seed over all its words. Seeds of the benchmark are joined
with those of the corpus, and each hit is verified word by word around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.llm import texts
from feedkeep.llm.frames import free_name, row_key
from feedkeep.llm.texts import PLAIN_WORD

#: Windows of ten words; words under 0 are ignored.
MASKS = ("1110110111", "1101111011", "1011101101")
SPAN = 10
#: Words kept on each side of a hit to verify it.
MARGIN = 64
#: A hit counts if equal words less twice the unequal ones, over its best stretch, come to this, or to all words of a shorter item.
MIN_OVERLAP = 12
#: Bits of the filter that spares the join most seeds without a partner; its size does not grow with the benchmark.
FILTER_BITS = 24
#: Seeds of the benchmark up to which they are sent to every task instead of being shuffled.
MAX_BROADCAST = 1_000_000


def _words(column: pa.Array) -> Iterator[tuple[texts.Chunk, np.ndarray, np.ndarray]]:
    """Chunks of texts with the hashes and the bounds of their words."""
    for chunk in texts.chunks(column):
        found = texts.words(chunk, PLAIN_WORD)
        yield chunk, texts.word_hashes(chunk, found, lower=True), found.bounds


def _seeds(words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the hashes of the windows that begin at the given words."""
    for number, mask in enumerate(MASKS):
        total = np.full(len(starts), number + 1, np.uint64)
        for at, kept in enumerate(mask):
            if kept == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[starts + at]
        yield texts.mix(total)


def _whole_seeds(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of n words that begin at the given words; no word is ignored."""
    total = np.full(len(starts), len(MASKS) + n, np.uint64)
    for at in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[starts + at]
    return texts.mix(total)


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << FILTER_BITS) - 1)
    return (seeds & low).astype(np.int64), ((seeds >> np.uint64(FILTER_BITS)) & low).astype(np.int64)


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, words, bounds in _words(batch.column(1)):
            ids = batch.column(0).slice(chunk.first, len(bounds) - 1)
            lists = [words[a:b].view(np.int64) for a, b in zip(bounds, bounds[1:])]
            seeds = []
            for a, b in zip(bounds, bounds[1:]):
                if 0 < b - a < SPAN:
                    seeds.append(_whole_seeds(words, np.array([a]), int(b - a)).view(np.int64))
                    continue
                starts = np.arange(a, max(a, b - SPAN + 1))
                seeds.append(np.concatenate([s.view(np.int64) for s in _seeds(words, starts)]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lists, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64()))], ["item", "item_words", "seeds"]
            )


def _hits(first: int, words: np.ndarray, bounds: np.ndarray, known: np.ndarray, short: list[int]) -> Iterator[tuple]:
    """Stretches of words around seeds that pass the filter: text number, first word, words, and the seeds with their places.

    ``short`` has the lengths of the items that are shorter than a window.
    """
    windows = texts.run_starts(bounds, SPAN)
    runs = ((starts, _whole_seeds(words, starts, n)) for n in short for starts in [texts.run_starts(bounds, n)])
    places, keys = [], []
    for starts, seeds in chain(((windows, seeds) for seeds in _seeds(words, windows)), runs):
        one, two = _slots(seeds)
        likely = np.flatnonzero(known[one])
        likely = likely[known[two[likely]]]
        places.append(starts[likely])
        keys.append(seeds[likely])
    places, keys = np.concatenate(places), np.concatenate(keys)
    if not len(places):
        return
    order = np.argsort(places, kind="stable")
    places, keys = places[order], keys[order].view(np.int64)
    text = np.searchsorted(bounds, places, "right") - 1
    block = (places - bounds[text]) // 512
    cut = np.flatnonzero((np.diff(text) != 0) | (np.diff(places) > MARGIN // 2) | (np.diff(block) != 0)) + 1
    for a, b in zip([0, *cut], [*cut, len(places)]):
        start = max(places[a] - MARGIN, bounds[text[a]])
        end = min(places[b - 1] + SPAN + MARGIN, bounds[text[a] + 1])
        yield first + text[a], start - bounds[text[a]], words[start:end].view(np.int64), places[a:b] - start, keys[a:b]


def _matches(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text: str) -> DataFrame:
    """The places where documents quote items: the document's key ``row`` and id ``doc``, the ``item``, and what was ``found``."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text).cast("string").alias("text"))
    kind = items.schema["item"].dataType.simpleString()
    items = items.mapInArrow(_item_rows, f"item {kind}, item_words array<long>, seeds array<long>")
    seeds = items.select("item", "item_words", F.posexplode("seeds").alias("at", "seed")).withColumn(
        "at", F.col("at") % F.greatest(F.size("item_words") - SPAN + 1, F.lit(1))
    )
    low = F.lit((1 << FILTER_BITS) - 1)
    slots = seeds.select(F.explode(F.array(F.col("seed").bitwiseAND(low), F.shiftrightunsigned("seed", FILTER_BITS).bitwiseAND(low))).alias("slot"))
    known = np.zeros(1 << FILTER_BITS, bool)
    for batch in slots.distinct().toArrow().to_batches():  # as many as the filter has bits at most
        known[batch.column(0).to_numpy()] = True
    n_words = F.size("item_words")
    short = [r.n for r in items.select(n_words.alias("n")).where((n_words > 0) & (n_words < SPAN)).distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(known).tobytes())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(shared.value, np.uint8)).view(bool)
        longs = pa.list_(pa.int64())
        for batch in batches:
            for chunk, words, bounds in _words(batch.column(1)):
                found = list(zip(*_hits(chunk.first, words, bounds, bits, short)))
                if found:
                    text, first, near, places, keys = found
                    columns = [*(batch.column(i).take(pa.array(text, pa.int64())) for i in (0, 2)), pa.array(first, pa.int64())]
                    columns += [pa.array(x, longs) for x in (near, places, keys)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc", "row", "first", "words", "places", "keys"])

    chosen = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"), row_key(id_col, text_col).alias("row"))
    doc_kind = chosen.schema["doc"].dataType.simpleString()
    near = chosen.mapInArrow(search, f"doc {doc_kind}, row long, first long, words array<long>, places array<long>, keys array<long>")
    few = seeds.select("seed").limit(MAX_BROADCAST + 1).count() <= MAX_BROADCAST
    small = F.broadcast if few else (lambda df: df)
    hits = (
        near.select("doc", "row", "first", "words", F.inline(F.arrays_zip("places", F.col("keys").alias("seed"))))
        .join(small(seeds.select("seed", "item", "at")), "seed")
        .select("doc", "row", "item", "first", "words", (F.col("places") - F.col("at")).alias("shift"))
        .dropDuplicates(["row", "item", "first", "shift"])
    )
    same = F.transform("item_words", lambda w, i: F.coalesce(F.get("words", (F.col("shift") + i).cast("int")) == w, F.lit(False)))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(seen, equal):
        now = F.greatest(seen["now"] + F.when(equal, 1).otherwise(-2), F.lit(0))
        return F.struct(now.alias("now"), F.greatest(seen["best"], now).alias("best"))

    # The shift may point before the stretch; get() gives null there.
    return (
        hits.join(small(items.select(F.col("item").alias("_item"), "item_words")), F.col("item").eqNullSafe(F.col("_item")))
        .withColumn("same", same)
        .select(
            "doc",
            "row",
            "item",
            F.struct(
                F.aggregate("same", start, step)["best"].alias("overlap"),
                F.size(F.filter("same", lambda s: s)).alias("n_equal"),
                (F.col("first") + F.col("shift")).alias("first_word"),
            ).alias("found"),
            F.size("item_words").alias("size"),
        )
        .where(F.col("found.overlap") >= F.least(F.lit(MIN_OVERLAP), F.col("size")))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document id and benchmark item that is quoted, even with single words replaced.

    Returns the document's id, the item's id, ``first_word`` (where the best
    stretch's item would begin in the document; below 0 if its start is cut
    off), ``n_equal`` words and ``overlap``, the stretch's score. Words are
    runs of letters and digits without regard to A-Z or a-z. Null and empty
    texts quote nothing. An item of fewer words than a window has to be
    quoted in full, without a replaced word. Texts that share an id are
    searched one by one; the best stretch of them is reported. Other columns
    are ignored.
    """
    best = _matches(docs, benchmark, id_col, text_col, item_col, item_text).groupBy("doc", "item").agg(F.max("found").alias("found"))
    return best.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "found.first_word", "found.n_equal", "found.overlap")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that quote no benchmark item, with all their columns, whatever their names.

    Documents of the same id as one that quotes stay, and so do null and empty
    texts. Of repeated rows all stay or all go.
    """
    name = free_name(docs, "_leaking")
    leaking = _matches(docs, benchmark, id_col, text_col, "item_id", "text").select(F.col("row").alias(name)).distinct()
    return docs.join(leaking, row_key(id_col, text_col) == F.col(name), "left_anti")
