"""Phrase mining: word sequences that occur together more than their parts would.

Counts are kept as stripes: each prefix has a counter of the words that follow
it. Tasks make the stripes of their texts, which are then merged entry by entry,
so that the counter of a common prefix is never held in one place. An entry is
the count of an extension; those of the shorter prefixes are the totals that it
is measured against, and the largest over a phrase tells whether a longer one
subsumes it. A phrase cannot be frequent unless its words and pairs of words
are, so these are first counted by their hashes alone; stripes are made of
what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeep.llm import texts
from feedkeep.llm.filters import key_filter
from feedkeep.session import shared_dir

#: Places of a phrase that make it a candidate, and its most words.
MIN_COUNT, MAX_WORDS = 30, 4
#: A phrase goes if this percentage of its places lies inside one longer candidate.
SUBSUMED = 80
#: Score of a phrase whose parts never occur without it is half of this.
SCALE = 2_000_000
#: Phrases reported for each language.
TOP = 2000

_BREAKS = b".,;:!?\n\v\f\r"
_WORD = texts.byte_table(b" \t" + _BREAKS, others=True)
_BREAK = texts.byte_table(_BREAKS)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a phrase from that of all its words but the last, and the last."""
    return texts.mix(prefix * _MIX + word)


def _words(batch: pa.RecordBatch) -> Iterator[tuple[texts.Chunk, texts.Words, np.ndarray, np.ndarray]]:
    """Chunks of texts with their words, the words' keys, and whether each word's next stands in the same piece.

    The batch has a language's hash and a text a row; equal words of two languages have two keys.
    """
    langs = batch.column(0).to_numpy().view(np.uint64)
    for chunk in texts.chunks(batch.column(1)):
        found = texts.words(chunk, _WORD)
        owner = texts.owner(found.bounds)
        keys = _extended(langs[chunk.first + owner], texts.word_hashes(chunk, found, lower=True))
        breaks = np.append(0, np.cumsum(_BREAK[chunk.data]))
        linked = np.zeros(len(keys), bool)
        linked[:-1] = (breaks[found.starts[1:]] == breaks[found.ends[:-1]]) & (owner[1:] == owner[:-1])
        yield chunk, found, keys, linked


def _counts(keys: np.ndarray) -> pa.RecordBatch:
    distinct, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["key", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words by their keys; a language's own key has the number of all its words."""
    for batch in batches:
        for chunk, found, keys, _ in _words(batch):
            langs = batch.column(0).to_numpy().view(np.uint64)[chunk.first + texts.owner(found.bounds)]
            yield _counts(np.concatenate([keys, langs]))


def _stripes(prefix: list[np.ndarray], following: np.ndarray) -> pa.RecordBatch:
    """Stripes of one chunk: the words of each prefix, and the counter of those that follow it."""
    before = np.zeros(len(following), np.uint64)
    for words in prefix:
        before = _extended(before, words)
    _, first, n = np.unique(_extended(before, following), return_index=True, return_counts=True)
    order = np.argsort(before[first], kind="stable")
    first, n = first[order], n[order]
    starts = np.flatnonzero(np.append(True, np.diff(before[first]) != 0)[: len(first)])
    offsets = pa.array(np.append(starts, len(first)).astype(np.int32))
    columns = [pa.array(words[first[starts]].view(np.int64)) for words in prefix]
    columns += [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (following[first].view(np.int64), n)]
    return pa.RecordBatch.from_arrays(columns, [*(f"w{i + 1}" for i in range(len(prefix))), "next", "n"])


def _merged(stripes: DataFrame, min_count: int) -> DataFrame:
    """Add up stripes entry by entry; what stays is frequent. Returns ``words`` (array of keys) and ``n``."""
    prefix = [name for name in stripes.columns if name.startswith("w")]
    entries = stripes.select(*prefix, F.inline(F.arrays_zip("next", "n")))
    counted = entries.groupBy(*prefix, "next").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return counted.select(F.filter(F.array(*prefix, "next"), lambda key: key != 0).alias("words"), "n")


def _often(counts: DataFrame, min_count: int) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()


def _frequent(chosen: DataFrame, known_words: Broadcast, min_count: int) -> DataFrame:
    """Phrases of two to four words that occur often enough, as ``words`` and ``n``."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, keys, linked in _words(batch):
                known = known_words.value.passes(keys)
                at = np.flatnonzero(linked[:-1] & known[:-1] & known[1:])
                yield _counts(_extended(keys[at], keys[at + 1]))

    often = _often(chosen.mapInArrow(pairs, "key long, n long"), min_count)
    known_pairs = chosen.sparkSession.sparkContext.broadcast(key_filter(often))

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, keys, linked in _words(batch):
                pair = np.append(linked, [False] * MAX_WORDS)
                at = np.flatnonzero(linked)
                pair[at] = known_pairs.value.passes(_extended(keys[at], keys[at + 1]))
                two = np.flatnonzero(pair)
                three = two[pair[two + 1]]
                four = three[pair[three + 2]]
                none = np.zeros(len(two), np.uint64)
                yield _stripes([none, none, keys[two]], keys[two + 1])
                yield _stripes([none[: len(three)], keys[three], keys[three + 1]], keys[three + 2])
                yield _stripes([keys[four], keys[four + 1], keys[four + 2]], keys[four + 3])

    made = chosen.mapInArrow(stripes, "w1 long, w2 long, w3 long, next array<long>, n array<long>")
    return _merged(made, min_count).checkpoint()


def _spelt(chosen: DataFrame, known_words: Broadcast, min_count: int) -> DataFrame:
    """The frequent words: ``lang``, ``word``, ``key`` and ``n``."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, found, keys, _ in _words(batch):
                known = np.flatnonzero(known_words.value.passes(keys))
                distinct, first, n = np.unique(keys[known], return_index=True, return_counts=True)
                first = known[first]
                lower = texts.LOWER[chunk.data].tobytes()
                words = [lower[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
                rows = chunk.first + texts.owner(found.bounds)[first]
                columns = [batch.column(2).take(pa.array(rows)), pa.array(words, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(distinct.view(np.int64)), pa.array(n)], ["lang", "word", "key", "n"])

    words = chosen.mapInArrow(spell, "lang string, word string, key long, n long")
    return words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()


def _product(a: int, b: Column) -> Column:
    return F.lit(a).cast("decimal(10,0)") * b.cast("decimal(20,0)")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: the counts ``l`` and ``r`` of both parts, and the ``score``."""
    counts = phrases.union(words.select(F.array("key"), "n"))
    size = F.size("words")
    cuts = phrases.select("words", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select(
        "words", "n", "cut",
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_left"), F.slice("words", F.lit(1), F.col("cut")).alias("part")),
            F.struct(F.lit(False).alias("is_left"), F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("part")),
        )),
    )
    side = lambda left: F.max(F.when(F.col("is_left") == left, F.col("part_n")))
    both = (
        parts.join(counts.select(F.col("words").alias("part"), F.col("n").alias("part_n")), "part")
        .groupBy("words", "n", "cut")
        .agg(side(True).alias("l"), side(False).alias("r"))
        .withColumn("a", _product(SCALE, F.col("n")))
        .withColumn("score", F.expr("a div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    )
    weakest = both.groupBy("words", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    return weakest.select("words", F.col("n").alias("a"), "weakest.l", "weakest.r", "weakest.score")


def _subsumed(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the largest of their counts."""
    longer = phrases.where(F.size("words") > 2)
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inside = F.flatten(F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: F.slice("words", at, n))))
    return longer.select(F.explode(inside).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longest"))


def mine_phrases(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The best phrases of two to four words of each language.

    Words are parted by spaces and tabs and no phrase crosses punctuation or a
    line break; A-Z count as a-z. A phrase occurs at least ``min_count``
    times, and its score is SCALE times its count over the counts of the two
    parts of its weakest cut. Phrases that mostly stand inside one longer
    phrase are left out.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, its count ``a``,
    ``l`` and ``r`` of the parts, ``n`` (all words of the language) and
    ``score``. Ties go to the larger count, then by the alphabet. Null and
    empty texts have no words, repeated rows count each, and other columns
    are ignored. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    chosen = docs.select(F.xxhash64(lang).alias("lang_key"), F.col(text_col).cast("string").alias("text"), lang.alias("lang"))
    often = _often(chosen.mapInArrow(_count_words, "key long, n long"), min_count)
    known_words = docs.sparkSession.sparkContext.broadcast(key_filter(often))
    words = _spelt(chosen, known_words, min_count)
    phrases = _frequent(chosen, known_words, min_count)
    totals = often.select(F.col("key").alias("lang_key"), F.col("n"))
    stand_alone = F.col("longest").isNull() | (_product(100, F.col("longest")) < _product(SUBSUMED, F.col("a")))
    order = [F.desc("score"), F.desc("a")]
    best = (
        _scored(phrases, words)
        .join(_subsumed(phrases), "words", "left")
        .where(stand_alone)
        .join(words.select("lang", F.col("key").alias("first_key")), F.col("words")[0] == F.col("first_key"))
        .withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("place") <= top)
        .select("lang", "words", "a", "l", "r", "score")
    )
    spelt = (
        best.select("words", F.posexplode("words").alias("at", "key"))
        .join(words.select("key", "word"), "key")
        .groupBy("words")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    )
    ranked = Window.partitionBy("lang").orderBy(*order, "phrase")
    return (
        best.join(spelt, "words")
        .withColumn("rank", F.row_number().over(ranked).cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, F.xxhash64("lang") == F.col("lang_key"))
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
