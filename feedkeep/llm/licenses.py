"""License scans by diagonal voting.

Every pair of neighbouring words in a text is joined with the places where
the pair stands in known license wordings. Pairs of one quotation lie on one
diagonal: their places in text and wording differ by the same offset. Pairs
only vote for a span. It is then verified by the words that they show to be
equal along its diagonals, several where words were added or left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeep.llm import texts
from feedkeep.llm.texts import PLAIN_WORD

#: Phrases that name a license, to be found word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that license texts and headers use, found also with small changes.
NOTICES = {
    "licensed under the apache license version 2.0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4.0": "cc-by-nc",
    "licensed under cc by sa 4.0": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}
#: Offsets that may lie between neighbouring diagonals of one span.
MAX_SHIFT = 3
#: Part of a notice's words that a span must hold. Its numbers, and the words by which it differs from a like notice, must be among them.
MIN_SHARE = 0.8
#: Template places up to which the table is sent to every task instead of being shuffled.
MAX_BROADCAST = 100_000


def _pairs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of texts: number of the first, bounds of their words, and the hash of each word and its next."""
    for chunk in texts.chunks(column):
        found = texts.words(chunk, PLAIN_WORD)
        words = texts.word_hashes(chunk, found, lower=True)
        after = np.append(words[1:], np.uint64(0)) if len(words) else words
        yield chunk.first, found.bounds, texts.mix(words * np.uint64(3) + after).view(np.int64)


def telling_words(notices: list[list[str]]) -> list[list[int]]:
    """For each notice, the places of its numbers and of the words that tell it from others of the same length."""
    out = []
    for own in notices:
        places = {at for at, word in enumerate(own) if word.isdigit()}
        for other in notices:
            differ = [at for at, (a, b) in enumerate(zip(own, other)) if a != b]
            if len(own) == len(other) and len(differ) <= (1 - MIN_SHARE) * len(own):
                places.update(differ)
        out.append(sorted(places))
    return out


def _templates(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = []
    told = dict(zip(notices, telling_words([re.findall(r"[^\W_]+", wording.lower()) for wording in notices])))
    for exact, wordings in ((True, phrases), (False, notices)):
        for wording, label in wordings.items():
            ((_, bounds, pairs),) = _pairs(pa.array([wording]))
            n = int(bounds[1])
            if n < 2:
                raise ValueError(f"a wording needs two words or more: {wording!r}")
            telling = list(range(n)) if exact else told[wording]
            rows += [(int(pairs[at]), f"{exact}:{wording}", at, n, label, exact, telling) for at in range(n - 1)]
    columns = "pair long, wording string, at int, size int, label string, exact boolean, telling array<int>"
    made = docs.sparkSession.createDataFrame(rows, columns)
    return F.broadcast(made) if len(rows) <= MAX_BROADCAST else made


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """One row per document with the licenses that it names or quotes.

    Returns the id, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (the smallest and largest start of a
    place, null without one), ``base_labels`` and ``labels`` (distinct,
    sorted, comma-joined; the second also has those of the notices) and
    ``score``, the largest part of any wording's words found. Null and empty texts
    have no words and no labels. Repeated rows give repeated rows; other
    columns are ignored.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, found in _pairs(batch.column(2)):
                # The last word's entry pairs it with another text and is left out.
                n = np.diff(bounds)
                inside = np.ones(len(found), bool)
                inside[bounds[1:][n > 0] - 1] = False
                offsets = np.append(0, np.cumsum(np.maximum(n - 1, 0))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[inside]))
                rows = [batch.column(i).slice(first, len(n)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(n, pa.int64()), lists], ["doc", "row", "n_words", "pairs"])

    chosen = docs.select(
        F.col(id_col).alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text_col).cast("string").alias("text")
    )
    kind = chosen.schema["doc"].dataType.simpleString()
    paired = chosen.mapInArrow(pairs, f"doc {kind}, row long, n_words long, pairs array<long>")
    # Every text has one row more, which keeps it in the result when no pair meets a wording.
    listed = F.concat(F.array(F.lit(None).cast("long")), "pairs")
    votes = (
        paired.select("doc", "row", "n_words", F.posexplode(listed).alias("place", "pair"))
        .join(_templates(docs, phrases, notices), "pair", "left")
        .where("pair is null or at is not null")
        .groupBy("doc", "row", "n_words", "wording", "size", "telling", "label", "exact", (F.col("place") - 1 - F.col("at")).alias("offset"))
        .agg(F.collect_set("at").alias("at"))
    )
    by_offset = Window.partitionBy("row", "wording").orderBy("offset")
    apart = F.coalesce(F.col("exact") | (F.col("offset") - F.lag("offset").over(by_offset) > MAX_SHIFT), F.lit(True))
    starts = F.flatten(F.collect_list("at"))
    equal = F.array_distinct(F.concat(starts, F.transform(starts, lambda at: at + 1)))
    spans = (
        votes.withColumn("span", F.sum(apart.cast("int")).over(by_offset))
        .groupBy("doc", "row", "n_words", "wording", "size", "telling", "label", "exact", "span")
        .agg(F.min("offset").alias("offset"), F.size(F.array_distinct(starts)).alias("n_pairs"), equal.alias("equal"))
        .withColumn("share", F.size("equal") / F.col("size"))
    )
    base = F.col("exact") & (F.col("n_pairs") == F.col("size") - 1)
    verified = (F.col("share") >= MIN_SHARE) & (F.size(F.array_except("telling", "equal")) == 0)
    quoted = base | (~F.col("exact") & verified)
    names = lambda kept: F.array_join(F.sort_array(F.collect_set(F.when(kept, F.col("label")))), ",")
    return (
        spans.groupBy("doc", "row", "n_words")
        .agg(
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("offset"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("offset"))).cast("long").alias("last_word"),
            names(base).alias("base_labels"),
            names(quoted).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
        .withColumnRenamed("doc", id_col)
    )
