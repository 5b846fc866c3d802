"""Quality rules: how much of a text repeats itself.

Equal runs of words and equal lines are found by rolling hashes, and the
characters that they cover are measured against the characters of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedkeep.llm import texts
from feedkeep.llm.texts import SPACED_WORD, SpanHash

#: Lengths, in words, of the runs whose repetition is measured; the shortest first.
RUN_LENGTHS = (5, 7, 10)
#: Largest share of a text's word characters inside runs of one length, or inside lines, that occurred before in it.
MAX_REPEATED_SHARE = 0.20
#: Most symbol characters for each word.
MAX_SYMBOLS = 0.1
#: Fewest words of a text worth keeping.
MIN_WORDS = 50
#: Largest percentage of words inside repeated runs of three words.
MAX_REPEAT_WORDS = 50

SYMBOLS = texts.byte_table(b"#*$%&|<>")
NEWLINE = 10

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, run_share double, line_share double"
)
_TYPES = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2


def _measure_chunk(chunk: texts.Chunk) -> list[np.ndarray]:
    data, bounds = chunk.data, chunk.bounds
    found = texts.words(chunk, SPACED_WORD)
    hashes = SpanHash(texts.BYTE_VALUES[data])
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    of_word = characters[found.ends] - characters[found.starts]
    n_words, word_chars = np.diff(found.bounds), texts.totals(of_word, found.bounds)

    # Lines: between a text's start, its newlines and its end.
    breaks = np.flatnonzero(data == NEWLINE)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    line_owner = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds[1:], breaks, "right")])
    line_owner.sort()
    first_word = np.searchsorted(found.starts, line_starts)
    last_word = np.searchsorted(found.starts, line_ends)
    full = last_word > first_word
    line_owner, first_word, last_word = line_owner[full], first_word[full], last_word[full]
    line_keys = texts.mix(hashes.of(line_starts[full], line_ends[full]) + line_owner.astype(np.uint64))
    _, dup_line = texts.repeats(line_keys)
    n_dup_lines = np.bincount(line_owner[dup_line], minlength=len(n_words))
    in_line = texts.covered(first_word[dup_line], last_word[dup_line], len(found.starts))

    # Runs of words: a repeated run of n words begins with a repeated run of three.
    runs = SpanHash(hashes.of(found.starts, found.ends))
    owner = texts.owner(found.bounds).astype(np.uint64)
    starts = texts.run_starts(found.bounds, 3)
    repeated, _ = texts.repeats(texts.mix(runs.of(starts, starts + 3) + owner[starts]))
    starts = starts[repeated]
    n_repeat_words = texts.totals(texts.covered(starts, starts + 3, len(found.starts)), found.bounds)
    ends = np.repeat(found.bounds[1:], n_words)
    chars = np.maximum(word_chars, 1)
    run_share = np.zeros(len(n_words))
    for n in RUN_LENGTHS:
        starts = starts[starts + n <= ends[starts]]
        repeated, later = texts.repeats(texts.mix(runs.of(starts, starts + n) + owner[starts]))
        inside = texts.covered(starts[later], starts[later] + n, len(found.starts))
        run_share = np.maximum(run_share, texts.totals(of_word * inside, found.bounds) / chars)
        starts = starts[repeated]
    line_share = texts.totals(of_word * in_line, found.bounds) / chars
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_WORDS * n_words)
    n_symbols = texts.totals(SYMBOLS[data], bounds)
    kept = ~failed & (np.maximum(run_share, line_share) <= MAX_REPEATED_SHARE) & (n_symbols <= MAX_SYMBOLS * n_words)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed, kept, run_share, line_share]


def measure(column: pa.Array) -> list[pa.Array]:
    """The columns of SCHEMA for each text of an Arrow column."""
    parts = [_measure_chunk(chunk) for chunk in texts.chunks(column)]
    return [pa.array(np.concatenate([p[i] for p in parts]) if parts else [], kind) for i, kind in enumerate(_TYPES)]


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the measures and verdict of SCHEMA.

    A null text has no words and fails, as an empty one does. Repeated rows
    are judged each on its own; an id may be null. Other columns are ignored.

    ``run_share`` is the largest share of word characters inside repeated
    runs over RUN_LENGTHS, ``line_share`` that inside
    repeated lines; in both, the first occurrence does not count.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *measure(batch.column(1))], names)

    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    names = [id_col, *(part.split()[0] for part in SCHEMA.split(", "))]
    return chosen.mapInArrow(judge, f"`{id_col}` {kind}, {SCHEMA}")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns, whatever their names.

    Null and empty texts go. Repeated rows are judged each on its own.
    """
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(measure(batch.column(at))[6])

    return docs.mapInArrow(keep, docs.schema)
