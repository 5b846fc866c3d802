"""Packing documents into training sequences of a fixed number of tokens.

Pieces are dealt into groups by hash. In each group best fit, from the largest
piece on, gives a first packing. A local search then goes through the sequences
with room left, the fullest first. It moves a piece in, or exchanges one or two
pieces for a larger one, whichever fills the sequence most; this raises the sum
of squared fills, until the emptiest sequences have nothing left. What is still
far from full meets again in fewer groups, down to a single one.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedkeep.llm.frames import free_name
from feedkeep.session import shared_dir

#: Tokens of a sequence, and the id that ends a document.
ROOM = 4096
END = 1
#: Pieces that are packed together in one task.
GROUP = 1 << 16
#: Times that the search goes through all bins at most.
ROUNDS = 50
#: Words whose ids a task remembers; longer ones than LONG are not kept.
MEMO_SIZE, LONG = 1 << 19, 64
#: The last letter of the Latin blocks whose composed letters no normalisation changes.
LATIN = "\u024f"
#: Bytes that byte-level tokenizers write as other characters than Latin-1 has, as those are invisible.
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers; words are parted by spaces and newlines.

    Made for tokenizers that drop white space and case and work on bytes:
    each word is encoded once, and a text is the ids of its words. Plain Latin
    words go straight to the tokenizer's merges.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.merges = self.tokenizer.model
        sample = "Où is\nthis?"
        if self._whole([sample])[0] != b"".join(map(self._word, sample.split())):
            raise ValueError("the tokenizer must drop white space and case")

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        lower = stem.lower()
        if not lower.isalpha() or max(lower) > LATIN:
            return self._whole([word])[0]
        if lower != word:
            return self[lower] + self[word[len(stem) :]]
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.merges.tokenize(word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._word(word) if word else b""
        if len(word) <= LONG:
            if len(self) >= MEMO_SIZE:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", room: int = ROOM, end: int = END) -> DataFrame:
    """Encode every text and its end; a document longer than a sequence is cut.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit numbers) and their ``ids_crc32``. A null text is empty and has only
    its end. Repeated rows are documents of their own; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    last, most = np.array([end], "<u4").tobytes(), 4 * room

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _word_ids(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                whole = [own.of(text.as_py()) + last for text in part.column(1)]
                cuts = [(row, at) for row, ids in enumerate(whole) for at in range(0, len(ids), most)]
                ids = [whole[row][at : at + most] for row, at in cuts]
                numbers = [[at // most for _, at in cuts], [at // 4 for _, at in cuts], [len(x) // 4 for x in ids]]
                columns = [part.column(0).take(pa.array([row for row, _ in cuts]))]
                columns += [pa.array(x, kind) for x, kind in zip(numbers, (pa.int32(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary()), pa.array(map(zlib.crc32, ids), pa.int64())], names)
        own.clear()  # the worker may live on with other work

    names = ["id", "piece", "start", "length", "ids", "ids_crc32"]
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    made = chosen.mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids binary, ids_crc32 long")
    return made.withColumnRenamed("id", id_col)


class _BySize:
    """Things filed under a size, with a bit for each size in use."""

    def __init__(self, room: int):
        self.filed: list[list[int]] = [[] for _ in range(room + 1)]
        self.used = 0

    def add(self, size: int, thing: int) -> None:
        self.filed[size].append(thing)
        self.used |= 1 << size

    def take(self, size: int) -> int:
        thing = self.filed[size].pop()
        if not self.filed[size]:
            self.used ^= 1 << size
        return thing

    def least(self, size: int) -> int:
        """The smallest size in use from ``size`` on, or -1."""
        above = self.used >> size
        return size + (above & -above).bit_length() - 1 if above else -1

    def most(self, size: int, valid: Callable[[int], bool]) -> int:
        """The largest size up to ``size`` under which something valid is filed, or -1."""
        while True:
            found = (self.used & ((2 << size) - 1)).bit_length() - 1
            if found < 0 or valid(self.filed[found][-1]):
                return found
            self.take(found)


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Put each piece, the largest first, where the least room is left that holds it."""
    bins: list[list[int]] = []
    spare = _BySize(room)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        left = spare.least(sizes[item])
        if left < 0:
            bins.append([item])
            left, place = room, len(bins) - 1
        else:
            place = spare.take(left)
            bins[place].append(item)
        if left > sizes[item]:
            spare.add(left - sizes[item], place)
    return bins


def _given(items: list[int], sizes: list[int]) -> dict[int, tuple[int, ...]]:
    """What a bin can give for a larger piece: nothing, one piece or two, by their size."""
    two_of_each: dict[int, list[int]] = {}
    for item in items:
        same = two_of_each.setdefault(sizes[item], [])
        if len(same) < 2:
            same.append(item)
    few = [item for same in two_of_each.values() for item in same]
    pairs = {sizes[a] + sizes[b]: (a, b) for a, b in combinations(few, 2)}
    return pairs | {sizes[a]: (a,) for a in few} | {0: ()}


def search(bins: list[list[int]], sizes: list[int], room: int) -> list[list[int]]:
    """Fill bins from emptier ones, by moves and exchanges, until none is to spare or nothing fits better."""
    fewest, rounds, changed = -(-sum(sizes) // room), 0, True
    while len(bins) > fewest and changed and rounds < ROUNDS:
        rounds, changed = rounds + 1, False
        fills = [sum(map(sizes.__getitem__, items)) for items in bins]
        where, closed, pieces = {}, [fill == room for fill in fills], _BySize(room)
        for place, items in enumerate(bins):
            if not closed[place]:
                for item in items:
                    where[item] = place
                    pieces.add(sizes[item], item)
        in_reach = lambda item: not closed[where[item]]
        for place in sorted((p for p, full in enumerate(closed) if not full), key=lambda p: -fills[p]):
            closed[place] = True
            while (gap := room - fills[place]) and bins[place]:
                best, choice = 0, None
                for size, items in _given(bins[place], sizes).items():
                    found = pieces.most(min(size + gap, room), in_reach)
                    if found - size > best:
                        best, choice = found - size, (found, items)
                        if best == gap:
                            break
                if choice is None:
                    break
                changed = True
                item = pieces.take(choice[0])
                other = where[item]
                bins[other].remove(item)
                bins[place].append(item)
                where[item] = place
                for given in choice[1]:
                    bins[place].remove(given)
                    bins[other].append(given)
                    where[given] = other
                    pieces.add(sizes[given], given)
                fills[place] += best
                fills[other] -= best
        bins = [items for items in bins if items]
    return bins


def _pack_group(table: pa.Table, room: int, last: bool, first_id: int) -> pa.Table:
    """Pack one group; unless it is the last, its emptiest sequences stay open."""
    sizes = table["size"].to_pylist()
    bins = search(best_fit(sizes, room), sizes, room)
    bins.sort(key=lambda items: sum(map(sizes.__getitem__, items)))
    stay_open = 0
    if not last:
        held = np.cumsum([len(items) for items in bins])
        full = sum(sum(map(sizes.__getitem__, items)) == room for items in bins)
        stay_open = min(max(int(np.searchsorted(held, len(sizes) // 4, "right")), 1), len(bins) - full)
    order = np.array([item for items in bins for item in items])
    place = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
    ordered = np.array(sizes)[order]
    ends = np.cumsum(ordered)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    offset = ends - ordered - (ends - ordered)[first][place]
    return pa.table(
        {"key": table["key"].take(pa.array(order)), "size": ordered, "sequence_id": place + first_id, "offset": offset, "open": place < stay_open}
    )


def _packer(room: int, last: bool, first_id: int):
    return lambda group, table: _pack_group(table, room, last, first_id + (group[0].as_py() << 20))


def pack(pieces: DataFrame, size_col: str = "length", room: int = ROOM) -> DataFrame:
    """Give every piece a sequence and its place there; nothing is cut or dropped.

    Returns all columns with ``sequence_id`` and ``offset``, both long. Sizes
    lie between 1 and ``room``. Repeated rows are pieces of their own. An
    empty table gives no rows.
    """
    shared_dir(pieces.sparkSession)
    key = free_name(pieces, "key")
    pieces = pieces.withColumn(key, F.monotonically_increasing_id()).checkpoint()  # the keys must not change
    left = pieces.select(F.col(key).alias("key"), F.col(size_col).cast("long").alias("size"))
    packed, level = None, 0
    while packed is None or n_groups > 1:
        n_groups = max(-(-left.count() // GROUP), 1)
        found = (
            left.withColumn("group", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(n_groups)))
            .groupBy("group")
            .applyInArrow(_packer(room, n_groups == 1, level << 56), "key long, size long, sequence_id long, offset long, open boolean")
            .checkpoint()
        )
        done = found.where("not open").select(F.col("key").alias(key), "sequence_id", "offset")
        packed = done if packed is None else packed.union(done)
        left, level = found.where("open").select("key", "size"), level + 1
    return pieces.join(packed, key).drop(key)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and ``ids``, those of its pieces one after the other."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # of one sequence, so few and short
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
