"""Suffix-array deduplication of passages.

A passage of a given length that occurs twice has the same anchor in both
places: the short run of bytes in it whose hash is smallest. Only suffixes
that begin at anchors found more than once are sorted, group by group. The
sort is deep-shallow: multikey quicksort over a few bytes, then blind tries
for suffixes that share a long prefix. Neighbours in that order, together
with the bytes before the anchors, tell which passages are repeated.

Passages can also be told by their words. Only those that begin with a
repeated string of bytes can be repeated; their hashes then decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.llm import texts
from feedkeep.llm.filters import key_filter
from feedkeep.llm.frames import free_name, row_key
from feedkeep.llm.texts import BYTE_VALUES, SpanHash
from feedkeep.session import shared_dir

#: Bytes of a passage, if no other length is asked for.
LENGTH = 400
#: Bytes of an anchor, at most a third of the passage.
ANCHOR = 64
#: Bytes that quicksort compares beyond the anchor before tries take over.
SHALLOW = 16
#: Suffixes with one anchor that are sorted together; more are dealt into several groups.
GROUP = 4096
#: Suffixes that a task holds at a time, besides the rest of a group.
BATCH = 20_000

_PLACE_BITS = np.uint64(30)


def anchor_size(length: int) -> int:
    """Bytes of the anchors of passages of ``length`` bytes."""
    return max(1, min(ANCHOR, length // 3))


def choices(length: int) -> int:
    """Anchors that a passage of ``length`` bytes has to choose from."""
    return length - anchor_size(length) + 1


def anchors(chunk: texts.Chunk, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of passages that share an anchor: text number, anchor's key, its place, first and last start in the text."""
    n, size, n_choices = len(chunk.data), anchor_size(length), choices(length)
    starts = texts.run_starts(chunk.bounds, length)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(n - size + 1)
    hashes = SpanHash(BYTE_VALUES[chunk.data]).of(at, at + size)
    # The hash decides, and the place among equal hashes: the leftmost wins in every copy.
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    blocks = -(-len(ranked) // n_choices)
    padded = np.full(blocks * n_choices, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    square = padded.reshape(blocks, n_choices)
    forward = np.minimum.accumulate(square, axis=1).ravel()
    backward = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[starts], forward[starts + n_choices - 1])
    anchor = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    text = np.searchsorted(chunk.bounds, starts[first], "right") - 1
    begin = chunk.bounds[text]
    place = anchor[first]
    return text, hashes[place].view(np.int64), place - begin, starts[first] - begin, starts[last] - begin


def _blind_trie(suffixes: list[bytes], items: list[int], length: int) -> list[int]:
    """Order suffixes by a trie that stores only where they branch.

    An inner node is [depth, children by next byte], a leaf the list of its
    equal suffixes. A new suffix follows the branches to any leaf; comparing
    with that one leaf shows where it must branch off.
    """
    numbers = {}

    def shared(a: int, b: int) -> int:
        x, y = suffixes[a], suffixes[b]
        for item in (a, b):
            if item not in numbers:
                numbers[item] = int.from_bytes(suffixes[item].ljust(length, b"\0"), "big")
        differ = (numbers[a] ^ numbers[b]).bit_length()
        return min(length - (differ + 7) // 8, len(x), len(y))

    def branch(item: int, depth: int) -> int:
        return suffixes[item][depth] if depth < len(suffixes[item]) else -1

    root: tuple | list = [items[0]]
    for item in items[1:]:
        node = root
        while isinstance(node, tuple):
            node = node[1].get(branch(item, node[0])) or next(iter(node[1].values()))
        depth = shared(item, node[0])
        if depth == len(suffixes[item]) == len(suffixes[node[0]]):
            node.append(item)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][branch(item, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][branch(item, depth)] = [item]
            continue
        any_leaf = node
        while isinstance(any_leaf, tuple):
            any_leaf = next(iter(any_leaf[1].values()))
        split = (depth, {branch(any_leaf[0], depth): node, branch(item, depth): [item]})
        if above is None:
            root = split
        else:
            above[1][branch(item, above[0])] = split
    ordered, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][key] for key in sorted(node[1], reverse=True)]
        else:
            ordered += node
    return ordered


def deep_shallow(suffixes: list[bytes], items: list[int], length: int = LENGTH) -> list[int]:
    """The items in the order of their suffixes, which have ``length`` bytes at most and agree in their anchor."""
    ordered: list[int] = []
    anchor = anchor_size(length)
    stack = [(items, anchor)]
    while stack:
        items, depth = stack.pop()
        if len(items) == 1:
            ordered += items
        elif depth >= anchor + SHALLOW:
            ordered += _blind_trie(suffixes, items, length)
        else:
            pivot = suffixes[items[len(items) // 2]][depth : depth + 8]
            parts: tuple[list[int], ...] = ([], [], [])
            for item in items:
                key = suffixes[item][depth : depth + 8]
                parts[(key >= pivot) + (key > pivot)].append(item)
            same = depth + 8 if len(pivot) == 8 else anchor + SHALLOW
            stack += [(part, at) for part, at in zip(parts[::-1], (depth, same, depth)) if part]
    return ordered


def repeated_passages(groups: np.ndarray, pieces: list[bytes], before: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which passages of each piece occur in another piece of its group.

    A piece holds the passages around one anchor, which stands after
    ``before`` bytes; equal groups stand together. Row i, column d of the
    result is about the passage that begins d bytes before the anchor.
    """
    n, n_choices = len(pieces), choices(length)
    suffixes = [piece[at:] for piece, at in zip(pieces, before.tolist())]
    cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    order: list[int] = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), n]):
        order += deep_shallow(suffixes, list(range(a, b)), length)
    # Bytes that each suffix shares with the one before it in the order.
    common = np.zeros(n, np.int64)
    sizes = np.array([len(s) for s in suffixes])
    order_ = np.array(order)
    for at in range(0, n, 2048):
        rows = order[max(at - 1, 0) : at + 2048]
        table = np.frombuffer(b"".join(suffixes[i].ljust(length, b"\0") for i in rows), np.uint8).reshape(len(rows), length)
        differ = table[1:] != table[:-1]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
        ids = np.array(rows)
        common[max(at, 1) : at + 2048] = np.minimum(shared, np.minimum(sizes[ids[1:]], sizes[ids[:-1]]))
    common[cuts] = -1  # a group keeps its place in the order
    lefts = np.zeros((n_choices, n), np.uint8)
    for column, i in enumerate(order):
        left = pieces[i][: before[i]][::-1]
        lefts[: len(left), column] = np.frombuffer(left, np.uint8)
    found = np.zeros((n, n_choices), bool)
    hashes = np.zeros(n, np.uint64)
    ranked_before, needed = before[order_], length - sizes[order_]
    for d in range(n_choices):
        if d:
            hashes = texts.mix(hashes + BYTE_VALUES[lefts[d - 1]])
        here = np.flatnonzero((ranked_before >= d) & (needed <= d))
        cluster = np.cumsum(common < length - d).astype(np.uint64)
        keys = texts.mix(hashes[here] + texts.mix(cluster[here]))
        by_key = np.argsort(keys)
        same = np.diff(keys[by_key]) == 0
        twice = np.zeros(len(here), bool)
        twice[1:] |= same
        twice[:-1] |= same
        found[order_[here[by_key[twice]]], d] = True
    return found


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int, known: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts, or those that pass the filter."""
    for batch in batches:
        for chunk in texts.chunks(batch.column(1)):
            text, *columns = anchors(chunk, length)
            if known:
                likely = known.value.passes(columns[0])
                text, columns = text[likely], [column[likely] for column in columns]
            rows = batch.column(0).take(pa.array(chunk.first + text))
            yield pa.RecordBatch.from_arrays([rows, *map(pa.array, columns)], ["row", "key", "anchor", "first", "last"])


def _word_passages(text: bytes, n_words: int, found: list, length: int) -> tuple[np.ndarray, ...]:
    """First byte, end and hash of each run of ``n_words`` words in which all passages have repeated anchors."""
    chunk = texts.Chunk(0, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    words = texts.words(chunk, texts.SPACED_WORD)
    starts, ends = words.starts[: max(len(words.starts) - n_words + 1, 0)], words.ends[n_words - 1 :]
    first, last = (np.array([part[c] for part in found], np.int64) for c in ("first", "last"))
    gaps = np.append(0, np.cumsum(~texts.covered(first, last + 1, len(text))))
    whole = gaps[ends - length + 1] == gaps[starts]
    starts, ends = starts[whole], ends[whole]
    return starts, ends, SpanHash(BYTE_VALUES[chunk.data]).of(starts, ends).view(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch], length: int, n_words: int) -> Iterator[pa.RecordBatch]:
    """Cut the bytes around repeated anchors out of the texts.

    Equal pieces of a batch are repeated throughout: one goes on, as others
    may repeat parts of it, and the rest need no bytes. With ``n_words``, the
    runs of so many words that begin in a piece's passages go with it.
    """
    for batch in batches:
        seen: dict[tuple[int, bytes], int] = {}
        out: list[list] = []
        for row, text, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
            runs = _word_passages(text, n_words, found, length) if n_words else (np.zeros(0, np.int64),) * 3
            for part in found:
                inside = slice(*np.searchsorted(runs[0], (part["first"], part["last"] + 1)))
                words = [column[inside] for column in runs]
                if n_words and not len(words[0]):
                    continue
                piece = text[part["first"] : part["last"] + length]
                group = part["key"] + 0x9E3779B9 * (row % part["groups"])
                group = (group + (1 << 63)) % (1 << 64) - (1 << 63)
                before = part["anchor"] - part["first"]
                known = seen.setdefault((group, piece), len(out))
                if known < len(out):
                    out[known][6] = True
                    out.append([row, row ^ part["first"], part["first"], part["last"], before, None, True, False, *words])
                else:
                    out.append([row, group, part["first"], part["last"], before, piece, False, part["groups"] > 1, *words])
        for at in range(0, len(out), BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at : at + BATCH]), _PIECE.types)], schema=_PIECE)


_RANGES = pa.list_(pa.int64())
_PIECE = pa.schema(
    [("row", pa.int64()), ("group", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("before", pa.int64())]
    + [("piece", pa.binary()), ("known", pa.bool_()), ("dealt", pa.bool_())]
    + [("word_from", _RANGES), ("word_to", _RANGES), ("word_keys", _RANGES)]
)


def _judge(batches: Iterator[pa.RecordBatch], length: int, n_words: int) -> Iterator[pa.RecordBatch]:
    """Sort the pieces of whole groups and list the repeated passages; the input is in order of groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BATCH:
            table = pa.Table.from_batches(held)
            groups = table["group"].to_numpy()
            whole = int(np.searchsorted(groups, groups[-1]))
            if whole:
                yield _judged(table.slice(0, whole), length, n_words)
                held = table.slice(whole).to_batches()
    if held:
        yield _judged(pa.Table.from_batches(held), length, n_words)


def _open_passages(pieces: list, first: np.ndarray, before: np.ndarray, exists: np.ndarray, found: np.ndarray, length: int) -> list[list]:
    """Start, end and hash of each piece's passages that other groups of its anchor may repeat.

    Those repeated in their own group are settled; one of each stands for its copies.
    """
    out: list[list] = [[[] for _ in pieces] for _ in range(3)]
    stands: set[int] = set()
    for i in np.flatnonzero(exists.any(axis=1)):
        if pieces[i] is None:
            continue
        starts = before[i] - np.flatnonzero(exists[i])
        keys = SpanHash(BYTE_VALUES[np.frombuffer(pieces[i], np.uint8)]).of(starts, starts + length).view(np.int64)
        settled = found[i, exists[i]]
        new = set(keys[settled].tolist()) - stands
        stands |= new
        wanted = ~settled | np.isin(keys, list(new))
        out[0][i], out[1][i], out[2][i] = starts[wanted] + first[i], starts[wanted] + first[i] + length, keys[wanted]
    return out


def _open_words(table: pa.Table, place: np.ndarray, maybe: np.ndarray) -> list[list]:
    """Start, end and hash of each piece's runs of words whose first bytes may be repeated.

    ``place`` is where each piece's anchor begins in its text.
    """
    out: list[list] = [[], [], []]
    for i, runs in enumerate(zip(*(table[c].to_pylist() for c in ("word_from", "word_to", "word_keys")))):
        wanted = maybe[i, place[i] - np.array(runs[0], np.int64)]
        for column, values in zip(out, runs):
            column.append(np.array(values, np.int64)[wanted])
    return out


def _judged(table: pa.Table, length: int, n_words: int) -> pa.RecordBatch:
    n_choices = choices(length)
    first, last, before, groups = (table[c].to_numpy() for c in ("first", "last", "before", "group"))
    known, dealt = table["known"].to_numpy(), table["dealt"].to_numpy()
    pieces = table["piece"].to_pylist()
    found = np.zeros((len(known), n_choices), bool)
    with_bytes = np.flatnonzero([piece is not None for piece in pieces])
    own = groups[with_bytes]
    again = np.zeros(len(own) + 1, bool)
    again[1:-1] = own[1:] == own[:-1]
    many = with_bytes[again[:-1] | again[1:]] if len(own) else own
    if len(many):
        found[many] = repeated_passages(groups[many], [pieces[i] for i in many], before[many], length)
    d = np.arange(n_choices)
    exists = (d <= before[:, None]) & (d >= (before - last + first)[:, None])
    found |= known[:, None]
    found &= exists
    if n_words:
        open_ = _open_words(table, first + before, found | exists & dealt[:, None])
        found[:] = False  # the words decide
    else:
        open_ = _open_passages(pieces, first, before, exists & dealt[:, None], found, length)
    edges = np.diff(np.pad(found[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    # Column c of the turned table is the passage that begins n_choices - 1 - c bytes before the anchor.
    shift = (first + before - n_choices + 1)[row]
    offsets = np.searchsorted(row, np.arange(len(known) + 1)).astype(np.int32)
    ranges = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values + shift)) for values in (start, end + length - 1)]
    columns = [pa.array(table["row"].to_numpy()), *ranges, *(pa.array(x, _RANGES) for x in open_)]
    return pa.RecordBatch.from_arrays(columns, ["row", "from", "to", "open_from", "open_to", "open_keys"])


def repeated_ranges(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, n_words: int | None = None
) -> DataFrame:
    """For each row with repeated passages, its key ``row`` and ``ranges`` of bytes {from, to} that they cover.

    A passage has ``length`` bytes or, if given, ``n_words`` whole words
    between white space, with the same white space among them.
    """
    if n_words:
        length = 2 * n_words - 1  # so many words have no fewer bytes
    runs = n_words or 0
    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"))
    found = keyed.mapInArrow(lambda batches: _anchor_rows(batches, length), "row long, key long, anchor long, first long, last long")
    repeated = found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = repeated.select("key", F.ceil(F.col("n") / GROUP).alias("groups"))
    shared_dir(docs.sparkSession)
    if n_words:  # short passages have many anchors
        repeated = repeated.checkpoint()
        known = docs.sparkSession.sparkContext.broadcast(key_filter(repeated))
        found = keyed.mapInArrow(lambda batches: _anchor_rows(batches, length, known), found.schema)
    parts = (
        found.join(repeated, "key")
        .groupBy("row")
        .agg(F.collect_list(F.struct("key", "anchor", "first", "last", "groups")).alias("parts"))
    )
    pieces = keyed.join(parts, "row").mapInArrow(
        lambda batches: _pieces(batches, length, runs),
        "row long, `group` long, first long, last long, before long, piece binary, known boolean, dealt boolean, "
        "word_from array<long>, word_to array<long>, word_keys array<long>",
    )
    judged = (
        pieces.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            lambda batches: _judge(batches, length, runs),
            "row long, `from` array<long>, `to` array<long>, open_from array<long>, open_to array<long>, open_keys array<long>",
        )
        .where("size(`from`) + size(open_from) > 0")
        .checkpoint()
    )
    settled = judged.select("row", F.inline(F.arrays_zip("from", "to")))
    # What is not settled within a group is compared with all others by hash: groups of one anchor dealt apart, and runs of words.
    still = judged.select("row", F.inline(F.arrays_zip(F.col("open_from").alias("from"), F.col("open_to").alias("to"), F.col("open_keys").alias("key"))))
    twice = still.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    late = still.join(twice, "key").select("row", "from", "to")
    return settled.union(late).groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))


def _kept(text: bytes, ranges: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text, and which of them stay."""
    data = np.frombuffer(text, np.uint8)
    ends = np.array([(r["from"], r["to"]) for r in ranges or []], np.int64).reshape(-1, 2)
    return data, ~texts.covered(ends[:, 0], ends[:, 1], len(data))


def _with_ranges(docs: DataFrame, id_col: str, text_col: str, length: int = LENGTH, n_words: int | None = None) -> DataFrame:
    """The documents with the ranges of their repeated passages as one more column, the last."""
    key, found = free_name(docs, "_row"), free_name(docs, "_ranges")
    ranges = repeated_ranges(docs, id_col, text_col, length, n_words).withColumnsRenamed({"row": key, "ranges": found})
    return docs.withColumn(key, row_key(id_col, text_col)).join(ranges, key, "left").select(*docs.columns, found)


def passage_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: what is left without the bytes of repeated passages.

    A byte goes if a string of LENGTH bytes around it starts anywhere else
    too, in the same text or another. Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``. A null
    text is empty. Repeated rows repeat each other. Other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, stays = _kept(text or b"", ranges)
                runs = np.diff(stays.astype(np.int8), prepend=1) == -1
                rows.append((len(data), int((~stays).sum()), int(runs.sum()), hashlib.sha256(data[stays]).hexdigest()))
            kinds = [pa.int64()] * 3 + [pa.string()]
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = _with_ranges(docs.select(id_col, text_col), id_col, text_col)
    chosen = found.select(id_col, F.encode(F.col(text_col).cast("string"), "UTF-8").alias(text_col), found.columns[-1])
    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(report, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, n_words: int | None = None
) -> DataFrame:
    """The documents with all their columns, their texts without the repeated passages.

    Passages have ``length`` bytes or, if given, ``n_words`` words. A character
    goes if any of its bytes does. A text may end up empty; null stays null.
    Repeated rows repeat each other. Columns may have any names.
    """
    at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, ranges in zip(batch.column(at).to_pylist(), batch.column(len(docs_names)).to_pylist()):
                if text is not None and ranges:
                    data, stays = _kept(text.encode(), ranges)
                    text = data[stays].tobytes().decode(errors="ignore")
                left.append(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(left, pa.string()) if i == at else batch.column(i) for i in range(len(docs_names))], docs_names
            )

    docs_names = docs.columns
    return _with_ranges(docs, id_col, text_col, length, n_words).mapInArrow(cut, docs.schema)
