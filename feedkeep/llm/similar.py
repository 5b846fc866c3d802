"""Near duplicates: a Jaccard join on runs of words with Bayesian pruning.

Texts whose MinHash values agree over a band become candidates. Two
candidates are compared a few values at a time; as soon as it is improbable
that they reach the threshold the pair is dropped, and the rest is verified
on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.llm import texts
from feedkeep.llm.components import components
from feedkeep.llm.frames import free_name, row_key
from feedkeep.llm.texts import SPACED_WORD, SpanHash

#: Words of a shingle, and the similarity from which two texts are linked.
SHINGLE = 5
THRESHOLD = 0.8
#: A pair at the threshold shares no band with a probability of about 3 in a million.
BANDS, ROWS = 32, 5
N_HASHES = BANDS * ROWS
#: MinHash values compared at a time, and the posterior probability under which a pair is dropped.
STEP = 32
TOLERANCE = 1e-6
#: Sets of one group that are compared in one task; larger groups are cut into blocks, and blocks compared two by two.
BLOCK = 2048
#: About so many sets of a group are compared with all of its blocks at once.
PIVOTS = 32

_SEEDS = texts.mix(np.arange(1, 2 * N_HASHES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, N_HASHES)


def _least_matches() -> np.ndarray:
    """Matches among the first STEP, 2 * STEP.. values below which a pair is dropped, from a uniform prior."""
    x = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(STEP, N_HASHES + 1, STEP):
        matches = np.arange(n + 1)[:, None]
        density = matches * np.log(x) + (n - matches) * np.log1p(-x)
        density = np.exp(density - density.max(axis=1, keepdims=True))
        reached = density[:, x >= THRESHOLD].sum(axis=1) / density.sum(axis=1)
        least.append(int(np.argmax(reached >= TOLERANCE)))
    return np.array(least)


LEAST_MATCHES = _least_matches()


def _shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of words; a shorter text is one run."""
    for chunk in texts.chunks(column):
        found = texts.words(chunk, SPACED_WORD)
        runs = SpanHash(texts.word_hashes(chunk, found))
        for a, b in zip(found.bounds, found.bounds[1:]):
            starts = np.arange(a, max(b - SHINGLE, a) + 1) if b > a else np.arange(0)
            yield np.unique(runs.of(starts, np.minimum(starts + SHINGLE, b)))


def _minhash(shingles: list[np.ndarray]) -> np.ndarray:
    """A row of N_HASHES values for each set; an empty one has the largest value throughout."""
    sizes = np.array([len(s) for s in shingles])
    out = np.full((len(shingles), N_HASHES), 0xFFFFFFFF, np.uint32)
    if sizes.any():
        values = (np.concatenate(shingles) >> np.uint64(32)).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        for k in range(N_HASHES):
            out[sizes > 0, k] = np.minimum.reduceat(values * (_SEEDS[0, k] | np.uint32(1)) + _SEEDS[1, k], starts)
    return out


def _set_keys(shingles: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for each set, equal for equal sets."""
    return texts.mix(np.array([texts.mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in shingles], np.uint64))


def _bands(signatures: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for row in range(ROWS):
        keys = texts.mix(keys * np.uint64(31) + signatures[:, row::ROWS])
    return keys


def _in_parts(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _in_parts(batch):
            sets = list(_shingles(part.column(1)))
            bands = _bands(_minhash(sets)).view(np.int64).ravel()
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_set_keys(sets).view(np.int64)), lists], ["row", "node", "bands"])


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by its shingles and MinHash values."""
    for batch in batches:
        for part in _in_parts(batch):
            sets = list(_shingles(part.column(part.num_columns - 1)))
            signs = [row.tobytes() for row in _minhash(sets)]
            made = [pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(signs, pa.binary())]
            names = part.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], [*names, "shingles", "signature"])


def likely_pairs(signatures: np.ndarray, row: int, others: np.ndarray) -> np.ndarray:
    """The others that may still reach the threshold with one row, after as few comparisons as that takes."""
    matches = np.zeros(len(others), np.int64)
    for step, least in enumerate(LEAST_MATCHES):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (signatures[others, part] == signatures[row, part]).sum(axis=1)
        alive = matches >= least
        others, matches = others[alive], matches[alive]
    return others


class _Sets:
    """The sets of one tile, ready to be compared: row numbers follow ascending nodes."""

    def __init__(self, tile: pa.Table):
        self.signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint32).reshape(len(tile), N_HASHES)
        listed = tile["shingles"].combine_chunks()
        listed = listed.chunk(0) if isinstance(listed, pa.ChunkedArray) else listed
        _, self.codes = np.unique(listed.flatten().to_numpy(), return_inverse=True)
        self.sizes = np.diff(listed.offsets.to_numpy())
        self.ends = np.cumsum(self.sizes)
        self.inside = np.zeros(len(self.codes) + 1, bool)

    def linked(self, row: int, others: np.ndarray) -> np.ndarray:
        """The others whose similarity with one row reaches the threshold."""
        sizes, starts = self.sizes, self.ends - self.sizes
        others = others[np.minimum(sizes[others], sizes[row]) >= THRESHOLD * np.maximum(sizes[others], sizes[row])]
        others = likely_pairs(self.signatures, row, others)
        if not len(others):
            return others
        mine = self.codes[starts[row] : self.ends[row]]
        self.inside[mine] = True
        at = np.repeat(starts[others] - np.cumsum(sizes[others]) + sizes[others], sizes[others]) + np.arange(sizes[others].sum())
        shared = np.add.reduceat(self.inside[self.codes[at]], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        self.inside[mine] = False
        return others[shared >= THRESHOLD * (sizes[others] + sizes[row] - shared) - 1e-9]


def _merge(root: np.ndarray, row: int, others: np.ndarray) -> None:
    met = np.unique(np.append(root[others], root[row]))
    root[np.isin(root, met)] = met[0]


def _compare(tile: pa.Table) -> pa.Table:
    """Links among the sets of one block, or between two blocks: for each set, linked copies and its part's smallest node."""
    nodes, unique = np.unique(tile["node"].to_numpy(), return_index=True)
    tile = tile.take(pa.array(unique))
    left, right, block = (tile[c].to_numpy() for c in ("left", "right", "block"))
    copies, sets = tile["copies"].to_numpy(), _Sets(tile)
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    own = np.flatnonzero(block == left[0])
    for place, row in enumerate(own):
        others = own[place + 1 :] if left[0] == right[0] else np.flatnonzero(block == right[0])
        others = sets.linked(row, others)
        if len(others):
            links[row] += copies[others].sum()
            links[others] += copies[row]
            _merge(root, row, others)
    return pa.table({"node": nodes, "links": links, "root": nodes[root]})


def _join_up(tile: pa.Table) -> pa.Table:
    """Merge the classes of one tile that a link connects: for each set, the smallest node of its class here.

    Rows marked ``open`` are compared with all others, but never with a set that is already in their class.
    """
    tile = tile.take(pa.array(np.lexsort((~tile["open"].to_numpy(), tile["node"].to_numpy()))))
    nodes, unique = np.unique(tile["node"].to_numpy(), return_index=True)
    tile = tile.take(pa.array(unique))
    sets, is_open, numbers = _Sets(tile), tile["open"].to_numpy(), np.arange(len(nodes))
    _, first, place = np.unique(tile["class"].to_numpy(), return_index=True, return_inverse=True)
    root = first[place]
    for row in np.flatnonzero(is_open):
        others = np.flatnonzero((root != root[row]) & (~is_open | (numbers > row)))
        others = sets.linked(row, others)
        if len(others):
            _merge(root, row, others)
    return pa.table({"a": nodes, "b": nodes[root]})


def _candidates(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The keyed texts, the set of each row, the distinct sets, and the groups of sets that shared bands lead to."""
    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).cast("string").alias("text"))
    signed = keyed.mapInArrow(_sign, "row long, node long, bands array<long>").checkpoint()
    sets = signed.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"))
    banded = signed.join(sets.select("row"), "row", "left_semi").select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    groups = components(banded.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("size"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = groups.join(sizes, "root").join(sets, "node").select(
        "row", "node", "copies", "root", "size", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")
    )
    return keyed, signed, sets, members


def similar_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: its key ``row``, ``node`` (equal for equal shingle sets), ``root`` (its class) and ``n_links``."""
    keyed, signed, sets, members = _candidates(docs, id_col, text_col)
    wanted = members.join(keyed, "row").select("node", "copies", "root", "blocks", "block", "text")
    full = wanted.mapInArrow(
        _expand, "node long, copies long, root long, blocks long, block long, shingles array<long>, signature binary"
    )
    # A block meets itself and every other block of its group once.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = full.withColumn("other", other).select(
        "root", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "node", "copies", "shingles", "signature"
    )
    found = tiles.groupBy("root", "left", "right").applyInArrow(_compare, "node long, links long, root long").checkpoint()
    classes = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        signed.select("row", "node")
        .join(sets.select("node", "copies"), "node")
        .join(links, "node", "left")
        .join(classes, "node", "left")
        .select(
            "row",
            "node",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )


def _joined_up(placed: DataFrame, keyed: DataFrame) -> DataFrame:
    """Links found in the tiles of ``placed``, which lists for each set its ``tiles`` and whether it is ``open`` there."""
    columns = "root long, class long, node long, tiles array<struct<left: long, right: long, open: boolean>>"
    texts_of = placed.join(keyed, "row").select("root", "class", "node", "tiles", "text")
    full = texts_of.mapInArrow(_expand, columns + ", shingles array<long>, signature binary")
    tiles = full.select("root", "class", "node", F.explode("tiles").alias("tile"), "shingles", "signature")
    return (
        tiles.select("root", "class", "node", "tile.*", "shingles", "signature")
        .groupBy("root", "left", "right")
        .applyInArrow(_join_up, "a long, b long")
        .checkpoint()
    )


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row its key ``row`` and ``root``, its class: those of :func:`similar_rows`, without counts of links.

    Each block of a group is compared within itself and with a few pivots that
    all blocks of the group see, which brings most copies into one class. Then
    only the sets outside the group's largest class meet the other blocks, so
    the work grows with a large class, not with its square.
    """
    keyed, signed, _, members = _candidates(docs, id_col, text_col)
    members = members.drop("copies").checkpoint()

    def tile(left, right, is_open):
        return F.struct(F.lit(left).cast("long").alias("left"), right.alias("right"), F.lit(is_open).alias("open"))

    def numbers(count):
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    is_pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.greatest(F.lit(1), F.floor(F.col("size") / PIVOTS))) == 0
    everywhere = F.transform(numbers("blocks"), lambda b: tile(0, b, True))
    own = F.array(tile(0, F.col("block"), True))
    links = _joined_up(members.select("*", F.col("node").alias("class"), F.when(is_pivot, everywhere).otherwise(own).alias("tiles")), keyed)
    classes = components(links)
    large = members.where("blocks > 1").join(classes.select("node", F.col("root").alias("class")), "node", "left")
    large = large.withColumn("class", F.coalesce("class", "node"))
    counts = large.groupBy("root", "class").agg(F.count(F.lit(1)).alias("n"))
    rest = (
        counts.groupBy("root")
        .agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("parts"))
        .where("parts > 0")
        .checkpoint()
    )
    if not rest.isEmpty():
        part = F.pmod(F.xxhash64("node", F.lit("part")), "parts")
        met = F.transform(numbers("parts"), lambda p: F.struct(p.alias("left"), F.col("block").alias("right"), F.lit(False).alias("open")))
        meets = F.transform(numbers("blocks"), lambda b: F.struct(part.alias("left"), b.alias("right"), F.lit(True).alias("open")))
        tiles = F.when(F.col("class") == F.col("largest"), met).otherwise(F.concat(met, meets))
        links = links.union(_joined_up(large.join(rest, "root").withColumn("tiles", tiles), keyed))
        classes = components(links.union(classes.select("node", "root")))
    return signed.select("row", "node").join(classes, "node", "left").select("row", F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose sets of five-word runs have a
    Jaccard similarity of 0.8 or more with this row's; ``class_id`` is the
    smallest id that such links lead to. A text of fewer than five words is
    one run; texts without words, null among them, are equal to each other.
    Repeated rows are copies. Other columns are ignored.
    """
    # Rows equal in id and text have one key; they count as copies and come back as often.
    rows = similar_rows(docs, id_col, text_col)
    named = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"))
    joined = named.join(rows.dropDuplicates(["row"]), "row")
    firsts = joined.groupBy("root").agg(F.min("id").alias("class_id"))
    return joined.join(firsts, "root").select(F.col("id").alias(id_col), "class_id", "n_links")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class one row stays, with all its columns, whatever their names.

    That is the row with the smallest id; rows without an id go first. Texts
    without words, null among them, are one class, and so are repeated rows.
    """
    key = free_name(docs, "_row")
    rows = similar_classes(docs, id_col, text_col)
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    named = keyed.select(F.col(key).alias("row"), F.col(id_col).alias("id")).join(rows, "row")
    stay = named.groupBy("root").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias(key))
    return keyed.join(stay.select(key), key, "left_semi").dropDuplicates([key]).drop(key)
