"""Words, lines and rolling hashes of many texts at once.

A chunk of texts is one array of UTF-8 bytes with the bounds of each text in
it. Words, lines and runs of words are spans of that array; their 64-bit
hashes come from prefix sums, so any span costs the same whatever its length,
and equal spans hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in chunks of about this many bytes; one longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64)
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(30)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class SpanHash:
    """Hashes of spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.scale = powers(_INVERSE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.scale[starts])


def byte_table(inside: bytes, others: bool = False) -> np.ndarray:
    """True for the given bytes, or for all others."""
    table = np.full(256, others)
    table[np.frombuffer(inside, np.uint8)] = not others
    return table


#: Bytes of words parted by ASCII white space.
SPACED_WORD = byte_table(b" \t\n\v\f\r", others=True)
#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
PLAIN_WORD = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))
#: A-Z to a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Chunk(NamedTuple):
    """Texts rows first .. first + len(bounds) - 2 of a column: their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow column; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Spans of words in a chunk; those of text i are bounds[i] .. bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(chunk: Chunk, table: np.ndarray) -> Words:
    """Longest runs of the table's bytes; none crosses from one text into the next."""
    inside = table[chunk.data]
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[chunk.bounds] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, chunk.bounds))


def word_hashes(chunk: Chunk, found: Words, lower: bool = False) -> np.ndarray:
    data = LOWER[chunk.data] if lower else chunk.data
    return SpanHash(BYTE_VALUES[data]).of(found.starts, found.ends)


def run_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """First positions of all runs of n items that stay within one text."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[0], bounds[-1])
    return np.flatnonzero(room >= n) + bounds[0]


def owner(bounds: np.ndarray) -> np.ndarray:
    """The text number of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True at each of n positions inside at least one span."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later
