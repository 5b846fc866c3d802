"""Byte-level BPE: the exact merges of a rank file, found without merging.

Bytes stand as Latin-1 characters in an Aho-Corasick automaton that lists
every token at every position. The encoder takes the longest token and steps
back where two neighbours could not stand side by side after merging. As the
merged form of any prefix is unique, a position that led nowhere is never
tried again, so the time is linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Splits a text into the pieces that are encoded separately. Letters, the commonest, are tried first.
PATTERN = r""" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
#: Entries of each memo; a full one is emptied, and all are at the end of a task.
MEMO_SIZE = 1 << 19

_NEVER = 1 << 60


class _Memo(dict):
    """Encodes each piece once; long pieces are not kept, and a full memo is emptied."""

    def __init__(self, encode: Callable[[bytes], tuple[int, ...]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encode(piece.encode())
        if len(piece) <= 64:
            if len(self) >= MEMO_SIZE:
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encoder and decoder for the lines ``base64(token) rank`` of a rank file."""

    def __init__(self, rank_lines: bytes, pattern: str = PATTERN):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.split_text = regex.compile(pattern).findall
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._pieces = _Memo(self.encode_piece)
        self.written = {rank: str(rank) for rank in self.token_bytes}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if self.halves(rank) != (-1, -1):  # others appear only as whole pieces
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        self.automaton.make_automaton()

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte, (-1, -1) if no merge makes it."""
        if token not in self._halves:
            whole = self.token_bytes[token]
            parts = [bytes([b]) for b in whole]
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                best = min(joined)
                if best >= token:
                    break
                at = joined.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = len(parts) == 2 and all(p in self.ranks for p in parts)
            made = (self.ranks[parts[0]], self.ranks[parts[1]]) if known else (-1, -1)
            self._halves[token] = made if len(whole) > 1 else None
        return self._halves[token]

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at one end while this one is merged, largest first."""
        edge = [token]
        while (halves := self.halves(edge[-1])) is not None:
            edge.append(halves[side])
        return edge

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._compare(self._edge(left, 1), self._edge(right, 0))
            if len(self._fits) >= MEMO_SIZE:
                self._fits.clear()
            self._fits[left, right] = known
        return known

    def _compare(self, lefts: list[int], rights: list[int]) -> bool:
        """Follow both ends in order of rank; a merge across the border that comes first parts the two."""
        x, y = lefts.pop(), rights.pop()
        while True:
            next_x, next_y = lefts[-1] if lefts else _NEVER, rights[-1] if rights else _NEVER
            across = self.ranks.get(self.token_bytes[x] + self.token_bytes[y], _NEVER)
            if across < next_x and across <= next_y:
                return False
            if next_x == next_y == _NEVER:
                return True
            if next_x <= next_y:
                x = lefts.pop()
            else:
                y = rights.pop()

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        length, fits = len(piece), self._fits
        choices: list[list[tuple[int, int]]] = [[] for _ in range(length)]
        for end, found in self.automaton.iter(piece.decode("latin-1")):
            choices[end - found[1]].append(found)  # longer ones come later
        chosen: list[int] = []
        ends = [0]
        at, before, dead = 0, -1, set()
        while at < length:
            here = choices[at]
            while here:
                token, reach = here.pop()
                end = at + reach + 1
                if end in dead:
                    continue
                if before >= 0:
                    fit = fits.get((before, token))
                    if not (self.fits(before, token) if fit is None else fit):
                        continue
                chosen.append(token)
                ends.append(end)
                at, before = end, token
                break
            else:
                if not chosen:
                    raise ValueError("the rank file lacks a byte of this text")
                dead.add(at)
                chosen.pop()
                ends.pop()
                at, before = ends[-1], chosen[-1] if chosen else -1
        return tuple(chosen)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without special tokens."""
        return list(chain.from_iterable(map(self._pieces.__getitem__, self.split_text(text))))

    def forget(self) -> None:
        """Empty the memos: the worker may live on with other work."""
        self._pieces.clear()
        self._fits.clear()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> Codec:
    """One codec for all tasks of a Python worker."""
    return Codec(rank_lines)


def _mapped(docs: DataFrame, rank_file: str, id_col: str, text_col: str, columns: dict[str, tuple[str, pa.DataType]], row):
    """Apply ``row(codec, text)`` to every text; the rank file is read once here and sent to the tasks."""
    with open(rank_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        try:
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    part = batch.slice(first, 256)
                    rows = [row(own, text.as_py() or "") for text in part.column(1)]
                    made = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(columns.values())]
                    yield pa.RecordBatch.from_arrays([part.column(0), *made], [id_col, *columns])
        finally:
            own.forget()

    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(encode, ", ".join([f"`{id_col}` {kind}", *(f"{n} {k}" for n, (k, _) in columns.items())]))


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens`` and the array ``tokens``.

    Null and empty texts have no tokens; repeated rows give repeated rows;
    other columns are ignored.
    """
    columns = {"n_tokens": ("long", pa.int64()), "tokens": ("array<int>", pa.list_(pa.int32()))}

    def row(own: Codec, text: str) -> tuple:
        ids = own.encode(text)
        return len(ids), ids

    return _mapped(docs, rank_file, id_col, text_col, columns, row)


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded bytes tell whether both are right."""
    columns = {
        "n_tokens": ("long", pa.int64()),
        "ids_sha256": ("string", pa.string()),
        "decoded_sha256": ("string", pa.string()),
    }

    def row(own: Codec, text: str) -> tuple:
        ids = own.encode(text)
        listed = ",".join(map(own.written.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()

    return _mapped(docs, rank_file, id_col, text_col, columns, row)
