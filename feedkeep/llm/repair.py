"""Conversation structure repair: the cheapest edits that restore a chat's order of roles.

A conversation is read as a string with one symbol a turn, which tells the
turn's role and its first fault. What a stretch of turns can become is a small
matrix: for each state of the grammar before and after it, the least cost and
the edits that reach it. Pairs of symbols that recur, in one conversation or
in many, become rules (Re-Pair); the matrix of a rule is the min-plus product
of the matrices of its two parts, made once and used wherever the rule stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; a truncated turn that stays costs more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns whose symbols are put in order together, so that one long conversation is spread over tasks.
BLOCK_TURNS = 4096
#: Rules of one batch at most, and the fewest places of a pair that becomes one.
MAX_RULES, MIN_PLACES = 512, 8

#: What may follow: from the start 0, after a system turn 1, after a user turn 2, after an assistant turn 3.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_ENDS = (0, 3)
_FORCED = {0: 2, 1: 2, 2: 3, 3: 2}
_INITIALS, _FAULTS = "sua?", ("", "truncated", "blank", "duplicate")
#: One letter for each initial and fault: the initials of sound turns, then those of truncated ones, and so on.
_LETTERS = "ABCDEFGHIJKLMNOP"
_SPACE = " \t\n\v\f\r"
_LEAF = 64

# A rope is a string or a pair of ropes; a matrix has a list of {state after: (cost, rope)} by state before.
Rope = str | tuple
Row = dict[int, tuple[int, Rope]]


def joined(a: Rope, b: Rope) -> Rope:
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= _LEAF:
        return a + b
    return (a, b) if a and b else a or b


def leaves(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        else:
            stack += top[::-1]


def before(a: Rope, b: Rope) -> bool:
    """Whether rope a sorts before rope b."""
    left, right, s, t = leaves(a), leaves(b), "", ""
    while True:
        s, t = s or next(left, ""), t or next(right, "")
        n = min(len(s), len(t))
        if not n:
            return bool(t)
        if s[:n] != t[:n]:
            return s < t
        s, t = s[n:], t[n:]


def _offer(row: Row, state: int, cost: int, rope: Rope) -> None:
    known = row.get(state)
    if known is None or cost < known[0] or cost == known[0] and before(rope, known[1]):
        row[state] = (cost, rope)


def advance(row: Row, matrix: list[Row]) -> Row:
    """The min-plus product of one row with a matrix."""
    out: Row = {}
    for middle, (cost, rope) in row.items():
        for state, (more, edits) in matrix[middle].items():
            known = out.get(state)
            if known is None or cost + more <= known[0]:
                _offer(out, state, cost + more, joined(rope, edits))
    return out


def _inserted() -> list[Row]:
    rows = []
    for state in range(4):
        row, at = {state: (0, "")}, state
        for n in (1, 2):
            at = _FORCED[at]
            row.setdefault(at, (n * INSERT, "I" * n))
        rows.append(row)
    return rows


INSERTED = _inserted()


def _turn_matrix(letter: int) -> list[Row]:
    """What one turn can become, with turns inserted before it."""
    initial, fault = _INITIALS[letter % 4], _FAULTS[letter // 4]
    edits: list[Row] = [{state: (DELETE, "D")} for state in range(4)]
    if fault in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        for state, row in enumerate(edits):
            if (state, initial) in _NEXT:
                _offer(row, _NEXT[state, initial], KEEP + extra, "K")
            _offer(row, _FORCED[state], REROLE + extra, "R")
    return [advance(row, edits) for row in INSERTED]


TURN_MATRICES = [_turn_matrix(letter) for letter in range(len(_LETTERS))]


def re_pair(codes: np.ndarray, n_symbols: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the commonest pair of neighbours by a new symbol, again and again; 0 parts the sequences.

    Returns what is left and the pair behind each new symbol, in order.
    """
    codes, rules = codes.copy(), []
    while len(rules) < MAX_RULES and len(codes) > 1:
        pairs = codes[:-1] * n_symbols + codes[1:]
        pairs[(codes[:-1] == 0) | (codes[1:] == 0)] = 0
        counts = np.bincount(pairs)
        counts[0] = 0
        best = int(counts.argmax())
        places = np.flatnonzero(pairs == best) if best else np.zeros(0, np.int64)
        if best // n_symbols == best % n_symbols and len(places):  # aaa holds the pair once
            new_run = np.append(True, np.diff(places) > 1)
            run_start = places[np.maximum.accumulate(np.where(new_run, np.arange(len(places)), 0))]
            places = places[(places - run_start) % 2 == 0]
        if len(places) < MIN_PLACES:
            break
        rules.append((best // n_symbols, best % n_symbols))
        codes[places] = n_symbols
        codes = np.delete(codes, places + 1)
        n_symbols += 1
    return codes, rules


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """For each sequence of turn letters, the least cost of a repair and its edits."""
    order = {text: i for i, text in enumerate(dict.fromkeys(sequences))}
    text = "".join("@" + sequence for sequence in order) + "@"  # @ stands before A
    codes, rules = re_pair(np.frombuffer(text.encode(), np.uint8).astype(np.int64) - 64, len(_LETTERS) + 1)
    matrices = [[], *TURN_MATRICES]
    for a, b in rules:
        matrices.append([advance(row, matrices[b]) for row in matrices[a]])
    found = []
    row: Row = {0: (0, "")}
    for code in codes[1:].tolist():
        if code:
            row = advance(row, matrices[code])
            continue
        last: Row = {}
        for state, (cost, rope) in advance(row, INSERTED).items():
            if state in _ENDS:
                _offer(last, 0, cost, rope)
        found.append((last[0][0], "".join(leaves(last[0][1]))))
        row = {0: (0, "")}
    return [found[order[sequence]] for sequence in sequences]


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    legal = {"su", "ua", "au"}
    by_letter = {letter: (_INITIALS[i % 4], _FAULTS[i // 4]) for i, letter in enumerate(_LETTERS)}
    legal_letters = {a + b for a in _LETTERS for b in _LETTERS if by_letter[a][0] + by_letter[b][0] in legal}
    letters_of = {fault: [c for c in _LETTERS if by_letter[c][1] == fault] for fault in _FAULTS}
    for batch in batches:
        sequences = batch.column(2).to_pylist()
        repairs = cheapest_edits(sequences)
        faults = [[sum(map(s.count, letters_of[fault])) for s in sequences] for fault in ("blank", "duplicate", "truncated")]
        illegal = [sum(a + b not in legal_letters for a, b in zip(s, s[1:])) for s in sequences]
        longs = [*faults, illegal, [cost for cost, _ in repairs]]
        columns = [batch.column(0), batch.column(1), *(pa.array(x, pa.int64()) for x in longs), pa.array([e for _, e in repairs], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["conv", *_COUNTS, "text"])


class _Rewriter:
    """Applies a conversation's edits to its turns as they come, and digests the result."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state, self.empty, self.digest = edits, 0, 0, True, hashlib.sha256()

    def _say(self, role: str, text: str) -> None:
        self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
        self.empty = False

    def _forced(self) -> str:
        self.state = _FORCED[self.state]
        return "user" if self.state == 2 else "assistant"

    def inserts(self) -> None:
        while self.edits.startswith("I", self.at):
            self._say(self._forced(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.inserts()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = _NEXT[self.state, role[0]]
            self._say(role, text)
        elif edit == "R":
            self._say(self._forced(), text)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns follow the row with their conversation's edits; only one conversation's digest is held at a time."""
    names = ["conv", *_COUNTS, "audit", "repaired_sha256"]
    ready: list[tuple] = []
    current: tuple[pa.RecordBatch, _Rewriter] | None = None

    def finished() -> Iterator[pa.RecordBatch]:
        if current:
            head, rewriter = current
            rewriter.inserts()
            ready.append((head, rewriter.edits, rewriter.digest.hexdigest()))

    def flushed() -> pa.RecordBatch:
        heads = pa.Table.from_batches([head for head, _, _ in ready]).combine_chunks().to_batches()[0]
        made = [pa.array([r[i] for r in ready], pa.string()) for i in (1, 2)]
        ready.clear()
        return pa.RecordBatch.from_arrays([*heads.columns, *made], names)

    for batch in batches:
        heads = batch.select(["conv", *_COUNTS])
        for at, (kind, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("is_turn", "role", "text")))):
            if kind:
                current[1].turn(role, text)
            else:
                finished()
                current = heads.slice(at, 1), _Rewriter(text)
        if len(ready) >= 1000:
            yield flushed()
    finished()
    if ready:
        yield flushed()


def _letter(role: Column, text: Column, again: Column) -> Column:
    initial = F.instr(F.lit(_INITIALS[:3]), F.substring(role, 1, 1))
    initial = F.when((role == "") | (initial == 0), 3).otherwise(initial - 1)
    last = F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    fault = F.when(last == "", 2).when(again, 3).when(~last.isin(".", "!", "?"), 1).otherwise(0)
    return F.substring(F.lit(_LETTERS), fault * 4 + initial + 1, F.lit(1))


def _sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv``, ``gaps`` in its turn numbers, and its letters in order."""
    ranked = Window.partitionBy("conv", "mark").orderBy("turn")
    again = F.col("place") > 1
    lettered = (
        turns.groupBy("conv", "turn", "role", "start", "mark", "sound", "repeated")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("place", F.row_number().over(ranked))
        .withColumn("letters", F.concat(F.when(again, F.col("repeated")).otherwise(F.col("sound")), F.expr("repeat(repeated, int(n - 1))")))
        .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    )
    items = F.sort_array(F.collect_list(F.struct("turn", "role", "start", "mark", "letters")))
    blocks = (
        lettered.groupBy("conv", "block")
        .agg(items.alias("items"), F.min("turn").alias("least"), F.max("turn").alias("most"))
        .select(
            "conv",
            "least",
            "most",
            F.size(F.array_distinct(F.array_compact("items.turn"))).alias("turns"),
            F.struct("block", F.array_join("items.letters", "").alias("letters")).alias("part"),
        )
    )
    gaps = F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).cast("long")
    return blocks.groupBy("conv").agg(gaps.alias("gaps"), F.array_join(F.sort_array(F.collect_list("part"))["letters"], "").alias("letters"))


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    Reads ``turn, role, text`` beside the id; other columns are ignored. Turns
    go by number, null first, and equal numbers by role and text. The first
    fault of a turn counts: blank, duplicate (its role and text came earlier)
    or truncated (no ``.``, ``!`` or ``?`` at its end). Null roles and texts
    are empty, a null id is an id of its own, and repeated rows are
    duplicates. An empty table gives no rows.

    Returns ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` and ``repaired_sha256``. The audit has one
    letter an edit, in order: K keeps a turn, R changes its role, D deletes
    it and I inserts an empty one, so that an optional system turn is followed
    by user and assistant turns in pairs, or nothing is left. Blank and
    duplicate turns are always deleted. Of equally cheap audits the first in
    the alphabet is taken. The digest is of the repaired ``role:text`` lines.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        F.col(id_col).alias("conv"),
        F.lit(True).alias("is_turn"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.left(text, F.lit(32)).alias("start"),
        F.xxhash64(role, text).alias("mark"),
        text.alias("text"),
    )
    marked = turns.select(
        "conv", "turn", "role", "start", "mark",
        _letter(F.col("role"), F.col("text"), F.lit(False)).alias("sound"),
        _letter(F.col("role"), F.col("text"), F.lit(True)).alias("repeated"),
    )
    kind = turns.schema["conv"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    audits = _sequences(marked).mapInArrow(_audit, f"conv {kind}, {counts}, text string").withColumn("is_turn", F.lit(False))
    # Each conversation's edits come first, then its turns one by one.
    return (
        turns.unionByName(audits, allowMissingColumns=True)
        .repartition("conv")
        .sortWithinPartitions("conv", "is_turn", "turn", "role", "start", "mark")
        .select("conv", "is_turn", "role", "text", *_COUNTS)
        .mapInArrow(_rewrite, f"conv {kind}, {counts}, audit string, repaired_sha256 string")
        .withColumnRenamed("conv", id_col)
    )
