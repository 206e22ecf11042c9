"""Faults in the structure of conversations, and the cheapest edits that mend it.

A sound conversation has an optional system turn and then user and assistant
turns in pairs.  Turns can be kept, deleted, given another role or inserted,
each at a cost.  What a turn does to the state of a conversation is a small
matrix of costs under which sums take the place of products and minima that
of sums; the matrix of a stretch is the product over its turns.

Conversations repeat the same stretches of roles and faults over and over.
Pairs of symbols that recur among the conversations of a task become rules,
the most frequent first, and rules pair up in turn (Re-Pair).  Each rule has its
matrix, worked out once from its two halves.  With every cost goes a rope: the
edits behind it, made of the halves' ropes, so that long ones share their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is added for a truncated turn that stays
TASK_ROWS = 500_000  # turns of a task; their symbols are in memory at once
LEAST_USES = 8  # a pair that recurs less often is no rule: its matrix would cost more than it saves

RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

# Faults and roles make up a turn's symbol, ``4 * fault + role``.
_SOUND, _BLANK, _DUPLICATE, _CUT = range(4)
_ROLES = "sua"  # initials; 3 stands for any other
_LEGAL = [(0, 1), (1, 2), (2, 1)]

_NO_TURN = np.iinfo(np.int64).min

# States: nothing yet, after the system turn, after a user turn, after a pair.
_STEP = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}  # (state, role) -> state
_ENDS = (0, 3)

Rope = str | tuple  # text, or a pair of ropes
Best = tuple[int, Rope]
Matrix = list[list[Best | None]]


def _parts(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        else:
            stack += top[::-1]


def _joined(left: Rope, right: Rope) -> Rope:
    """Both ropes in turn; short ones as plain text."""
    return left + right if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) < 64 else (left, right)


def _before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes first in ASCII order."""
    for x, y in zip_longest(chain.from_iterable(_parts(a)), chain.from_iterable(_parts(b)), fillvalue=""):
        if x != y:
            return x < y
    return False


def _better(new: Best, old: Best | None) -> bool:
    """Of equal cost the rope that comes first is better.

    No such rope goes on where the other ends, since that takes insertions and they cost; so what is better stays
    better whatever follows.
    """
    return old is None or new[0] < old[0] or new[0] == old[0] and _before(new[1], old[1])


def _then(row: list[Best | None], matrix: Matrix) -> list[Best | None]:
    out: list[Best | None] = [None] * 4
    for first, after in zip(row, matrix):
        for j, second in enumerate(after if first else ()):
            if second and (out[j] is None or first[0] + second[0] <= out[j][0]):
                new = first[0] + second[0], _joined(first[1], second[1])
                if _better(new, out[j]):
                    out[j] = new
    return out


def product(a: Matrix, b: Matrix) -> Matrix:
    return [_then(row, b) for row in a]


def _insertions() -> Matrix:
    """From state to state by inserted turns alone."""
    out: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for i in range(4):
        state, edits = i, ""
        while (state := _STEP.get((state, 1)) or _STEP.get((state, 2))) and out[i][state] is None:
            edits += "I"
            out[i][state] = INSERT * len(edits), edits
    return out


_INSERTIONS = _insertions()


def turn_matrix(symbol: int) -> Matrix:
    """Insertions before a turn, and then the turn itself."""
    fault, role = divmod(symbol, 4)
    out: Matrix = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    if fault in (_SOUND, _CUT):
        stays = TRUNCATED * (fault == _CUT)
        for (state, as_role), to in _STEP.items():
            options = [(KEEP + stays, "K")] * (as_role == role) + [(REROLE + stays, "R")] * (as_role > 0)
            if options:
                out[state][to] = min(options)
    return product(_INSERTIONS, out)


def shared_rules(symbols: np.ndarray, fresh: int, least_uses: int = LEAST_USES) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Rules for recurring pairs, the first numbered ``fresh``, and ``symbols`` in their terms; -1 separates sequences."""
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        left, right = symbols[:-1], symbols[1:]
        base = fresh + len(rules)
        pairs = np.where((left >= 0) & (right >= 0), left * base + right, -1)
        values, uses = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(values) or uses.max() < least_uses:
            break
        pair = values[uses.argmax()]
        at = np.flatnonzero(pairs == pair)
        if pair // base == pair % base:  # of overlapping pairs in a run of equal symbols every other one counts
            begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
        rules.append((int(pair // base), int(pair % base)))
        symbols = symbols.copy()
        symbols[at] = base
        symbols = np.delete(symbols, at + 1)
    return rules, symbols


def cheapest_edits(sequences: list[bytes], least_uses: int = LEAST_USES) -> dict[bytes, tuple[int, str]]:
    """Cost and edits of every distinct sequence of symbols."""
    distinct = list(dict.fromkeys(sequences))
    matrices = [turn_matrix(symbol) for symbol in range(16)]
    joined = np.concatenate([np.zeros(0, np.int64), *(np.append(np.frombuffer(s, np.uint8).astype(np.int64), -1) for s in distinct)])
    rules, joined = shared_rules(joined, len(matrices), least_uses)
    for a, b in rules:  # a rule's halves are older than the rule
        matrices.append(product(matrices[a], matrices[b]))
    out, row, start = {}, [(0, ""), None, None, None], iter(distinct)
    for symbol in joined.tolist():
        if symbol >= 0:
            row = _then(row, matrices[symbol])
            continue
        ends: Best | None = None
        for state, best in enumerate(_then(row, _INSERTIONS)):
            if state in _ENDS and best and _better(best, ends):
                ends = best
        out[next(start)] = ends[0], "".join(_parts(ends[1]))
        row = [(0, ""), None, None, None]
    return out


class _Repaired:
    """The hash of a repaired conversation, fed turn by turn."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, 0
        self.hash, self.empty = hashlib.sha256(), True

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _next_role(self) -> str:
        """The role that the state calls for."""
        role = 2 if self.state == 2 else 1
        self.state = _STEP[self.state, role]
        return "assistant" if role == 2 else "user"

    def insertions(self) -> None:
        while self.edits[self.at : self.at + 1] == "I":
            self._write(self._next_role(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insertions()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = _STEP[self.state, _ROLES.index(role[0])]
            self._write(role, text)
        elif edit == "R":
            self._write(self._next_role(), text)


def _judge(convs: np.ndarray, turns: np.ndarray, symbols: np.ndarray) -> Iterator[tuple]:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` from the turns of all conversations in order.

    A symbol of -1 names a conversation and is no turn.
    """
    bounds = np.append(np.flatnonzero(np.diff(convs, prepend=convs[:1] - 1)), len(convs))
    spans = list(zip(bounds, bounds[1:]))
    said = [symbols[a:b][symbols[a:b] >= 0] for a, b in spans]
    # All turns that must go are alike.
    sequences = [np.where((s // 4 == _BLANK) | (s // 4 == _DUPLICATE), 4 * _BLANK, s).astype(np.uint8).tobytes() for s in said]
    best = cheapest_edits(sequences)
    for (a, b), s, sequence in zip(spans, said, sequences):
        known = np.unique(turns[a:b][turns[a:b] != _NO_TURN])
        gaps = int(known[-1]) - int(known[0]) + 1 - len(known) if len(known) else 0
        counts = [int((s // 4 == fault).sum()) for fault in (_BLANK, _DUPLICATE, _CUT)]
        legal = sum(int(((s[:-1] % 4 == x) & (s[1:] % 4 == y)).sum()) for x, y in _LEGAL)
        yield int(convs[a]), gaps, *counts, max(len(s) - 1, 0) - legal, *best[sequence]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First come the symbols of all conversations, then their texts, both in the same order."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                yield from zip(*(column.to_pylist() for column in batch.slice(at, 1000).select(["conv_id", "role", "text"]).columns))

    columns: list[list[np.ndarray]] = [[], [], []]
    texts: Iterator[tuple] = iter(())
    for batch in batches:
        n = batch.num_rows - batch["symbol"].null_count
        for kept, (name, blank) in zip(columns, (("conv_id", 0), ("turn", _NO_TURN), ("symbol", 0))):
            kept.append(batch[name].slice(0, n).fill_null(blank).to_numpy(zero_copy_only=False))
        if n < batch.num_rows:
            first = batch.slice(n).select(["conv_id", "role", "text"])
            texts = chain(zip(*(column.to_pylist() for column in first.columns)), rows())
            break
    if not columns[0]:
        return
    by_conversation, found = groupby(texts, lambda row: row[0]), []
    for conv_id, *counts, edits in _judge(*map(np.concatenate, columns)):
        repaired = _Repaired(edits)
        if any(edit != "I" for edit in edits):
            for _, role, text in next(by_conversation)[1]:
                repaired.turn(role, text)
        repaired.insertions()
        found.append((conv_id, *counts, edits, repaired.hash.hexdigest()))
        if len(found) == 1000:
            yield _batch(found)
            found = []
    if found:
        yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in RESULT.split(", ")]
    kinds = [pa.string() if column.endswith("string") else pa.int64() for column in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)


def _symbol() -> Column:
    """Fault and role of a turn that has ``nth_alike``, its number among equal turns of the conversation."""
    spaces = F.lit(" \t\n\x0b\f\r")
    bare, initial = F.rtrim("text", spaces), F.substring("role", 1, 1)
    fault = F.when(bare == "", _BLANK).when(F.col("nth_alike") > 1, _DUPLICATE).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), _CUT).otherwise(_SOUND)
    role = F.when(initial == "", 3).otherwise(F.coalesce(F.nullif(F.instr(F.lit(_ROLES), initial), F.lit(0)) - 1, F.lit(3)))
    return (4 * fault + role).cast("long")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    A turn's first fault counts: ``blank``, a text of white space; ``duplicate``, role and text of an earlier turn;
    ``truncated``, a text that doesn't end in ``.``, ``!`` or ``?``.  ``gaps`` counts turn numbers missing between the
    smallest and the largest, ``illegal`` neighbouring roles that can't follow each other.

    Edits give the conversation an optional system turn and then pairs of a user and an assistant turn, or nothing.  Blank
    and duplicate turns must go.  ``audit`` has one letter per edit, in order: Keep, Rerole, Delete, and Insert for
    an empty turn; ``cost`` is its price, the least possible, and of equally cheap ones the first in ASCII order is taken.
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    Turns go by ``turn``, null first, then role and text.  A null role or text counts as empty; a role is known by its
    initial.  Rows without a conversation id are left out.  ``conversations`` (``conv_id``) names more conversations;
    without turns they have no faults and no edits.  All turns of a conversation pass through one task, as a stream.
    """
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    clean = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    said = turns.select(conv_id, F.col("turn").cast("long").alias("turn"), *clean, F.lit(True).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(conv_id).distinct().withColumn("said", F.lit(False)), allowMissingColumns=True)
    tasks = max(-(-turns.count() // TASK_ROWS), int(said.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    said = said.where("conv_id is not null").repartition(tasks, "conv_id")

    alike = Window.partitionBy("conv_id", "said", "role", "text").orderBy("turn")
    in_order = Window.partitionBy("conv_id").orderBy("said", "turn", "role", "text")
    rows = said.withColumn("nth_alike", F.row_number().over(alike)).withColumn("nth", F.row_number().over(in_order))
    symbol = F.when(F.col("said"), _symbol()).otherwise(F.lit(-1).cast("long"))
    # Each turn comes twice: as a symbol before all texts of the task, and with its text.
    twice = F.explode(F.when(F.col("said"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("pass")
    rows = rows.select("conv_id", "turn", "role", "text", "nth", symbol.alias("symbol"), twice)
    first = F.col("pass") == 0
    rows = rows.select(
        "conv_id", "pass", "nth", F.when(first, F.col("turn")).alias("turn"), F.when(first, F.col("symbol")).alias("symbol"),
        *(F.when(~first, F.col(c)).alias(c) for c in ("role", "text")),
    )
    return rows.sortWithinPartitions("pass", "conv_id", "nth").mapInArrow(_repair, RESULT)
