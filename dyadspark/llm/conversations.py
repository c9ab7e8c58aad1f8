"""Repair damaged conversations with the cheapest edits.

A whole conversation is empty, or runs ``system? (user assistant)+``. Turns may be kept, deleted or given
another role, and empty turns inserted. The edits form a lattice: a node says how many turns are done and
where in the pattern the repaired conversation stands, an edge is one edit. Dijkstra's search runs over it
from both ends at once. When no cheaper way can come, all equally cheap crossings of the two searches are
finished, and of their ways the one whose audit, the edits' initials in order, comes first is taken.

Turns stream through the tasks in order. What a task keeps of a conversation are one letter and one digest
for each turn, never the texts.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
MAX_CACHED_PLANS = 50_000
ROWS_PER_BATCH = 2000
WHITE = " \t\n\r\x0b\x0c"

# Where the pattern stands: at the start, after the system turn, after a user turn, after an assistant turn.
# The role that comes next leads from one to the other.
_NEXT = (2, 2, 3, 2)
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_LEGAL = {"su", "ua", "au"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(turns: str, node: int) -> list[tuple[str, int, int]]:
    """The edits possible at a node, by letter: the letter, the node it leads to, its cost."""
    at, state = divmod(node, 4)
    found = [("I", 4 * at + _NEXT[state], INSERT)]
    if at < len(turns):
        turn = turns[at]
        found.insert(0, ("D", node + 4, DELETE))
        if turn != "x":
            more = TRUNCATED if turn.isupper() else 0
            if (kept := _KEPT[state].get(turn.lower())) is not None:
                found.append(("K", 4 * at + 4 + kept, more))
            found.append(("R", 4 * at + 4 + _NEXT[state], REROLE + more))
    return found


def _edits_before(turns: str, node: int) -> list[tuple[str, int, int]]:
    """The edits that lead to a node: the letter, the node it starts from, its cost."""
    at = node // 4
    starts = range(4 * max(at - 1, 0), 4 * at + 4)
    return [(letter, start, cost) for start in starts for letter, end, cost in _edits(turns, start) if end == node]


@lru_cache(MAX_CACHED_PLANS)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair.

    ``turns`` has one letter for each turn: the initial of its role (``s``, ``u``, ``a``, or ``o`` for any
    other), in capitals if the text is cut off, or ``x`` if the turn must go.
    """
    ends = (4 * len(turns), 4 * len(turns) + 3)
    sides = [(_edits, {}, [(0, 0)]), (_edits_before, {}, [(0, end) for end in ends])]
    best = float("inf")
    while all(heap for *_, heap in sides) and sides[0][2][0][0] + sides[1][2][0][0] <= best:
        here = 0 if sides[0][2][0] <= sides[1][2][0] else 1
        edits, settled, heap = sides[here]
        cost, node = heapq.heappop(heap)
        if node in settled:
            continue
        settled[node] = cost
        met = sides[1 - here][1]
        if node in met:
            best = min(best, cost + met[node])
        for _, other, more in edits(turns, node):
            if other not in settled:
                heapq.heappush(heap, (cost + more, other))
            if other in met:
                best = min(best, cost + more + met[other])
    ahead, behind = sides[0][1], sides[1][1]

    # Nodes before the crossings that lie on a cheapest way.
    waiting = [n for n, cost in ahead.items()
               if behind.get(n) == best - cost or any(behind.get(o) == best - cost - more for _, o, more in _edits(turns, n))]
    on_way = set(waiting)
    while waiting:
        node = waiting.pop()
        for _, before, more in _edits_before(turns, node):
            if before not in on_way and ahead.get(before) == ahead[node] - more:
                on_way.add(before)
                waiting.append(before)

    # Edits at a node all differ in their letter, so the least letter that stays on a cheapest way is right.
    node, spent, audit = 0, 0, []
    while node not in ends or spent < best:
        for letter, other, more in _edits(turns, node):
            if behind.get(other) == best - spent - more or (other in on_way and ahead[other] == spent + more):
                node, spent = other, spent + more
                audit.append(letter)
                break
    return int(best), "".join(audit)


class _Report:
    """What is known of one conversation while its turns pass by."""

    def __init__(self):
        self.turns: list[str] = []
        self.seen: set[bytes] = set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.before, self.numbers, self.first, self.last = 0, None, 0, None, None

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if self.before is not None and self.before + initial not in _LEGAL:
            self.illegal += 1
        self.before = initial
        if turn is not None:
            self.numbers += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        said = text.strip(WHITE)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if digest in self.seen else "truncated" if said[-1] not in ".!?" else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        self.turns.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)

    def row(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        cost, audit = cheapest_edits("".join(self.turns))
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit}


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, their turns in order behind the row of the conversation."""
    return turns.repartition("id").sortWithinPartitions("id", "is_turn", F.asc_nulls_first("turn"), "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _planned(turns: DataFrame, conversations: DataFrame | None, id_col: str) -> tuple[DataFrame, DataFrame]:
    """The turns under fixed names, and every conversation's report."""
    rows = turns.select(F.col(f"`{id_col}`").alias("id"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"), "role", "text")
    known = turns if conversations is None else conversations
    heads = known.select(F.col(f"`{id_col}`").alias("id")).distinct().select(
        "id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("plan", T._parse_datatype_string(REPORT))])
    out = _arrow(schema)

    def plan(batches):
        def found():
            current, report = None, None
            for key, is_turn, turn, role, text in _rows(batches):
                if report is None or key != current:
                    if report is not None:
                        yield current, report.row()
                    current, report = key, _Report()
                if is_turn:
                    report.add(turn, role, text)
            if report is not None:
                yield current, report.row()
        yield from _batches(found(), out)

    return rows, _in_order(heads.unionByName(rows)).mapInArrow(plan, schema)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(id, plan, place, role, text, edit)`` of every repaired turn, after one row without ``edit`` that
    opens the conversation."""
    audit, at, place, shift = "", 0, 0, 0

    def inserted(key, plan):
        nonlocal at, place
        while audit[at:at + 1] == "I":
            yield key, plan, place, ("user", "assistant")[(place - shift) % 2], "", "I"
            at, place = at + 1, place + 1

    plan = None
    for key, is_turn, _, role, text, given in rows:
        if not is_turn:
            plan, audit, at, place = given, given["audit"], 0, 0
            shift = (len(audit) - audit.count("D")) % 2
            yield key, plan, None, None, None, None
        else:
            edit = audit[at]
            at += 1
            if edit != "D":
                yield key, plan, place, role if edit == "K" else ("user", "assistant")[(place - shift) % 2], text or "", edit
                place += 1
        yield from inserted(key, plan)


def _with_plans(turns: DataFrame, conversations: DataFrame | None, id_col: str) -> DataFrame:
    rows, plans = _planned(turns, conversations, id_col)
    heads = plans.select("id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), "plan")
    return _in_order(heads.unionByName(rows.withColumn("plan", F.lit(None).cast(plans.schema["plan"].dataType))))


def repaired_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(id_col, place, role, text, edit)``: the turns of every repaired conversation, ``place`` from 0.

    ``edit`` is K (kept), R (given another role) or I (inserted, with an empty text). The input and its odd
    rows are as in ``repair_report``. A conversation repaired to nothing has no rows.
    """
    schema = T.StructType([turns.schema[id_col], *T._parse_datatype_string("place long, role string, text string, edit string").fields])
    out = _arrow(schema)

    def run(batches):
        yield from _batches(((key, *turn) for key, _, *turn in _repaired(_rows(batches)) if turn[3]), out)

    return _with_plans(turns, None, id_col).mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair, and a digest of the repaired text.

    ``turns`` has the columns ``id_col``, ``turn``, ``role`` and ``text``; others are not read. Turns are
    ordered by ``turn`` (nulls first), then role, then text, so repeated numbers have a fixed order. A null
    role is no role and a null text is blank; rows with a null id form one conversation. ``conversations``
    may name conversations that have no turns left: they get zeros, an empty audit and the digest of an
    empty text. An empty table gives no rows.

    A turn's first fault counts: ``blank`` (white space only), ``duplicate`` (role and text came before) or
    ``truncated`` (no closing mark). ``gaps`` are missing turn numbers, ``illegal`` counts neighbours whose
    roles cannot follow each other. ``repaired_sha256`` is taken over lines ``role:text``.
    """
    plan = T._parse_datatype_string(REPORT)
    schema = T.StructType([turns.schema[id_col], *plan.fields, T.StructField("repaired_sha256", T.StringType())])
    out = _arrow(schema)

    def run(batches):
        def found():
            open_row, digest = None, None
            for key, report, place, role, text, edit in _repaired(_rows(batches)):
                if edit is None:
                    if open_row is not None:
                        yield *open_row, digest.hexdigest()
                    open_row, digest = (key, *(report[f.name] for f in plan)), hashlib.sha256()
                else:
                    digest.update(f"{chr(10) if place else ''}{role or ''}:{text}".encode())
            if open_row is not None:
                yield *open_row, digest.hexdigest()
        yield from _batches(found(), out)

    return _with_plans(turns, conversations, id_col).mapInArrow(run, schema)
