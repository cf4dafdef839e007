"""Repair of conversations whose turns are blank, repeated, cut off or out of order, with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns in pairs. Each turn is kept (K), given
another role (R) or deleted (D), and turns without text may be inserted (I). What the rest of a conversation costs from
each of the four places in that pattern is a cost vector. Less its smallest cost it is one of a few dozen, so the step
over every block of ``BLOCK`` turns is looked up in a table that is computed once. The tables are read from the last
block to the first, and all blocks are then expanded backward to a vector for each turn. With those known, one pass from
the front can take the alphabetically first of all cheapest edits at each turn.

Planning uses digests of the texts, in ranges of turns, so a long conversation is spread over many tasks. The texts
themselves stream past the plan in the order of the turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicfeed.operators.store import materialize

BLOCK = 4
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
ROLES = ("system", "user", "assistant")
# Places in the pattern: at the start, after a system turn, after a user turn, after an assistant turn.
PLACES = 4
# The role that must come next at each place (but for a system turn at the start), and the place after it.
NEXT = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
# Symbols: two for each initial of ROLES and for any other role (whole, truncated), then one for turns that must go.
GONE = 2 * len(ROLES) + 2
SYMBOLS = GONE + 1
OUT_ROWS = 5000

EDITS = "conv_id long, turn long, edit string, fault string, old_role string, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def keep_place(place: int, kind: int) -> int | None:
    """The place after keeping a turn of role ``ROLES[kind]`` at ``place``; None where that breaks the pattern."""
    if kind == 0:
        return 1 if place == 0 else None
    return NEXT[place][1] if kind < len(ROLES) and ROLES[kind] == NEXT[place][0] else None


def options(place: int, symbol: int) -> list[tuple[str, int, int]]:
    """Ways past a turn at ``place``, in alphabetical order: edit, cost and the place after it."""
    found = [("D", DELETE, place)]
    if symbol != GONE:
        kind, extra = symbol // 2, TRUNCATED * (symbol % 2)
        if (kept := keep_place(place, kind)) is not None:
            found.append(("K", extra, kept))
        found.append(("R", REROLE + extra, NEXT[place][1]))
    return found


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """``costs`` of the places once turns may be inserted first."""
    for _ in range(PLACES):
        costs = [min(c, INSERT + costs[NEXT[p][1]]) for p, c in enumerate(costs)]
    return tuple(costs)


@cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors less their smallest cost, and the vectors before each symbol and each block of symbols.

    Vector 0 holds at the end of a conversation. A block's number has its first symbol as the lowest digit.
    """
    impossible = 10 ** 6
    vectors, steps = [with_inserts([0, impossible, impossible, 0])], []
    number = {vectors[0]: 0}
    for vector in vectors:  # grows while it is read
        row = []
        for symbol in range(SYMBOLS):
            costs = with_inserts([min(cost + vector[after] for _, cost, after in options(p, symbol)) for p in range(PLACES)])
            before = tuple(c - min(costs) for c in costs)
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
            row.append(number[before])
        steps.append(row)
    step = np.array(steps)
    block = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):
        block = step[block].reshape(len(vectors), -1)
    return vectors, step, block


def in_blocks(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``symbols`` in rows of ``BLOCK``, each conversation filled up at its front with deleted turns, which change no vector.

    ``starts`` says where conversations begin. Also returns each turn's place in the flattened rows, and for each row
    whether it ends a conversation.
    """
    sizes = np.diff(np.append(starts, len(symbols)))
    rows = -(-sizes // BLOCK)
    ends = np.cumsum(rows)
    at = np.arange(len(symbols)) + np.repeat(ends * BLOCK - np.cumsum(sizes), sizes)
    blocks = np.full(int(ends[-1]) * BLOCK, GONE)
    blocks[at] = symbols
    last = np.zeros(int(ends[-1]), bool)
    last[ends - 1] = True
    return blocks.reshape(-1, BLOCK), at, last


def vectors_ahead(symbols: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """For each turn the number of the cost vector after it; ``end`` is the one after the last turn."""
    _, step, table = tables()
    blocks, at, last = in_blocks(symbols, starts)
    codes, lookup = (blocks @ SYMBOLS ** np.arange(BLOCK)).tolist(), table.tolist()
    after, vector = [0] * len(codes), end
    for b in range(len(codes) - 1, -1, -1):
        if last[b] and b < len(codes) - 1:
            vector = 0
        after[b] = vector
        vector = lookup[vector][codes[b]]
    ahead, current = np.empty_like(blocks), np.array(after)
    for k in range(BLOCK - 1, -1, -1):
        ahead[:, k] = current
        current = step[current, blocks[:, k]]
    return ahead.ravel()[at]


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray] | None:
    """A task's planned turns, their symbols, and where conversations begin."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return None
    table = pa.Table.from_batches(batches)
    ids = table["conv_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    return table, table["symbol"].to_numpy(), np.flatnonzero(np.diff(ids, prepend=-1))


def _edge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a task: its first and last conversation, and the vector before the first for every one after it."""
    if found := _whole(batches):
        table, symbols, starts = found
        _, _, lookup = tables()
        vector = np.arange(len(lookup))
        blocks, _, _ = in_blocks(symbols[:starts[1]] if len(starts) > 1 else symbols, np.array([0]))
        for code in (blocks @ SYMBOLS ** np.arange(BLOCK))[::-1]:
            vector = lookup[vector, code]
        ids = table["conv_id"]
        yield pa.RecordBatch.from_pylist([{"part": table["part"][0].as_py(), "first": ids[0].as_py(), "last": ids[-1].as_py(),
                                           "one": len(starts) == 1, "before": vector.tolist()}],
                                         pa.schema([("part", pa.int32()), ("first", pa.int64()), ("last", pa.int64()),
                                                    ("one", pa.bool_()), ("before", pa.list_(pa.int64()))]))


def _plan(batches: Iterator[pa.RecordBatch], ends: dict[int, int]) -> Iterator[pa.RecordBatch]:
    if found := _whole(batches):
        table, symbols, starts = found
        ahead = vectors_ahead(symbols, starts, ends[table["part"][0].as_py()])
        yield from table.append_column("ahead", pa.array(ahead, pa.int32())).to_batches(max_chunksize=10_000)


def plan_edits(turns: DataFrame) -> DataFrame:
    """Add ``ahead``, the cost vector after each turn, to ``turns`` (conv_id, turn, role, key, symbol and more).

    Each task holds a range of turns. Tasks that share a conversation pass their vectors on through one small row each.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "key"]
    placed = materialize(turns.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("part", F.spark_partition_id())
    edges = placed.select("conv_id", "symbol", "part").mapInArrow(
        _edge, "part int, first long, last long, one boolean, before array<long>").collect()
    ends, later, vector = {}, None, 0
    for e in sorted(edges, key=lambda e: -e.part):
        ends[e.part] = vector if later and later.first == e.last else 0
        later, vector = e, e.before[ends[e.part] if e.one else 0]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
    return placed.mapInArrow(partial(_plan, ends=ends), f"{schema}, ahead int")


@cache
def next_edits(place: int, symbol: int, ahead: int) -> tuple[int, str, int]:
    """Cheapest way past a turn, the alphabetically first of several: turns inserted before it, its edit, the place after it.

    ``ahead`` is the number of the cost vector after the turn.
    """
    later = tables()[0][ahead]
    ways = [[(edit, cost + later[after], after) for edit, cost, after in options(p, symbol)] for p in range(PLACES)]
    costs, inserted = with_inserts([min(cost for _, cost, _ in w) for w in ways]), 0
    while True:
        edit, cost, after = next((w for w in ways[place] if w[1] == costs[place]), ("", 0, 0))
        if edit == "D" or edit and costs[place] != INSERT + costs[NEXT[place][1]]:
            return inserted, edit, after
        place, inserted = NEXT[place][1], inserted + 1


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    names, types = zip(*(f.split() for f in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each conversation in order, from planned turns, each followed by the rows that hold its text."""
    out, conv, place, kept = [], None, 0, None

    def insert(conv_id: int | None, turns: int) -> None:
        nonlocal place
        for _ in range(turns):
            role, place = NEXT[place]
            out.append((conv_id, None, "I", None, None, role, ""))

    for batch in batches:
        for conv_id, turn, role, symbol, fault, copies, ahead, text in zip(*(c.to_pylist() for c in batch.columns)):
            if copies is None:
                if kept:
                    edit, new_role, old_fault, copies = kept
                    out.append((conv_id, turn, edit, old_fault, role, new_role, text))
                    kept, fault = None, "duplicate"
            else:
                if conv != [conv_id]:
                    if conv:
                        insert(conv[0], (0, 2, 1, 0)[place])
                    conv, place = [conv_id], 0
                inserted, edit, after = next_edits(place, symbol, ahead)
                insert(conv_id, inserted)
                if edit != "D":
                    kept, copies = (edit, role if edit == "K" else NEXT[place][0], fault, copies - 1), 0
                place = after
            for k in range(copies or 0):
                out.append((conv_id, turn, "D", "duplicate" if k and fault != "blank" else fault, role, None, None))
                if len(out) >= OUT_ROWS:
                    yield _rows(out, EDITS)
                    out.clear()
        if out:
            yield _rows(out, EDITS)
            out.clear()
    if conv:
        insert(conv[0], (0, 2, 1, 0)[place])
    if out:
        yield _rows(out, EDITS)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation in ``turns`` (conv_id, turn, role, text) a sound order.

    One row for each edit, with the old and new role and the text that stays; deleted turns have neither role nor text, and
    inserted ones an empty text. ``fault`` is the first that a turn has: blank, duplicate (role and text seen earlier in the
    conversation) or truncated (doesn't end in a full stop, question or exclamation mark). Blank and duplicate turns are
    deleted. A null role or text counts as one space. Turns are taken in the order of ``turn``, nulls first, then role and a
    digest of the text. Rows without conv_id are one conversation.

    The rows of a conversation come in order and from one task, which holds a few of them at a time.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    digest = lambda *parts: F.unhex(F.md5(F.concat(*parts)))
    said = said.withColumn("key", digest("text")).withColumn("blank", ~F.col("text").rlike(r"[^ \t-\r]"))
    kind = F.lit(len(ROLES))
    for k, name in enumerate(ROLES):
        kind = F.when(F.substring("role", 1, 1) == name[0], k).otherwise(kind)
    cut = ~F.col("text").rlike(r"[.!?][ \t-\r]*\z")
    distinct = said.select("conv_id", "turn", "role", "key", "blank", cut.alias("cut")).groupBy(
        "conv_id", "turn", "role", "key", "blank", "cut").agg(F.count("*").alias("copies"))
    # Said first at the earliest turn, where a null one comes before all others.
    when = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    distinct = distinct.withColumn("said", digest(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), F.hex("key"), "role"))
    first = distinct.groupBy("said").agg(F.min(when).alias("first"))
    repeated = ~when.eqNullSafe(F.col("first"))
    fault = F.when(F.col("blank"), "blank").when(repeated, "duplicate").when(F.col("cut"), "truncated")
    symbol = F.when(F.col("blank") | repeated, GONE).otherwise(2 * kind + F.col("cut").cast("int"))
    planned = plan_edits(distinct.join(first, "said").select(
        "conv_id", "turn", "role", "key", symbol.alias("symbol"), fault.alias("fault"), "copies"))
    texts = said.filter(~F.col("blank")).select("conv_id", "turn", "role", "key", "text")
    both = planned.drop("part").unionByName(texts, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "key", F.col("copies").isNull())
    return both.select("conv_id", "turn", "role", "symbol", "fault", "copies", "ahead", "text").mapInArrow(_edit, EDITS)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, out = None, []

    def close() -> tuple:
        gaps = last_turn - first_turn + 1 - turns if turns else 0
        return conv[0], gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), sha.hexdigest()

    for batch in batches:
        for conv_id, turn, edit, fault, old_role, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != [conv_id]:
                if conv:
                    out.append(close())
                conv, faults, sha, audit = [conv_id], dict.fromkeys(("blank", "duplicate", "truncated"), 0), hashlib.sha256(), []
                first_turn = last_turn = before = None
                turns = illegal = cost = stay = 0
            audit.append(edit)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if fault:
                faults[fault] += 1
            if edit != "I":
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turn != last_turn:
                    first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
            if edit != "D":
                sha.update(f"{chr(10) * bool(stay)}{role}:{text}".encode())
                stay += 1
        if out:
            yield _rows(out, REPORT)
            out = []
    if conv:
        yield _rows([close()], REPORT)


def report(edits: DataFrame) -> DataFrame:
    """One row for each conversation in ``edits``, as ``repair`` returns them.

    gaps (turn numbers that are missing between the first and the last), the number of turns by fault, illegal (neighbouring
    turns whose roles can't follow each other), the edits' cost, audit (their initials in order) and the SHA-256 digest of
    the repaired conversation, a line of ``role:text`` for each turn.
    """
    return edits.mapInArrow(_report, REPORT)
