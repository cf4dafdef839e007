"""Repair of conversations against trying every sequence of edits (all turns are made up for the tests)."""

import hashlib
import random
import re
from functools import cache

from civicfeed.llm.turn_repair import repair, report

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, audit, repaired lines) of ``turns`` (role, text, fault): the least of all ways to edit them."""
    @cache
    def rest(i, before, inserted):
        ways = [(0, "", ())] if i == len(turns) and before in ("", "a") else []
        steps = [("I", 3, r, f"{r}:", i, inserted + 1) for r in ("user", "assistant") if inserted < 3]
        if i < len(turns):
            role, text, fault = turns[i]
            steps.append(("D", 4, None, None, i + 1, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps.append(("K", extra, role, f"{role}:{text}", i + 1, 0))
                steps += [("R", 3 + extra, r, f"{r}:{text}", i + 1, 0) for r in ("user", "assistant")]
        for letter, cost, role, line, j, n in steps:
            if role is None:
                later = rest(j, before, n)
            else:
                later = rest(j, role[0], n) if role and role[0] in FOLLOWS[before] else None
            if later:
                ways.append((cost + later[0], letter + later[1], (line,) * (line is not None) + later[2]))
        return min(ways, default=None)

    return rest(0, "", 0)


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, lines = cheapest(tuple(turns))
    numbers = [t for t, _, _ in rows if t is not None]
    faults = [f for _, _, f in turns]
    initials = [r[:1] for r, _, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(n, longest):
    rng = random.Random(n)
    texts = ["Yes.", "No?", "cut off", "", " \n", "Well! ", "a ", "x. y", None]
    return {c: [(rng.choice([None, *range(9)]) if rng.random() < .2 else t, rng.choice(["system", "user", "user", "assistant", "tool", None, ""]),
                 rng.choice(texts) if rng.random() < .6 else f"Own {t}.") for t in range(rng.randint(1, longest))] for c in range(n)}


def check(spark, talks):
    rows = [(c, *r, "clashing name") for c, rows in talks.items() for r in rows]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in report(repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {c: expected(r) for c, r in talks.items()}


def test_every_edit_tried(spark):
    talks = conversations(300, 7)
    talks[None] = [(1, "user", "Who?"), (2, "assistant", "Nobody.")]
    talks[1000] = [(3, "user", "Again.")] * 40
    check(spark, talks)


def test_copies_of_a_deleted_turn_are_duplicates(spark):
    """A sound turn that is deleted because of its place: its copies still repeat it."""
    talk = [(1, "user", "Who?"), (2, "system", "Rules."), (2, "system", "Rules."), (3, "assistant", "Nobody.")]
    assert expected(talk)[1:4] == (0, 1, 0) and expected(talk)[5:7] == (8, "KDDK")
    check(spark, {1: talk})


def test_conversation_over_many_tasks(spark):
    """Planning in ranges gives the edits that one task would have found."""
    rng = random.Random(2)
    rows = [(7, t, rng.choice(["user", "assistant", "assistant", "system"]), f"{t}" + "." * (t % 3 > 0)) for t in range(3000)]
    rows += [(8, t, rng.choice(["user", "assistant"]), f"{t}.") for t in range(50)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    wide = repair(frame).select("conv_id", "turn", "edit").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    narrow = repair(frame).select("conv_id", "turn", "edit").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    edits = lambda rows, c: [r for r in rows if r.conv_id == c]
    assert edits(wide, 7) == edits(narrow, 7) and edits(wide, 8) == edits(narrow, 8)
    assert sum(r.edit != "I" for r in wide) == len(rows)


def test_no_rows(spark):
    assert report(repair(spark.createDataFrame([], SCHEMA))).isEmpty()
