"""The trie of conversation beginnings against plain Python (all turns are made up for the tests)."""

import hashlib
import random

import pytest

from civicfeed.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(talks):
    """Nodes of ``talks`` (id: turns) as rows in the order of the trie's columns."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = sorted(c for c in ids if len(talks[c]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(talks):
    rows = [(c, t, role or None, text or None, "clashing name") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("capacity", [1000, 3])  # three: several levels burst
def test_all_nodes(spark, capacity):
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "é", "Hello there.", "x" * 3000]))
    talks = {c: [turn() for _ in range(rng.randint(0, 4))] for c in range(-20, 250)}
    talks |= {c: [("user", "Same to all.")] * 3 for c in range(1000, 1700)}
    talks[5000] = [("user", str(k)) for k in range(500)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = build_trie(spark.createDataFrame(rows_of(talks), SCHEMA), ids, capacity).collect()
    assert sorted(map(tuple, got), key=str) == expected(talks)


def test_odd_rows(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
    rows = [(None, 0, "user", "a", ""), (None, None, None, None, ""), (3, 0, "user", "a", ""), (3, 0, "user", "a", "")]
    got = {(r.depth, r.conv_id): r.n_convs for r in build_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(0, 3): 2, (1, 3): 1, (2, 3): 1, (1, None): 1, (2, None): 1}
