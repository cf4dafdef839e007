"""Trie of conversation beginnings: which turns many conversations share, and what caching them would save.

Built as a burst trie. Conversations lie in containers under the nodes of a small trie at the top, each as the rest of its
turns. A container with more than ``CAPACITY`` different ones bursts: its node joins the top trie, and what it held moves on
by next turn. The remaining containers are spread over the tasks, sorted, and swept once, which visits the nodes of a
subtree one after the other. Conversations that are the same from beginning to end are one entry with a count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicfeed.operators.joins import bounded_broadcast
from civicfeed.operators.store import materialize

# Different conversations in one container.
CAPACITY = 1000
# Conversation ids joined to one text before they are hashed in order: 2 to this power.
ID_BITS = 8
OUT_ROWS = 5000
NOTHING = hashlib.sha256().hexdigest()
SWEPT = ("parent binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's ids, which come as consecutive texts in ascending order."""
    last, sha, out = None, None, []
    for batch in batches:
        for path, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if path != last:
                if last is not None:
                    out.append((last, sha.hexdigest()))
                last, sha = path, hashlib.sha256(ids.encode())
            else:
                sha.update(f",{ids}".encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["path", "ends"])
            out = []
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([sha.hexdigest()])], ["path", "ends"])


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Different sequences of turns: ``rest`` (key and n, the length of each turn), n, conv_id (the smallest) and ends."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = digest(F.length(role).cast("string"), F.lit(":"), role, text)
    held = turns.select("conv_id", F.struct("turn", key.alias("key"), F.length(text).alias("n")).alias("step")).groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list("step")), lambda s: F.struct(s["key"].alias("key"), s["n"].alias("n"))).alias("rest"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("id")).distinct()
        held = held.join(ids, F.col("conv_id").eqNullSafe(F.col("id")), "full").select(
            F.coalesce("conv_id", "id").alias("conv_id"), F.coalesce("rest", F.array().cast(held.schema["rest"].dataType)).alias("rest"))
    held = materialize(held.withColumn("path", digest(F.array_join(F.transform("rest", lambda s: F.hex(s["key"])), ""))))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ids = held.filter(F.col("conv_id").isNotNull()).groupBy("path", F.shiftright("conv_id", ID_BITS).alias("block")).agg(joined.alias("ids"))
    ends = ids.repartition("path").sortWithinPartitions("path", "block").select("path", "ids").mapInArrow(
        _hash_ids, "path binary, ends string")
    same = held.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.any_value("rest").alias("rest"))
    return same.join(ends, "path", "left").select("rest", "n", "conv_id", F.coalesce("ends", F.lit(NOTHING)).alias("ends"))


class _Node:
    """An open node of the sweep. Closed children wait here until the smallest member is known."""

    __slots__ = ("length", "n", "conv", "ends", "children", "leaves", "saved")

    def __init__(self, length: int):
        self.length, self.n, self.conv, self.ends, self.children, self.leaves, self.saved = length, 0, None, None, [], 0, 0

    def add(self, n: int, conv: int | None) -> None:
        self.n += n
        if conv is not None and (self.conv is None or conv < self.conv):
            self.conv = conv


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, head, path, stack, above, top = [], None, [], [], None, 0

    def close(keep: int) -> None:
        """Close all nodes but the first ``keep``."""
        while len(stack) > keep:
            node, depth = stack.pop(), top + len(stack)
            node.saved += (node.n - 1) * node.length
            out.extend((None, node.conv, *child) for child in node.children)
            done = (node.conv, depth, node.n, len(node.children), node.leaves or 1, node.saved, node.ends or NOTHING)
            if stack:
                up = stack[-1]
                up.add(node.n, node.conv)
                up.children.append(done)
                up.leaves += node.leaves or 1
                up.saved += node.saved
            else:
                out.append((above, None, *done))

    def rows() -> pa.RecordBatch:
        kinds = [pa.binary(), *[pa.int64()] * 7, pa.string()]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], [f.split()[0] for f in SWEPT.split(", ")])
        out.clear()
        return batch

    for batch in batches:
        names, steps = batch.schema.names, batch.column("rest")
        keys, lengths = (c.to_pylist() for c in steps.flatten().flatten())
        edges = (steps.offsets.to_numpy() - steps.offsets[0].as_py()).tolist()
        columns = (batch.column(names.index(c)).to_pylist() for c in ("head", "parent", "depth", "length", "n", "conv_id", "ends"))
        for low, high, (new_head, parent, depth, length, n, conv, ends) in zip(edges, edges[1:], zip(*columns)):
            rest = keys[low:high]
            if new_head != head:
                close(0)
                head, above, top, path = new_head, parent, depth, []
                stack.append(_Node(length))
            common = next((k for k, (a, b) in enumerate(zip(path, rest)) if a != b), min(len(path), len(rest)))
            close(common + 1)
            stack.extend(_Node(x) for x in lengths[low + common:high])
            stack[-1].add(n, conv)
            stack[-1].ends, path = ends, rest
            if len(out) >= OUT_ROWS:
                yield rows()
    close(0)
    if out:
        yield rows()


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text), one for each different sequence of first turns.

    The root has depth 0 and all conversations as members, also those that only ``conversations`` (conv_id) lists because they
    have no turns. A node has its smallest member conv_id, that of its parent, the number of members, children and leaves
    (itself, if it has no children), saved_tokens (characters that members but the first repeat in the subtree), and the
    SHA-256 digest of the ids of the conversations that end there, in ascending order and joined by commas.

    Turns are in the order of ``turn``, nulls first, and those of the same number in the order of a digest. A null role
    or text counts as empty. Rows without conv_id are one conversation, which counts as a member but has no id to show.
    Without any conversation there is no root either.
    """
    pool = distinct_conversations(turns, conversations).select(
        F.lit(b"").alias("parent"), F.unhex(F.md5(F.lit(""))).alias("head"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("length"),
        "n", "conv_id", "ends", "rest")
    pool, tops, ready = materialize(pool), [], []
    while True:
        ended = F.when(F.size("rest") == 0, F.col("ends"))
        tops.append(materialize(pool.groupBy("parent", "head", "depth", "length").agg(
            F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.coalesce(F.max(ended), F.lit(NOTHING)).alias("ends_sha256"))))
        moved = pool.filter(F.size("rest") > 0).select(
            F.col("head").alias("parent"), digest("head", F.col("rest")[0]["key"]).alias("head"), (F.col("depth") + 1).alias("depth"),
            F.col("rest")[0]["n"].alias("length"), "n", "conv_id", "ends", F.slice("rest", 2, F.size("rest")).alias("rest"))
        crowded = materialize(moved.groupBy("head").count().filter(F.col("count") > capacity).select("head"))
        if crowded.isEmpty():
            ready.append(moved)
            break
        ready.append(moved.join(bounded_broadcast(crowded), "head", "left_anti").select(moved.columns))
        pool = materialize(moved.join(bounded_broadcast(crowded), "head", "left_semi").select(moved.columns))
    containers = ready[0]
    for more in ready[1:]:
        containers = containers.union(more)
    swept = materialize(containers.repartition("head").sortWithinPartitions("head", "rest").mapInArrow(_sweep, SWEPT))
    sums = ["parent", "n_leaves", "saved_tokens"]
    below, found = swept.filter("parent is not null").select(sums), []
    for level in reversed(tops):
        totals = below.groupBy(F.col("parent").alias("up")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"))
        found.append(materialize(level.join(totals, F.col("head") == F.col("up"), "left").select(
            "parent", "head", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.coalesce("below", F.lit(0)) + (F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens"), "ends_sha256")))
        below = below.union(found[-1].select(sums))
    upper = found[0]
    for more in found[1:]:
        upper = upper.union(more)
    parents = upper.select(F.col("head").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    hanging = swept.filter("parent is not null").drop("parent_conv_id").unionByName(upper.drop("head"))
    placed = hanging.join(parents, F.col("parent") == F.col("up"), "left")
    return placed.select(NODES).union(swept.filter("parent is null").select(NODES))
