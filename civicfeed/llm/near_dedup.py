"""Near-duplicate documents through bottom-k sketches.

One hash function orders a document's five-word shingles, and its smallest hashes are the sketch. Inverted lists of
these values bring documents together. All members of a list whose sizes allow it are compared on their full sets of
shingles: a long list is split into blocks, and each pair of blocks is one piece of work. Links are followed to
components.

Documents with the same set of shingles are one node throughout, however many copies there are.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.shared_files import map_array, new_file
from civicfeed.llm.text import ascii_lower, documents, let, words
from civicfeed.operators.joins import bounded_broadcast
from civicfeed.operators.store import materialize
from civicfeed.session import scratch_path

SHINGLE_WORDS = 5
# Values of each sketch that have an inverted list.
LISTED = 16
# So many of them, the rarest first, bring a document together with others. The rarest value that two similar documents
# share comes after those that only one of them has, and more than eleven of 16 are hardly ever such (below 1 in 10,000
# even at a similarity of 0.8).
RAREST = 12
PERCENT = 85
# Documents in one block of a long list.
BLOCK = 500
# Ids (16 bytes a row) sent to every task to pick their documents; more of them are joined by a shuffle.
SENT_IDS = 500_000


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run, one without words has none."""
    hashes = F.transform(words(ascii_lower(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w))
    runs = let(hashes, lambda h: F.when(F.size(h) >= size, F.transform(
        F.sequence(F.lit(1), F.size(h) - size + 1), lambda i: F.xxhash64(F.slice(h, i, size))))
        .when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))
    return F.sort_array(F.array_distinct(runs))


def components(links: DataFrame) -> DataFrame:
    """node and ``component`` (its smallest node) for every node in ``links`` (a, b).

    Alternates two steps until nothing changes: every neighbour above a node is tied to the node's smallest
    neighbour, then those below it are. Links stay as many or fewer, and nothing is collected.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        tied = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("m"))
        links = materialize(tied.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least.select("a", "m")).filter("a != b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _store_sets(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the sets (node, set) one after the other to a file, and say where each lies."""
    uri, out, at = None, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if out is None:
            uri, out = new_file(folder, ".sets")
        sets = batch.column(1)
        sizes = np.diff(sets.offsets.to_numpy())
        out.write(sets.flatten().to_numpy().astype("<i8").tobytes())
        ends = at + np.cumsum(sizes, dtype=np.int64)
        at = int(ends[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([TaskContext.get().partitionId()] * len(sizes), pa.int32()),
             pa.array([uri] * len(sizes)), pa.array(ends - sizes), pa.array(sizes, pa.int32())],
            ["node", "file", "uri", "start", "n"])
    if out is not None:
        out.close()


@functools.lru_cache(maxsize=1024)
def _sets(uri: str) -> np.ndarray:
    return map_array(uri, "<i8")


def linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (places in ``sets``) that join all similar sets, as few as that takes.

    With two sides only sets of different sides are compared, else all with each other.
    """
    order = np.argsort(side, kind="stable")
    split = int(np.count_nonzero(side == 0))
    first, second = (order[:split], order[split:]) if 0 < split < len(sets) else (order, order)
    sizes = np.array([len(s) for s in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = lambda i: ids[ends[i] - sizes[i]:ends[i]]
    # By size, so that those of a similar size are one slice.
    second = second[np.argsort(sizes[second], kind="stable")]
    theirs, rows = sizes[second], np.concatenate([own(j) for j in second])
    starts = np.concatenate([[0], np.cumsum(theirs)])
    group, marked, links = np.arange(len(sets)), np.zeros(len(values), np.int32), []
    for i in first:
        low = np.searchsorted(100 * theirs, percent * sizes[i])
        high = np.searchsorted(percent * theirs, 100 * sizes[i], side="right")
        if low == high or (group[second[low:high]] == group[i]).all():
            continue
        marked[own(i)] = 1
        common = np.add.reduceat(marked[rows[starts[low]:starts[high]]], starts[low:high] - starts[low])
        marked[own(i)] = 0
        for j in second[low:high][100 * common >= percent * (sizes[i] + theirs[low:high] - common)]:
            if group[i] != group[j]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _compare(batches: Iterator[pa.RecordBatch], files: dict[int, str], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = [], []
        members = batch.column(0)
        node, file, start, n, side = (c.to_numpy() for c in members.flatten().flatten())
        edges = np.concatenate([[0], np.cumsum(np.diff(members.offsets.to_numpy()))])
        for low, high in zip(edges, edges[1:]):
            sets = [_sets(files[f])[s:s + k] for f, s, k in zip(file[low:high].tolist(), start[low:high].tolist(), n[low:high].tolist())]
            for i, j in linked(sets, side[low:high], percent):
                a.append(node[low + i])
                b.append(node[low + j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _blocks(listed: DataFrame, percent: int) -> DataFrame:
    """``listed`` (value, node, n) with ``work`` and ``side``: each two members of similar size share a piece of work.

    A list of up to ``BLOCK`` members is one piece. Longer ones are split by size, so that similar documents are in the
    same or neighbouring classes, and then into blocks; each two blocks of such classes are a piece with two sides.
    """
    lists = listed.groupBy("value").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("digest"))
    # Of lists with the same members one is enough.
    lists = materialize(lists.filter("members > 1").groupBy("members", "digest").agg(F.min("value").alias("value")))
    short = listed.join(lists.filter(F.col("members") <= BLOCK).select("value"), "value").select(
        "node", F.struct("value", *[F.lit(0).alias(c) for c in ("c", "p", "d", "q")]).alias("work"), F.lit(0).alias("side"))
    # A little wider than the similarity, so that rounding never puts two classes between similar sizes.
    width = -math.log(min(percent, 99) / 100) * 1.000001
    long = listed.join(F.broadcast(lists.filter(F.col("members") > BLOCK).select("value")), "value").withColumn(
        "c", F.floor(F.log("n") / width).cast("int"))
    classes = long.groupBy("value", "c").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = materialize(classes.groupBy("value").agg(F.map_from_entries(F.collect_list(F.struct("c", "blocks"))).alias("blocks")))
    count = lambda c: F.coalesce(F.try_element_at("blocks", c), F.lit(0))
    c, p = F.col("c"), F.col("p")
    piece = lambda c, p, d, q, side: F.struct(F.struct(
        F.col("value"), c.alias("c"), p.alias("p"), d.alias("d"), q.alias("q")).alias("work"), side.cast("int").alias("side"))
    each = lambda n, body: F.transform(F.filter(F.sequence(F.lit(0), n), lambda q: q < n), body)
    long = long.join(F.broadcast(blocks), "value").withColumn("p", F.pmod(F.xxhash64("node", "value"), count(c)).cast("int"))
    long = long.select("node", F.explode(F.concat(
        each(count(c), lambda q: piece(c, F.least(p, q), c, F.greatest(p, q), p > q)),
        each(count(c + 1), lambda q: piece(c, p, c + 1, q, F.lit(0))),
        each(count(c - 1), lambda q: piece(c - 1, q, c, p, F.lit(1))))).alias("x")).select("node", "x.work", "x.side")
    return short.union(long)


def find_near_copies(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) its component of near-duplicates.

    Documents are linked when their sets of ``size``-word shingles have a similarity of at least ``percent``.
    component_id is the smallest doc_id reachable, and only that document is kept. Texts without words, null ones
    included, are linked with nothing. Adds n_shingles (size of the set), component_id and kept.
    """
    docs = docs.select("doc_id", "text")
    sized = materialize(docs.select("doc_id", shingles(F.col("text"), size).alias("set")).select(
        "doc_id", F.size("set").cast("long").alias("n_shingles"), F.xxhash64("set").alias("node"),
        F.slice("set", 1, LISTED).alias("values")))
    full = sized.filter("n_shingles > 0")
    first = full.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    values = full.select("node", F.col("n_shingles").alias("n"), F.explode("values").alias("value"))
    shared = materialize(values.groupBy("value").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter(
        "low < high").select("value"))
    listed = materialize(values.join(bounded_broadcast(shared, SENT_IDS), "value").distinct())
    members = listed.groupBy("value").agg(F.count("*").alias("members"))
    ranked = listed.join(members, "value").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("members", "value"))).alias("v"))
    # Values that no other document has are the rarest of all.
    own = F.least("n", F.lit(LISTED)).cast("int") - F.size("v")
    ranked = ranked.withColumn("v", F.slice("v", F.lit(1), F.greatest(RAREST - own, F.lit(0)))).filter("size(v) > 0")
    listed = materialize(ranked.select("node", "n", F.explode("v.value").alias("value")))
    work = materialize(_blocks(listed, percent))
    # One document of each node that meets others; ids may be null.
    ids = first.join(work.select("node").distinct(), "node", "left_semi").select(F.col("first_id").alias("id")).distinct()
    chosen = docs.join(bounded_broadcast(materialize(ids), SENT_IDS), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    # A generator keeps the optimizer from computing the set again for its hash.
    sets = materialize(chosen.select(F.explode(F.array(shingles(F.col("text"), size))).alias("set")).select(
        F.xxhash64("set").alias("node"), "set").mapInArrow(
        partial(_store_sets, folder=scratch_path(docs.sparkSession, "shingles")),
        "node long, file int, uri string, start long, n int"))
    files = {r["file"]: r["uri"] for r in sets.select("file", "uri").distinct().collect()}
    places = sets.groupBy("node").agg(F.min(F.struct("file", "start", "n")).alias("at"))
    pieces = work.join(places, "node").groupBy("work").agg(
        F.collect_list(F.struct("node", "at.file", "at.start", "at.n", "side")).alias("members"))
    links = materialize(pieces.select("members").mapInArrow(partial(_compare, files=files, percent=percent), "a long, b long"))
    grouped = components(links)
    named = first.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = named.join(smallest, "component").select("node", "component_id")
    return sized.select("doc_id", "n_shingles", "node").join(component, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate component of every document; one document of each component is kept."""
    return find_near_copies(documents(spark, base, "doc_id", "text"))
