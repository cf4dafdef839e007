"""Near-duplicate documents by SimHash fingerprints, found with a generalised pigeonhole search.

The 64 bits are grouped into parts of correlated bits, and each part gets a threshold of its own. For a search distance
of d, thresholds that sum to d + 1 - (number of parts) are enough: two fingerprints within d bits of each other are
within the threshold of at least one part. Dynamic programming picks the cheapest thresholds from the number of pairs
that each part is expected to bring together. Fingerprints then meet in the buckets of their parts' values, and every
pair that meets is checked on all 64 bits.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.near_dedup import components
from civicfeed.llm.text import ascii_lower, documents, let, words
from civicfeed.operators.joins import bounded_broadcast
from civicfeed.operators.store import materialize

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 3
# Numbers of parts to choose from.
PARTS = (2, 3, 4)
# Fingerprints that all others are compared with to estimate how many pairs a part brings together.
PIVOTS = 256
# Cost of sending one fingerprint to one bucket, in comparisons of two fingerprints.
ROW_COST = 500
# Fingerprints in one block of a crowded bucket.
BLOCK = 4096
CHUNK = 1 << 16


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of each run of ``size`` words, repeats included; a shorter text is one run."""
    return let(words(ascii_lower(F.coalesce(text, F.lit("")))), lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(w, i + k) for k in range(size)]))))
        .when(F.size(w) > 0, F.array(F.xxhash64(F.concat_ws(" ", w)))).otherwise(F.array().cast("array<bigint>")))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each document (``sizes`` consecutive ``hashes``) the bits set in more than half of its hashes."""
    owner, votes = np.repeat(np.arange(len(sizes)), sizes), np.zeros((len(sizes), BITS), np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owner[at:at + CHUNK]
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    return np.packbits(2 * votes > sizes[:, None], axis=1, bitorder="little").view("<i8").ravel()


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            hashes = batch.column(1)
            found = majority_bits(hashes.flatten().to_numpy(), np.diff(hashes.offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fp"])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``fp``, the 64-bit SimHash, for every row of ``docs`` (doc_id, text); zero for a text without words."""
    return docs.select("doc_id", shingle_hashes(F.col("text"), size).alias("hashes")).mapInArrow(
        _fingerprints, "doc_id long, fp long")


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints have bits i and j both set, as rows (64 * i + j, n)."""
    common = np.zeros((BITS, BITS))
    for batch in batches:
        fp = batch.column(0).to_numpy()
        for at in range(0, len(fp), CHUNK):
            bits = np.unpackbits(fp[at:at + CHUNK].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            common += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int64()), pa.array(common.ravel().astype(np.int64))],
                                     ["k", "n"])


def group_bits(common: np.ndarray, total: int, parts: int) -> list[int]:
    """``parts`` bit masks that cover all bits, each filled with the bits that correlate most with those in it.

    ``common[i, j]`` is the number of fingerprints, out of ``total``, that have bits i and j set.
    """
    share = np.diag(common) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(common / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, masks = set(range(BITS)), []
    for k in range(parts):
        part = [max(sorted(free), key=lambda i: related[i, sorted(free)].sum())]
        free.remove(part[0])
        while len(part) < BITS * (k + 1) // parts - BITS * k // parts:
            part.append(max(sorted(free), key=lambda i: related[i, part].sum()))
            free.remove(part[-1])
        masks.append(sum(1 << i for i in part))
    return masks


def _count_near(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, masks: list[int], distance: int) -> Iterator[pa.RecordBatch]:
    """How many (fingerprint, pivot) pairs are within 0 to ``distance`` bits in each mask, as rows (mask, within, n)."""
    near = np.zeros((len(masks), distance + 1), np.int64)
    for batch in batches:
        fp = batch.column(0).to_numpy().view(np.uint64)
        for at in range(0, len(fp), CHUNK // 16):
            differ = fp[at:at + CHUNK // 16, None] ^ pivots
            for k, mask in enumerate(masks):
                counts = np.bincount(np.bitwise_count(differ & np.uint64(mask)).ravel(), minlength=BITS + 1)
                near[k] += np.cumsum(counts)[:distance + 1]
    k, within = np.indices(near.shape)
    yield pa.RecordBatch.from_arrays([pa.array(c.ravel().astype(np.int64)) for c in (k, within, near)], ["k", "within", "n"])


def thresholds(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Cheapest way to share ``units`` among parts: total cost, and for each part its units less one.

    ``costs[i][u]`` is the cost of giving part i u units. A part with u units finds everything within u - 1 bits, and
    one with none (-1) isn't searched.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        best = {n: min((best[n - u][0] + cost[u], best[n - u][1] + [u - 1]) for u in range(n + 1) if n - u in best)
                for n in range(units + 1)}
    return best[units]


def plan_search(fps: DataFrame, distance: int) -> list[tuple[int, int]]:
    """Parts to search, as (bit mask, threshold), for the distinct fingerprints ``fps`` (fp)."""
    total = fps.count()
    common = np.zeros(BITS * BITS)
    for r in fps.mapInArrow(_count_common, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).collect():
        common[r.k] = r.n
    pivots = np.array([r.fp for r in fps.orderBy(F.xxhash64("fp")).limit(PIVOTS).collect()], np.int64).view(np.uint64)
    choices = [group_bits(common.reshape(BITS, BITS), total, n) for n in PARTS]
    masks = [m for choice in choices for m in choice]
    near = {(r.k, r.within): r.n for r in fps.mapInArrow(
        partial(_count_near, pivots=pivots, masks=masks, distance=distance), "k long, within long, n long")
        .groupBy("k", "within").agg(F.sum("n").alias("n")).collect()}
    plans = []
    for choice in choices:
        costs = []
        for mask in choice:
            width, cost = mask.bit_count(), [0.0]
            for within in range(distance + 1):
                values = sum(math.comb(width, k) for k in range(within + 1))
                # Each pivot meets itself; pairs too rare for the pivots to show are taken as evenly spread.
                pairs = max((near.get((masks.index(mask), within), 0) - len(pivots)) / max(len(pivots), 1), total * values / 2 ** width)
                cost.append(total * (ROW_COST * (values + 1) / 2 + pairs / 2))
            costs.append(cost)
        cost, within = thresholds(costs, distance + 1)
        plans.append((cost, [(m, t) for m, t in zip(choice, within) if t >= 0]))
    return min(plans)[1]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def flips(mask: int, within: int) -> list[int]:
    """Every change of at most ``within`` of the bits in ``mask``."""
    bits = [1 << i for i in range(BITS) if mask >> i & 1]
    return [signed(sum(c)) for k in range(within + 1) for c in itertools.combinations(bits, k)]


def linked(fp: np.ndarray, own: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all of ``fp`` within ``distance`` bits of each other, as few as that takes.

    Only pairs with at least one fingerprint marked in ``own`` are compared.
    """
    fp, group, links = fp.view(np.uint64), np.arange(len(fp)), []
    for i in np.flatnonzero(own):
        for j in np.flatnonzero((np.bitwise_count(fp ^ fp[i]) <= distance) & (group != group[i])):
            if group[i] != group[j]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column(0)
        fp, own = (c.to_numpy(zero_copy_only=False) for c in members.flatten().flatten())
        edges, a, b = np.concatenate([[0], np.cumsum(np.diff(members.offsets.to_numpy()))]), [], []
        for low, high in zip(edges, edges[1:]):
            for i, j in linked(fp[low:high], own[low:high], distance):
                a.append(fp[low + i])
                b.append(fp[low + j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def find_links(fps: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fps`` (fp) within ``distance`` bits of each other.

    A fingerprint goes to the bucket of its own value in each part, and to the buckets of smaller values within the
    part's threshold. Crowded buckets are split into blocks, and each two blocks are one piece of work.
    """
    probes = []
    for k, (mask, within) in enumerate(plan_search(fps, distance)):
        own = F.col("fp").bitwiseAND(F.lit(signed(mask)))
        near = F.array(*[F.lit(f).cast("long") for f in flips(mask, within)])
        probes.append(F.transform(F.filter(F.transform(near, lambda f: own.bitwiseXOR(f)), lambda v: v <= own),
                                  lambda v: F.struct(F.lit(k).alias("part"), v.alias("value"), (v == own).alias("own"))))
    sent = fps.select("fp", F.explode(F.concat(*probes)).alias("x")).select("fp", "x.*")
    crowded = materialize(sent.groupBy("part", "value").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1"))
    split = sent.join(bounded_broadcast(crowded), ["part", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    p = F.pmod(F.xxhash64("fp", "part"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda q: q != p))
    pieces = split.select("part", "value", "fp", "own", p.alias("p"), F.explode(others).alias("q")).groupBy(
        "part", "value", F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")).agg(
        F.collect_list(F.struct("fp", "own")).alias("members"))
    return pieces.filter(F.size("members") > 1).select("members").mapInArrow(partial(_compare, distance=distance), "a long, b long")


def find_similar(docs: DataFrame, distance: int = DISTANCE, size: int = SHINGLE_WORDS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) its fingerprint and its component of similar documents.

    Documents are linked when their fingerprints differ in at most ``distance`` bits. component_id is the smallest
    doc_id reachable. Texts without words, null ones included, have a fingerprint of zero and are linked like any other.
    Rows that repeat an id, or have none, are documents of their own; a component without any id has a null one.
    """
    marked = materialize(fingerprints(docs, size))
    first = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    grouped = components(materialize(find_links(first.select("fp"), distance)))
    named = first.join(grouped, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = named.join(smallest, "component").select("fp", "component_id")
    return marked.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents_query(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return find_similar(documents(spark, base, "doc_id", "text"))
