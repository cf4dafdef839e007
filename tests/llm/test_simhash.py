"""SimHash fingerprints and their search against plain Python (all texts are made up for the tests)."""

import random
import re

import numpy as np
import pytest
import xxhash

from civicfeed.llm import simhash
from civicfeed.llm.simhash import find_links, find_similar, flips, thresholds

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def families(values, distance=3):
    """For each value the smallest place reachable over steps of at most ``distance`` bits."""
    parent = list(range(len(values)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [find(i) for i in range(len(values))]


def test_documents(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 6)))
    texts = [None, "", " \t\n", "One two", "one  TWO", "one", "É a b", "é a b", "a a a a a a a a", "x" * 5000,
             " ".join(word() for _ in range(70_000))]
    for _ in range(10):
        original = [word() for _ in range(rng.randint(100, 400))]
        texts.append(" ".join(original))
        for _ in range(6):
            copy = list(original)
            copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "clashing name") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in find_similar(docs).collect()}
    want = [fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in want]
    assert [got[i].component_id for i in range(len(texts))] == families(want)


@pytest.mark.parametrize("parts,row_cost", [((2,), 500), ((3,), 500), ((4,), 500), ((2, 3, 4), 0)])
def test_search_loses_no_link(spark, monkeypatch, parts, row_cost):
    monkeypatch.setattr(simhash, "PARTS", parts)
    monkeypatch.setattr(simhash, "ROW_COST", row_cost)
    monkeypatch.setattr(simhash, "BLOCK", 20)  # crowded buckets are split
    rng = random.Random(6)
    values = {0, 7, (1 << 64) - 1}
    for _ in range(40):
        v = rng.getrandbits(64) & ~0xFFFFF  # twenty bits that never vary much
        for _ in range(12):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    values = sorted(values)
    fps = spark.createDataFrame([(simhash.signed(v),) for v in values], "fp long")
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for r in find_links(fps).collect():
        a, b = r.a % (1 << 64), r.b % (1 << 64)
        assert (a ^ b).bit_count() <= 3
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    assert [find(v) for v in values] == [values[i] for i in families(values)]


def test_thresholds_are_the_cheapest():
    rng = np.random.default_rng(1)
    costs = [[0.0, *np.cumsum(rng.random(4)).tolist()] for _ in range(3)]
    cost, within = thresholds(costs, 4)
    every = [(sum(c[u] for c, u in zip(costs, us))) for us in np.ndindex(5, 5, 5) if sum(us) == 4]
    assert cost == pytest.approx(min(every)) and sum(t + 1 for t in within) == 4
    assert len(flips(0b10110, 2)) == 1 + 3 + 3


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert find_similar(spark.createDataFrame([], schema)).isEmpty()
    rows = find_similar(spark.createDataFrame([(4, "a b c")] * 2 + [(None, "a b c"), (None, "d e f g")], schema)).collect()
    assert sorted(str(r.component_id) for r in rows) == ["4", "4", "4", "None"]
