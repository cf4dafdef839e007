"""Exact and near-duplicate detection against plain Python over rows built here (all texts are made up for the tests)."""

import hashlib
import random
import re

import pytest

from civicfeed.llm import near_dedup
from civicfeed.llm.exact_dedup import build_directory, find_copies
from civicfeed.llm.near_dedup import components, find_near_copies

SCHEMA = "doc_id long, text string, keep_id string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 6)))
    texts = [None, "", " \t\n", "One two", "one  TWO", "É a b c d e f", "é a b c d e f", "a b c d e", "x" * 5000]
    shared = " ".join(word() for _ in range(30))
    for _ in range(12):
        original = [word() for _ in range(rng.randint(40, 200))]
        texts.append(" ".join(original))
        for _ in range(rng.randint(1, 12)):
            copy = list(original)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 8])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join([shared, *(word() for _ in range(60))]))
    return [(i, t, "clashing name") for i, t in enumerate(texts)]


def test_exact_copies(spark, rows):
    rows = rows + [(1000, rows[20][1].upper().replace("É", "é"), None), (None, "One two", None)]
    groups = {}
    for i, t, _ in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    want = sorted((str(i), str(k := max((x for x in groups[n] if x is not None), default=None)), len(groups[n]), i == k,
                   hashlib.sha256(n.encode()).hexdigest()) for i, t, _ in rows for n in [(t or "").translate(LOWER)])
    docs = spark.createDataFrame(rows, SCHEMA)
    for bits in (60, 3):  # with three bits many texts share a key
        got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256)
                     for r in find_copies(docs, capacity=4, key_bits=bits).collect())
        assert got == want


def test_directory_doubles_until_buckets_fit(spark):
    keys = spark.range(100).selectExpr("id * 3 as key")
    depth, directory = build_directory(keys, capacity=8, key_bits=10)
    entries = directory.collect()
    assert max(r.n_keys for r in entries) <= 8 and sum(r.n_keys for r in entries) == 100
    assert all(r.local_depth in (depth - 1, depth) for r in entries)
    pages = {}
    for r in entries:
        pages.setdefault(r.page, []).append(r)
    assert all(sum(r.n_keys for r in p) <= 8 for p in pages.values())
    assert all(r.page == r.bucket >> depth - r.local_depth << depth - r.local_depth for r in entries)


def test_near_copies(spark, rows):
    sets = {i: shingle_set(t) for i, t, _ in rows}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    x, y = sorted((find(a), find(b)))
                    parent[y] = x
    got = {r.doc_id: r for r in find_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.component_id for i, r in got.items()} == {i: find(i) for i in sets}
    assert all(got[i].n_shingles == len(s) and got[i].kept == (find(i) == i) for i, s in sets.items())


def test_near_copies_among_many_with_one_passage(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 100)
    passage = " ".join(f"p{i}" for i in range(304))
    own = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    # Unrelated documents have a similarity of 0.79, the two halves of a pair one of 0.89.
    texts = [f"{passage} {own(f'd{k}', 40)}" for k in range(600)]
    texts += [f"{own(f's{k}', 20)} {passage} {own(f'{side}{k}', 20)}" for k in range(60) for side in "ab"]
    got = {r.doc_id: r.component_id for r in find_near_copies(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: i if i < 600 else i - i % 2 for i in range(720)}


def test_gradually_changed_copies_are_one_family(spark):
    # Each text replaces five words of the one before it; only neighbours are similar enough.
    words = [f"w{i}" for i in range(200)]
    texts = []
    for k in range(300):
        at = 5 * (7 * k % 40)
        words[at:at + 5] = [f"k{k}w{i}" for i in range(5)]
        texts.append((k, " ".join(words)))
    got = find_near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_components_of_a_chain(spark):
    links = spark.range(30).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 100L, 101L"))
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 100, 101: 100}


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_copies(empty).isEmpty() and find_near_copies(empty).isEmpty()


def test_repeated_rows(spark):
    twice = spark.createDataFrame([(1, "a b c", None)] * 2 + [(None, None, None)], SCHEMA)
    assert sorted(r.group_size for r in find_copies(twice).collect()) == [1, 2, 2]
    assert [r.component_id for r in find_near_copies(twice).filter("doc_id = 1").collect()] == [1, 1]
