"""Language model, language identification and source mixing: checks by hand and on held-out rows (texts are made up)."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicfeed.llm import ngram_lm
from civicfeed.llm.language_id import identify, train_prototypes
from civicfeed.llm.mixing import mix, plan, schedule, with_sizes


def hashes(spark, words):
    return spark.range(1).select(F.array(*[F.xxhash64(F.lit(w)) for w in words])).first()[0]


def test_word_probabilities_add_up(spark, tmp_path):
    texts = ["the cat sat", "The  hat", "a cat\nsat", None, "hat the mat that sat", "é"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = ngram_lm.train(docs, str(tmp_path / "model"), order=3)
    vocabulary = hashes(spark, sorted({w for t in texts for w in (t or "").lower().split()} | {"\n"}))
    the, cat, unseen = hashes(spark, ["the", "cat", "dog"])
    for context in ((0, 0), (the, cat), (unseen, unseen), (unseen, the), (0, the)):
        # One more word stands for all that training has not seen.
        grams = np.array([[*context, w] for w in [*vocabulary, unseen]], np.int64)
        assert ngram_lm.gram_probabilities(model, grams).sum() == pytest.approx(1)
    tokens = Counter(w for t in texts for w in [*(t or "").lower().split(), "\n"])
    total, kinds = sum(tokens.values()), len(tokens)
    assert (model.tokens, model.vocabulary) == (total, kinds)
    rows = spark.createDataFrame([(1, "CAT dog"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_lm.score(rows, model).collect()}
    base = lambda w: math.log10((tokens[w] + 0.1) / (total + 0.1 * (kinds + 1)))
    assert got[1].base_score == pytest.approx(base("cat") + base("dog") + base("\n"))
    assert (got[1].n_tokens, got[1].n_known, got[2].n_tokens) == (3, 2, 1)


def test_score_does_not_depend_on_parts(spark, tmp_path):
    docs = spark.createDataFrame([(i, "ab cab bac " * (20 * i + 1)) for i in range(8)], "doc_id long, text string")
    model = ngram_lm.train(docs.select("text"), str(tmp_path / "model"))
    total = lambda parts: [r.score for r in ngram_lm.score(docs.repartition(parts), model).orderBy("doc_id").collect()]
    assert total(1) == pytest.approx(total(8))


def test_score_knows_the_order_of_words(spark, tmp_path):
    docs = spark.createDataFrame([("red house by the green lake",)] * 5 + [("green red lake house",)], "text string")
    model = ngram_lm.train(docs, str(tmp_path / "model"))
    rows = spark.createDataFrame([(1, "the green lake"), (2, "lake the green")], "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_lm.score(rows, model).collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score) and got[1].score > got[2].score + 1


def test_training_writes_few_bytes_for_each_pair(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(400)) for _ in range(500)]
    pairs = {p for t in texts for p in zip(["", *t.split()], [*t.split(), "\n"])}
    ngram_lm.train(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path / "model"))
    written = sum(f.stat().st_size for f in (tmp_path / "model").rglob("*") if f.is_file())
    assert written < 14 * len(pairs)


def test_pieces_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(ngram_lm, "PIECE_WORDS", 10)
    texts = [list(range(n)) for n in (1, 8, 30, 1, 4, 4, 4, 4, 12, 1)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.list_(pa.int64()))], ["tokens"])
    got = [p.column("tokens").to_pylist() for p in ngram_lm.pieces([batch.slice(1), batch.slice(0, 0)])]
    assert sum(got, []) == texts[1:] and len(got) > 3
    assert all(sum(map(len, p[:-1])) <= 10 for p in got)


def test_pair_probabilities_by_hand(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_lm, "BUCKET_BYTES", 100)
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=12)) for _ in range(40)]
    model = ngram_lm.train(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path / "model"))
    assert model.buckets > 5
    pairs = Counter(p for t in texts for p in zip(["", *t.split()], [*t.split(), "\n"]))
    before = Counter(w for _, w in pairs)

    def smoothed(counts, word, lower):
        """One step of interpolated modified Kneser-Ney: ``counts`` of the words after one context."""
        off = lambda n, all_counts: ngram_lm.discounts([list(all_counts).count(k) for k in (1, 2, 3, 4)])[min(n, 3) - 1] if n else 0
        every = pairs.values() if counts is not before else before.values()
        taken = sum(off(n, every) for n in counts.values())
        return (counts.get(word, 0) - off(counts.get(word, 0), every) + taken * lower) / sum(counts.values())

    def pair(context, word):
        single = smoothed(before, word, 1 / (len(before) + 1))
        after = {w: n for (c, w), n in pairs.items() if c == context}
        return smoothed(after, word, single) if after else single

    words = ["a", "h", "x", "c", "b"]
    row = ngram_lm.score(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), model).first()
    assert row.score == pytest.approx(sum(math.log10(pair(c, w)) for c, w in zip(["", *words], [*words, "\n"])))


def test_empty_model(spark, tmp_path):
    none = spark.createDataFrame([], "text string")
    model = ngram_lm.train(none, str(tmp_path / "model"))
    row = ngram_lm.score(spark.createDataFrame([(1, "a b", "c")], "doc_id long, text string, lang string"), model).first()
    assert row.n_known == 0 and row.train_tokens == 0 and row.score < 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ein", "ung", "ver"], "zz": ["при", "вет", "мир"]}
    text = lambda k: " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(40))
    rows = [(i, k, text(k)) for i, k in enumerate(list(syllables) * 40)]
    schema = "doc_id long, lang string, text string"
    prototypes = train_prototypes(spark.createDataFrame(rows[:60] + [(999, None, "ka")], schema))
    odd = [(500, "xx", None), (501, "xx", "12 !? 34"), (502, "xx", "")]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(rows[60:] + odd, schema), prototypes).collect()}
    assert all(got[i].lang_pred == k and 0 <= got[i].score <= 1 for i, k, _ in rows[60:])
    assert {got[i].lang_pred for i, *_ in odd} == {"und"}
    assert train_prototypes(spark.createDataFrame([], schema)) == {}
    assert identify(spark.createDataFrame(rows[:1], schema), {}).first().lang_pred == "und"
    clashing = identify(spark.createDataFrame(rows[:1], schema).withColumn("Score", F.lit("clash")), prototypes)
    assert clashing.columns == ["doc_id", "lang", "lang_pred", "score"] and clashing.first().score > 0


def test_mixture_plan():
    tokens = {"big": 900, "mid": 90, "small": 10, "none": 0}
    limited = plan(tokens, max_passes=3)
    assert min(limited.passes.values()) == pytest.approx(1) and max(limited.passes.values()) == pytest.approx(3)
    flat = plan(tokens, max_passes=1000)
    assert flat.exponent == 0 and flat.passes["small"] == pytest.approx(90)
    assert plan({}).passes == {} and plan({"one": 5}).passes == {"one": 1}


def test_mixing_keeps_every_row_and_meets_budgets(spark):
    rows = [(i, "a b c", None if i % 10 == 0 else "big" if i % 10 < 8 else "small", "clash") for i in range(3000)] + [(7, None, "big", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place string").drop("place")
    wanted = schedule(with_sizes(docs), max_passes=2.5)
    got = Counter((r.source, r["pass"]) for r in mix(docs, wanted).collect())
    assert sum(n for (_, k), n in got.items() if k == 0) == len(rows)
    for name, size in ((None, 300), ("big", 2101), ("small", 600)):
        share = sum(n for (s, _), n in got.items() if s == name) / size
        assert share == pytest.approx(wanted.passes["" if name is None else f"={name}"], abs=0.02)
    empty = docs.limit(0)
    assert mix(empty, schedule(with_sizes(empty))).isEmpty()
