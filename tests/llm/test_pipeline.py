"""Stages of the corpus pipeline over rows built here (all texts are made up for the tests)."""

import random

import corpus_pipeline


def test_near_copies_from_four_fifths_on(spark):
    text = lambda own, n: " ".join([*(f"{own}c{i}" for i in range(n)), *(f"s{i}" for i in range(86))])
    docs = spark.createDataFrame([(1, text("a", 9)), (2, text("b", 9)), (3, "another text")], "doc_id long, text string")
    # 82 of 100 shingles are in both texts.
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_rows_without_an_id_of_their_own(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, words("a")), (None, words("a")), (None, words("b")), (5, words("c")), (5, words("c")), (5, words("d")),
            (6, words("c") + " more"), (7, None), (7, "")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, kept string")
    exact = [(r.doc_id, r.text) for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert len(exact) == 6 and {t or "" for _, t in exact} == {t or "" for _, t in rows}
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert near.columns == docs.columns
    assert sorted((r.text or "")[:2] for r in near.collect()) == ["", "", "a0", "b0", "c0", "d0"]


def test_all_stages(spark, tmp_path):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("etaoinsh", k=rng.randint(2, 7))) for _ in range(rng.randint(30, 90)))
    rows = [(i, text(), "large" if i % 5 else "small") for i in range(200)]
    rows += [(200 + i, rows[i][1].upper(), "large") for i in range(20)] + [(300, "too short", "small"), (None, text(), None), (301, None, "small")]
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, place string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()
    starts = [r.doc_id for r in pieces if r.start == 0]
    assert set(starts) == {None, *range(20, 220)}
    assert len(starts) > 201 and all(a != b for a, b in zip(starts, starts[1:]))
    assert all(r.length * 4 == len(r.ids) for r in pieces)
