"""Importance resampling: exact selection, and documents unlike the target go."""

import random

from tillsight.llm import resampling


def test_kth_largest_is_exact(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SELECT_BINS", 8)
    rng = random.Random(1)
    values = [rng.choice([rng.gauss(0, 1), 5.0, 1e9 * rng.random()]) for _ in range(500)]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 2, 77, 250, 500):
        assert resampling.kth_largest(table, "x", k) == sorted(values, reverse=True)[k - 1]
    assert resampling.kth_largest(table.where("false"), "x", 3) == float("inf")


def test_documents_unlike_the_target_go(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(150)]
    good = [(i, " ".join(rng.choices(words, k=80)) + ".") for i in range(300)]
    bad = [(i, " ".join(w.upper() + "!!" for w in rng.choices(words, k=80))) for i in range(300, 400)]
    odd = [(500, None), (501, ""), (None, good[0][1]), (7, good[7][1])]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in good + bad + odd], "doc_id long, text string, draw double")
    known = spark.createDataFrame([(i,) for i in range(0, 300, 2)] + [(None,)], "doc_id long")
    kept = resampling.resample(docs, known)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.schema == docs.schema and not set(range(300, 400)) & set(ids)
    assert len(set(range(300)) & set(ids)) >= 295 and ids.count(7) == 2
    assert sorted(r["doc_id"] or -1 for r in resampling.resampled_ids(docs, known).collect()) == sorted(i or -1 for i in ids)
    assert len(resampling.resampled_ids(docs, known, k=100).collect()) == 100
    assert resampling.resample(docs, known.where("false")).count() == docs.count()
    assert resampling.resample(docs.where("false"), known).count() == 0
