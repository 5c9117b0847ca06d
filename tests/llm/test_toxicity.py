"""Held-out accuracy of the toxicity score, and its odd cases.  The insults are made up into random text."""

import os

from pyspark.sql import functions as F

from tillsight.llm import queries, toxicity


def test_features():
    flags = toxicity.word_flags(frozenset(toxicity.INSULTS), frozenset({"grub-", "grubs"}))
    got = dict(zip(toxicity.FEATURES, toxicity.dense_features("You 1d10t! Stupid GRUBBY fool, said nobody", flags)))
    assert got["insults"] == 3 and got["learnt"] == 1 and got["disguised"] == 1 / 7 and got["capitals"] == 1 / 7
    assert got["addressed"] == 3 / 7 and got["exclamations"] == 1 / 7
    assert toxicity.dense_features(None, flags) == toxicity.dense_features(" ?! ", flags) == (0.0,) * len(toxicity.FEATURES)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    found = {(r[0], r[1]): r[2] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.85 * (found[1, 1] + found.get((1, 0), 0))
    assert found[1, 1] >= 0.85 * (found[1, 1] + found.get((0, 1), 0))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "you idiot", 0), (3, "fine", 0), (3, "fine", 0)], "doc_id long, text string, score int")
    one_kind = spark.createDataFrame([(3, 0), (None, 1)], "doc_id long, toxic int")
    for labels in (one_kind, one_kind.where(F.lit(False))):
        scores = [r["score"] for r in toxicity.score_toxicity(docs, labels).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(docs.where("false"), one_kind).count() == 0
