"""Largest inner products against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import inner_products as P


def plain(rows, count):
    """(query, rank, other, score) from the products of every query with every row."""
    out = []
    for i, (q, v, asks) in enumerate(rows):
        if asks and v is not None:
            found = [(-sum(int(a) * int(b) for a, b in zip(v, w)), float("inf") if o is None else o, j, o)
                     for j, (o, w, _) in enumerate(rows) if j != i and w is not None and len(w) == len(v)]
            out += [(q, rank, o, -s) for rank, (s, _, _, o) in enumerate(sorted(found, key=lambda f: f[:3])[:count], 1)]
    return sorted(out, key=str)


def made_up_vectors(seed=3):
    """Random vectors of uneven length, with copies, repeated ids, nulls, zeros, other sizes and huge numbers."""
    rng = np.random.default_rng(seed)
    values = np.floor(rng.normal(size=(300, 12)) * 40 * rng.pareto(3, size=(300, 1)))
    rows = [(i, [float(x) for x in v], i % 10 == 0) for i, v in enumerate(values)]
    rows += rows[:30] + [(900 + i, rows[7][1], i == 0) for i in range(20)]
    rows += [(None, rows[3][1], False), (1000, None, True), (1001, [0.0] * 12, True), (1002, [1.0, 2.0], True), (1003, [5.0, -2.0], False),
             (1004, [], True), (1005, [], False), (1006, [2.0**40, 3.0, 1.0], True), (1007, [2.0**20, 1.0, 1.0], False),
             (1008, [-(2.0**45), 1.0, 0.0], False)]
    return rows


@pytest.mark.parametrize("count", [1, 5])
def test_equals_all_products(spark, monkeypatch, count):
    monkeypatch.setattr(P, "LANE_VALUES", 1000)
    monkeypatch.setattr(P, "BLOCK_VALUES", 200)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<double>, asks boolean, row int").coalesce(1)
    got = P.largest_products(table, F.col("asks"), count)
    want = [(q, r, o, max(min(s, P.LONG.max), P.LONG.min)) for q, r, o, s in plain(rows, count)]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)


def test_short_vectors_and_short_heads_are_left_out(monkeypatch):
    """Most products are never computed when lengths and first components differ."""
    rng = np.random.default_rng(1)
    others = np.floor(rng.normal(size=(5000, 16)) * np.logspace(3, 1, 16) * rng.pareto(2, size=(5000, 1)))
    done = []
    whole = P._products
    monkeypatch.setattr(P, "_products", lambda q, x, longest: done.append(len(q) * len(x)) or whole(q, x, longest))
    turn = np.linalg.svd(others, full_matrices=False)[2]
    q, rows = others[::50], np.arange(5000)
    i, j, scores = P.search(q, rows[::50], others, rows, rows, 5, turn)
    all_scores = q @ others.T
    all_scores[np.arange(100), rows[::50]] = -np.inf
    assert (scores.reshape(100, 5) == -np.sort(-all_scores, axis=1)[:, :5]).all()
    assert sum(done) < 0.3 * q.shape[0] * len(others)


def test_no_vectors_and_no_queries(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert P.largest_products(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, vector array<double>")
    assert P.largest_products(one, F.lit(True)).collect() == []
    assert P.largest_products(one, F.lit(None).cast("boolean")).collect() == []
