"""Scores for the next purchase: what they may know, and how they rank (made-up lines)."""

import random
from datetime import datetime, timedelta

from tests.fixtures import raw_frame
from tillsight.operators import next_purchase as NP
from tillsight.operators.cleaning import clean_sales

LATEST = datetime(2024, 6, 30, 12)


def line(customer, days_ago, price=5.0):
    return (f"{customer}-{days_ago}", "A", "TEA", 1, f"{LATEST - timedelta(days=days_ago):%Y-%m-%d %H:%M}", price, customer, "Chile")


def made_up_customers():
    """Half come about every ten days, half about every hundred."""
    rng = random.Random(1)
    lines = [line(0, 0)]
    for customer in range(1, 121):
        gap = (10, 100)[customer % 2]
        day = rng.randint(0, gap)
        while day < 400:
            lines.append(line(customer, day))
            day += rng.randint(gap // 2, gap * 2)
    return lines


def scored(spark, lines):
    slices = NP.purchase_slices(clean_sales(raw_frame(spark, lines)))
    return NP.next_purchase(slices)


def test_what_is_known_to_each_slice(spark):
    rows = {(r["customer_id"], r["slice"]): r for r in NP.purchase_slices(clean_sales(raw_frame(
        spark, [line(1, 0), line(1, 30), line(1, 29), line(2, 61)]))).collect()}
    assert {k: r["bought"] for k, r in rows.items()} == {(1, 0): 0, (1, 1): 1, (2, 0): 0, (2, 1): 0, (2, 2): 0}


def test_later_lines_never_change_held_out_scores(spark):
    lines = made_up_customers()
    table = scored(spark, lines)
    before = {r["customer_id"]: r for r in table.collect()}
    assert len(before) == 121 and all(0 <= r["next_score"] <= 1 for r in before.values())
    assert before[0]["holdout_score"] is None and before[0]["bought"]
    assert NP.ranking_quality(table) > 0.8
    # Everyone buys in the last 30 days, some for the first time.
    more = lines + [line(c, 3, 99.0) for c in range(1, 150)]
    after = {r["customer_id"]: r for r in scored(spark, more).collect()}
    assert all(after[c]["holdout_score"] == r["holdout_score"] for c, r in before.items())
    assert all(r["bought"] for r in after.values()) and after[140]["holdout_score"] is None


def test_little_history(spark):
    (only,) = scored(spark, [line(1, 0)]).collect()
    assert (only["bought"], only["holdout_score"]) == (True, None) and 0 <= only["next_score"] <= 1
    two = {r["customer_id"]: r for r in scored(spark, [line(1, 0), line(2, 45)]).collect()}
    assert two[2]["bought"] is False and 0 <= two[2]["holdout_score"] <= 1
    assert scored(spark, []).collect() == [] and NP.ranking_quality(scored(spark, [line(1, 0)])) is None
