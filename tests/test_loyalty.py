"""Cohorts, segment moves and returns on hand-worked rows (made up for the tests)."""

from tests.fixtures import raw_frame
from tillsight.operators import cleaning, loyalty

LINES = [
    ("1", "A", "TEA", 2, "2023-01-31 23:59", 5.0, 1, "Chile"),
    ("2", "A", "TEA", 1, "2023-01-31 23:59", 5.0, 1, "Chile"),
    ("C3", "A", "TEA", -1, "2023-01-31 23:59", 5.0, 1, "Chile"),
    ("4", "B", "MUG", 1, "2023-01-05 10:00", 10.0, 2, "Chile"),
    ("C5", "B", "MUG", -1, "2023-09-01 00:00", 10.0, 1, "Chile"),
    ("C6", None, "MUG", -2, "2023-09-01 00:00", 10.0, 1, "Chile"),
]


def test_returns_find_the_first_invoice_of_the_latest_sale(spark):
    sales = cleaning.clean_sales(raw_frame(spark, LINES))
    assert {r["invoice_no"]: r["sale_invoice_no"] for r in loyalty.match_returns(sales).collect()} == {
        "C3": "1", "C5": None, "C6": None}


def test_cohort_and_segments_over_a_gap(spark):
    sales = cleaning.clean_sales(raw_frame(spark, LINES))
    cohorts = {r["months_since"]: (r["cohort_size"], r["customers"], r["retention"], float(r["revenue"]))
               for r in loyalty.cohort_retention(sales).collect()}
    assert cohorts == {0: (2, 2, 1.0, 20.0), 8: (2, 1, 0.5, -30.0)}
    moves = {tuple(r) for r in loyalty.segment_transitions(sales).collect()}
    waiting = "Potential Loyalists"
    assert moves == {(2023, 1, None, waiting, 2), (2023, 9, waiting, waiting, 1), (2023, 9, waiting, "At Risk", 1)}
