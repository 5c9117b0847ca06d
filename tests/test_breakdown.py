"""Subtotals, drivers of revenue, dropped revenue and waits on hand-worked rows (made up for the tests)."""

from decimal import Decimal

import pytest

from tests.fixtures import raw_frame
from tillsight.operators import breakdown, loyalty
from tillsight.operators.cleaning import clean_sales

LINES = [
    ("1", "A", "TEA", 10, "2023-01-05 10:00", 2.0, 1, "Chile"),
    ("1", "B", "MUG", 1, "2023-01-05 10:00", 5.0, 1, "Chile"),
    ("2", "A", "TEA", 20, "2023-03-05 10:00", 3.0, 1, None),
    ("3", "C", "CUP", 1, "2023-03-09 10:00", 7.0, 2, "Chile"),
]


def test_subtotals_are_told_from_null_groups(spark):
    catalog = spark.createDataFrame([("A", "drinks"), ("B", None)], "stock_code string, category string")
    rows = breakdown.revenue_cube(clean_sales(raw_frame(spark, LINES)), catalog).collect()
    found = {tuple(r)[:7]: tuple(r)[7:] for r in rows}
    assert len(found) == len(rows)
    assert found[None, None, None, None, True, True, True] == (Decimal(92), 4, 3, 2)
    assert found[None, None, None, None, False, True, True] == (Decimal(60), 1, 1, 1)  # no country
    assert found[None, None, None, None, True, False, True] == (Decimal(12), 2, 2, 2)  # no category
    assert found["Chile", "drinks", 2023, 1, False, False, False] == (Decimal(20), 1, 1, 1)
    assert breakdown.revenue_cube(clean_sales(raw_frame(spark, [])), catalog).collect() == []


def test_rows_are_repeated_for_subtotals_only_after_they_were_brought_together(spark):
    catalog = spark.createDataFrame([("A", "drinks")], "stock_code string, category string")
    sales = clean_sales(raw_frame(spark, LINES))
    plan = breakdown.revenue_cube(sales, catalog)._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.split("\n") if "Exchange hashpartitioning(cell" in line]
    assert "Expand" not in plan and exchanged and all("invoice_no" not in line and "customer_id" not in line for line in exchanged)


def test_what_drove_revenue_from_one_observed_month_to_the_next(spark):
    products = breakdown.monthly_products(clean_sales(raw_frame(spark, LINES)))
    found = {r["stock_code"]: tuple(r) for r in breakdown.revenue_drivers(products).collect()}
    # Ten more units at 2.00, and 1.00 more for each of 20 units.
    assert found["A"] == (2023, 3, "A", Decimal(40), 20.0, 20.0, 0.0)
    assert found["B"][3:] == (Decimal(-5), 0.0, 0.0, -5.0) and found["C"][3:] == (Decimal(7), 0.0, 0.0, 7.0)
    assert len(found) == 3


def test_revenue_that_reports_leave_out(spark):
    dropped = [("4", "A", "TEA", 1, "2023-01-06 10:00", 4.0, None, "Chile"), ("4", "A", "TEA", 1, "2023-01-06 10:00", 4.0, None, "Chile"),
               (None, "A", "TEA", 1, "2023-01-06 10:00", 8.0, None, "Chile"), ("5", "A", "TEA", 1, "06/01/2023", 16.0, None, "Chile"),
               ("6", "A", "TEA", None, "2023-01-06 10:00", 4.0, 1, "Chile"), ("6", "A", "TEA", 1, "2023-01-06 10:00", float("nan"), 1, "Chile")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in breakdown.unreported_revenue(raw_frame(spark, LINES + dropped)).collect()}
    assert found == {(2023, 1): (25, 4, 8, 1, 1), (2023, 3): (67, 0, 0, 0, 0), (None, None): (0, 0, 16, 0, 1)}


def test_waits_that_have_not_ended_count_while_they_last(spark):
    days = [(1, "01-01"), (1, "01-11"), (1, "01-11"), (2, "01-01"), (2, "01-21"), (3, "01-16"), (4, "01-31")]
    lines = [(str(n), "A", "TEA", 1, f"2023-{day} 10:0{n}", 1.0, who, "Chile") for n, (who, day) in enumerate(days)]
    found = [tuple(r) for r in loyalty.repurchase_curve(clean_sales(raw_frame(spark, lines))).orderBy("first_purchase", "days").collect()]
    # First waits: 10 and 20 days ended, 15 and 0 days so far.
    assert found == [(True, 10, 3, 1, pytest.approx(2 / 3)), (True, 20, 1, 1, 0.0)]
