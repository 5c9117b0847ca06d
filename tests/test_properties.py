"""Queries whose result is not fixed exactly, checked against exact brute-force values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tillsight.operators import  revenue, sketches
from tillsight.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sales(spark, request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(d):
        pytest.skip("no such tables")
    return jobs.clean(spark, d).cache()


def _within(approx, exact, rel=0.05):
    return abs(approx - exact) <= rel * exact


def test_distinct_customer_sketches(sales):
    exact = {(r["year"], r["month"]): r["n"] for r in revenue.with_month(sales).groupBy("year", "month")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = sketches.approx_customers_by_month(sales).collect()
    assert len(approx) == len(exact)
    good = sum(_within(r["customers_approx"], exact[(r["year"], r["month"])]) for r in approx)
    assert good >= 0.95 * len(approx)
    monthly = {(r["year"], r["month"]): r["monthly_revenue"] for r in revenue.monthly_sales(sales).collect()}
    assert all(r["revenue"] == monthly[(r["year"], r["month"])] for r in approx)

    reach_exact = {r["description"]: (r["n"], r["lines"]) for r in sales.groupBy("description").agg(
        F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("lines")).collect()}
    reach = sketches.approx_product_reach(sales).collect()
    assert len(reach) == len(reach_exact)
    good = sum(_within(r["customers_approx"], reach_exact[r["description"]][0]) for r in reach)
    assert good >= 0.95 * len(reach)
    assert all(r["lines"] == reach_exact[r["description"]][1] for r in reach)


def test_amount_quantiles_rank(sales):
    amounts = sorted(float(r[0]) for r in sales.select("total_amount").collect())
    n = len(amounts)
    row = sketches.approx_amount_quantiles(sales).first()
    for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        target = math.ceil(q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert amounts[lo - 1] <= row[col] <= amounts[hi - 1]
