"""Golden values on a dirty hand-made export (made-up rows)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import BLANKET, raw_frame
from tillsight.functions import labels
from tillsight.operators import  cleaning, revenue


@pytest.fixture(scope="module")
def sales(spark):
    return cleaning.clean_sales(raw_frame(spark)).cache()


def test_cleaning_counts(spark):
    raw = raw_frame(spark)
    assert cleaning.dedup_lines(raw).count() == 11
    assert cleaning.drop_incomplete(cleaning.dedup_lines(raw)).count() == 9
    assert cleaning.clean_sales(raw).count() == 8


def test_quarantine_balances_clean(spark):
    raw = raw_frame(spark)
    q = cleaning.quarantine_invalid_lines(raw)
    reasons = {r["reason"]: r["count"] for r in q.groupBy("reason").count().collect()}
    assert reasons == {"duplicate": 1, "missing": 2, "bad_date": 1}
    assert q.count() + cleaning.clean_sales(raw).count() == raw.count()


def test_product_sales(sales):
    got = {r["description"]: (r["total_revenue"], r["total_quantity"]) for r in revenue.product_sales(sales).collect()}
    assert got == {
        BLANKET: (Decimal("40.000"), 1),
        "TEA": (Decimal("40.000"), 8),
        "MUG": (Decimal("10.000"), 1),
        None: (Decimal("10.000"), 1),
    }


def test_monthly_and_total(sales):
    got = {(r["year"], r["month"]): r["monthly_revenue"] for r in revenue.monthly_sales(sales).collect()}
    assert got == {(2022, 1): Decimal("20"), (2022, 2): Decimal("30"), (2022, 3): Decimal("40"), (2022, 8): Decimal("10")}
    assert revenue.total_revenue(sales).first()["total_revenue"] == Decimal("100")


def test_country_and_kpis(sales):
    got = {r["country"]: r["revenue"] for r in revenue.revenue_by_country(sales).collect()}
    assert got == {"Kenya": Decimal("80"), "Chile": Decimal("10"), None: Decimal("10")}
    k = revenue.kpis(sales).first()
    assert (k["total_revenue"], k["transactions"], k["countries"]) == (Decimal("100"), 5, 2)
    assert k["revenue_growth"] == pytest.approx(-0.75)


def test_short_label(spark):
    df = spark.createDataFrame([(BLANKET,), ("TEA",), (None,)], "d string")
    got = [r[0] for r in df.select(labels.short_label(F.col("d"))).collect()]
    assert got == ["EXTRA LARGE PICNIC B...", "TEA", None]


def test_catalog_price_drift(spark, sales):
    # Catalog rows made up for the test; B2 is listed far below its till price.
    catalog = spark.createDataFrame(
        [("A1", "TEA", "kitchen", 5.0, None, True), ("B2", "MUG", "kitchen", 4.0, None, True),
         ("C3", BLANKET, "garden", 40.0, None, True), ("POSTAGE", "POSTAGE", "service", None, None, True)],
        "stock_code string, description string, category string, list_price double, launched_on date, active boolean")
    got = {r["stock_code"]: (r["lines"], r["drift_lines"]) for r in revenue.catalog_price_drift(sales, catalog).collect()}
    assert got == {"A1": (2, 0), "B2": (2, 2), "C3": (1, 0)}
