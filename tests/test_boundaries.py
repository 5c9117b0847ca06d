"""Threshold and edge cases: segments, empty input, one row, one month."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import raw_frame
from tillsight.functions import labels
from tillsight.operators import cleaning, revenue

SEGMENT_CASES = [
    (29, 11, "Champions"),
    (30, 11, "Loyal Customers"),
    (29, 10, "Loyal Customers"),
    (59, 6, "Loyal Customers"),
    (60, 6, "Potential Loyalists"),
    (59, 5, "Potential Loyalists"),
    (180, 50, "Potential Loyalists"),
    (181, 50, "At Risk"),
]


def test_strict_dates(spark):
    texts = ["2023-01-05 10:00", "2023-1-05 10:00", "2023-02-30 10:00", "2023-01-05 10:00:00",
             " 2023-01-05 10:00", "2023-01-05T10:00", "05/01/2023 10:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(cleaning.strict_ts(F.col("d"))).collect()]
    assert got[0] == datetime(2023, 1, 5, 10, 0)
    assert got[1:] == [None] * (len(texts) - 1)


def test_strict_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-01-05 10:00",)], "d string")
        micros = df.select(F.unix_micros(cleaning.strict_ts(F.col("d")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(datetime(2023, 1, 5, 10, 0).replace(tzinfo=__import__("datetime").timezone.utc).timestamp()) * 1_000_000


def test_exact_amounts(spark):
    df = raw_frame(spark, lines=[("1", "A", "X", 3, "2023-01-01 10:00", 0.165, 5, "C"),
                                 ("2", "A", "X", 3, "2023-01-01 10:00", float("nan"), 5, "C"),
                                 ("3", "A", "X", None, "2023-01-01 10:00", 1.0, 5, "C")])
    got = {r["invoice_no"]: r["total_amount"] for r in cleaning.with_total_amount(df).collect()}
    assert got == {"1": Decimal("0.495"), "2": None, "3": None}


def test_half_even_cents(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("0.135"),)], "v decimal(38,3)")
    got = [r[0] for r in df.select(labels.round_money(F.col("v"))).collect()]
    assert got == [Decimal("0.12"), Decimal("0.14")]


def test_iso_week_boundary(spark):
    sales = cleaning.clean_sales(raw_frame(spark, lines=[
        ("1", "A", "X", 1, "2021-01-01 10:00", 2.0, 5, "C"),
        ("2", "A", "X", 1, "2021-01-04 10:00", 3.0, 5, "C")]))
    got = {(r["iso_year"], r["iso_week"]): (str(r["week_start"]), r["revenue"])
           for r in revenue.weekly_sales(sales).collect()}
    assert got == {(2020, 53): ("2020-12-28", Decimal("2")), (2021, 1): ("2021-01-04", Decimal("3"))}
