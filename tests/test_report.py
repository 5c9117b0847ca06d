"""Report publication: atomic runs, repeatability, empty and failing input."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import raw_frame
from tillsight.plans import report
from tillsight.sources.sinks import read_current


def _counts(df):
    return {r["section"]: r["rows"] for r in df.collect()}


def test_publish_twice_gives_same_sections(spark, scratch):
    raw = raw_frame(spark)
    first = _counts(report.refresh_sales_report(spark, raw, scratch))
    run1 = report.latest_run(spark, scratch)
    top1 = sorted(map(repr, report.read_summary_section(spark, scratch, "top_products").collect()))
    second = _counts(report.refresh_sales_report(spark, raw, scratch))
    run2 = report.latest_run(spark, scratch)
    top2 = sorted(map(repr, report.read_summary_section(spark, scratch, "top_products").collect()))
    assert first == second and set(first) == set(report.SECTIONS)
    assert run1 != run2 and top1 == top2
    assert first["overall_summary"] == 1 and first["forecast"] == 3


def test_empty_input_keeps_previous(spark, scratch):
    report.refresh_sales_report(spark, raw_frame(spark), scratch)
    before = report.latest_run(spark, scratch)
    out = report.refresh_sales_report(spark, raw_frame(spark, lines=[]), scratch)
    assert out.count() == 0
    assert report.latest_run(spark, scratch) == before


def test_failed_run_is_never_read(spark, scratch, monkeypatch):
    report.refresh_sales_report(spark, raw_frame(spark), scratch)
    before = report.latest_run(spark, scratch)

    def broken(inputs):
        return inputs.sales.select(F.raise_error(F.lit("section failed")).alias("x"))

    monkeypatch.setitem(report.SECTIONS, "anomalies", broken)
    with pytest.raises(Exception):
        report.refresh_sales_report(spark, raw_frame(spark), scratch)
    assert report.latest_run(spark, scratch) == before


def test_missing_section_reads_empty(spark, scratch):
    assert report.read_summary_section(spark, scratch, "top_products").count() == 0
    report.refresh_sales_report(spark, raw_frame(spark), scratch)
    assert report.read_summary_section(spark, scratch, "no_such_section").count() == 0
    assert report.read_summary_section(spark, scratch, "monthly_trend").count() == 4


def test_refresh_from_feed(spark, scratch):
    # Responses are made up for the test.
    rows = [
        (1, "/v2/sales?page=1", None, 200, "application/json",
         '[{"InvoiceNo":5,"StockCode":"A","Description":"TEA","Quantity":"2","InvoiceDate":"2023-01-02 10:00",'
         '"UnitPrice":1.5,"CustomerID":7,"Country":"X","Channel":"web"}]'),
        (2, "/v2/sales?page=2", None, 503, "text/html", None),
        (3, "/v2/sales?page=3", None, 200, "application/json", '[{"InvoiceNo":6,'),
    ]
    responses = spark.createDataFrame(rows, "response_id long, endpoint string, fetched_at timestamp, "
                                            "http_status int, content_type string, body string")
    out = _counts(report.refresh_from_feed(spark, responses, scratch))
    assert out["overall_summary"] == 1 and out["top_products"] == 1
    q = {r["response_id"]: r["reason"] for r in read_current(spark, scratch + "/quarantine").collect()}
    assert q == {2: "status", 3: "malformed"}


def test_summary_packs_every_section(spark, scratch):
    counts = _counts(report.refresh_sales_report(spark, raw_frame(spark), scratch))
    summary = report.read_summary(spark, scratch)
    row = summary.first()
    assert set(summary.columns) == set(report.SECTIONS)
    assert row["overall_summary"]["total_revenue"] is not None
    for name, rows in counts.items():
        if name != "overall_summary":
            assert len(row[name]) == rows
