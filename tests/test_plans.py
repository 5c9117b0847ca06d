"""Physical plan shape: pushdown, pruning, top-k and no Python in the hot path."""

import pytest

from tests.fixtures import raw_frame
from tillsight.operators import cleaning, revenue
from tillsight.plans import jobs
from tillsight.schema import CATALOG_SCHEMA
from tillsight.sources.sinks import job_folder, read_current


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_scan_prunes_and_pushes(spark, data_root):
    plan = _plan(jobs.product_sales(spark, data_root + "/sf0.001"))
    assert "PushedFilters: [IsNotNull(invoice_no)" in plan or "IsNotNull(invoice_no)" in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_take_ordered(spark, data_root):
    plan = _plan(jobs.top_products(spark, data_root + "/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_no_python_udfs_in_report_queries(spark, data_root):
    d = data_root + "/sf0.001"
    for fn in (jobs.rfm, jobs.kpis, jobs.anomalies, jobs.chart_series, jobs.quarantine_invalid_lines):
        plan = _plan(fn(spark, d))
        assert "EvalPython" not in plan


@pytest.mark.parametrize("job", [jobs.segment_transitions, jobs.chart_series, jobs.outliers_by_country])
def test_results_come_from_stored_tables_instead_of_cleaning_again(spark, data_root, job):
    assert "invoice_date" not in _plan(job(spark, data_root + "/sf0.001"))  # only raw lines have this column


WRITING_JOBS = {"clean_sales", "quarantine_invalid_lines", "reconcile_landing_manifest", "ingest_till_exports",
                "ingest_api_feed", "unified_clean_sales", "refresh_sales_report", "refresh_from_feed",
                "read_summary_section", "merge_landed_lines", "conform_sales", "next_purchase", "seasonal_forecast"}


def test_no_query_plan_runs_python(spark, data_root):
    import inspect

    d = data_root + "/sf0.001"
    checked = 0
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if name.startswith("_") or fn.__module__ != jobs.__name__ or params[:2] != ["spark", "data_dir"]:
            continue
        if name in WRITING_JOBS or name in ("raw_lines", "clean"):
            continue
        plan = _plan(fn(spark, d))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        checked += 1
    assert checked >= 55


def test_invoice_totals_keep_one_row_per_line(spark):
    totals = revenue.invoice_totals(cleaning.clean_sales(raw_frame(spark)))
    assert "Expand" not in totals._jdf.queryExecution().optimizedPlan().toString()
    rows = {r["invoice_no"]: (r["lines"], r["products"], r["customers"]) for r in totals.collect()}
    assert rows["1001"] == (2, 2, 1)


def test_category_baskets_are_stored_for_mining(spark, scratch):
    raw_frame(spark).write.parquet(scratch + "/invoice_lines.parquet")
    catalog = [("A1", "TEA", "DRINKS", 5.0, None, True), ("B2", "MUG", "KITCHEN", 10.0, None, True)]  # made up for the test
    spark.createDataFrame(catalog, CATALOG_SCHEMA).write.parquet(scratch + "/stock_catalog.parquet")
    rules = {(r["antecedent"][0], r["consequent"][0]): r["confidence"] for r in jobs.category_rules(spark, scratch).collect()}
    assert rules[("DRINKS", "KITCHEN")] == 1.0
    stored = {r["invoice_no"]: r["items"] for r in read_current(spark, job_folder(spark, "category_baskets", scratch)).collect()}
    assert stored["1001"] == ["DRINKS", "KITCHEN"] and stored["1007"] == []
