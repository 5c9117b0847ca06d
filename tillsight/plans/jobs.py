"""One function per report query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as ``<table>.parquet``.
Each function declares its plan from the operators and returns the DataFrame
without running it (mining and publishing jobs, which must run Spark jobs to
produce their result, are the exception and say so).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import labels as L
from tillsight.functions.series import chart_series as _chart_series
from tillsight.operators import anomalies as A
from tillsight.operators import baskets as B
from tillsight.operators import breakdown as BD
from tillsight.operators import cleaning as C
from tillsight.operators import conform as CF
from tillsight.operators import customers as K
from tillsight.operators import forecast as FC
from tillsight.operators import loyalty as LY
from tillsight.operators import matching as MA
from tillsight.operators import next_purchase as NP
from tillsight.operators import quality as Q
from tillsight.operators import ranking as RK
from tillsight.operators import recommend as RC
from tillsight.operators import revenue as R
from tillsight.operators import season as SE
from tillsight.operators import sketches as S
from tillsight.plans import ingest, merge, report
from tillsight.schema import CLEAN_SCHEMA, FEED_RECORD_SCHEMA, RAW_TILL_SCHEMA
from tillsight.session import new_run_id
from tillsight.sources import feed as feed_source
from tillsight.sources import tables
from tillsight.sources.sinks import job_folder, read_current, replace_table

log = logging.getLogger(__name__)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.invoice_lines(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_sales(raw_lines(spark, data_dir))


# Cleaning steps -------------------------------------------------------------

def dedup_lines(spark, data_dir):
    return C.dedup_lines(raw_lines(spark, data_dir))


def drop_incomplete(spark, data_dir):
    return C.drop_incomplete(C.sale_fields(raw_lines(spark, data_dir)))


def parse_invoice_ts(spark, data_dir):
    return C.parse_invoice_ts(C.sale_fields(raw_lines(spark, data_dir)))


def with_total_amount(spark, data_dir):
    return C.with_total_amount(C.sale_fields(raw_lines(spark, data_dir)))


def clean_sales(spark, data_dir):
    """Replace the stored clean sales table (reporting kept and dropped) and return it."""
    result = ingest.store_clean_sales(raw_lines(spark, data_dir), job_folder(spark, "clean_sales", data_dir))
    return read_current(spark, result.table, schema=CLEAN_SCHEMA)


def quarantine_invalid_lines(spark, data_dir):
    """Replace the quarantine table (reporting counts per reason) and return it."""
    table = job_folder(spark, "quarantine", data_dir)
    ingest.store_quarantine(raw_lines(spark, data_dir), table)
    return read_current(spark, table)


# Revenue --------------------------------------------------------------------

def product_sales(spark, data_dir):
    return R.product_sales(clean(spark, data_dir))


def product_sales_by_stock_code(spark, data_dir):
    return R.product_sales_by_stock_code(clean(spark, data_dir))


def monthly_sales(spark, data_dir):
    return R.monthly_sales(clean(spark, data_dir))


def country_monthly_sales(spark, data_dir):
    return R.country_monthly_sales(clean(spark, data_dir))


def revenue_by_country(spark, data_dir):
    return R.revenue_by_country(clean(spark, data_dir))


def total_revenue(spark, data_dir):
    return R.total_revenue(clean(spark, data_dir))


def latest_sale(spark, data_dir):
    return R.latest_sale(clean(spark, data_dir))


def customer_frequency(spark, data_dir):
    return R.customer_frequency(clean(spark, data_dir))


def customer_invoice_frequency(spark, data_dir):
    return R.customer_invoice_frequency(clean(spark, data_dir))


def invoice_totals(spark, data_dir):
    return R.invoice_totals(clean(spark, data_dir))


def returns_by_product(spark, data_dir):
    return R.returns_by_product(clean(spark, data_dir))


def description_variants(spark, data_dir):
    return R.description_variants(clean(spark, data_dir))


def monthly_growth(spark, data_dir):
    return R.monthly_growth(clean(spark, data_dir))


def kpis(spark, data_dir):
    return R.kpis(clean(spark, data_dir))


def category_sales(spark, data_dir):
    return R.category_sales(clean(spark, data_dir), tables.stock_catalog(spark, data_dir))


def unknown_stock_codes(spark, data_dir):
    return R.unknown_stock_codes(clean(spark, data_dir), tables.stock_catalog(spark, data_dir))


# Customers ------------------------------------------------------------------

def rfm(spark, data_dir):
    return K.rfm(clean(spark, data_dir))


def segment_customers(spark, data_dir):
    return K.segment_customers(rfm(spark, data_dir))


def segment_counts(spark, data_dir):
    return K.segment_counts(segment_customers(spark, data_dir))


def segment_revenue(spark, data_dir):
    return K.segment_revenue(segment_customers(spark, data_dir))


def rfm_by_invoices(spark, data_dir):
    return K.rfm_by_invoices(clean(spark, data_dir))


# Top-k ----------------------------------------------------------------------

def top_products(spark, data_dir):
    return RK.top_products(product_sales(spark, data_dir))


def product_listing(spark, data_dir):
    return RK.product_listing(product_sales(spark, data_dir))


def top_customers(spark, data_dir):
    return RK.top_customers(customer_frequency(spark, data_dir))


def rfm_listing(spark, data_dir):
    return RK.rfm_listing(rfm(spark, data_dir))


# Outliers -------------------------------------------------------------------

def amount_stats(spark, data_dir):
    return A.amount_stats(clean(spark, data_dir))


def anomalies(spark, data_dir):
    return A.anomalies(clean(spark, data_dir))


def anomaly_listing(spark, data_dir):
    return RK.anomaly_listing(anomalies(spark, data_dir))


def outliers_by_country(spark, data_dir):
    """Store the clean lines and the statistics of each country, then find the lines beyond them."""
    sales, table = clean_sales(spark, data_dir), job_folder(spark, "country_stats", data_dir)
    replace_table(A.country_stats(sales), table)
    return A.outliers_by_country(sales, read_current(spark, table))


# Trend and forecast ---------------------------------------------------------

def monthly_time_index(spark, data_dir):
    return FC.monthly_time_index(monthly_sales(spark, data_dir))


def fit_trend(spark, data_dir):
    return FC.fit_trend(monthly_time_index(spark, data_dir))


def forecast_revenue(spark, data_dir):
    return FC.forecast_revenue(fit_trend(spark, data_dir))


def trend_with_forecast(spark, data_dir):
    """Actual months and forecast steps from one plan of the monthly rollup."""
    indexed = monthly_time_index(spark, data_dir)
    return FC.trend_with_forecast(indexed, FC.forecast_revenue(FC.fit_trend(indexed)))


def country_forecast(spark, data_dir):
    return FC.country_forecast(clean(spark, data_dir))


# Display shapes -------------------------------------------------------------

def monthly_trend(spark, data_dir):
    return L.monthly_trend(monthly_sales(spark, data_dir))


def product_short_labels(spark, data_dir):
    return L.product_short_labels(product_sales(spark, data_dir))


def product_revenue_cents(spark, data_dir):
    return L.product_revenue_cents(product_sales(spark, data_dir))


def forecast_labels(spark, data_dir):
    return L.forecast_labels(forecast_revenue(spark, data_dir))


def chart_series(spark, data_dir):
    """The five chart series, derived from one table of clean lines.

    Products, customers and country-months are rolled up once from the stored
    clean lines (as the report refresh does), and every series comes from
    those rollups.
    """
    base = f"{job_folder(spark, 'chart_series', data_dir)}/{new_run_id()}"
    inputs = report.ReportInputs.stored(clean_sales(spark, data_dir), base)
    return _chart_series(
        RK.top_products(inputs.products),
        L.monthly_trend(inputs.monthly()),
        K.segment_counts(K.segment_customers(inputs.customers)),
        report.SECTIONS["geo_distribution"](inputs),
        L.forecast_labels(report.SECTIONS["forecast"](inputs)),
    )


# Baskets (fitting FP-growth runs Spark jobs) -------------------------------

def baskets(spark, data_dir):
    return B.baskets(clean(spark, data_dir))


def frequent_itemsets(spark, data_dir):
    return B.frequent_itemsets(baskets(spark, data_dir))


def association_rules(spark, data_dir):
    return B.association_rules(baskets(spark, data_dir))


def top_rules(spark, data_dir):
    return RK.top_rules(association_rules(spark, data_dir))


def rule_labels(spark, data_dir):
    return L.rule_labels(top_rules(spark, data_dir))


def category_rules(spark, data_dir):
    """Store the baskets, which FP-growth reads several times, then find the rules."""
    table = job_folder(spark, "category_baskets", data_dir)
    replace_table(B.category_baskets(clean(spark, data_dir), tables.stock_catalog(spark, data_dir)), table)
    return B.association_rules(read_current(spark, table))


# Approximate measures -------------------------------------------------------

def approx_customers_by_month(spark, data_dir):
    return S.approx_customers_by_month(clean(spark, data_dir))


def approx_product_reach(spark, data_dir):
    return S.approx_product_reach(clean(spark, data_dir))


def approx_amount_quantiles(spark, data_dir):
    return S.approx_amount_quantiles(clean(spark, data_dir))


# Load quality ---------------------------------------------------------------

def quality_by_file(spark, data_dir):
    return Q.quality_by_file(raw_lines(spark, data_dir))


def late_lines(spark, data_dir):
    return Q.late_lines(raw_lines(spark, data_dir))


def reconcile_landing_manifest(spark, data_dir):
    """Replace the reconciliation table and return it."""
    table = job_folder(spark, "landing_reconciliation", data_dir)
    ingest.store_reconciliation(tables.landing_files(spark, data_dir), raw_lines(spark, data_dir), table)
    return read_current(spark, table)


# Ingest (these write tables under the session's work folder) ---------------

def ingest_till_exports(spark, data_dir):
    """Replace the raw sales table with the landed lines and return it."""
    result = ingest.ingest_till_exports(raw_lines(spark, data_dir), job_folder(spark, "raw_sales", data_dir))
    return read_current(spark, result.raw_path, schema=RAW_TILL_SCHEMA)


def _ingested_feed(spark, data_dir):
    base = job_folder(spark, "feed", data_dir)
    return ingest.ingest_api_feed(tables.feed_responses(spark, data_dir), f"{base}/records", f"{base}/quarantine")


def ingest_api_feed(spark, data_dir):
    """Write the raw feed records and quarantine tables; return the records."""
    return read_current(spark, _ingested_feed(spark, data_dir).records_path, schema=FEED_RECORD_SCHEMA)


def feed_quarantine(spark, data_dir):
    return feed_source.feed_quarantine(tables.feed_responses(spark, data_dir))


def unified_clean_sales(spark, data_dir):
    """Write the unified clean table of both channels and return it."""
    records = feed_source.feed_records(tables.feed_responses(spark, data_dir))
    path = job_folder(spark, "unified_clean_sales", data_dir)
    replace_table(ingest.unified_clean_sales(raw_lines(spark, data_dir), records), path)
    return read_current(spark, path)


# Report refresh and publication ---------------------------------------------

def _report_root(spark, data_dir, name="sales_report"):
    return job_folder(spark, name, data_dir)


def refresh_sales_report(spark, data_dir):
    """Refresh and publish the report from the landed till lines."""
    return report.refresh_sales_report(spark, raw_lines(spark, data_dir), _report_root(spark, data_dir))


def refresh_from_feed(spark, data_dir):
    """Refresh and publish the report from the sales API responses."""
    return report.refresh_from_feed(spark, tables.feed_responses(spark, data_dir),
                                    _report_root(spark, data_dir, "feed_report"))


def read_summary_section(spark, data_dir, name="monthly_trend"):
    """Refresh the report, then read one section of the newest publication."""
    root = _report_root(spark, data_dir)
    report.publish_run(spark, raw_lines(spark, data_dir), root)
    return report.read_summary_section(spark, root, name)


def merge_landed_lines(spark, data_dir):
    """Merge every landed till file not merged before into the stored clean table.

    The store lives in a stable folder per input, so calling this again
    merges nothing new and returns the same table.
    """

    return merge.merge_landed_lines(spark, raw_lines(spark, data_dir), job_folder(spark, "clean_store", data_dir))


def weekly_sales(spark, data_dir):
    return R.weekly_sales(clean(spark, data_dir))


def segment_basket_value(spark, data_dir):
    sales = clean(spark, data_dir)
    return K.segment_basket_value(sales, K.segment_customers(K.rfm(sales)))


def catalog_price_drift(spark, data_dir):
    """Catalog products whose sale prices stray from the list price."""
    return R.catalog_price_drift(clean(spark, data_dir), tables.stock_catalog(spark, data_dir))


def split_product_revenue(spark, data_dir):
    return R.split_product_revenue(clean(spark, data_dir))


def late_line_impact(spark, data_dir):
    return R.late_line_impact(C.clean_with_origin(raw_lines(spark, data_dir)))


def forecast_backtest(spark, data_dir):
    return FC.forecast_backtest(monthly_time_index(spark, data_dir))


def cohort_retention(spark, data_dir):
    return LY.cohort_retention(clean(spark, data_dir))


def segment_transitions(spark, data_dir):
    """Store the activity of each customer and month, then follow the segments."""
    sales, table = clean(spark, data_dir), job_folder(spark, "monthly_activity", data_dir)
    replace_table(LY.monthly_activity(sales), table)
    return LY.segment_transitions(sales, read_current(spark, table))


def match_returns(spark, data_dir):
    return LY.match_returns(clean(spark, data_dir))


def cross_sell_offers(spark, data_dir):
    """Replace the offers table and return it."""
    sales, table = clean(spark, data_dir), job_folder(spark, "cross_sell_offers", data_dir)
    replace_table(B.cross_sell_offers(sales, B.association_rules(B.baskets(sales))), table)
    return read_current(spark, table)


def conform_sales(spark, data_dir):
    """Replace the table of clean lines with uniform product and country texts, and return it."""
    sales, catalog = clean_sales(spark, data_dir), tables.stock_catalog(spark, data_dir)
    countries, table = job_folder(spark, "country_names", data_dir), job_folder(spark, "conformed_sales", data_dir)
    replace_table(CF.country_names(sales), countries)
    replace_table(CF.conform_sales(sales, catalog, read_current(spark, countries)), table)
    return read_current(spark, table, schema=CLEAN_SCHEMA)


def next_purchase(spark, data_dir):
    """Train on past purchases, replace the table of scores and report how well the held-out ones ranked."""
    slices, table = job_folder(spark, "purchase_slices", data_dir), job_folder(spark, "next_purchase", data_dir)
    replace_table(NP.purchase_slices(clean(spark, data_dir)), slices)
    replace_table(NP.next_purchase(read_current(spark, slices)), table)
    scored = read_current(spark, table)
    log.info("next purchase: buyers ranked before others in %s of pairs", NP.ranking_quality(scored))
    return scored


def next_visit_rules(spark, data_dir):
    return B.next_visit_rules(B.visit_pairs(clean(spark, data_dir)))


def seasonal_forecast(spark, data_dir):
    """Replace the table of seasonal forecasts and report their past errors beside those of the straight line."""
    sales, table = clean_sales(spark, data_dir), job_folder(spark, "seasonal_forecast", data_dir)
    replace_table(SE.seasonal_forecast(SE.revenue_series(sales, tables.stock_catalog(spark, data_dir), SE.month_of())), table)
    forecasts = read_current(spark, table)
    straight = FC.forecast_backtest(FC.monthly_time_index(R.monthly_sales(sales)))
    for row in SE.forecast_errors(forecasts, straight).collect():  # one row per step
        log.info("mean error %d months ahead: %.2f, of the straight line %.2f", row["step"], row["seasonal"], row["straight"])
    return forecasts


def revenue_breaks(spark, data_dir):
    return SE.revenue_breaks(SE.revenue_series(clean(spark, data_dir), tables.stock_catalog(spark, data_dir), SE.week_of()))


def revenue_cube(spark, data_dir):
    """Replace the table of revenue with all its subtotals and return it."""
    sales, catalog = clean(spark, data_dir), tables.stock_catalog(spark, data_dir)
    parts, table = job_folder(spark, "invoice_parts", data_dir), job_folder(spark, "revenue_cube", data_dir)
    replace_table(BD.invoice_parts(sales, catalog), parts)
    replace_table(BD.revenue_cube(sales, catalog, read_current(spark, parts)), table)
    return read_current(spark, table)


def revenue_drivers(spark, data_dir):
    """Store revenue and units per product and month, then compare the months."""
    table = job_folder(spark, "monthly_products", data_dir)
    replace_table(BD.monthly_products(clean(spark, data_dir)), table)
    return BD.revenue_drivers(read_current(spark, table))


def unreported_revenue(spark, data_dir):
    return BD.unreported_revenue(raw_lines(spark, data_dir))


def repurchase_curve(spark, data_dir):
    return LY.repurchase_curve(clean(spark, data_dir))


def match_descriptions(spark, data_dir):
    return MA.match_descriptions(clean(spark, data_dir), tables.stock_catalog(spark, data_dir))


def recommend_products(spark, data_dir):
    """Replace the table of product lists, as of now and of 30 days ago, and report what came of the older ones."""
    sales, offer = clean_sales(spark, data_dir), RC.products_on_offer(tables.stock_catalog(spark, data_dir))
    known, table = job_folder(spark, "known_customers", data_dir), job_folder(spark, "recommended_products", data_dir)
    now = sales.agg(F.coalesce(F.unix_micros(F.max("invoice_ts")), F.lit(0)).alias("at")).first()["at"]
    at = F.unix_micros("invoice_ts")
    lists = {}
    for as_of in (now, now - RC.TRIAL_MICROS):
        replace_table(RC.known_customers(sales.where(at <= as_of), offer), known)
        lists[as_of] = read_current(spark, known)
    tried = now - RC.TRIAL_MICROS
    usual = RC.hits(RC.best_sellers(lists[tried], offer), sales.where(at > tried))
    replace_table(reduce(DataFrame.unionByName, [
        RC.recommend_products(customers, offer).select(F.timestamp_micros(F.lit(as_of)).alias("as_of"), "*")
        for as_of, customers in lists.items()]), table)
    recommended = read_current(spark, table)
    found = RC.hits(recommended.where(F.unix_micros("as_of") == tried), sales.where(at > tried))
    log.info("listed products bought within 30 days: %d, of lists of best-sellers: %d", found, usual)
    return recommended
