"""The sales report refresh: load, clean, compute every section, publish.

Publication is atomic for readers on plain file storage:

* every run writes into its own folder ``<report_root>/runs/<run_id>/``:
  the raw table, the clean table and one Parquet dataset per section;
* the run is committed by appending its manifest rows (section names and
  row counts) last, as one new file of ``<report_root>/manifests``;
* readers take the newest run that has manifest rows.

A run that fails midway leaves no manifest and is never read; an empty input
publishes nothing, so the previous publication stays current.  The clean
table is written once and read back, which cuts the lineage: every section
then scans only the columns it needs from Parquet instead of re-running the
cleaning.  Sections are independent Spark jobs and are submitted from a few
threads at once so small ones overlap.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators import anomalies as A
from tillsight.operators import baskets as B
from tillsight.operators import cleaning as C
from tillsight.operators import customers as K
from tillsight.operators import forecast as FC
from tillsight.operators import ranking as RK
from tillsight.operators import revenue as R
from tillsight.schema import AMOUNT_TYPE
from tillsight.session import new_run_id, read_lines
from tillsight.sources import feed as feed_source
from tillsight.sources.sinks import replace_table, write_counted

log = logging.getLogger(__name__)


class ReportInputs:
    """What the sections are computed from.

    ``sales`` are the clean lines.  Three small rollups are written once per
    run and read back, so most sections read a few thousand aggregated rows
    instead of scanning the clean table again: ``products`` (product_sales),
    ``customers`` (rfm) and ``country_months`` (revenue and lines per country
    and month, from which monthly, country and total revenue follow exactly).
    """

    def __init__(self, sales: DataFrame, products: DataFrame, customers: DataFrame, country_months: DataFrame):
        self.sales = sales
        self.products = products
        self.customers = customers
        self.country_months = country_months

    @classmethod
    def from_sales(cls, sales: DataFrame) -> "ReportInputs":
        """Inputs computed directly from the lines (no rollups stored)."""
        return cls(sales, R.product_sales(sales), K.rfm(sales), R.country_monthly_sales(sales))

    @classmethod
    def stored(cls, sales: DataFrame, base: str, parallelism: int = 4) -> "ReportInputs":
        """Inputs with the rollups written under ``base`` and read back; ``sales`` should be a stored table."""
        rollups = {
            "products": R.product_sales(sales),
            "customers": K.rfm(sales),
            "country_months": R.country_monthly_sales(sales),
        }
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda kv: kv[1].write.mode("error").parquet(f"{base}/{kv[0]}"), rollups.items()))
        read = {name: sales.sparkSession.read.schema(df.schema).parquet(f"{base}/{name}") for name, df in rollups.items()}
        return cls(sales, **read)

    def monthly(self) -> DataFrame:
        return self.country_months.groupBy("year", "month").agg(
            F.sum("revenue").cast(AMOUNT_TYPE).alias("monthly_revenue")
        )


def _overall(i: ReportInputs) -> DataFrame:
    return i.country_months.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT_TYPE).alias("total_revenue")
    )


def _geo(i: ReportInputs) -> DataFrame:
    return i.country_months.groupBy("country").agg(F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"))


def _top_customers(i: ReportInputs) -> DataFrame:
    # rfm's frequency counts lines, the same count as customer_frequency.
    return RK.top_customers(i.customers.select("customer_id", F.col("frequency").alias("purchase_count")))


def _forecast(i: ReportInputs) -> DataFrame:
    return FC.forecast_revenue(FC.fit_trend(FC.monthly_time_index(i.monthly())))


# Report sections, in publication order.
SECTIONS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "overall_summary": _overall,
    "top_products": lambda i: RK.top_products(i.products),
    "all_products": lambda i: RK.product_listing(i.products),
    "monthly_trend": lambda i: i.monthly(),
    "customer_frequency": _top_customers,
    "rfm_analysis": lambda i: RK.rfm_listing(i.customers),
    "customer_segments": lambda i: K.segment_counts(K.segment_customers(i.customers)),
    "geo_distribution": _geo,
    "market_basket": lambda i: RK.top_rules(B.association_rules(B.baskets(i.sales))),
    "forecast": _forecast,
    "anomalies": lambda i: RK.anomaly_listing(A.anomalies(i.sales)),
}

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("section", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
RESULT_SCHEMA = T.StructType([T.StructField("section", T.StringType()), T.StructField("rows", T.LongType())])


def _manifests(report_root: str) -> str:
    return f"{report_root.rstrip('/')}/manifests"


def _all_manifests(spark: SparkSession, report_root: str) -> DataFrame:
    path = _manifests(report_root)
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def _run_dir(report_root: str, run_id: str) -> str:
    return f"{report_root.rstrip('/')}/runs/{run_id}"


def compute_sections(spark: SparkSession, sales: DataFrame, out_dir: str, parallelism: int = 4) -> dict[str, int]:
    """Write the rollups to ``<out_dir>/../base`` and every section under ``out_dir``.

    Returns rows per section.  Rollups and sections are independent Spark
    jobs submitted from a few threads at once.
    """
    inputs = ReportInputs.stored(sales, out_dir.rstrip("/").rsplit("/", 1)[0] + "/base", parallelism)

    def one(name: str) -> tuple[str, int]:
        return name, write_counted(SECTIONS[name](inputs), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = dict(pool.map(one, SECTIONS))
    return {name: counts[name] for name in SECTIONS}


def build_summary(sections: dict[str, DataFrame]) -> DataFrame:
    """Pack sections into one record: one ``array<struct>`` column per section.

    ``overall_summary`` becomes a struct.  Every section is a small,
    already aggregated frame (at most a hundred rows, or one row per month or
    country), so each is gathered with one global ``collect_list`` and the
    one-row results are joined with cross joins of single rows.
    """
    summary = None
    for name, df in sections.items():
        if name == "overall_summary":
            packed = df.agg(F.first(F.struct(*df.columns)).alias(name))
        else:
            packed = df.agg(F.collect_list(F.struct(*df.columns)).alias(name))
        summary = packed if summary is None else summary.crossJoin(packed)
    return summary


def publish_clean(spark: SparkSession, sales: DataFrame, report_root: str, run_id: str | None = None) -> str:
    """Compute every section from clean lines and commit them as one run.

    Besides one dataset per section, the run holds ``summary``: all sections
    packed into one nested record (see :func:`build_summary`).
    """
    run_id = run_id or new_run_id()
    run_dir = _run_dir(report_root, run_id)
    counts = compute_sections(spark, sales, f"{run_dir}/sections")
    written = {name: spark.read.parquet(f"{run_dir}/sections/{name}") for name in SECTIONS}
    build_summary(written).coalesce(1).write.mode("error").parquet(f"{run_dir}/summary")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    manifest = spark.createDataFrame(
        [(run_id, now, name, int(rows)) for name, rows in counts.items()], MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.mode("append").parquet(_manifests(report_root))
    return run_id


def publish_run(spark: SparkSession, raw: DataFrame, report_root: str) -> str | None:
    """Run one refresh from raw lines (eight sale fields at least).

    Returns the run id, or None when the input has no rows (nothing is
    published then).
    """
    if raw.isEmpty():
        log.info("no raw lines: the previous publication stays current")
        return None
    run_id = new_run_id()
    run_dir = _run_dir(report_root, run_id)
    raw_rows = write_counted(raw, f"{run_dir}/raw")
    sales = C.clean_sales(read_lines(spark, f"{run_dir}/raw", raw.schema))
    clean_rows = write_counted(sales, f"{run_dir}/clean")
    log.info("run %s: %d raw lines, %d clean lines", run_id, raw_rows, clean_rows)
    return publish_clean(spark, read_lines(spark, f"{run_dir}/clean", sales.schema), report_root, run_id)


def latest_run(spark: SparkSession, report_root: str) -> str | None:
    """Id of the newest committed run, or None if nothing was published."""
    manifests = _all_manifests(spark, report_root)
    row = manifests.agg(F.max_by("run_id", F.struct("published_at", "run_id")).alias("run_id")).first()
    return row["run_id"] if row else None


def run_manifest(spark: SparkSession, report_root: str, run_id: str | None) -> DataFrame:
    """(section, rows) of a run; empty for None."""
    if run_id is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return _all_manifests(spark, report_root).filter(F.col("run_id") == run_id).select("section", "rows")


def refresh_sales_report(spark: SparkSession, raw: DataFrame, report_root: str) -> DataFrame:
    """One full refresh; returns (section, rows) of what it published."""
    return run_manifest(spark, report_root, publish_run(spark, raw, report_root))


def refresh_from_feed(spark: SparkSession, responses: DataFrame, report_root: str) -> DataFrame:
    """The refresh with API responses as raw source.

    Unusable responses replace the quarantine table ``<report_root>/quarantine``
    first; the usable records are the raw lines of the run.
    """
    replace_table(feed_source.feed_quarantine(responses), f"{report_root.rstrip('/')}/quarantine")
    records = feed_source.feed_records(responses)
    return refresh_sales_report(spark, records, report_root)


def read_summary(spark: SparkSession, report_root: str) -> DataFrame | None:
    """The packed one-record summary of the newest publication, or None."""
    run_id = latest_run(spark, report_root)
    if run_id is None:
        return None
    return spark.read.parquet(f"{_run_dir(report_root, run_id)}/summary")


def read_summary_section(spark: SparkSession, report_root: str, name: str) -> DataFrame:
    """One section of the newest publication; a missing section reads as empty."""
    run_id = latest_run(spark, report_root)
    if run_id is not None:
        sections = {r["section"] for r in run_manifest(spark, report_root, run_id).collect()}
        if name in sections:
            return spark.read.parquet(f"{_run_dir(report_root, run_id)}/sections/{name}")
    return spark.createDataFrame([], T.StructType([]))
