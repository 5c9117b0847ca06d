"""Revenue rollups over clean sales.

All are grouped aggregates that Spark runs as a partial (map-side) plus a
final hash aggregate, so a hot key such as a reseller or a dominant country
is combined before the shuffle.  Money sums are exact ``decimal(38,3)``, so
results do not depend on partitioning.  Grouping keys are compared exactly
and null keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_date
from tillsight.schema import AMOUNT_TYPE


def _money_sum(col: str = "total_amount"):
    return F.sum(col).cast(AMOUNT_TYPE)


def product_sales(sales: DataFrame, key: str = "description") -> DataFrame:
    """Revenue and units per product (description by default, or stock_code)."""
    return sales.groupBy(key).agg(
        _money_sum().alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
    )


def product_sales_by_stock_code(sales: DataFrame) -> DataFrame:
    """Revenue, units and distinct non-null descriptions per stock code."""
    return sales.groupBy("stock_code").agg(
        _money_sum().alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("description").alias("descriptions"),
    )


def with_month(sales: DataFrame) -> DataFrame:
    day = utc_date(F.col("invoice_ts"))
    return sales.withColumn("year", F.year(day)).withColumn("month", F.month(day))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month of sale; months without lines are absent."""
    return with_month(sales).groupBy("year", "month").agg(_money_sum().alias("monthly_revenue"))


def country_monthly_sales(sales: DataFrame) -> DataFrame:
    """Revenue and lines per (country, year, month)."""
    return (
        with_month(sales)
        .groupBy("country", "year", "month")
        .agg(_money_sum().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def revenue_by_country(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country").agg(_money_sum().alias("revenue"))


def total_revenue(sales: DataFrame) -> DataFrame:
    """One row: the exact grand total, 0 when there are no lines."""
    return sales.agg(F.coalesce(_money_sum(), F.lit(0).cast(AMOUNT_TYPE)).alias("total_revenue"))


def latest_sale(sales: DataFrame) -> DataFrame:
    """One row: the latest sale time in the data (never the clock)."""
    return sales.agg(F.max("invoice_ts").alias("as_of"))


def customer_frequency(sales: DataFrame) -> DataFrame:
    """Purchase lines (not invoices) per customer."""
    return sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def customer_invoice_frequency(sales: DataFrame) -> DataFrame:
    """Distinct invoices and lines per customer."""
    return sales.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Value, size and time span of every invoice.

    The lines of an invoice are brought together once.  Its products and customers
    are few, so they are gathered in sets; counting distinct values of two columns
    would make three rows of every line.
    """
    return sales.repartition("invoice_no").groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.size(F.collect_set("stock_code")).cast("long").alias("products"),
        F.sum("quantity").alias("quantity"),
        _money_sum().alias("invoice_total"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.size(F.collect_set("customer_id")).cast("long").alias("customers"),
    )


def returns_by_product(sales: DataFrame) -> DataFrame:
    """Returned lines, units and value per description (quantity < 0)."""
    return (
        sales.filter(F.col("quantity") < 0)
        .groupBy("description")
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            (-F.sum("quantity")).alias("returned_units"),
            (-_money_sum()).cast(AMOUNT_TYPE).alias("returned_amount"),
        )
    )


def description_variants(sales: DataFrame) -> DataFrame:
    """Stock codes sold under two or more distinct non-null descriptions.

    Distinct (code, description) pairs are formed first, so the set collected
    per code is bounded by that code's distinct descriptions, not its lines.
    """
    pairs = sales.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("stock_code")
        .agg(
            F.count("description").alias("n_descriptions"),
            F.sort_array(F.collect_list("description")).alias("descriptions"),
            F.sum("n").alias("lines"),
        )
        .filter(F.col("n_descriptions") >= 2)
        .select("stock_code", "n_descriptions", "descriptions", "lines")
    )


def monthly_growth(sales_or_monthly: DataFrame, monthly: bool = False) -> DataFrame:
    """Month-on-month growth over the observed months.

    The window runs over monthly rows only (one per observed month), so its
    single partition stays small whatever the number of lines.
    """
    m = sales_or_monthly if monthly else monthly_sales(sales_or_monthly)
    w = Window.orderBy("year", "month")
    prev = F.lag("monthly_revenue").over(w)
    return m.select(
        "year",
        "month",
        "monthly_revenue",
        prev.alias("previous_revenue"),
    ).withColumn(
        "growth",
        F.when(
            F.col("previous_revenue").isNull() | (F.col("previous_revenue") == 0), F.lit(None)
        ).otherwise(F.col("monthly_revenue").cast("double") / F.col("previous_revenue").cast("double") - 1.0)
        .cast("double"),
    )


def kpis(sales: DataFrame) -> DataFrame:
    """Headline figures: revenue, transactions, countries, latest growth.

    Revenue and the distinct counts come from one aggregate over the lines;
    growth is the newest row of :func:`monthly_growth`, whose window runs
    over one row per month.  Both sides are single rows.
    """
    totals = sales.agg(
        F.coalesce(_money_sum(), F.lit(0).cast(AMOUNT_TYPE)).alias("total_revenue"),
        F.count_distinct("invoice_no").alias("transactions"),
        F.count_distinct("country").alias("countries"),
    )
    growth = monthly_growth(sales).agg(
        F.max_by("growth", F.struct("year", "month")).alias("revenue_growth")
    )
    return totals.crossJoin(F.broadcast(growth))


def category_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, units and lines per catalog category (null when unknown).

    The catalog is a product master of a few thousand rows.  No broadcast
    hint is given: the planner broadcasts it when its measured size is under
    the broadcast threshold (adaptive execution re-checks at run time) and
    falls back to a sort-merge join otherwise.
    """
    cats = catalog.select("stock_code", "category").dropDuplicates(["stock_code"])
    return (
        sales.join(cats, "stock_code", "left")
        .groupBy("category")
        .agg(
            _money_sum().alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def unknown_stock_codes(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-null stock codes sold that the catalog does not list (exact match)."""
    codes = catalog.select("stock_code").filter(F.col("stock_code").isNotNull()).distinct()
    return (
        sales.filter(F.col("stock_code").isNotNull())
        .join(codes, "stock_code", "left_anti")
        .groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _money_sum().alias("revenue"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
    )


def weekly_sales(sales: DataFrame) -> DataFrame:
    """Revenue and lines per ISO week (weeks start on Monday).

    iso_year is the year the week's Thursday falls in, so the first days of
    January can belong to the last week of the year before.
    """
    week_start = F.to_date(F.date_trunc("week", utc_date(F.col("invoice_ts"))))
    return (
        sales.withColumn("week_start", week_start)
        .groupBy("week_start")
        .agg(_money_sum().alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .select(
            F.year(F.date_add("week_start", 3)).alias("iso_year"),
            F.weekofyear("week_start").alias("iso_week"),
            "week_start",
            "revenue",
            "lines",
        )
    )


def catalog_price_drift(sales: DataFrame, catalog: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Per catalog product: sale lines and how many were priced far from list.

    Only sales (quantity > 0 and a positive price) of codes whose catalog row
    has a positive list_price count.  A line drifts when its unit price
    differs from the list price by more than ``tolerance`` times the list
    price.  The catalog is joined on the exact stock code without a broadcast
    hint (the planner broadcasts it by measured size).
    """
    listed = (
        catalog.filter(F.col("list_price") > 0)
        .select("stock_code", "list_price")
        .dropDuplicates(["stock_code"])
    )
    priced = sales.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0)).join(listed, "stock_code")
    price = F.col("unit_price").cast("double")
    drift = F.abs(price - F.col("list_price")) > F.lit(tolerance) * F.col("list_price")
    return (
        priced.groupBy("stock_code", "list_price")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(price).alias("mean_price"),
            F.sum(F.when(drift, 1).otherwise(0)).cast("long").alias("drift_lines"),
        )
        .withColumn("drift_share", F.col("drift_lines") / F.col("lines"))
    )


def split_product_revenue(sales: DataFrame) -> DataFrame:
    """Lines and revenue per description of the stock codes sold under two or more of them.

    One row per code and description; null descriptions of a code are one row
    but do not make it a code with several.
    """
    pairs = sales.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("lines"), _money_sum().alias("revenue"))
    several = pairs.groupBy("stock_code").agg(F.count("description").alias("n")).filter("n >= 2")
    return pairs.join(several, "stock_code", "left_semi")


def late_line_impact(sales: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per month, the revenue of lines that arrived after the month was published.

    ``sales`` are clean lines with ``first_ingested_at``, when the first copy
    of the line landed.  A month is published ``grace_days`` after its end.
    """
    next_month = F.add_months(F.trunc(utc_date(F.col("invoice_ts")), "month"), 1)
    published_at = (F.unix_date(next_month).cast("long") + grace_days) * 86_400_000_000
    late = F.unix_micros("first_ingested_at") > published_at
    nothing = F.lit(0).cast(AMOUNT_TYPE)
    return (
        with_month(sales.withColumn("late", late))
        .groupBy("year", "month")
        .agg(
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("total_amount"))).cast(AMOUNT_TYPE), nothing).alias("published_revenue"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("total_amount"))).cast(AMOUNT_TYPE), nothing).alias("late_revenue"),
            F.count_if("late").alias("late_lines"),
            _money_sum().alias("monthly_revenue"),
        )
    )
