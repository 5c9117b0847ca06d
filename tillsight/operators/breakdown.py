"""Where revenue comes from: subtotals, the drivers of its changes, and what reports leave out."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_date
from tillsight.operators.cleaning import dedup_lines, line_amount, strict_ts
from tillsight.operators.revenue import with_month
from tillsight.schema import AMOUNT_TYPE


def _money(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT_TYPE)


CUBE = {"country": "all_countries", "category": "all_categories", "start": "all_months"}


def invoice_parts(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Amount and lines per invoice, customer, country, category and month."""
    categories = catalog.select("stock_code", "category").dropDuplicates(["stock_code"])
    return sales.join(categories, "stock_code", "left").groupBy(
        "country", "category", F.trunc(utc_date(F.col("invoice_ts")), "month").alias("start"), "invoice_no", "customer_id").agg(
        F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("n"))


def _cells() -> Column:
    """The eight groups that a row counts in: each of country, category and month as it is or as a total."""
    def cell(totals: tuple[bool, ...]) -> Column:
        return F.struct(*(F.when(F.lit(not total), F.col(c)).alias(c) for c, total in zip(CUBE, totals)),
                        *(F.lit(total).alias(name) for name, total in zip(CUBE.values(), totals)))

    return F.explode(F.array(*map(cell, product((False, True), repeat=len(CUBE))))).alias("cell")


def revenue_cube(sales: DataFrame, catalog: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Revenue, lines, invoices and customers by country, category and month, with every subtotal.

    ``all_countries``, ``all_categories`` and ``all_months`` mark subtotals, so a
    null country or category is told from a total.  ``parts`` are the rows of
    :func:`invoice_parts`; give them as a stored table, since they are read three
    times.  The parts of an invoice or customer are brought together before they
    are repeated for the subtotals, so that only counts per group are exchanged after that.
    """
    parts = invoice_parts(sales, catalog) if parts is None else parts

    def distinct(key: str, name: str) -> DataFrame:
        own = parts.select(key, *CUBE).distinct().repartition(key)
        return own.select(key, _cells()).distinct().groupBy("cell").agg(F.count(F.lit(1)).alias(name))

    sums = parts.select("amount", "n", _cells()).groupBy("cell").agg(F.sum("amount").alias("amount"), F.sum("n").alias("lines"))
    counts = distinct("invoice_no", "invoices"), distinct("customer_id", "customers")
    cube = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts, sums).groupBy("cell").agg(
        _money(F.col("amount")).alias("revenue"), *(F.sum(c).alias(c) for c in ("lines", "invoices", "customers")))
    return cube.select("cell.country", "cell.category", F.year("cell.start").alias("year"), F.month("cell.start").alias("month"),
                       *(f"cell.{name}" for name in CUBE.values()), "revenue", "lines", "invoices", "customers")


def monthly_products(sales: DataFrame) -> DataFrame:
    """Revenue and units per stock code and month."""
    return with_month(sales).groupBy("year", "month", "stock_code").agg(
        _money(F.col("total_amount")).alias("amount"), F.sum("quantity").alias("units"))


def revenue_drivers(products: DataFrame) -> DataFrame:
    """What changed each stock code's revenue from one observed month to the next.

    ``products`` are the rows of :func:`monthly_products`; give them as a stored
    table, since the months are listed first.  Where a code sold in both months,
    the change splits into that of its price and that of its units; otherwise it
    is one of the range.
    """
    months = products.select("year", "month").distinct()
    in_order = Window.orderBy("year", "month")  # one row per month
    after = F.lead(F.struct("year", "month")).over(in_order)
    steps = months.select("year", "month", after.alias("after"), (F.row_number().over(in_order) > 1).alias("compared"))
    nothing = F.lit(0).cast(AMOUNT_TYPE), F.lit(0).cast("long")

    def side(year: Column, month: Column, now: tuple, before: tuple) -> Column:
        return F.struct(year.alias("year"), month.alias("month"), now[0].alias("amount"), now[1].alias("units"),
                        before[0].alias("old_amount"), before[1].alias("old_units"))

    own = F.col("amount"), F.col("units")
    sides = F.array(F.when(F.col("compared"), side(F.col("year"), F.col("month"), own, nothing)),
                    F.when(F.col("after").isNotNull(), side(F.col("after.year"), F.col("after.month"), nothing, own)))
    pairs = products.join(steps, ["year", "month"]).select("stock_code", F.explode(F.array_compact(sides)).alias("side"))
    both = pairs.groupBy("side.year", "side.month", "stock_code").agg(
        *(F.sum(f"side.{c}").alias(c) for c in ("amount", "units", "old_amount", "old_units")))
    change = (F.col("amount") - F.col("old_amount")).cast(AMOUNT_TYPE)
    sold = (F.col("units") > 0) & (F.col("old_units") > 0)
    # What today's units would have brought at the old price.
    at_old_price = F.col("old_amount").cast("double") * F.col("units") / F.col("old_units")
    return both.select(
        "year", "month", "stock_code", change.alias("revenue_change"),
        F.when(sold, F.col("amount").cast("double") - at_old_price).otherwise(0.0).alias("price_effect"),
        F.when(sold, at_old_price - F.col("old_amount").cast("double")).otherwise(0.0).alias("volume_effect"),
        F.when(sold, 0.0).otherwise(change.cast("double")).alias("range_effect"))


def unreported_revenue(raw: DataFrame) -> DataFrame:
    """Per month the revenue that reports show, and that of the lines which cleaning drops.

    Guest sales lack nothing but a customer.  Dropped lines without a valid sale
    time have a row of their own, with null year and month.
    """
    priced = dedup_lines(raw).where("quantity is not null and unit_price is not null and not isnan(unit_price)")
    lines = priced.select(
        strict_ts(F.col("invoice_date")).alias("invoice_ts"), line_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
        F.col("invoice_no").isNotNull().alias("numbered"), F.col("customer_id").isNull().alias("guest"))
    sound = F.col("numbered") & F.col("invoice_ts").isNotNull()
    kind = F.when(sound & ~F.col("guest"), "reported").when(sound, "guest").otherwise("other")
    return with_month(lines.withColumn("kind", kind)).groupBy("year", "month").agg(
        *(_money(F.when(F.col("kind") == k, F.col("amount"))).alias(f"{k}_revenue") for k in ("reported", "guest", "other")),
        *(F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in ("guest", "other")))
