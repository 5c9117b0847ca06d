"""How customers develop over the months: cohorts, moves between segments, returns.

Lines are first rolled up to one row per customer and month.  Windows run over
these rows, so a customer with a tenth of all lines is no larger than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_date
from tillsight.operators.customers import segment_of
from tillsight.schema import AMOUNT_TYPE


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again later, and what they spend."""
    day = utc_date(F.col("invoice_ts"))
    monthly = sales.groupBy("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("at")).agg(
        F.sum("total_amount").alias("revenue"))
    first = F.min("at").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort", first).groupBy("cohort", (F.col("at") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Last day of purchase and number of lines per customer and month."""
    day = utc_date(F.col("invoice_ts"))
    return sales.groupBy("customer_id", F.trunc(day, "month").alias("start")).agg(
        F.max(day).alias("last_day"), F.count(F.lit(1)).alias("lines"))


def segment_transitions(sales: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Customers per month and pair of segments, the previous month's and this one's.

    A customer's segment in a month rests on all lines up to its end.  A row of
    a customer's activity holds until the next one, and is repeated for the
    months between, as their segment may change by waiting alone.  ``activity``
    are the rows of :func:`monthly_activity`; give them as a stored table, since
    they are read more than once.
    """
    active = monthly_activity(sales) if activity is None else activity
    months = active.groupBy("start").agg(F.max("last_day").alias("as_of")).withColumn(
        "number", F.row_number().over(Window.orderBy("start")))
    mine = Window.partitionBy("customer_id").orderBy("number")
    last = months.agg(F.max("number").alias("final"))
    until = F.coalesce(F.lead("number").over(mine) - 1, "final")
    lasting = (
        active.join(months.select("start", "number"), "start")
        .crossJoin(F.broadcast(last))
        .withColumns({"frequency": F.sum("lines").over(mine), "until": until})
        .select("customer_id", "last_day", "frequency", F.explode(F.sequence("number", "until")).alias("number"))
    )
    segment = segment_of(F.datediff("as_of", "last_day"), F.col("frequency"))
    states = lasting.join(months, "number").select("customer_id", "number", "start", segment.alias("to_segment"))
    return (
        states.withColumn("from_segment", F.lag("to_segment").over(mine))
        .groupBy(F.year("start").alias("year"), F.month("start").alias("month"), "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def match_returns(sales: DataFrame) -> DataFrame:
    """Every returned line with the latest earlier sale of the product to the customer.

    Of sales at the same time the first invoice number counts.  The sale is
    null if there is none or the return names no product.
    """
    keys = ["customer_id", "stock_code", "invoice_ts"]
    sold = sales.filter((F.col("quantity") > 0) & F.col("stock_code").isNotNull()).groupBy(*keys).agg(
        F.min("invoice_no").alias("sale_invoice_no")).withColumn("sale_ts", F.col("invoice_ts"))
    returned = sales.filter("quantity < 0").select(*keys, "invoice_no", "quantity", "total_amount")
    # A sale sorts before the returns of the same minute.
    order = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_ts", F.col("sale_ts").isNull())
    events = returned.unionByName(sold, allowMissingColumns=True)
    found = {c: F.last(c, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
             for c in ("sale_invoice_no", "sale_ts")}
    return events.withColumns({"returned": F.col("quantity").isNotNull(), **found}).filter("returned").select(
        "invoice_no", "stock_code", "customer_id", "invoice_ts", "quantity", "total_amount", "sale_invoice_no", "sale_ts")


def repurchase_curve(sales: DataFrame) -> DataFrame:
    """How many customers have not bought again after so many days (a Kaplan-Meier curve).

    Every day on which a customer buys starts a wait for the next one.  Waits
    that have not ended by the latest sale count as long as they have lasted.
    First purchases have a curve of their own.  One row per length at which a
    wait ended.
    """
    days = sales.select("customer_id", utc_date(F.col("invoice_ts")).alias("day")).distinct()
    latest = sales.agg(utc_date(F.max("invoice_ts")).alias("latest"))
    own = Window.partitionBy("customer_id").orderBy("day")  # at most one row per calendar day
    waits = days.select("day", F.lead("day").over(own).alias("next"), F.lag("day").over(own).isNull().alias("first_purchase"))
    lengths = waits.crossJoin(F.broadcast(latest)).groupBy(
        "first_purchase", F.date_diff(F.coalesce("next", "latest"), "day").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned"))
    # From here on there is one row per length in days.
    longest_first = Window.partitionBy("first_purchase").orderBy(F.desc("days"))
    ended = lengths.withColumn("waiting", F.sum("waits").over(longest_first)).where("returned > 0")
    left = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.partitionBy("first_purchase").orderBy("days"))
    return ended.select("first_purchase", "days", "waiting", "returned", left.alias("not_returned"))
