"""Approximate measures from mergeable sketches.

Distinct counts (HyperLogLog) and ``percentile_approx`` (a Greenwald-Khanna
summary) are built per task and merged, so their memory stays fixed however
many lines a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.revenue import with_month
from tillsight.schema import AMOUNT_TYPE

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# The same accuracy as a number of buckets: 2^14 of them, 0.8%.
REACH_LOG_BUCKETS = 14
# Rank accuracy of the quantile sketch: 1/10000 of the number of lines.
QUANTILE_ACCURACY = 10000


def approx_customers_by_month(sales: DataFrame) -> DataFrame:
    return (
        with_month(sales)
        .groupBy("year", "month")
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers_approx"),
            F.sum("total_amount").cast(AMOUNT_TYPE).alias("revenue"),
        )
    )


def approx_product_reach(sales: DataFrame) -> DataFrame:
    """Customers and lines per description.

    Most descriptions are rare.  This kind of sketch starts as a short list of
    values and grows only with the customers of its description.
    """
    return sales.groupBy("description").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", REACH_LOG_BUCKETS)).alias("customers_approx"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_amount_quantiles(sales: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sales.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
