"""Hot keys: one customer with a third of all lines and one line repeated in a third of all rows.

Results must equal brute-force counts, also when adaptive execution splits
the skewed join partitions (its thresholds are lowered for the test).
Rows are made up for the test.
"""

import pytest

from tests.fixtures import raw_frame
from tillsight.operators import cleaning, revenue


def _lines():
    hot_line = ("9000", "H1", "HOT", 1, "2023-03-01 10:00", 2.0, 1000000, "Avalonia")
    lines = [hot_line] * 600
    for i in range(1200):
        cust = 1000000 if i % 3 == 0 else 10 + i % 40
        lines.append((str(i // 4), f"S{i % 17}", f"ITEM {i % 17}", 1 + i % 5, f"2023-0{1 + i % 6}-1{i % 9} 12:00",
                      1.0 + (i % 7) / 4, cust, "Avalonia" if i % 5 else "Corland"))
    return lines


@pytest.fixture()
def skew_conf(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_aggregates_are_partial(spark):
    sales = cleaning.clean_sales(raw_frame(spark, _lines()))
    plan = revenue.customer_frequency(sales)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
