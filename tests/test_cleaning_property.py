"""Cleaning against a plain-Python version of its rules, on generated rows (made up)."""

import math
from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.fixtures import raw_frame
from tillsight.operators import cleaning

DATES = ["2023-01-05 10:00", "2023-02-30 10:00", "2023-01-05 10:00:00", "05/01/2023 10:00", "", None,
         "2024-02-29 23:59", " 2023-01-05 10:00"]
line = st.tuples(
    st.sampled_from(["1", "2", "C3", None]),
    st.sampled_from(["A", "a", None]),
    st.sampled_from(["TEA", "tea ", None]),
    st.sampled_from([1, -2, 0, None]),
    st.sampled_from(DATES),
    st.sampled_from([1.5, 0.165, float("nan"), 0.0, None]),
    st.sampled_from([7, 8, None]),
    st.sampled_from(["X", None]),
)


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _expected(rows):
    kept = {}
    for row in rows:
        kept.setdefault(_key(row), row)
    out = []
    for row in kept.values():
        inv, _, _, qty, date, price, cust, _ = row
        if None in (inv, qty, price, cust, date) or math.isnan(price):
            continue
        try:
            ts = datetime.strptime(date, "%Y-%m-%d %H:%M")
        except ValueError:
            continue
        if ts.strftime("%Y-%m-%d %H:%M") != date:
            continue
        out.append((row, Decimal(repr(price)).quantize(Decimal("0.001")) * qty))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=0, max_size=25))
def test_clean_sales_matches_rules(spark, rows):
    got = cleaning.clean_sales(raw_frame(spark, rows)).collect()
    expected = _expected(rows)
    assert len(got) == len(expected)
    assert sorted(r["total_amount"] for r in got) == sorted(amount for _, amount in expected)
    assert cleaning.quarantine_invalid_lines(raw_frame(spark, rows)).count() == len(rows) - len(expected)
