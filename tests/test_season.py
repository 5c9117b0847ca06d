"""Seasonal forecasts and trend breaks against plain Python (made-up lines)."""

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.fixtures import raw_frame
from tillsight.operators import season
from tillsight.operators.cleaning import clean_sales

CATALOG = "stock_code string, category string"


def monthly_lines(values, code="A"):
    """One line per month from January 2021 on; a month of None has none."""
    return [(str(i), code, "TEA", 1, f"{2021 + i // 12}-{i % 12 + 1:02d}-15 10:00", float(v), 1, "Chile")
            for i, v in enumerate(values) if v is not None]


def plain_forecasts(y):
    level, trend, seasons = sum(y[:12]) / 12, 0.0, [v - sum(y[:12]) / 12 for v in y[:12]]
    out = {}
    for k in range(12, len(y) + 1):
        if k > 12:
            old, before = seasons[k - 13], level
            level = 0.2 * (y[k - 1] - old) + 0.8 * (level + trend)
            trend = 0.1 * (level - before) + 0.9 * trend
            seasons.append(0.1 * (y[k - 1] - level) + 0.9 * old)
        for h in (1, 2, 3):
            out[k, h] = level + h * trend + seasons[k + h - 13], y[k + h - 1] if k + h <= len(y) else None
    return out


def test_seasonal_forecasts_of_all_series(spark):
    rng = np.random.default_rng(2)
    a = [int(v) for v in 100 + 50 * np.sin(np.arange(40) / 2) + rng.integers(0, 9, 40)]
    b = [None if i in (5, 20, 39) else int(v) for i, v in enumerate(rng.integers(1, 99, 40))]
    sales = clean_sales(raw_frame(spark, monthly_lines(a) + monthly_lines(b, "B")))
    catalog = spark.createDataFrame([("A", "drinks"), ("C", "none sold")], CATALOG)
    got = {}
    for r in season.seasonal_forecast(season.revenue_series(sales, catalog, season.month_of())).collect():
        got.setdefault((r["scope"], r["category"]), {})[r["origin"], r["step"]] = (
            r["forecast_revenue"], None if r["actual_revenue"] is None else float(r["actual_revenue"]))
    b = [v or 0 for v in b]
    want = {("all", None): [x + y for x, y in zip(a, b)], ("category", "drinks"): a, ("category", None): b}
    assert got.keys() == want.keys()
    for key, y in want.items():
        plain = plain_forecasts(y)
        assert got[key].keys() == plain.keys()
        for at, (forecast, actual) in plain.items():
            assert got[key][at] == (pytest.approx(forecast), actual)


def test_no_forecast_within_the_first_year(spark):
    sales = clean_sales(raw_frame(spark, monthly_lines(range(1, 12))))
    series = season.revenue_series(sales, spark.createDataFrame([], CATALOG), season.month_of())
    assert series.count() == 2 and season.seasonal_forecast(series).count() == 0


def cheapest_cut(values, least):
    """By trying all ways to cut."""
    n = len(values)
    x = np.arange(1, n + 1)
    cost = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    found = []
    for count in range(n // least):
        for cuts in combinations(range(least, n - least + 1), count):
            bounds = [0, *cuts, n]
            if min(np.diff(bounds)) >= least:
                total = sum(np.sum((values[a:b] - np.polyval(np.polyfit(x[a:b], values[a:b], 1), x[a:b])) ** 2)
                            for a, b in zip(bounds, bounds[1:]))
                found.append((round(total + count * cost, 4), count, cuts))
    return [0, *min(found)[2]]


@pytest.mark.parametrize("seed", range(6))
def test_stretches_cost_least(seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(size=rng.integers(9, 16)) * 5 + level + slope * np.arange(1)
                             for level, slope in ((100, 0), (300, 2), (80, -3))])
    assert [a for a, _, _ in season.stretches(values)] == cheapest_cut(values, 8)


def test_flat_and_straight_series_have_no_breaks():
    assert season.stretches(np.full(60, 7.0)) == [(0, 60, 0.0)]
    (first,) = season.stretches(np.arange(60) * 2.5)
    assert first == (0, 60, pytest.approx(2.5))
    assert season.stretches(np.array([4.0])) == [(0, 1, 0.0)]
    assert len(season.stretches(np.array([0.0] * 7 + [900.0] * 8))) == 1


def test_planted_break_is_found_in_its_series(spark):
    start = datetime(2023, 1, 2, 9)
    lines = [(f"{code}{w}", code, "TEA", 1, f"{start + timedelta(weeks=w):%Y-%m-%d %H:%M}", price + w % 3, 1, "Chile")
             for w in range(40) for code, price in (("A", 100.0 if w < 25 else 900.0), ("B", 50.0))]
    catalog = spark.createDataFrame([("A", "drinks"), ("B", "mugs")], CATALOG)
    series = season.revenue_series(clean_sales(raw_frame(spark, lines)), catalog, season.week_of())
    weeks = {}
    for r in season.revenue_breaks(series).orderBy("stretch").collect():
        weeks.setdefault((r["scope"], r["category"]), []).append((r["first_week"], r["last_week"]))
    monday = start.date()
    whole = [(monday, monday + timedelta(weeks=39))]
    broken = [(monday, monday + timedelta(weeks=24)), (monday + timedelta(weeks=25), monday + timedelta(weeks=39))]
    assert weeks == {("all", None): broken, ("category", "drinks"): broken, ("category", "mugs"): whole}
