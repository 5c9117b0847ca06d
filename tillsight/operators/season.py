"""Revenue over time, overall and per product category: a forecast that follows the season, and breaks in the trend.

Lines are rolled up to one row per category and period, and each series then
becomes one row with an array of its periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import utc_date
from tillsight.schema import AMOUNT_TYPE

SEASON = 12
LEVEL_WEIGHT, TREND_WEIGHT, SEASON_WEIGHT = 0.2, 0.1, 0.1
# A stretch between two breaks has at least so many weeks, and a break must save this much cost.
LEAST_WEEKS = 8
BREAK_COST = 3.0


def revenue_series(sales: DataFrame, catalog: DataFrame, period: Column) -> DataFrame:
    """``scope``, ``category`` and ``points``: the observed periods in order, each with its ``revenue``.

    One series is that of all lines (scope "all"), the others are those of the
    catalog's categories and of lines without one.  A period without lines in a
    series, but with some in another, has revenue 0.
    """
    categories = catalog.select("stock_code", "category").dropDuplicates(["stock_code"])
    parts = sales.withColumn("period", period).join(categories, "stock_code", "left").groupBy("category", "period").agg(
        F.sum("total_amount").alias("revenue"))
    total = parts.groupBy("period").agg(F.sum("revenue").alias("revenue"))
    scoped = parts.withColumn("scope", F.lit("category")).unionByName(
        total.withColumns({"scope": F.lit("all"), "category": F.lit(None).cast("string")}))
    periods = total.agg(F.sort_array(F.collect_list("period")).alias("periods"))
    own = scoped.groupBy("scope", "category").agg(F.map_from_entries(F.collect_list(F.struct("period", "revenue"))).alias("own"))
    points = F.transform("periods", lambda p: F.struct(
        p.alias("period"), F.coalesce(F.try_element_at("own", p), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue")))
    return own.crossJoin(F.broadcast(periods)).select("scope", "category", points.alias("points"))


def month_of(ts: str = "invoice_ts") -> Column:
    return F.trunc(utc_date(F.col(ts)), "month")


def week_of(ts: str = "invoice_ts") -> Column:
    return F.trunc(utc_date(F.col(ts)), "week")


def seasonal_forecast(series: DataFrame, horizon: int = 3) -> DataFrame:
    """The additive Holt-Winters forecasts that each month from the twelfth on gives, beside what came.

    The first year sets the level and the season.  Every later month moves level,
    trend and season towards what it brought.
    """
    actual = F.transform("points", lambda p: p["revenue"])
    y = F.transform("points", lambda p: p["revenue"].cast("double"))
    year = F.slice("y", 1, SEASON)
    level = F.aggregate(year, F.lit(0.0), lambda total, v: total + v) / SEASON
    start = F.struct(level.alias("level"), F.lit(0.0).alias("trend"), F.transform(year, lambda v: v - F.col("start_level")).alias("season"))

    def step(states: Column, value: Column) -> Column:
        last = F.element_at(states, -1)
        # The season of this month a year ago is the oldest of the twelve kept.
        old = last["season"][0]
        level = LEVEL_WEIGHT * (value - old) + (1 - LEVEL_WEIGHT) * (last["level"] + last["trend"])
        trend = TREND_WEIGHT * (level - last["level"]) + (1 - TREND_WEIGHT) * last["trend"]
        season = F.concat(F.slice(last["season"], 2, SEASON - 1), F.array(SEASON_WEIGHT * (value - level) + (1 - SEASON_WEIGHT) * old))
        return F.concat(states, F.array(F.struct(level.alias("level"), trend.alias("trend"), season.alias("season"))))

    states = F.aggregate(F.slice("y", SEASON + 1, F.size("y")), F.array(start), step)
    long = series.where(F.size("points") >= SEASON).select("scope", "category", actual.alias("actual"), y.alias("y"))
    origins = long.withColumn("start_level", level).select("scope", "category", "actual", F.posexplode(states).alias("at", "state"))
    steps = origins.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    origin = F.col("at") + SEASON
    forecast = F.col("state.level") + F.col("step") * F.col("state.trend") + F.get("state.season", (F.col("step") - 1) % SEASON)
    return steps.select("scope", "category", origin.alias("origin"), "step", forecast.alias("forecast_revenue"),
                        F.get("actual", origin + F.col("step") - 1).alias("actual_revenue"))


def forecast_errors(forecasts: DataFrame, straight: DataFrame) -> DataFrame:
    """Mean absolute error of the overall forecast per step, beside that of the straight line over the same months."""
    seasonal = forecasts.where("scope = 'all' and actual_revenue is not null").select(
        "origin", "step", F.abs(F.col("forecast_revenue") - F.col("actual_revenue")).alias("error"))
    both = seasonal.join(straight.select("origin", "step", F.abs("error").alias("straight_error")), ["origin", "step"])
    return both.groupBy("step").agg(F.avg("error").alias("seasonal"), F.avg("straight_error").alias("straight")).orderBy("step")


def stretches(values: np.ndarray) -> list[tuple[int, int, float]]:
    """First index, end and slope of the stretches that one straight line each describes best.

    Minimises the squared residuals plus a cost per break, over all ways to cut.
    """
    n = len(values)
    x = np.arange(1.0, n + 1)
    # Centred values keep the sums of squares small against their differences.
    y = values - values.mean()
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)

    def lines(starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared residuals and slopes of the lines from each start up to ``end``."""
        count = end - starts
        sx, sy, sxx, sxy, syy = sums[:, end, None] - sums[:, starts]
        wide = sxx - sx * sx / count
        slope = np.divide(sxy - sx * sy / count, wide, out=np.zeros(len(starts)), where=count > 1)
        return np.maximum(syy - sy * sy / count - slope * (sxy - sx * sy / count), 0), slope

    if n < 2 * LEAST_WEEKS:
        return [(0, n, float(lines(np.array([0]), n)[1][0]))]
    cost = BREAK_COST * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    rounding = 1e-9 * (sums[4, -1] + cost)
    best: list[tuple[float, list[int]] | None] = [(-cost, [])] + [None] * n
    for end in range(LEAST_WEEKS, n + 1):
        starts = np.array([s for s in range(end - LEAST_WEEKS + 1) if best[s] is not None])
        totals = np.array([best[s][0] for s in starts]) + lines(starts, end)[0] + cost
        near = starts[totals <= totals.min() + rounding]
        cuts = min((best[s][1] + [int(s)] for s in near), key=lambda c: (len(c), c))
        best[end] = float(totals[starts == cuts[-1]][0]), cuts
    cuts = best[n][1]
    return [(a, b, float(lines(np.array([a]), b)[1][0])) for a, b in zip(cuts, cuts[1:] + [n])]


def revenue_breaks(series: DataFrame) -> DataFrame:
    """The stretches of each weekly series between breaks of its trend, with the slope of each per week.

    A series has one value per week, so each fits a task whatever the number of lines.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(scope, category, number, weeks[a], weeks[b - 1], slope)
                    for scope, category, weeks, values in batch.itertuples(index=False)
                    for number, (a, b, slope) in enumerate(stretches(np.array(values)), 1)]
            yield pd.DataFrame(rows, columns=["scope", "category", "stretch", "first_week", "last_week", "slope"], dtype=object)

    flat = series.select("scope", "category", F.transform("points", lambda p: p["period"]).alias("weeks"),
                         F.transform("points", lambda p: p["revenue"].cast("double")).alias("values"))
    return flat.mapInPandas(cut, "scope string, category string, stretch int, first_week date, last_week date, slope double")
