"""Parallel label / value arrays for the report's charts.

Each series is built from an already aggregated, small frame (top products,
months, segments, countries, forecast steps) with one global aggregate:
``sort_array(collect_list(struct(order..., label, value)))`` then
``transform`` to split labels and values.  A series without rows yields
empty arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def series_arrays(df: DataFrame, name: str, label: Column, value: Column, order: list[Column]) -> DataFrame:
    """One row (series, labels, values) with the rows sorted by ``order``."""
    keyed = df.select(
        F.struct(
            *[o.alias(f"k{i}") for i, o in enumerate(order)],
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
        ).alias("e")
    )
    return keyed.agg(F.sort_array(F.collect_list("e")).alias("es")).select(
        F.lit(name).alias("series"),
        F.transform("es", lambda e: e["label"]).alias("labels"),
        F.transform("es", lambda e: e["value"]).alias("values"),
    )


def _desc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), -c]


def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def chart_series(top_products: DataFrame, trend: DataFrame, segments: DataFrame, countries: DataFrame,
                 forecast_labelled: DataFrame) -> DataFrame:
    """Five rows: products, months, segments, countries and forecast."""
    products = series_arrays(
        top_products, "products", F.col("description"), F.col("total_revenue"),
        _desc_nulls_last(F.col("total_revenue")) + _asc_nulls_last(F.col("description")),
    )
    months = series_arrays(trend, "months", F.col("label"), F.col("revenue"), _asc_nulls_last(F.col("label")))
    segs = series_arrays(segments, "segments", F.col("segment"), F.col("customers"),
                         _asc_nulls_last(F.col("segment")))
    geo = series_arrays(
        countries, "countries", F.col("country"), F.col("revenue"),
        _desc_nulls_last(F.col("revenue")) + _asc_nulls_last(F.col("country")),
    )
    fc = series_arrays(forecast_labelled, "forecast", F.col("label"), F.col("forecast_revenue"),
                       [F.col("step")])
    return products.unionByName(months).unionByName(segs).unionByName(geo).unionByName(fc)


def series_json(series: DataFrame) -> DataFrame:
    """(series, labels_json, values_json): the chart arrays as JSON text for a page."""
    return series.select(
        "series",
        F.to_json(F.col("labels")).alias("labels_json"),
        F.to_json(F.col("values")).alias("values_json"),
    )
