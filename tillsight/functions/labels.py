"""Display labels and rounding, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def short_label(text: Column, width: int = 20) -> Column:
    """Text longer than ``width`` code points becomes its first ``width`` plus '...'."""
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))).otherwise(text)


def month_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a zero-padded month; null when either part is null."""
    return F.when(year.isNull() | month.isNull(), F.lit(None)).otherwise(
        F.format_string("%04d-%02d", year, month)
    )


def round_money(value: Column, scale: int = 2) -> Column:
    """Round half to even to ``scale`` decimals (0.125 -> 0.12, 0.135 -> 0.14)."""
    return F.bround(value, scale)


def horizon_label(step: Column) -> Column:
    return F.concat(F.lit("Next Month "), step.cast("string"))


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """(label 'YYYY-MM', revenue); months with a null part are left out."""
    return monthly.filter(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        month_label(F.col("year"), F.col("month")).alias("label"),
        F.col("monthly_revenue").alias("revenue"),
    )


def product_short_labels(products: DataFrame, width: int = 20) -> DataFrame:
    return products.select("description", "total_revenue", short_label(F.col("description"), width).alias("label"))


def product_revenue_cents(products: DataFrame) -> DataFrame:
    return products.select(
        "description",
        round_money(F.col("total_revenue")).cast(T.DecimalType(38, 2)).alias("total_revenue"),
        "total_quantity",
    )


def forecast_labels(forecast: DataFrame) -> DataFrame:
    return forecast.select(
        "step",
        horizon_label(F.col("step")).alias("label"),
        round_money(F.col("forecast_revenue")).cast("double").alias("forecast_revenue"),
    )


def rule_labels(rules: DataFrame) -> DataFrame:
    """Readable rule text: 'a, b' -> 'c' and confidence as a whole percent."""
    return rules.select(
        "antecedent",
        "consequent",
        F.array_join("antecedent", ", ").alias("antecedent_label"),
        F.get(F.col("consequent"), 0).alias("consequent_label"),
        F.bround(F.col("confidence") * 100.0, 0).cast("long").alias("confidence_pct"),
    )
