"""One spelling per product and country, so that variants do not split them in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.schema import CLEAN_COLUMNS


def tidy(text: Column) -> Column:
    """Every run of white space, no-break spaces included, as one space, and none at the ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def country_names(sales: DataFrame) -> DataFrame:
    """The spelling that most lines use per country (``named``, in upper case); ties go to the first by code point."""
    spelt = sales.groupBy(tidy(F.col("country")).alias("spelling")).agg(F.count(F.lit(1)).alias("lines"))
    return spelt.where("spelling is not null").groupBy(F.upper("spelling").alias("named")).agg(
        F.min(F.struct(-F.col("lines"), "spelling"))["spelling"].alias("spelling"))


def conform_sales(sales: DataFrame, catalog: DataFrame, countries: DataFrame | None = None) -> DataFrame:
    """Clean lines with uniform product and country texts; no line is dropped or merged.

    Stock codes are tidied and in upper case.  Products that the catalog lists
    take its description, others keep their own, tidied and in upper case.
    ``countries`` are the rows of :func:`country_names`.  Give them as a stored
    table: the planner then knows how small they are and leaves the lines, most of
    which may be of one country, where they are.
    """
    countries = country_names(sales) if countries is None else countries
    listed = catalog.where("stock_code is not null").groupBy(F.col("stock_code").alias("code")).agg(
        F.first("description").alias("listed"))
    coded = sales.withColumn("code", F.upper(tidy(F.col("stock_code")))).withColumn("named", F.upper(tidy(F.col("country"))))
    joined = coded.join(listed, "code", "left").join(countries, "named", "left")
    return joined.withColumns({
        "stock_code": F.col("code"),
        "description": F.coalesce("listed", F.upper(tidy(F.col("description")))),
        "country": F.col("spelling"),
    }).select(*CLEAN_COLUMNS)
