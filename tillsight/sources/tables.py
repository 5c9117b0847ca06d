"""Scans of the landed tables, always with a declared schema.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``.  Till exports may also be read from CSV or JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schema import (
    CATALOG_SCHEMA,
    FEED_RESPONSE_SCHEMA,
    LANDING_SCHEMA,
    RAW_TILL_SCHEMA,
)
from tillsight.session import read_lines
from tillsight.sources.io import read_till_csv


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    # Keep the declared column order whatever the file order is.
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_till_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed till-export lines with the ten declared columns.

    CSV columns are found by header name.  JSON files hold one record per
    line, keyed by the declared names.  A value that does not fit its type
    becomes null instead of failing the scan.
    """
    if fmt == "csv":
        return read_till_csv(spark, path)
    if fmt == "json":
        return read_lines(spark, path, RAW_TILL_SCHEMA, "json", mode="PERMISSIVE")
    return read_lines(spark, path, RAW_TILL_SCHEMA, fmt)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_till_exports(spark, table_path(data_dir, "invoice_lines"))


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_declared(spark, table_path(data_dir, "feed_responses"), FEED_RESPONSE_SCHEMA)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_declared(spark, table_path(data_dir, "landing_files"), LANDING_SCHEMA)


def stock_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_declared(spark, table_path(data_dir, "stock_catalog"), CATALOG_SCHEMA)
