"""Saved sales exports, as tills and the sales API write them, and the stored one-record summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schema import RAW_TILL_SCHEMA, SALE_FIELDS
from tillsight.sources.feed import number, whole_number
from tillsight.sources.sinks import current_version, read_current, replace_table


def _header_name(cell: Column) -> Column:
    """A header cell without case, spaces, underscores and byte-order mark: ``InvoiceNo`` equals ``invoice_no``."""
    return F.lower(F.regexp_replace(cell, r"[_\s﻿]", ""))


def _is_header(names: Column) -> Column:
    wanted = F.array(*[F.lit(f.replace("_", "")) for f in SALE_FIELDS])
    return F.size(F.array_intersect(names, wanted)) == len(SALE_FIELDS)


def _may_be_header(text: Column) -> Column:
    """Whether a line has the first letter of ``quantity``: spares most lines the full comparison."""
    return F.coalesce(text.rlike("[qQ]"), F.lit(False))


def _widest_header(spark: SparkSession, path: str) -> int:
    """Columns of the file with most of them.  Spark would take the number from one file for all."""
    cells = F.split(F.translate("value", '"', ""), ",")
    headers = spark.read.text(path).where(
        _may_be_header(F.col("value")) & _is_header(F.transform(cells, _header_name)))
    return headers.agg(F.max(F.size(cells))).first()[0] or len(RAW_TILL_SCHEMA)


def read_till_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw till lines from CSV files, each column found by its header name.

    Files may differ in the order and number of their columns, so the header row of every file
    is joined to the file's lines, which stay where they were read.  Quoted fields may hold line breaks, so one
    task reads a whole file.  A file whose header lacks one of the eight
    sale fields fails the read.  Empty fields are null, as is text where a
    number is needed; ``17850.0`` counts as a whole number.  Files without the
    two load fields get their own path and modification time.
    """
    columns = ", ".join(f"c{n} string" for n in range(_widest_header(spark, path)))
    cells = spark.read.schema(columns).csv(path, header=False, multiLine=True, escape='"')
    lines = cells.select(F.array(*cells.columns).alias("cells"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_modification_time").alias("modified"))
    names = F.transform("cells", _header_name)
    is_header = _may_be_header(F.array_join("cells", "")) & _is_header(names)
    headers = lines.where(is_header).select("file", names.alias("names")).distinct()
    places = F.array(*[F.array_position("names", F.lit(f.name.replace("_", ""))).cast("int") for f in RAW_TILL_SCHEMA.fields])
    placed = lines.where(~is_header).join(F.broadcast(headers.select("file", places.alias("places"))), "file", "left").withColumn(
        "places", F.coalesce("places", F.raise_error(F.concat(F.lit("no header with all sale fields in "), "file")).cast("array<int>")))
    texts = placed.select("file", "modified", *[
        F.nullif(F.get("cells", F.get("places", F.lit(n)) - 1), F.lit("")).alias(f.name) for n, f in enumerate(RAW_TILL_SCHEMA.fields)])

    def typed(field: T.StructField) -> Column:
        value = F.col(field.name)
        if field.dataType == T.LongType():
            return whole_number(value)
        if field.dataType == T.DoubleType():
            return F.when(value == "NaN", F.lit(float("nan"))).otherwise(number(value))
        return value.try_cast(field.dataType)

    own = {"source_file": F.col("file"), "ingested_at": F.col("modified")}
    values = {f.name: typed(f) for f in RAW_TILL_SCHEMA.fields}
    values |= {name: F.when(values[name].isNull(), value).otherwise(values[name]) for name, value in own.items()}
    return texts.select(*[value.alias(name) for name, value in values.items()]).to(RAW_TILL_SCHEMA)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The eight sale fields of CSV exports; see :func:`read_till_csv`."""
    return read_till_csv(spark, path).select(*SALE_FIELDS)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Saved API payloads, one per file, in the layout of API responses.  Files of zero bytes hold none.

    :func:`tillsight.sources.feed.feed_records` turns them into sales records
    and :func:`tillsight.sources.feed.feed_quarantine` lists the unusable ones.
    """
    return spark.read.text(path, wholetext=True).select(
        F.lit(None).cast("long").alias("response_id"), F.col("_metadata.file_path").alias("endpoint"),
        F.col("_metadata.file_modification_time").alias("fetched_at"), F.lit(200).alias("http_status"),
        F.lit("application/json").alias("content_type"), F.col("value").alias("body"))


def write_summary(summary: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the stored one-record summary (Parquet or JSON)."""
    return replace_table(summary.coalesce(1), path, fmt)


def read_section(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One section of a stored summary as rows; a missing section reads as empty."""
    if current_version(spark, path) is None:
        return spark.createDataFrame([], T.StructType([]))
    summary = read_current(spark, path, fmt)
    if name not in summary.columns:
        return spark.createDataFrame([], T.StructType([]))
    if isinstance(summary.schema[name].dataType, T.StructType):
        return summary.select(f"{name}.*")
    return summary.select(F.inline(name))
