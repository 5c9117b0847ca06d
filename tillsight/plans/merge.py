"""Merge newly landed till files into the stored clean sales table.

One call merges all files that were not merged before, in one pass over their
lines.  Lines equal in all eight sale fields to a stored line are not added
again, so re-sent files add nothing, and each new line records the
earliest-landed file it came from.  The names of merged files are written last:
a merge that stops before that is done anew by the next call, which replaces
what the stopped one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schema import CLEAN_COLUMNS
from tillsight.streaming.batches import add_lines, read_batches, stored_lines, write_batch

ORIGIN = ["first_file", "first_ingested_at"]
FILES_SCHEMA = T.StructType().add("source_file", T.StringType())


def merged_files(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_batches(spark, f"{store_dir}/files", FILES_SCHEMA)


def merge_landed_lines(spark: SparkSession, landed: DataFrame, store_dir: str) -> DataFrame:
    """Merge ``landed`` raw till lines; returns the whole stored clean table.

    Lines that name no file cannot be skipped by file.  They are looked at in
    every call, and add only what is not stored yet.
    """
    merged = merged_files(spark, store_dir)
    waiting = landed.join(merged.where("source_file is not null").select("source_file"), "source_file", "left_anti")
    if not waiting.isEmpty():
        batch_id = merged.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
        files = waiting.select("source_file").distinct().persist()
        files.count()  # read before the table that it depends on is written
        add_lines(waiting, store_dir, batch_id)
        write_batch(files, f"{store_dir}/files", batch_id)
        files.unpersist()
    return stored_clean_lines(spark, store_dir)


def stored_clean_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    return stored_lines(spark, store_dir).select(*CLEAN_COLUMNS, *ORIGIN)
