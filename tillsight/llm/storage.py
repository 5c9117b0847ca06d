"""Intermediate tables on shared storage, and the tables the corpus jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import new_run_id, work_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the session's checkpoint folder and reads it back.

    This cuts the lineage: an executor lost later costs a re-read of the
    files, not a new run of everything before.  The files stay until the
    retention rule of that folder removes them.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
