"""Table writers that report what they wrote.

Row counts come from ``DataFrame.observe`` metrics collected during the write
itself, so reporting costs no second pass over the data.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.session import new_run_id, work_root


def write_counted(df: DataFrame, path: str, mode: str = "error", fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` to ``path`` and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0))


VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def replace_table(df: DataFrame, table_root: str, fmt: str = "parquet") -> int:
    """Replace the table at ``table_root`` with ``df``; returns rows written.

    The rows go to a new version folder ``<table_root>/data/version=<id>``
    and the version is committed by appending one row to
    ``<table_root>/commits`` afterwards.  Readers (:func:`read_current`) take
    the newest committed version, so they see the old table or the new one,
    never a mix, and a failed write is never read.  Older versions are left
    in place for a retention job to remove; a run that replaces a table again and
    again can remove its own with :class:`TableVersions`.
    """
    return _write_version(df, table_root, new_run_id(), fmt)


def _write_version(df: DataFrame, table_root: str, version: str, fmt: str) -> int:
    spark = df.sparkSession
    rows = write_counted(df, f"{table_root.rstrip('/')}/data/version={version}", "error", fmt)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    commit = spark.createDataFrame([(version, now, rows)], VERSION_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{table_root.rstrip('/')}/commits")
    return rows


class TableVersions:
    """The versions of a table that this run writes, of which only the newest need stay.

    Versions of other runs are never touched.
    """

    def __init__(self, spark: SparkSession, table_root: str):
        self.spark, self.root = spark, table_root.rstrip("/")
        self.written: list[str] = []

    def replace(self, df: DataFrame, fmt: str = "parquet") -> int:
        """Like :func:`replace_table`."""
        self.written.append(new_run_id())  # noted first, so that a failed write can be removed as well
        return _write_version(df, self.root, self.written[-1], fmt)

    def expire(self) -> None:
        """Delete all versions written by this run but the table's current one, and what failed writes left.

        The current version is looked up first and its files are not touched,
        so readers of the table notice nothing, also if this stops midway.
        Calling it again deletes what is left.
        """
        current = current_version(self.spark, self.root)
        for version in self.written:
            if version != current:
                path = self._path(version)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def listing(self) -> DataFrame:
        """The committed versions of this run in order: ``version`` from 1, ``rows``, and whether its files are still ``kept``."""
        commits = {r["version"]: r["rows"] for r in self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/commits")
                   .where(F.col("version").isin(self.written)).collect()}
        rows = [(n, commits[v], self._exists(v)) for n, v in enumerate((v for v in self.written if v in commits), 1)]
        return self.spark.createDataFrame(rows, "version int, rows long, kept boolean")

    def _path(self, version: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/data/version={version}")

    def _exists(self, version: str) -> bool:
        path = self._path(version)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    path = f"{table_root.rstrip('/')}/commits"
    spark.createDataFrame([], VERSION_SCHEMA).write.mode("ignore").parquet(path)
    row = spark.read.schema(VERSION_SCHEMA).parquet(path).agg(
        F.max_by("version", F.struct("committed_at", "version")).alias("v")
    ).first()
    return row["v"]


def read_current(spark: SparkSession, table_root: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest committed version of a table written by :func:`replace_table`."""
    version = current_version(spark, table_root)
    if version is None:
        if schema is None:
            raise ValueError(f"no committed version of the table at {table_root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table_root.rstrip('/')}/data/version={version}")


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of ``job`` for one input folder, under the work root."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{key}"
