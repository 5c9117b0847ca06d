"""Session settings and the shared work folder.

Operators never create or stop a session.  :func:`build_session` is a
convenience for the command line and tests; on a cluster the session comes
from ``spark-submit``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings the jobs are tuned for.  Sale times are wall-clock values without a
# zone, so the session zone is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tillsight",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above.

    Master and shuffle partitions are set only when given; otherwise those of
    ``spark-submit`` and the cluster hold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _session_like(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    """A session with the settings of ``spark`` except those given."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def stream_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` for a stream of small batches.

    Spark does not join small shuffle partitions in streams.  With the hundreds
    meant for whole tables, every batch would be cut into as many tasks and files,
    so there is one partition per core here.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return _session_like(spark, {"spark.sql.shuffle.partitions": partitions})


# Till lines take some 8 bytes each in a file, but 200 in the memory of a task that combines equal ones.
LINES_SPLIT_BYTES = 16 * 2**20


def read_lines(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """Till lines from files, read in pieces small enough for a task to hold the lines of one in memory.

    Spark takes the size of the pieces from the session that opens the files, so they are opened in one of its own.
    The union with no rows makes the result a DataFrame of ``spark``, and the optimizer drops it.
    """
    usual = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    reader = _session_like(spark, {"spark.sql.files.maxPartitionBytes": min(usual, LINES_SPLIT_BYTES)}).read
    lines = reader.format(fmt).schema(schema).options(**options).load(path).select(*schema.names)
    none = spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return none.union(lines)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes when the caller names none.

    It is the session's checkpoint folder, which a cluster points at shared
    storage; without one, the SQL warehouse folder is used.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/tillsight-work"
    return root.rstrip("/")


def new_run_id() -> str:
    """A unique, time-free run id (sorting runs uses the recorded run time)."""
    return uuid.uuid4().hex
