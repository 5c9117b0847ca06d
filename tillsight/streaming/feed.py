"""Stream of sales API responses into raw feed records and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.schema import FEED_QUARANTINE_SCHEMA, FEED_RECORD_SCHEMA, FEED_RESPONSE_SCHEMA
from tillsight.session import stream_session
from tillsight.sources.feed import feed_quarantine, feed_records
from tillsight.streaming.batches import read_batches, write_batch

RECORD_SCHEMA = FEED_RECORD_SCHEMA
QUARANTINE_SCHEMA = FEED_QUARANTINE_SCHEMA


def arriving_responses(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (
        stream_session(spark).readStream.schema(FEED_RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def start_feed_records(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Parse each arriving response; unusable ones go to the quarantine table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(feed_records(batch), f"{out_dir}/records", batch_id)
        write_batch(feed_quarantine(batch), f"{out_dir}/quarantine", batch_id)

    writer = arriving_responses(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"processingTime": "1 hour"}))
    return writer.start()


def records_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/records", RECORD_SCHEMA).drop("batch_id")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
