"""Merge and streaming jobs: exactly-once over restarts and replays (made-up rows)."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.fixtures import DIRTY_LINES, raw_frame
from tillsight.operators import cleaning
from tillsight.plans import merge
from tillsight.plans.merge import merge_landed_lines

DRAIN = {"availableNow": True}

# Three landed files: the second re-sends the first, the third holds a late
# line for January.
FILE_A = DIRTY_LINES[:6]
FILE_A_RESENT = DIRTY_LINES[:6]
FILE_B = DIRTY_LINES[6:] + [("1009", "A1", "TEA", 1, "2022-01-15 10:00", 5.0, 4, "Chile")]
FILES = [
    ("landing/a.csv", datetime(2022, 9, 1), FILE_A),
    ("landing/a-resent.csv", datetime(2022, 9, 2), FILE_A_RESENT),
    ("landing/b.csv", datetime(2022, 9, 3), FILE_B),
]


def _land(spark, landing_dir, files):
    for name, when, lines in files:
        folder = os.path.join(landing_dir, name.replace("/", "_"))
        raw_frame(spark, lines, source_file=name, ingested_at=when).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (when.timestamp(), when.timestamp()))


def _all_raw(spark):
    frames = [raw_frame(spark, lines, source_file=n, ingested_at=w) for n, w, lines in FILES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _sorted(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_merge_is_idempotent_and_records_first_file(spark, scratch):
    raw = _all_raw(spark)
    store = scratch + "/store"
    merge_landed_lines(spark, raw.filter("source_file = 'landing/a.csv'"), store)
    once = merge_landed_lines(spark, raw, store)
    twice = merge_landed_lines(spark, raw, store)
    expected = cleaning.clean_sales(raw)
    cols = expected.columns
    assert _sorted(once.select(*cols)) == _sorted(expected) == _sorted(twice.select(*cols))
    firsts = {r["first_file"] for r in once.collect()}
    assert firsts == {"landing/a.csv", "landing/b.csv"}


def test_stopped_merge_is_done_anew(spark, scratch, monkeypatch):
    raw, store = _all_raw(spark), scratch + "/store"
    merge_landed_lines(spark, raw.where("source_file = 'landing/a.csv'"), store)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "write_batch", stop)
    with pytest.raises(RuntimeError):
        merge_landed_lines(spark, raw, store)
    monkeypatch.undo()
    assert [r["source_file"] for r in merge.merged_files(spark, store).collect()] == ["landing/a.csv"]
    unnamed = raw.limit(3).withColumn("source_file", F.lit(None).cast("string"))
    for _ in range(2):
        whole = merge_landed_lines(spark, raw.union(unnamed), store)
        assert _sorted(whole.drop("first_file", "first_ingested_at")) == _sorted(cleaning.clean_sales(raw))
    assert {r["first_file"] for r in whole.collect()} == {"landing/a.csv", "landing/b.csv"}
    assert merge.merged_files(spark, store).where("source_file is not null").count() == len(FILES)


def test_feed_stream_resumes(spark, scratch):
    from tillsight.sources.feed import feed_quarantine, feed_records
    from tillsight.streaming import feed as feed_stream

    # Responses made up for the test: one usable page, one error page, one cut-off body.
    rows = [
        (1, "/v2/sales?page=1", datetime(2023, 1, 2, 10), 200, "application/json",
         '[{"InvoiceNo":"5","StockCode":"A","Description":"CR\\u00c8ME","Quantity":2,'
         '"InvoiceDate":"2023-01-02 10:00","UnitPrice":"1.50","CustomerID":7,"Country":"X"}]'),
        (2, "/v2/sales?page=2", datetime(2023, 1, 3, 10), 502, "text/html", "<html>upstream error</html>"),
        (3, "/v2/sales?page=3", datetime(2023, 1, 4, 10), 200, "application/json", '[{"InvoiceNo":6,'),
    ]
    schema = ("response_id long, endpoint string, fetched_at timestamp, http_status int, content_type string, "
              "body string")
    landing, out, ckpt = scratch + "/landing", scratch + "/out", scratch + "/ckpt"
    for i, row in enumerate(rows):
        folder = f"{landing}/r{i}"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (row[2].timestamp(), row[2].timestamp()))
        feed_stream.start_feed_records(spark, landing, out, ckpt, DRAIN).awaitTermination()
    everything = spark.createDataFrame(rows, schema)
    assert _sorted(feed_stream.records_table(spark, out)) == _sorted(feed_records(everything))
    assert _sorted(feed_stream.quarantine_table(spark, out)) == _sorted(feed_quarantine(everything))
    record = feed_stream.records_table(spark, out).first()
    assert (record["description"], record["quantity"], record["unit_price"]) == ("CRÈME", 2, 1.5)
