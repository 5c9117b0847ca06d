"""Results and settings that must not depend on the session."""

import datetime
import os

import pytest

from tillsight import session
from tillsight.functions.calendar import utc_date
from tillsight.operators.revenue import with_month


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_calendar_fields_are_utc_in_any_session(spark, zone):
    times = ["2023-01-31 20:00:00Z", "2023-02-01 03:00:00Z", "2024-02-29 23:59:00Z", "1969-12-31 23:00:00Z"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        sales = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("cast(t as timestamp) as invoice_ts")
        rows = with_month(sales).withColumn("day", utc_date(sales["invoice_ts"])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["year"], r["month"]) for r in rows] == [(2023, 1), (2023, 2), (2024, 2), (1969, 12)]
    assert [r["day"] for r in rows] == [datetime.date.fromisoformat(t[:10]) for t in times]


def test_session_leaves_master_and_shuffle_partitions_to_the_cluster(monkeypatch):
    class Builder:
        def __init__(self):
            self.settings = {}

        def appName(self, name):
            return self

        def master(self, master):
            self.settings["spark.master"] = master
            return self

        def config(self, key, value):
            self.settings[key] = value
            return self

        def getOrCreate(self):
            return self.settings

    class Session:
        builder = None

    own = {"spark.master", "spark.sql.shuffle.partitions"}
    monkeypatch.setattr(session, "SparkSession", Session)
    Session.builder = Builder()
    assert not own & set(session.build_session())
    Session.builder = Builder()
    assert own <= set(session.build_session("local[2]", 4))
