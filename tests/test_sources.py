"""Readers with a declared schema: CSV, JSON and Parquet round trips (made-up rows)."""

import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import DIRTY_LINES, raw_frame
from tillsight.functions.series import chart_series, series_json
from tillsight.schema import RAW_TILL_SCHEMA
from tillsight.sources import io, tables
from tillsight.sources.sinks import TableVersions, read_current, replace_table


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_csv_round_trip_keeps_text_and_nulls_bad_values(spark, scratch):
    path = os.path.join(scratch, "till.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country,"
                "source_file,ingested_at\n")
        f.write('1001,A1, TEA  ,2,2022-01-10 09:00,5.005,1,Chile ,till-1.csv,2022-01-11 10:00:00\n')
        f.write('1002,A1,TEA,lots,2022-01-10 09:00,abc,x,Chile,till-1.csv,2022-01-11 10:00:00\n')
    df = tables.read_till_exports(spark, path, fmt="csv")
    assert df.schema == RAW_TILL_SCHEMA
    rows = {r["invoice_no"]: r for r in df.collect()}
    assert rows["1001"]["description"] == " TEA  " and rows["1001"]["country"] == "Chile "
    assert rows["1001"]["unit_price"] == 5.005
    assert (rows["1002"]["quantity"], rows["1002"]["unit_price"], rows["1002"]["customer_id"]) == (None, None, None)


def test_parquet_and_json_round_trip(spark, scratch):
    raw = raw_frame(spark)
    assert replace_table(raw, scratch + "/raw") == len(DIRTY_LINES)
    assert _rows(read_current(spark, scratch + "/raw")) == _rows(raw)
    raw.write.json(scratch + "/raw_json")
    assert _rows(tables.read_till_exports(spark, scratch + "/raw_json", fmt="json")) == _rows(raw)
    # Replacing keeps only the new rows.
    assert replace_table(raw.limit(3), scratch + "/raw") == 3
    assert read_current(spark, scratch + "/raw").count() == 3


def test_series_json(spark):
    products = spark.createDataFrame([("TEA", 2.5), ("MUG", 4.0)], "description string, total_revenue double")
    empty = spark.createDataFrame([], "label string, revenue double")
    segs = spark.createDataFrame([], "segment string, customers long")
    countries = spark.createDataFrame([], "country string, revenue double")
    fc = spark.createDataFrame([], "step int, label string, forecast_revenue double")
    got = {r["series"]: (r["labels_json"], r["values_json"])
           for r in series_json(chart_series(products, empty, segs, countries, fc)).collect()}
    assert got["products"] == ('["MUG","TEA"]', "[4.0,2.5]")
    assert got["months"] == ("[]", "[]")


def test_summary_write_and_section_read(spark, scratch):
    from tillsight.operators.cleaning import clean_sales
    from tillsight.plans.report import SECTIONS, ReportInputs, build_summary

    inputs = ReportInputs.from_sales(clean_sales(raw_frame(spark)))
    summary = build_summary({name: fn(inputs) for name, fn in SECTIONS.items()})
    assert io.write_summary(summary, scratch + "/summary") == 1
    assert io.read_section(spark, scratch + "/summary", "monthly_trend").count() == 4
    assert io.read_section(spark, scratch + "/summary", "overall_summary").first()["total_revenue"] is not None
    assert io.read_section(spark, scratch + "/summary", "nothing").count() == 0


def test_csv_columns_are_found_by_header_name(spark, scratch):
    with open(scratch + "/a.csv", "w", encoding="utf-8") as f:
        f.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
                '7,A1," big ""TEA"", \\\nhot ",2,2022-01-10 09:00,NaN,17850.0,Chile\n')
    with open(scratch + "/b.csv", "w", encoding="utf-8") as f:
        f.write("\ufeffCountry,CustomerID,InvoiceNo,UnitPrice,Quantity,StockCode,InvoiceDate,Description\r\n"
                'Kenya,17850.5,8,2.55,many,"",2022-01-11 09:00,MUG\r\n' + 'Kenya,3,9,2,1,B,2022-01-11 09:00,MUG\r\n' * 2)
    rows = sorted(map(tuple, io.read_sales_csv(spark, scratch).collect()), key=lambda r: r[0])
    assert repr(rows[0]) == repr(("7", "A1", ' big "TEA", \\\nhot ', 2, "2022-01-10 09:00", float("nan"), 17850, "Chile"))
    assert rows[1] == ("8", None, "MUG", None, "2022-01-11 09:00", 2.55, None, "Kenya")
    assert rows[2:] == [("9", "B", "MUG", 1, "2022-01-11 09:00", 2.0, 3, "Kenya")] * 2
    assert tables.read_till_exports(spark, scratch, fmt="csv").where("source_file like '%/b.csv'").count() == 3


def test_csv_without_header_fails_instead_of_losing_lines(spark, scratch):
    with open(scratch + "/a.csv", "w", encoding="utf-8") as f:
        f.write("7,A1,TEA,2,2022-01-10 09:00,5,1,Chile\n")
    with pytest.raises(Exception, match="no header"):
        io.read_sales_csv(spark, scratch).collect()


def test_csv_files_of_different_widths_load_together(spark, scratch):
    """The wider file holds the load fields last; the narrow one comes first."""
    names = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    row = '1001,A1,"TEA, LOOSE",2,2022-01-10 09:00,5.0,1,Chile'
    files = {"a": (names, row), "b": (f'"Note","More, notes",{names},source_file,ingested_at', f",x,{row},till-1.csv,2022-01-11 10:00:00")}
    for name, lines in files.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    rows = sorted(io.read_till_csv(spark, scratch).collect(), key=lambda r: r["source_file"] == "till-1.csv")
    assert [r[:8] for r in rows] == [("1001", "A1", "TEA, LOOSE", 2, "2022-01-10 09:00", 5.0, 1, "Chile")] * 2
    assert rows[0]["source_file"].endswith("a.csv") and str(rows[1]["ingested_at"]) == "2022-01-11 10:00:00"


def test_superseded_versions_go_and_the_current_one_stays_readable(spark, scratch, monkeypatch):
    raw, root = raw_frame(spark), scratch + "/table"
    replace_table(raw.limit(1), root)  # by another run
    versions = TableVersions(spark, root)
    versions.replace(raw.limit(2))
    with pytest.raises(Exception):
        versions.replace(raw.select(F.raise_error(F.lit("failed half-way"))))
    versions.replace(raw.limit(0))
    versions.replace(raw)
    path, asked = TableVersions._path, []

    def stop_at_second(self, version):
        asked.append(version)
        if len(asked) > 1:
            raise RuntimeError("stopped")
        return path(self, version)

    monkeypatch.setattr(TableVersions, "_path", stop_at_second)
    with pytest.raises(RuntimeError):
        versions.expire()
    monkeypatch.undo()
    assert _rows(read_current(spark, root)) == _rows(raw)
    for _ in range(2):
        versions.expire()
        assert [tuple(r) for r in versions.listing().collect()] == [(1, 2, False), (2, 0, False), (3, len(DIRTY_LINES), True)]
        assert _rows(read_current(spark, root)) == _rows(raw)
    assert len([d for d in os.listdir(root + "/data") if d.startswith("version=")]) == 2


def test_csv_lines_stay_in_place_when_headers_are_joined(spark, scratch):
    raw_frame(spark).write.csv(scratch + "/exports", header=True)
    plan = tables.read_till_exports(spark, scratch + "/exports", fmt="csv")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
