"""Uniform product and country texts (made-up lines)."""

from tests.fixtures import raw_frame
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.conform import conform_sales, country_names

AT = "2023-01-01 10:00"
LINES = [
    ("1", " a1 ", "tea  typed", 1, AT, 5.0, 1, "Chile "),
    ("2", "A1", None, 1, AT, 5.0, 1, "chile"),
    ("3", "b  2", " old  \tmug ", 1, AT, 5.0, 1, "Chile "),
    ("4", None, None, 1, AT, 5.0, 1, None),
    ("5", "C3", "jar", 1, AT, 5.0, 1, "PERU"),
    ("6", "C3", "JAR ", 1, AT, 5.0, 1, "Peru"),
    ("7", "C3", "JAR", 1, AT, 5.0, 1, " "),
]


def test_texts_become_uniform_and_all_lines_stay(spark):
    catalog = spark.createDataFrame([("A1", "Tea, loose"), ("c3", "Not this one"), ("D4", None)], "stock_code string, description string")
    sales = clean_sales(raw_frame(spark, LINES))
    got = conform_sales(sales, catalog)
    assert got.schema.names == sales.schema.names
    assert {r["invoice_no"]: (r["stock_code"], r["description"], r["country"]) for r in got.collect()} == {
        "1": ("A1", "Tea, loose", "Chile"), "2": ("A1", "Tea, loose", "Chile"), "3": ("B 2", "OLD MUG", "Chile"),
        "4": (None, None, None), "5": ("C3", "JAR", "PERU"), "6": ("C3", "JAR", "PERU"), "7": ("C3", "JAR", "")}


def test_lines_that_become_equal_stay_apart(spark):
    same = [("1", "A", "TEA", 1, AT, 5.0, 1, "Chile"), ("1", "a", "tea", 1, AT, 5.0, 1, "CHILE")]
    empty = spark.createDataFrame([], "stock_code string, description string")
    rows = conform_sales(clean_sales(raw_frame(spark, same)), empty).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_lines_stay_in_place_when_country_names_are_stored(spark, scratch):
    catalog = spark.createDataFrame([("A1", "Tea, loose")], "stock_code string, description string")
    sales = clean_sales(raw_frame(spark, LINES))
    for name, table in {"countries": country_names(sales), "catalog": catalog}.items():
        table.write.parquet(f"{scratch}/{name}")
    stored = conform_sales(sales, *(spark.read.parquet(f"{scratch}/{name}") for name in ("catalog", "countries")))
    assert "SortMergeJoin" not in stored._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, conform_sales(sales, catalog).collect()))
