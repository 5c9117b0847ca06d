"""Small hand-made inputs.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from tillsight.schema import RAW_TILL_SCHEMA

BLANKET = "EXTRA LARGE PICNIC BLANKET"
_T0 = datetime(2022, 9, 1, 0, 0)

# A dirty till export: an exact repeat, a missing date, a malformed date, a
# missing customer, a return, null optional fields, two stock codes with one
# description and a gap between months.
DIRTY_LINES = [
    ("1001", "A1", "TEA", 2, "2022-01-10 09:00", 5.00, 1, "Chile"),
    ("1001", "A1", "TEA", 2, "2022-01-10 09:00", 5.00, 1, "Chile"),
    ("1001", "B2", "MUG", 1, "2022-01-10 09:00", 10.00, 1, "Chile"),
    ("1002", "A1", "TEA", 4, "2022-02-28 23:59", 5.00, 2, "Kenya"),
    ("1002", "B2", "MUG", 1, "2022-02-28 23:59", 10.00, 2, "Kenya"),
    ("1002", "B2", "MUG", 1, None, 10.00, 2, "Kenya"),
    ("1003", "A9", "TEA", 2, "2022-03-01 00:01", 5.00, 2, "Kenya"),
    ("1003", "C3", BLANKET, 1, "2022-03-01 00:01", 40.00, 2, "Kenya"),
    ("1004", "B2", "MUG", 3, "2022-03-05 12:00", 10.00, None, "Chile"),
    ("1005", "B2", "MUG", 1, "05/03/2022", 10.00, 3, "Chile"),
    ("C1006", "B2", "MUG", -1, "2022-03-20 08:00", 10.00, 1, "Chile"),
    ("1007", "D4", None, 1, "2022-08-31 10:00", 10.00, 3, None),
]


def raw_frame(spark, lines=DIRTY_LINES, source_file="landing/test-0001.csv", ingested_at=_T0):
    rows = [tuple(line) + (source_file, ingested_at) for line in lines]
    return spark.createDataFrame(rows, RAW_TILL_SCHEMA)
