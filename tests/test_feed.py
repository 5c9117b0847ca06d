"""Sales API response parsing: usable pages, rejections and value coercion.

All response bodies are made up for the test.
"""

from tillsight.schema import FEED_RESPONSE_SCHEMA
from tillsight.sources.feed import feed_quarantine, feed_records

SCHEMA = "response_id long, endpoint string, fetched_at timestamp, http_status int, content_type string, body string"

BODIES = [
    (1, 200, '[{"InvoiceNo":700000000,"StockCode":"A","Description":"CR\\u00c8ME","Quantity":"3",'
             '"InvoiceDate":"2023-01-02 10:00","UnitPrice":"3.20","CustomerID":null,"Country":"X","Channel":"web"},'
             '{"InvoiceNo":"700000001.0","Quantity":"lots","UnitPrice":4.5,"CustomerID":"12"}]'),
    (2, 200, "[]"),
    (3, 200, "   \n "),
    (4, 200, None),
    (5, 503, '{"error":"busy"}'),
    (6, 200, '{"InvoiceNo":1}'),
    (7, 200, "[{'InvoiceNo':1}]"),
    (8, 200, '[{"UnitPrice":NaN}]'),
    (9, 200, "[null]"),
    (10, 200, '[{"InvoiceNo":1}, 5]'),
    (11, 200, '[{"InvoiceNo":1},'),
    (12, 429, None),
    (13, 200, '[{"InvoiceNo":1}] trailing'),
    (14, 200, '[{"InvoiceNo":1}][{"InvoiceNo":2}]'),
    (15, 200, '[{"InvoiceNo":1}]]'),
    (16, 200, '[{"InvoiceNo":1}]}'),
]


def _responses(spark):
    return spark.createDataFrame([(i, f"/v2/sales?page={i}", None, s, "application/json", b) for i, s, b in BODIES],
                                 SCHEMA)


def test_rejection_reasons(spark):
    got = {r["response_id"]: r["reason"] for r in feed_quarantine(_responses(spark)).collect()}
    assert got == {3: "empty", 4: "empty", 5: "status", 6: "malformed", 7: "malformed", 8: "malformed",
                   9: "malformed", 10: "malformed", 11: "malformed", 12: "status",
                   13: "malformed", 14: "malformed", 15: "malformed", 16: "malformed"}


def test_records_and_coercion(spark):
    rows = sorted(feed_records(_responses(spark)).collect(), key=lambda r: (r["response_id"], r["record_index"]))
    assert [(r["response_id"], r["record_index"]) for r in rows] == [(1, 0), (1, 1)]
    first, second = rows
    assert (first["invoice_no"], first["description"], first["quantity"], first["unit_price"]) == \
        ("700000000", "CRÈME", 3, 3.2)
    assert first["customer_id"] is None and first["invoice_date"] == "2023-01-02 10:00"
    assert (second["invoice_no"], second["quantity"], second["unit_price"], second["customer_id"]) == \
        ("700000001", None, 4.5, 12)
    assert second["stock_code"] is None and second["invoice_date"] is None


def test_numbers_written_in_other_ways(spark):
    body = ('[{"Quantity":6.0,"CustomerID":17850.0,"UnitPrice":"3.5d"},{"Quantity":"-2","CustomerID":"1e3","UnitPrice":"NaN"},'
            '{"Quantity":2.5,"CustomerID":"x1","UnitPrice":7}]')
    responses = spark.createDataFrame([(1, "/v2/sales", None, 200, "application/json", body)], SCHEMA)
    rows = feed_records(responses).orderBy("record_index").collect()
    assert [(r["quantity"], r["customer_id"], r["unit_price"]) for r in rows] == [(6, 17850, None), (-2, 1000, None), (None, None, 7.0)]


def test_bodies_are_parsed_once_per_pass(spark):
    responses = spark.createDataFrame([], FEED_RESPONSE_SCHEMA)
    for rows in (feed_records(responses), feed_quarantine(responses)):
        plan = rows._jdf.queryExecution().analyzed().toString()
        assert plan.count("from_json(") == 2  # a body is read inside an array and inside an object
