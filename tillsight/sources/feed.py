"""Sales API responses to raw sales records.

A response is usable when its HTTP status is 200 and its body is a JSON
array whose elements are all objects; anything else is set aside with a
reason ('status', 'empty' or 'malformed').  The body is parsed by Spark's
JSON reader (``from_json``) inside the executors, one response per row, so
the work spreads with the responses and nothing passes through the Spark
driver.  Strict JSON is enforced: single quotes and NaN/Infinity literals are
not accepted.

Each array element becomes one record with its position as record_index.
Keys map to the till fields; numbers sent as strings count as numbers, and a
missing key, JSON null or non-numeric text where a number is needed gives
null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.schema import SALE_FIELDS

# JSON keys of a sales record and the till field each one fills.
RECORD_KEYS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Text that counts as a number: no unit, no NaN.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Whole numbers that need no exact decimals to be told from fractions.
_USUAL_WHOLE_NUMBER = r"^-?[0-9]{1,18}(\.0+)?$"


def _parsed_body() -> Column:
    """The body's records, or null unless the body is one JSON array and nothing else.

    The parser stops after the first complete value.  Inside an outer array
    whatever follows the value shows up, save for further closing brackets;
    these show up inside an outer object.
    """
    outer = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<array<map<string,string>>>", _STRICT_JSON)
    closed = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "map<string,string>", _STRICT_JSON)
    return _once(outer, lambda o: F.when((F.size(o) == 1) & closed.isNotNull(), F.get(o, F.lit(0))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _reason(parsed: Column) -> Column:
    return (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
        .when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), F.lit("empty"))
        .when(parsed.isNull() | F.exists(parsed, lambda e: e.isNull()), F.lit("malformed"))
    )


def rejection_reason() -> Column:
    """Why a response yields no records, or null when it is usable."""
    return _once(_parsed_body(), _reason)


def feed_quarantine(responses: DataFrame) -> DataFrame:
    """Responses that yield no records, with the reason."""
    return responses.select(
        "response_id", "endpoint", "fetched_at", "http_status", rejection_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())


def _invoice_number(text: Column) -> Column:
    """Digits without a fraction, whether the number came as text or number."""
    as_decimal = text.try_cast("decimal(38,6)")
    whole = as_decimal == F.floor(as_decimal)
    return (
        F.when(text.rlike(r"^[0-9]+$"), text)
        .when(whole, as_decimal.cast("decimal(38,0)").cast("string"))
    )


def number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text).try_cast("double")


def whole_number(text: Column) -> Column:
    """A whole number, also when written with a zero fraction; null for anything else."""
    usual = F.when(text.rlike(_USUAL_WHOLE_NUMBER), F.substring_index(text, ".", 1)).try_cast("bigint")
    as_decimal = F.when(text.rlike(_NUMBER), F.trim(text)).try_cast("decimal(38,6)")
    return F.coalesce(usual, F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast("bigint")))


def feed_records(responses: DataFrame) -> DataFrame:
    """One raw sales record per array element of every usable response."""
    records = _once(_parsed_body(), lambda parsed: F.when(_reason(parsed).isNull(), parsed))
    exploded = responses.select("response_id", F.posexplode(records).alias("record_index", "rec"))
    field = {col: F.col("rec").getItem(key) for key, col in RECORD_KEYS.items()}
    return exploded.select(
        "response_id",
        F.col("record_index").cast("int").alias("record_index"),
        _invoice_number(field["invoice_no"]).alias("invoice_no"),
        field["stock_code"].alias("stock_code"),
        field["description"].alias("description"),
        whole_number(field["quantity"]).alias("quantity"),
        field["invoice_date"].alias("invoice_date"),
        number(field["unit_price"]).alias("unit_price"),
        whole_number(field["customer_id"]).alias("customer_id"),
        field["country"].alias("country"),
    )


def feed_sale_lines(records: DataFrame) -> DataFrame:
    """The eight till fields of feed records, ready for the cleaning rules."""
    return records.select(*SALE_FIELDS)
