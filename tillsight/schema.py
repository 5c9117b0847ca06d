"""Declared schemas and column lists shared by every job.

Raw till lines are always read with :data:`RAW_TILL_SCHEMA`; nothing is
inferred.  Money is exact: prices carry at most three decimals and are held as
``decimal(18,3)``; line amounts and sums are ``decimal(38,3)``.
"""

from pyspark.sql import types as T

# The eight fields of a sale as exported by a till.  Duplicate detection and
# every cleaning rule look at these and nothing else.
SALE_FIELDS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Fields a line must carry to be analysed.
REQUIRED_FIELDS = ["invoice_no", "quantity", "unit_price", "customer_id", "invoice_date"]

# Two load fields added when a till-export file lands.
LOAD_FIELDS = ["source_file", "ingested_at"]

PRICE_TYPE = T.DecimalType(18, 3)
AMOUNT_TYPE = T.DecimalType(38, 3)

# Strict layout of a sale time.
INVOICE_DATE_FORMAT = "yyyy-MM-dd HH:mm"

SALE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

RAW_TILL_SCHEMA = T.StructType(
    SALE_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampType()),
        T.StructField("unit_price", PRICE_TYPE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_amount", AMOUNT_TYPE),
    ]
)
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

FEED_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("source_system", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]
)

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
    ]
    + SALE_SCHEMA.fields
)

FEED_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

FILE_QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("repeats", T.LongType()),
        T.StructField("missing", T.LongType()),
        T.StructField("bad_date", T.LongType()),
    ]
)
