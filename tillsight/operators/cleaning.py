"""Cleaning of raw till lines.

The rules, applied in order by :func:`clean_sales`:

1. rows equal in all eight sale fields count once (null equals null, NaN
   equals NaN: Spark's grouping normalises both);
2. rows missing a required field, or with a NaN price, are dropped;
3. the sale time must parse strictly as ``yyyy-MM-dd HH:mm`` (UTC wall
   time), else the row is dropped;
4. the line amount is quantity times price, computed exactly in decimal.

Text is kept as given, so case and space variants stay distinct.  Because
dedup groups on every sale field and the later rules look at one row at a
time, Catalyst pushes the null checks below the dedup aggregate and into the
Parquet scan; the dedup itself is a hash aggregate with a map-side partial
step, so a value repeated in a third of all rows is combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schema import (
    AMOUNT_TYPE,
    CLEAN_COLUMNS,
    INVOICE_DATE_FORMAT,
    PRICE_TYPE,
    REQUIRED_FIELDS,
    SALE_FIELDS,
)


def sale_fields(raw: DataFrame) -> DataFrame:
    """The eight sale fields; load fields such as source_file are left out."""
    return raw.select(*SALE_FIELDS)


def dedup_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight sale fields."""
    return sale_fields(raw).dropDuplicates()


def incomplete_condition() -> Column:
    """True for a line that misses a required field or has a NaN price."""
    missing = None
    for name in REQUIRED_FIELDS:
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    return missing | F.isnan(F.col("unit_price"))


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep lines carrying every required field and a price that is a number.

    A malformed or empty sale time is not missing and stays.
    """
    return raw.filter(~incomplete_condition())


# Exact layout of a sale time: yyyy-MM-dd HH:mm, nothing before or after.
_STRICT_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def strict_ts(text: Column, fmt: str = INVOICE_DATE_FORMAT) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd HH:mm`` UTC wall time; null if it fails.

    The layout is checked with a regular expression (so seconds, a 'T',
    surrounding spaces or other layouts fail), then the text is cast with an
    explicit ``Z`` zone, which makes the result independent of the session
    time zone and rejects impossible values (February 30, hour 24, minute
    60).  The cast uses Spark's built-in timestamp parser, much cheaper than
    a pattern formatter.  Another ``fmt`` falls back to the formatter.
    """
    if fmt != INVOICE_DATE_FORMAT:
        return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.when(text.rlike(_STRICT_LAYOUT), F.concat(text, F.lit(":00Z")).try_cast("timestamp"))


def parse_invoice_ts(raw: DataFrame, fmt: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """Replace invoice_date with the parsed invoice_ts; nothing is dropped."""
    cols = [c for c in raw.columns if c != "invoice_date"]
    return raw.select(*cols, strict_ts(F.col("invoice_date"), fmt).alias("invoice_ts"))


def exact_price(price: Column) -> Column:
    """A double price as exact ``decimal(18,3)``; NaN and infinity give null."""
    return F.when(F.isnan(price), F.lit(None)).otherwise(price).try_cast(PRICE_TYPE)


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x price, exact, as ``decimal(38,3)``."""
    return (quantity.cast(T.DecimalType(20, 0)) * exact_price(price)).cast(AMOUNT_TYPE)


def with_total_amount(raw: DataFrame) -> DataFrame:
    """Add total_amount = quantity x unit_price, exact; null on missing inputs."""
    return raw.withColumn("total_amount", line_amount(F.col("quantity"), F.col("unit_price")))


def clean_distinct(distinct_lines: DataFrame) -> DataFrame:
    """Rules 2 to 4 on lines that are already distinct in the eight fields.

    Extra columns (for example where a line was first seen) pass through
    after the clean columns.
    """
    extra = [c for c in distinct_lines.columns if c not in SALE_FIELDS]
    kept = drop_incomplete(distinct_lines)
    parsed = kept.withColumn("invoice_ts", strict_ts(F.col("invoice_date"))).filter(
        F.col("invoice_ts").isNotNull()
    )
    return parsed.select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_ts",
        exact_price(F.col("unit_price")).alias("unit_price"),
        "customer_id",
        "country",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
        *extra,
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Clean sales lines with the columns of :data:`tillsight.schema.CLEAN_SCHEMA`."""
    return clean_distinct(dedup_lines(raw)).select(*CLEAN_COLUMNS)


def clean_with_origin(raw: DataFrame) -> DataFrame:
    """Clean lines plus where each was first seen and its raw price.

    first_file / first_ingested_at name the earliest-landed raw copy of the
    line (ties by file name); raw_price keeps the price as landed so a stored
    line can be compared with new raw lines exactly in all eight fields.
    """
    first = F.min(F.struct("ingested_at", "source_file")).alias("first")
    grouped = raw.groupBy(*SALE_FIELDS).agg(first)
    cleaned = clean_distinct(grouped.withColumn("raw_price", F.col("unit_price")))
    return cleaned.select(
        *CLEAN_COLUMNS,
        "raw_price",
        F.col("first.source_file").alias("first_file"),
        F.col("first.ingested_at").alias("first_ingested_at"),
    )


def null_safe_key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else (cond & term)
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


# Copies of one line that a single task writes out at most in one piece.
COPIES_PER_PIECE = 10_000


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Every raw line cleaning rejects, with the first rule it breaks.

    For a group of n equal lines, n-1 copies are 'duplicate'; the kept copy is
    'missing' or 'bad_date' when it fails those rules and is not listed
    otherwise.  The output row count plus the clean row count equals the input
    row count.

    Copies are counted per line and the counts written out as rows again.  The
    counts of a very common line are cut into pieces, dealt over all tasks
    before they are written out, so no task has to write the whole group.
    """
    rejection = (
        F.when(incomplete_condition(), F.lit("missing"))
        .when(strict_ts(F.col("invoice_date")).isNull(), F.lit("bad_date"))
    )
    counted = raw.groupBy(*SALE_FIELDS).agg((F.count(F.lit(1)) - 1).alias("repeats")).withColumn("rejection", rejection)
    rejected = counted.filter((F.col("repeats") > 0) | F.col("rejection").isNotNull())
    last_piece = F.floor(F.greatest(F.col("repeats") - 1, F.lit(0)) / COPIES_PER_PIECE)
    pieces = rejected.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)))
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = F.least(F.lit(COPIES_PER_PIECE), F.col("repeats") - F.col("piece") * COPIES_PER_PIECE).cast("int")
    kept = F.when((F.col("piece") == 0) & F.col("rejection").isNotNull(), F.array("rejection"))
    reasons = F.concat(F.array_repeat(F.lit("duplicate"), copies), F.coalesce(kept, F.array().cast("array<string>")))
    return pieces.repartition(tasks, *SALE_FIELDS, "piece").select(*SALE_FIELDS, F.explode(reasons).alias("reason"))
