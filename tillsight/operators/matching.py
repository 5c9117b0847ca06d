"""Catalog products that a description typed at the till may mean.

Two texts are as similar as the share of three-character pieces that they have
in common (Jaccard).  Only pairs that can reach the wanted similarity are
compared: put in one order, the first pieces of both texts must then share one,
so texts are joined on these.  Pieces that many catalog rows have come last in
the order and seldom lead to a comparison.  No pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.conform import tidy

PIECE_CHARS = 3
MIN_SIMILARITY = 0.6
# A piece is common if more than this share of the catalog has it.
COMMON_SHARE = 0.01


def pieces(text: Column) -> Column:
    """The distinct runs of three characters, sorted; a shorter text is its own piece, an empty one has none."""
    whole = F.when(text == "", F.array().cast("array<string>")).otherwise(F.array(text))
    # The array around the characters lets them be split once, not once per run.
    runs = F.flatten(F.transform(F.array(F.split(text, "")), lambda chars: F.transform(
        F.sequence(F.lit(0), F.size(chars) - PIECE_CHARS), lambda i: F.concat(*[F.get(chars, i + k) for k in range(PIECE_CHARS)]))))
    return F.array_sort(F.when(F.length(text) < PIECE_CHARS, whole).otherwise(F.array_distinct(runs)))


def _leading(found: Column, common: Column, min_similarity: float) -> Column:
    """The pieces of which a text of this similarity or more must share one."""
    needed = F.ceil(F.size(found) * F.lit(min_similarity) - 1e-9)
    ordered = F.concat(F.array_except(found, common), F.array_intersect(found, common))
    return F.slice(ordered, F.lit(1), (F.size(found) - needed + 1).cast("int"))


def match_descriptions(sales: DataFrame, catalog: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Each distinct description of ``sales`` with every catalog row at least so similar.

    Case and white space do not count.  Null and empty descriptions match nothing.
    """
    listed = catalog.select("stock_code", F.col("description").alias("catalog_description"),
                            pieces(F.upper(tidy(F.col("description")))).alias("theirs"))
    rows = listed.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.size("theirs")), F.lit(0)).alias("most"))
    counted = listed.select(F.explode("theirs").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    # At most (pieces per row / COMMON_SHARE) pieces are common, however large the catalog is.
    common = counted.crossJoin(F.broadcast(rows.select("rows"))).where(F.col("n") > F.col("rows") * COMMON_SHARE).agg(
        F.collect_list("piece").alias("common"))
    # Long notes have more pieces than any catalog text could share.
    typed = sales.where("description is not null").select("description").distinct().withColumn(
        "mine", pieces(F.upper(tidy(F.col("description"))))).crossJoin(F.broadcast(rows.select("most"))).where(
        F.size("mine") * F.lit(min_similarity) <= F.col("most")).drop("most")

    def keyed(texts: DataFrame, found: str, first: str) -> DataFrame:
        led = texts.crossJoin(F.broadcast(common)).withColumn(first, _leading(F.col(found), F.col("common"), min_similarity))
        return led.drop("common").withColumn("piece", F.explode(first))

    pairs = keyed(typed, "mine", "my_first").join(keyed(listed, "theirs", "their_first"), "piece")
    # A pair meets at each piece that its leading ones share; it counts at the first.
    once = pairs.where(F.get(F.array_intersect("my_first", "their_first"), F.lit(0)) == F.col("piece"))
    shared = F.size(F.array_intersect("mine", "theirs"))
    scored = once.withColumn("shared", shared).withColumn(
        "similarity", F.col("shared") / (F.size("mine") + F.size("theirs") - F.col("shared")))
    return scored.where(F.col("similarity") >= min_similarity).select(
        "description", "stock_code", "catalog_description", "similarity")
