"""For every customer, products that they never bought and would most likely want.

A matrix factorisation (ALS on implicit feedback) places customers and products
in one space of tastes, learned from who bought what.  A product's score is its
fit to the customer's taste plus its share of buyers, so customers without a
known taste get the best-sellers.

The products on offer come from the product master, which has thousands of rows
however many sales there are: each task holds them all and scores its customers
in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST_LENGTH = 10
# Past lists are held against the purchases of the 30 days that followed.
TRIAL_MICROS = 30 * 86_400_000_000
TASTES = 8
ROUNDS = 8
REGULARISATION = 0.3
# How much more a purchase counts than none.
CONFIDENCE = 2.0
# Customers are numbered within so many parts at a time, as ALS takes 32-bit numbers.
PARTS = 1024
# Customers scored at a time.
BLOCK = 256
LIST_SCHEMA = "customer_id long, rank int, stock_code string, score double"


def products_on_offer(catalog: DataFrame) -> DataFrame:
    """``product`` (numbered from 0) and ``stock_code`` of active products that are no services."""
    codes = catalog.where("active and (category is null or category <> 'service')").select("stock_code").distinct()
    return codes.select((F.row_number().over(Window.orderBy("stock_code")) - 1).alias("product"), "stock_code")


def known_customers(sales: DataFrame, offer: DataFrame) -> DataFrame:
    """``customer_id``, a 32-bit ``customer`` number, and the products on offer that they have ``bought``."""
    pairs = sales.select("customer_id", "stock_code").distinct().join(offer, "stock_code", "left")
    owned = pairs.groupBy("customer_id").agg(F.collect_list("product").alias("bought"))
    part = F.pmod(F.xxhash64("customer_id"), F.lit(PARTS)).cast("int")
    place = F.row_number().over(Window.partitionBy(part).orderBy("customer_id"))
    return owned.withColumn("customer", (place - 1) * PARTS + part)


def best_for_each(customers: DataFrame, codes: list[str], reach: np.ndarray, places: np.ndarray) -> DataFrame:
    """The products with the highest scores among those that a customer has not bought.

    ``customers`` have ``customer_id``, ``bought`` and ``taste`` (null if unknown);
    ``reach`` and ``places`` give each product's share of buyers and its place in
    the space of tastes.
    """
    names = np.array(codes, object)

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.iloc[start:start + BLOCK]
                tastes = np.array([np.zeros(places.shape[1]) if t is None else t for t in rows["taste"]])
                scores = reach + tastes @ places.T
                for at, bought in enumerate(rows["bought"]):
                    scores[at, np.asarray(bought, int)] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :LIST_LENGTH]
                best = np.take_along_axis(scores, order, axis=1)
                who, rank = np.nonzero(np.isfinite(best))
                yield pd.DataFrame({"customer_id": rows["customer_id"].to_numpy()[who], "rank": rank + 1,
                                    "stock_code": names[order[who, rank]], "score": best[who, rank]})

    return customers.select("customer_id", "bought", "taste").mapInPandas(lists, LIST_SCHEMA)


def product_reach(customers: DataFrame, products: int) -> np.ndarray:
    """Share of the customers who have bought each product."""
    buyers = customers.select(F.explode("bought").alias("product")).groupBy("product").count().collect()  # one row per product
    reach = np.zeros(products)
    for row in buyers:
        reach[row["product"]] = row["count"]
    return reach / max(1, customers.count())


def recommend_products(customers: DataFrame, offer: DataFrame) -> DataFrame:
    """Up to ten products per customer, best first: ``customer_id``, ``rank``, ``stock_code``, ``score``.

    ``customers`` are the rows of :func:`known_customers`, given as a stored table.
    """
    codes = [r["stock_code"] for r in offer.orderBy("product").collect()]  # the product master
    reach, places = product_reach(customers, len(codes)), np.zeros((len(codes), TASTES))
    known = customers.select("customer", F.explode("bought").alias("product"), F.lit(1.0).alias("rating"))
    if not reach.any():
        return best_for_each(customers.withColumn("taste", F.lit(None).cast("array<float>")), codes, reach, places)
    model = ALS(rank=TASTES, maxIter=ROUNDS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=1,
                userCol="customer", itemCol="product", ratingCol="rating").fit(known)
    for row in model.itemFactors.collect():  # one row per product on offer
        places[row["id"]] = row["features"]
    tastes = model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("taste"))
    return best_for_each(customers.join(tastes, "customer", "left"), codes, reach, places)


def best_sellers(customers: DataFrame, offer: DataFrame) -> DataFrame:
    """The same lists filled with the products that most customers have bought."""
    codes = [r["stock_code"] for r in offer.orderBy("product").collect()]
    return best_for_each(customers.withColumn("taste", F.lit(None).cast("array<float>")), codes,
                         product_reach(customers, len(codes)), np.zeros((len(codes), 1)))


def hits(lists: DataFrame, later: DataFrame) -> int:
    """How many listed products their customers bought in ``later`` sales."""
    return lists.join(later.select("customer_id", "stock_code").distinct(), ["customer_id", "stock_code"], "left_semi").count()
