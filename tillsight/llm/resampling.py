"""Select the documents that read like a target corpus, by importance resampling.

Two bags of hashed word unigrams and bigrams are counted: one over all
documents, one over a sample known to be good.  A document's weight is the log
of how much likelier the second model makes it.  Gumbel noise is added to the
weights and the largest k sums are taken, which draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import stored
from tillsight.llm.words import WordNumbers

BUCKETS = 1 << 14
# The target model is counted on so many of the known good documents.
MAX_TARGET_DOCS = 50_000
# Share of the raw model in the target model.  It bounds what one unseen word costs.
RAW_SHARE = 0.1
# Every bucket starts with so many occurrences that favour neither model, so that rare words weigh little.
PRIOR = 20.0
LETTERS, SIGNS = re.compile(r"\w+"), re.compile(r"\W+")
SELECT_BINS = 4096


def word_hashes() -> WordNumbers:
    """Per word the hash of its letters and digits, and in the low 16 bits that of its other signs."""
    def number(word: str) -> int:
        letters, signs = SIGNS.sub("", word), LETTERS.sub("", word)
        return (zlib.crc32(letters.encode()) if letters else 0) << 16 | (zlib.crc32(signs.encode()) & 0xFFFF if signs else 0)

    return WordNumbers(number)


def features(text: str | None, hashes: WordNumbers) -> np.ndarray:
    """Buckets of all words, signs and pairs of neighbours of a text, repeats included."""
    both = hashes.of(text)
    one = np.stack([both >> 16, both & 0xFFFF], axis=1).ravel()
    one = one[one > 0]
    two = (one[:-1] * 0x9E3779B1 + one[1:] * 0x85EBCA6B) >> 24
    return np.concatenate([one, two]) & (BUCKETS - 1)


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Per bucket, the log of its target probability over its raw probability.

    ``target_ids`` holds the ``doc_id`` of known good documents.  Every
    document counts in the raw model.
    """
    chosen = target_ids.select("doc_id").where("doc_id is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGET_DOCS)
    good = np.sort(np.array([r[0] for r in chosen.collect()], np.int64))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, hashes = np.zeros((2, BUCKETS), np.int64), word_hashes()
        for batch in batches:
            for known, texts in batch["text"].groupby(batch["doc_id"].isin(good)):
                for text in texts:
                    totals[int(known)] += np.bincount(features(text, hashes), minlength=BUCKETS)
        totals[0] += totals[1]
        used = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": used, "raw": totals[0][used], "target": totals[1][used]})

    counted = docs.select("doc_id", "text").mapInPandas(count, "bucket long, raw long, target long")
    rows = counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()  # one row per bucket at most
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, a, b in rows:
        raw[bucket], target[bucket] = a, b
    if not target.any():
        return np.zeros(BUCKETS)
    share = target.sum() / raw.sum()
    return np.log(RAW_SHARE + (1 - RAW_SHARE) * (target / share + PRIOR) / (raw + PRIOR))


def with_weight(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Adds ``log_weight`` and ``draw``, the weight with Gumbel noise that depends on the ``doc_id`` alone."""
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = word_hashes()
        for texts in batches:
            yield pd.Series([float(ratios[features(t, hashes)].sum()) for t in texts], dtype="float64")

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("gumbel")), 11) + F.lit(0.5)) / F.lit(2.0**53)
    weighed = docs.withColumn("log_weight", weigh("text"))
    return weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, found by counting ever finer ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if k <= 0 or low is None:
        return float("inf")
    while True:
        inside = values.where(F.col(column).between(low, high))
        step = (high - low) / SELECT_BINS
        if step <= 0 or low + step == low or inside.count() <= SELECT_BINS:
            rest = sorted((r[0] for r in inside.select(column).limit(SELECT_BINS).collect()), reverse=True)
            return rest[min(k, len(rest)) - 1]
        at = F.least(F.floor((F.col(column) - low) / step), F.lit(SELECT_BINS - 1))
        counts = inside.groupBy(at.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
        for _, n, lo, hi in sorted(counts.collect(), reverse=True):
            if k <= n:
                low, high = lo, hi
                break
            k -= n


def _drawn(docs: DataFrame, ratios: np.ndarray, k: int | None) -> tuple[DataFrame, float]:
    """Stored ids and weights of all rows, and the limit from which a row's ``draw`` is among the k largest."""
    weighed = with_weight(docs.select("doc_id", "text"), ratios).select("doc_id", "log_weight", "draw")
    weighed = stored(weighed, "weights")
    return weighed, kth_largest(weighed, "draw", weighed.where("log_weight >= 0").count() if k is None else k)


def resampled_ids(docs: DataFrame, target_ids: DataFrame, k: int | None = None) -> DataFrame:
    """``doc_id`` and ``log_weight`` of the rows that :func:`resample` keeps."""
    weighed, limit = _drawn(docs, log_ratios(docs, target_ids), k)
    return weighed.where(F.col("draw") >= limit).select("doc_id", "log_weight")


def resample(docs: DataFrame, target_ids: DataFrame, k: int | None = None) -> DataFrame:
    """The ``k`` sampled rows of ``docs`` (``doc_id``, ``text``), all columns.

    Without ``k`` as many are drawn as are likelier under the target model than
    under the raw one.  Rows whose noisy weights tie at the limit all stay.
    Rows without text weigh nothing and count as likelier.  If no target
    document is known, all weights are zero and everything stays.
    """
    ratios = log_ratios(docs, target_ids)
    _, limit = _drawn(docs, ratios, k)
    # Weighing again costs less than a shuffle of the texts to their weights.
    whole = with_weight(docs.select(F.struct("*").alias("doc"), "doc_id", "text"), ratios)
    return whole.where(F.col("draw") >= limit).select("doc.*")
