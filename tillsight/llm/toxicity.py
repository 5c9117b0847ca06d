"""Score texts for toxicity: boosted trees over a few dense features, with calibrated probabilities.

The features say how dense abusive words are, how close they stand to a second
person, how much is written in capitals or exclamations, and how many words are
disguised with digits or signs.  Besides a short list of insults, the lexicon
holds words and word beginnings that the labelled texts show to be abusive, in
whatever language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.boosting import BoostedScore
from tillsight.llm.words import WordNumbers

INSULTS = ["clown", "disgusting", "dumb", "fool", "idiot", "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "worthless"]
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "usted"]
# Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
# The lexicon and the trees learn from so many labelled texts.
MAX_LABELLED = 40_000
# A learnt term occurs in at least this many texts, at least this share of them toxic.
MIN_TEXTS = 5
MIN_SHARE = 0.8
BEGINNINGS = (4, 5, 6, 8)
NEAR_WORDS = 5
EDGES = re.compile(r"^\W+|\W+$")
FEATURES = ["insults", "insult_share", "learnt", "learnt_share", "addressed", "capitals", "exclamations", "disguised", "log_words"]


def terms(word: str) -> list[str]:
    """A word and its beginnings, as the learnt lexicon lists them."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


# What a word can be; flags add up.
INSULT, DISGUISED, LEARNT, ADDRESS, CAPITALS, ANY = 1, 2, 4, 8, 16, 32


def word_flags(insults: frozenset[str], learnt: frozenset[str]) -> WordNumbers:
    address = frozenset(SECOND_PERSON)

    def flags(token: str) -> int:
        raw = EDGES.sub("", token)
        word = raw.lower()
        disguised = word not in insults and word.translate(DISGUISE) in insults
        return (INSULT * (disguised or word in insults) + DISGUISED * disguised + LEARNT * any(t in learnt for t in terms(word))
                + ADDRESS * (word in address) + CAPITALS * raw.isupper() + ANY * bool(raw))

    return WordNumbers(flags)


def dense_features(text: str | None, flags: WordNumbers) -> tuple[float, ...]:
    """The values of ``FEATURES``; all zero for a text without words."""
    found = flags.of(text)
    count = int((found & ANY > 0).sum())
    if not count:
        return (0.0,) * len(FEATURES)
    bad, spoken = np.flatnonzero(found & INSULT), np.flatnonzero(found & ADDRESS)
    near = 0
    if len(bad) and len(spoken):
        at = np.searchsorted(spoken, bad)
        gap = np.minimum(abs(bad - spoken[np.maximum(at - 1, 0)]), abs(bad - spoken[np.minimum(at, len(spoken) - 1)]))
        near = int((gap <= NEAR_WORDS).sum())
    learnt, capitals, disguised = (int((found & flag > 0).sum()) for flag in (LEARNT, CAPITALS, DISGUISED))
    return (float(len(bad)), len(bad) / count, float(learnt), learnt / count, near / count, capitals / count,
            text.count("!") / count, disguised / count, float(np.log(count)))


def learnt_terms(labelled: DataFrame) -> list[str]:
    """Terms that occur mostly in toxic texts of ``labelled`` (``text``, ``toxic``)."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, toxic = Counter(), Counter()
        for batch in batches:
            for text, bad in zip(batch["text"], batch["toxic"]):
                found = {t for w in {EDGES.sub("", w).lower() for w in (text or "").split()} if w for t in terms(w)}
                texts.update(found)
                if bad:
                    toxic.update(found)
        yield pd.DataFrame([(t, toxic[t], n) for t, n in texts.items()], columns=["term", "toxic", "texts"])

    counts = labelled.mapInPandas(each, "term string, toxic long, texts long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    chosen = counts.where((F.col("texts") >= MIN_TEXTS) & (F.col("toxic") >= MIN_SHARE * F.col("texts")))
    # At most MAX_LABELLED texts stand behind these terms, each in MIN_TEXTS of them.
    return sorted(r["term"] for r in chosen.select("term").collect())


def with_features(docs: DataFrame, learnt: list[str]) -> DataFrame:
    """Adds a struct ``dense`` of ``FEATURES`` to ``docs`` (``text``)."""
    insults, terms_set = frozenset(INSULTS), frozenset(learnt)

    @F.pandas_udf(", ".join(f"{f} double" for f in FEATURES))
    def dense(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        flags = word_flags(insults, terms_set)
        for texts in batches:
            yield pd.DataFrame([dense_features(t, flags) for t in texts], columns=FEATURES, dtype="float64")

    return docs.withColumn("dense", dense("text"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``toxic``) names the texts to learn from; if there
    are more than ``MAX_LABELLED``, those with the smallest hashes count.  With
    labels of one kind only, every text gets the share of toxic ones.  Null and
    empty texts are scored like a text without any sign of toxicity.
    """
    docs = docs.select("doc_id", "text")
    sample = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    # The sample is bounded, so its ids can go to every task and the texts need no shuffle.
    labelled = docs.join(F.broadcast(sample), "doc_id")
    # Terms are chosen on one half of the texts; the trees see how they do on the other.
    half = F.pmod(F.xxhash64("doc_id", F.lit("lexicon")), F.lit(2))
    learnt = learnt_terms(labelled.where(half == 0).select("text", "toxic"))
    rows = with_features(labelled.where(half == 1), learnt).select("doc_id", "toxic", "dense.*")
    model = BoostedScore(rows, FEATURES, "toxic", F.col("doc_id"))
    scored = with_features(docs, learnt).select("doc_id", "dense.*").select("doc_id", model.margin().alias("margin"))
    return scored.select("doc_id", model.probability(F.col("margin")).alias("score"))
