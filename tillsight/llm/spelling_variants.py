"""Group the spelling variants of frequent words.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  To find near words without comparing all, letters are hashed to a few
symbols, and each word's whole neighbourhood is formed over those: every word of
symbols that is one edit away.  Words whose own symbols are in the neighbourhood
are candidates, and the spelling itself decides.

Neighbours that no word has are sorted out by a table of fixed size that every
task gets, before the rest are joined.

Words of symbols are numbers: the sum of each symbol times a power of an odd
base, modulo 2 ** 64.  An edit changes the sum in one place and shifts what comes
after, so a neighbour costs one step whatever the length of the word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
WORD, GAP = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
SYMBOLS = 12
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Letters of a text that are split into words at once, different words that a task counts at once,
# and neighbours that it forms at once.
TEXT_RUN, COUNTED_WORDS, FORMED_NEIGHBOURS = 1 << 20, 1 << 18, 1 << 19
# A word's own form is so many times as frequent as the word.
DOMINANCE = 5
# Bits of the table that tells which keys words have.
KEY_BITS = 26


def _parts(text: str) -> Iterator[str]:
    """A long text in pieces, none of which ends within a word."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + TEXT_RUN)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters in ``text``, of ``shortest`` letters and ``least`` occurrences or more.

    Only A-Z are lowered.  Null texts have no words; repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lowered() -> pa.RecordBatch:
            words = [w.encode().lower().decode() for w in counts]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(counts.values(), pa.int64())})

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in _parts(text.as_py()):
                    counts.update(WORD.findall(part))
                    if len(counts) >= COUNTED_WORDS:
                        yield lowered()
                        counts.clear()
        yield lowered()

    counted = docs.where("text is not null").select("text").mapInArrow(count, "word string, n long")
    return counted.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def reduced(words: np.ndarray) -> np.ndarray:
    """The symbols of words of one length, given as rows of code points: 1 to ``SYMBOLS``."""
    return (words.astype(np.uint64) * np.uint64(2654435761) % np.uint64(1 << 32) * np.uint64(SYMBOLS) >> np.uint64(32)) + np.uint64(1)


def keys_and_neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of words of one length, and of all words of symbols that are at most one edit away from each."""
    symbols = reduced(words)
    powers = np.ones(words.shape[1] + 1, np.uint64)
    powers[1:] = BASE
    powers = np.multiply.accumulate(powers)
    terms = symbols * powers[:-1]
    before = np.zeros((len(words), words.shape[1] + 1), np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    key = before[:, -1:]
    shorter = before[:, :-1] + (key - before[:, 1:]) * np.uint64(INVERSE)
    same = [key - terms + np.uint64(s) * powers[:-1] for s in range(1, SYMBOLS + 1)]
    longer = [before + np.uint64(s) * powers + (key - before) * np.uint64(BASE) for s in range(1, SYMBOLS + 1)]
    return key[:, 0].view(np.int64), np.concatenate([key, shorter, *same, *longer], axis=1).view(np.int64)


def _same_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and code points of the words of a batch, few enough of one length at a time."""
    ids, texts = batch["id"].to_numpy(), batch["word"].to_pylist()
    lengths = np.array([len(t) for t in texts])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, FORMED_NEIGHBOURS // (2 * SYMBOLS * (int(length) + 1)))
        for some in np.split(at, range(step, len(at), step)):
            letters = "".join([texts[i] for i in some]).encode("utf-32-le")
            yield ids[some], np.frombuffer(letters, "<u4").reshape(len(some), length)


def _own_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, words in _same_length(batch):
            yield pa.RecordBatch.from_pydict({"near": ids, "key": keys_and_neighbours(words)[0]})


def _key_table(keys: DataFrame) -> np.ndarray:
    """One bit per value of the last ``KEY_BITS`` bits of ``key``, set if a key ends in them.

    64 bits come in one row, so their number bounds what reaches the Spark driver.
    """
    last = F.col("key").bitwiseAND((1 << KEY_BITS) - 1)
    rows = keys.select(last.alias("last")).groupBy(F.expr("last div 64").alias("row")).agg(
        F.expr("bit_or(shiftleft(1L, cast(last % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << KEY_BITS - 6, np.int64)
    table[rows["row"].to_numpy()] = rows["bits"].to_numpy()
    return table


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``id``, ``near`` of words (``id``, ``word``, both unique) that one edit turns into each other, both ways round."""
    spelt = words.select("id", "word")
    own = stored(spelt.mapInArrow(_own_keys, "near long, key long"), "word-keys")
    table = _key_table(own)

    def neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Once each the keys in a word's neighbourhood that some word may have."""
        for batch in batches:
            for ids, letters in _same_length(batch):
                keys = keys_and_neighbours(letters)[1]
                last = keys & ((1 << KEY_BITS) - 1)
                row, column = np.nonzero(table[last >> 6] >> (last & 63) & 1)
                found = keys[row, column]
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                first = np.append(True, (row[1:] != row[:-1]) | (found[1:] != found[:-1]))[:len(row)]
                yield pa.RecordBatch.from_pydict({"id": ids[row[first]], "key": found[first]})

    candidates = spelt.mapInArrow(neighbourhoods, "id long, key long").join(own, "key").where("id <> near")
    both = candidates.join(spelt, "id").join(spelt.select(F.col("id").alias("near"), F.col("word").alias("other")), "near")
    return both.where(F.levenshtein("word", "other", 1) == 1).select("id", "near")


def variant_groups(counts: DataFrame) -> DataFrame:
    """For words with their counts (``word`` unique, ``n``) the word that each is a variant of.

    ``form`` is the most frequent near word (ties: first by code point) if it
    occurs ``DOMINANCE`` times as often, with its count ``form_n``; else both are
    null.  ``root`` is where following the forms ends, the word itself without one.
    ``n_near`` counts the near words.  Null words are left out.
    """
    words = stored(counts.where("word is not null").select("word", "n", F.monotonically_increasing_id().alias("id")), "words")
    other = words.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("less"), "word").alias("near_word"))
    best = near_words(words).join(other, "near").groupBy("id").agg(F.count("*").alias("n_near"), F.min("near_word").alias("best"))
    is_form = -F.col("best.less") >= DOMINANCE * F.col("n")
    formed = words.join(best, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"), F.coalesce(F.when(is_form, F.col("best.word")), "word").alias("root"))
    formed = stored(formed, "forms")
    # Each round looks up the root of the root so far, which doubles the steps taken.
    while True:
        ahead = formed.where("root <> word").select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = formed.join(ahead, "root", "left")
        if followed.where("next is not null").isEmpty():
            return formed.select("word", "form", "root", "n", "n_near", "form_n")
        formed = stored(followed.withColumn("root", F.coalesce("next", "root")).select(formed.columns), "forms")
