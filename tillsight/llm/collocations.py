"""Phrases of two and three words that occur together far more often than their parts do apart.

A phrase cut after its first words scores ``a * a / (l * r)``, ``a`` being its
occurrences and ``l`` and ``r`` those of the two parts.  Its weakest cut counts.

The search grows phrases by one word at a time, best first.  The counts of a
phrase's first and last words bound the scores that it can reach when it grows,
so only phrases are grown that can still pass the bar of their language.  If
fewer than the wanted number pass it, the bar is lowered and more are grown.
Phrases to grow are marked in a table of fixed size that every task gets; two of
them may share a mark, which costs needless counts and changes no result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import stored

# Where phrases end.  In prepared text the byte 255, which UTF-8 never uses, stands for each of them.
BREAKS, BREAK = b".,;:!?\n\v\f\r", b"\xff"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
PREPARE = bytes.maketrans(UPPER + b"\t" + BREAKS, UPPER.lower() + b" " + BREAK * len(BREAKS))
NO_LANG = "und"
SCALE = 1_000_000
# Texts are counted in runs of about so many bytes, cut where a phrase ends anyway.
RUN_BYTES = 1 << 21
MARKS = 1 << 24
# What a phrase's mark says: it is frequent; it may pass the bar when a word is added behind or
# before it; it passes the bar itself, so longer phrases around it must be known.
FREQUENT, OPENS, CLOSES, PASSES = 1, 2, 4, 8
# The first bar is the score of the phrase of two words at this multiple of the wanted rank.
DEPTHS = (4, 32)
SPREAD = 64
COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _runs(texts: Iterable[str]) -> Iterator[bytes]:
    """Prepared texts, joined to pieces of bounded size unless one phrase is longer."""
    parts, size = [], 0
    for text in texts:
        data, start = text.encode().translate(PREPARE) + BREAK, 0
        while start < len(data):
            end = data.find(BREAK, start + RUN_BYTES) + 1 or len(data)
            parts.append(data[start:end])
            size, start = size + end - start, end
            if size >= RUN_BYTES:
                yield b"".join(parts)
                parts, size = [], 0
    yield b"".join(parts)


def phrase_counts(text: bytes, lang: str, size: int, marks: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``size`` words in prepared text, and how often each occurs.

    With ``marks`` only those whose first and last ``size - 1`` words may grow
    into them.  Counts of single words begin with that of all words, named "".
    """
    numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__, {BREAK: 0})
    tokens = text.replace(BREAK, b" " + BREAK + b" ").split()
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    words = list(numbers)
    if size == 1:
        totals = np.bincount(ids, minlength=len(words))
        totals[0] = len(ids) - totals[0]
        return pa.array([b"", *words[1:]], pa.binary()).cast(pa.string()), totals
    starts = np.flatnonzero(ids)
    for step in range(1, size):
        starts = starts[starts + step < len(ids)]
        starts = starts[ids[starts + step] > 0]
    if marks is not None and len(starts):
        seed = zlib.crc32(lang.encode())
        codes = np.array([zlib.crc32(w, seed) for w in words], np.int64)[ids]
        for _ in range(size - 2):
            codes = 31 * codes[:-1] + codes[1:]
        first, last = marks[codes[starts] % len(marks)], marks[codes[starts + 1] % len(marks)]
        reaches = ((first & OPENS) > 0) & ((last & CLOSES) > 0) | (((first | last) & PASSES) > 0)
        starts = starts[(first > 0) & (last > 0) & reaches]
    key = ids[starts]
    for step in range(1, size):
        key = (key if step == 1 else np.unique(key, return_inverse=True)[1]) * len(words) + ids[starts + step]
    _, at, totals = np.unique(key, return_index=True, return_counts=True)
    spelt = pa.array(words[1:], pa.binary()).cast(pa.string())
    return pc.binary_join_element_wise(*(spelt.take(pa.array(ids[starts[at] + step] - 1)) for step in range(size)), " "), totals


def count_phrases(docs: DataFrame, size: int, least: int, marks: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases of ``size`` words that occur ``least`` times, over all texts."""
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, by_lang = batch["text"], defaultdict(list)
            for row, lang in enumerate(batch["lang"].to_pylist()):
                by_lang[lang].append(row)
            for lang, rows in by_lang.items():
                for run in _runs(texts[row].as_py() for row in rows):
                    phrases, n = phrase_counts(run, lang, size, marks)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "phrase": phrases, "n": n}, COUNTED)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), "text")
    counted = texts.mapInArrow(count_batches, "lang string, phrase string, n long")
    totals = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(totals.where((F.col("n") >= least) | (F.col("phrase") == "")), f"phrases-{size}")


def mark_table(phrases: DataFrame) -> np.ndarray:
    """The ``flags`` of all phrases (``lang``, ``phrase``), one byte per mark, or'ed where phrases share one.

    Eight marks come in one row, so at most ``MARKS / 8`` rows reach the Spark driver.
    """
    codes = F.transform(F.split("phrase", " "), lambda w: F.crc32(F.concat("lang", w).cast("binary")))
    mark = F.aggregate(codes, F.lit(0).cast("long"), lambda code, w: 31 * code + w) % MARKS
    flagged = phrases.select(mark.alias("mark"), F.col("flags").cast("long").alias("flags"))
    rows = flagged.groupBy(F.expr("mark div 8").alias("row")).agg(
        F.expr("bit_or(shiftleft(flags, cast(mark % 8 * 8 as int)))").alias("flags")).toArrow()
    table = np.zeros(MARKS // 8, "<i8")
    table[rows["row"].to_numpy()] = rows["flags"].to_numpy()
    return table.view(np.uint8)


def _ratio(over: str, under: str) -> Column:
    """Floor of ``SCALE * over / under``, exact; both are products of counts below 10 ** 16."""
    def exact(product: str) -> str:
        return " * ".join(f"cast({name} as decimal(16, 0))" for name in product.split())

    return F.expr(f"(cast({SCALE} as decimal(7, 0)) * {exact(over)}) div ({exact(under)})")


def with_score(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` of the weakest cut (the earliest of equals) to phrases with their counts ``a``."""
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("right"))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", _ratio("a a", "l r"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best(phrases: DataFrame, count: int) -> DataFrame:
    """Adds ``rank`` to each language's first ``count`` phrases and drops the others.

    Parts of a language are cut down first, so that no task sorts a whole one.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).alias("part")
    some = phrases.select("*", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = some.where(F.col("rank") <= count).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= count).drop("part")


def _bars(pairs: DataFrame, depth: int | None) -> DataFrame:
    """Per language the score at rank ``depth``, or 0 if there are fewer or no rank is given."""
    if depth is None:
        return pairs.groupBy("lang").agg(F.lit(0).cast("long").alias("bar"))
    found = best(pairs, depth).groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("lowest"))
    return found.select("lang", F.when(F.col("found") < depth, 0).otherwise(F.col("lowest")).alias("bar"))


def collocations(docs: DataFrame, count: int = 2000, least: int = 10) -> DataFrame:
    """Each language's ``count`` best phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``lang`` (null: "und") and ``text`` (null or without words: no
    phrase); other columns are not read, and repeated rows count each time.
    Letters A-Z are lowered, phrases do not go across ``. , ; : ! ?`` or line
    breaks, and occur at least ``least`` times.  A phrase of two words is left
    out if half of its occurrences or more lie in one longer phrase.  ``n`` counts
    all words of the language.  Ties in score go to the more frequent phrase,
    then to the first by code point.
    """
    words = count_phrases(docs, 1, least)
    all_marks = F.lit(FREQUENT | OPENS | CLOSES | PASSES)
    grown = count_phrases(docs, 2, least, mark_table(words.where("phrase <> ''").withColumn("flags", all_marks)))
    pairs = stored(with_score(grown.withColumnRenamed("n", "a"), words), "pairs")
    for depth in (*(count * d for d in DEPTHS), None):
        bars = stored(_bars(pairs, depth), "bars")
        barred = pairs.join(bars, "lang")
        flags = [F.when(_ratio("a", part) >= F.col("bar"), flag).otherwise(0)
                 for part, flag in (("l", OPENS), ("r", CLOSES))]
        passing = F.when(F.col("score") >= F.col("bar"), PASSES).otherwise(0)
        marks = mark_table(barred.withColumn("flags", F.lit(FREQUENT) + flags[0] + flags[1] + passing))
        longer = count_phrases(docs, 3, least, marks).withColumnRenamed("n", "a")
        found = stored(best(_survivors(barred, longer, words.union(grown)), count), "collocations")
        enough = found.groupBy("lang").agg(F.count("*").alias("found"))
        if bars.where("bar > 0").join(enough, "lang", "left").where(F.coalesce("found", F.lit(0)) < count).isEmpty():
            break
    total = words.where("phrase = ''").select("lang", "n")
    return found.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _survivors(barred: DataFrame, longer: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases of two or three words that pass their language's bar and are not part of a longer one."""
    passing = barred.where("score >= bar")
    words = F.split("phrase", " ")
    inner = F.explode(F.array(*(F.array_join(F.slice(words, at, 2), " ") for at in (1, 2))))
    around = longer.select("lang", inner.alias("phrase"), F.col("a").alias("around")).groupBy("lang", "phrase").agg(
        F.max("around").alias("around"))
    alone = passing.join(around, ["lang", "phrase"], "left").where("around is null or 100 * around < 50 * a")
    bars = barred.select("lang", "bar").distinct()
    grown = with_score(longer, parts).join(bars, "lang").where("score >= bar")
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    return alone.select(*columns).unionByName(grown.select(*columns))
