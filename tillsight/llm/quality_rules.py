"""Line-first cleaning: rules judge each line, failing lines go, and a text that loses too much is rejected."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import WORD, indexes, let, only, words

SYMBOLS = "#*$%&|<>"
# Symbols at most this many characters apart belong to one noisy stretch.
SYMBOL_GAP = 30
# Signs that separate the entries of menus and breadcrumbs.
SEPARATORS = "|»›•·"
# A menu has on average a separator in every so many characters; running text has them further apart.
ENTRY_CHARS = 80
# Share of a line's letters that are capitals from which it shouts.
SHOUTED_SHARE = 0.5
# Phrases of page furniture, matched in lower case in short lines.
FURNITURE = ("all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|"
             "enable javascript|sign in|log in|subscribe to|share on|click here|back to top|skip to content")
FURNITURE_CHARS = 200
# A line this long must carry some punctuation.
UNPUNCTUATED_CHARS = 200
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_SHARE = 0.3


def repeated_words(found: Column, width: int = 3) -> Column:
    """Number of ``found`` words inside a window of ``width`` words that occurs twice or more.

    A window's place is packed into the low bits of its hash.  In the sorted
    array equal windows are then neighbours, and sorting plain numbers is fast.
    Long texts leave few bits of the hash, so where these agree the words are
    compared as well.
    """
    def windows(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))
        return F.struct(w.alias("words"), bits.alias("bits"), F.sort_array(F.transform(
            indexes(F.size(w) - (width - 1)), lambda i: F.call_function("shiftleft", window_hash(w, i, width), bits).bitwiseOR(
                i.cast("long")))).alias("packed"))

    def repeats(s: Column) -> Column:
        packed, bits = s["packed"], s["bits"]
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def high(k: Column) -> Column:
            return F.call_function("shiftright", F.get(packed, k), bits)

        def place(k: Column) -> Column:
            return F.get(packed, k).bitwiseAND(low).cast("int")

        def same(k: Column, other: Column) -> Column:
            return reduce(and_, [F.get(s["words"], place(k) + n) == F.get(s["words"], place(other) + n) for n in range(width)])

        def with_equal(k: Column) -> Column:
            """The places of a window and of an equal one before it, which other windows of the same hash may part."""
            farther = F.array_max(F.filter(indexes(k - 1), lambda j: (high(j) == high(k)) & same(k, j)))
            return let(F.when(same(k, k - 1), k - 1).otherwise(farther), lambda j: F.when(
                j.isNotNull(), F.array(place(k), place(j))).otherwise(F.array().cast("array<int>")))

        again = F.filter(F.slice(indexes(F.size(packed)), 2, F.size(packed)), lambda k: high(k) == high(k - 1))
        return F.sort_array(F.array_distinct(F.flatten(F.transform(again, with_equal))))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, k: F.least(F.lit(width), at - F.coalesce(F.get(starts, k - 1), at - width)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(let(let(found, windows), repeats), covered)


def window_hash(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(width)])


def line_passes(line: Column) -> Column:
    """Whether one line reads like running text.

    It fails as navigation (three or more menu separators, dense over the whole
    line), as symbol noise (five symbols close together), as shouting (five
    words in capitals in a row, and mostly capitals), as page furniture, or when
    it is long and has no punctuation.
    """
    size = F.length(line)
    navigation = line.rlike(f"(?:[{SEPARATORS}][^{SEPARATORS}]*+){{3}}") & (size <= ENTRY_CHARS * F.length(only(line, SEPARATORS)))
    noise = line.rlike(f"(?:[{SYMBOLS}]++[^{SYMBOLS}]{{0,{SYMBOL_GAP}}}+){{5}}")
    shouting = line.rlike(r"(?<!\p{L})(?:\p{Lu}{2,}+\P{L}++){5}") & (
        F.length(only(line, r"\p{Lu}")) >= SHOUTED_SHARE * F.length(only(line, r"\p{L}")))
    furniture = (size <= FURNITURE_CHARS) & F.lower(line).rlike(FURNITURE)
    unpunctuated = (size >= UNPUNCTUATED_CHARS) & ~line.rlike(r"\p{P}")
    return ~(navigation | noise | shouting | furniture | unpunctuated)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Applies the line rules to every row of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
    ``n_repeat_words`` (words in repeated windows of three), ``base_failed``
    (too few or mostly repeated words), ``clean_text`` (the lines that pass, a
    repeated line once), ``lost_share`` (of the characters in lines) and
    ``kept``.  A null text counts as empty, and an empty text is rejected.
    """
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(F.split(F.col("text"), "\n", -1), lambda line: line.rlike(WORD))
    parts = docs.select("doc_id", text.alias("text")).select("*", words(F.col("text")).alias("words"), worded.alias("lines"))
    once = F.array_distinct("lines")
    counted = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(only(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(once)).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.array_join("lines", "\n")).alias("line_chars"),
        F.array_join(F.filter(once, line_passes), "\n").alias("clean_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost = F.when(F.col("line_chars") > 0, 1 - F.length("clean_text") / F.col("line_chars")).otherwise(F.lit(0.0))
    judged = counted.withColumns({"base_failed": failed, "lost_share": lost})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST_SHARE)).drop("line_chars")
