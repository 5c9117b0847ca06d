"""Find benchmark items that leaked into training documents, exactly or edited.

Every n-gram of an item's words is a seed, as any of them may be the one that an
edited copy left whole.  Where a document has a seed, and around it enough words
of the item to reach the score at all, the passage is aligned with the item by
Smith-Waterman, so changed, dropped or added words lower the score but do not
hide the copy.  Only a copy without three neighbouring words in a row goes unseen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import WordNumbers

MARKS = re.compile(r"\W+")
SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Share of a perfect alignment's score from which a passage is a leak.
MIN_SCORE = 0.5
# Items are searched in blocks of about this many characters, one pass over the documents per block.
BLOCK_CHARS = 8_000_000


def plain(word: str) -> str:
    """A word as it is compared: lower case, letters and digits only."""
    return word.lower() if word.isalnum() else MARKS.sub("", word).lower()


@dataclass
class Index:
    """A block of items as word numbers, and their n-grams with the places they come from."""

    ids: list
    items: list[np.ndarray]
    vocabulary: dict[str, int]
    grams: np.ndarray
    places: list[list[tuple[int, int]]]

    def numbers(self) -> WordNumbers:
        """Numbers of a text's words: -1 for words of no item, -2 for marks that are no word."""
        vocabulary = self.vocabulary
        return WordNumbers(lambda word: vocabulary.get(key, -1) if (key := plain(word)) else -2)

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` where an indexed n-gram starts, and its number."""
        grams = _grams(words, len(self.vocabulary))
        if not len(self.grams) or not len(grams):
            return np.array([], np.int64), np.array([], np.int64)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        found = np.flatnonzero((self.grams[at] == grams) & (grams >= 0))
        return found, at[found]


def encode(text: str | None, numbers: WordNumbers) -> np.ndarray:
    words = numbers.of(text)
    return words[words > -2]


def _grams(words: np.ndarray, base: int) -> np.ndarray:
    """A number for each n-gram; negative where a word is not in the vocabulary."""
    count = max(0, len(words) - SEED_WORDS + 1)
    total, known = np.zeros(count, np.int64), np.ones(count, bool)
    for k in range(SEED_WORDS):
        part = words[k:k + count]
        total, known = total * base + part, known & (part >= 0)
    return np.where(known, total, -1)


def build_index(rows: list[tuple]) -> Index:
    """Indexes every n-gram of the ``(item_id, text)`` rows."""
    split = [(i, [w for w in map(plain, (t or "").split()) if w]) for i, t in rows]
    vocabulary = {w: n for n, w in enumerate(sorted({w for _, words in split for w in words}))}
    items = [np.array([vocabulary[w] for w in words], np.int64) for _, words in split]
    places: dict[int, list[tuple[int, int]]] = {}
    for n, words in enumerate(items):
        for at, gram in enumerate(_grams(words, len(vocabulary)).tolist()):
            places.setdefault(gram, []).append((n, at))
    grams = sorted(places)
    return Index([i for i, _ in split], items, vocabulary, np.array(grams, np.int64), [places[g] for g in grams])


def next_row(above: np.ndarray, word: int, passage: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The alignment scores that end at ``word`` of the item, from those that end at the word before."""
    row = np.maximum(above + GAP, 0)
    row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
    # A gap in the item may follow any cell of the row.
    return np.maximum.accumulate(row - GAP * columns) + GAP * columns


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its share of the perfect score, and its first and last word in ``passage``.

    Only some rows of scores are kept.  Those between are computed again when the
    way back from the best score comes to them, so long items need little memory.
    """
    columns = np.arange(len(passage) + 1, dtype=np.int32)
    step = isqrt(len(item)) + 1
    row = np.zeros(len(passage) + 1, np.int32)
    kept, best, i, j = [row], 0, 0, 0
    for at, word in enumerate(item, 1):
        row = next_row(row, word, passage, columns)
        if at % step == 0:
            kept.append(row)
        if row.max() > best:
            best, i, j = int(row.max()), at, int(np.argmax(row))
    last = j - 1
    base, rows = i + 1, []
    while i and j:
        if i - 1 < base:
            base = (i - 1) // step * step
            rows = [kept[base // step]]
            for word in item[base:i]:
                rows.append(next_row(rows[-1], word, passage, columns))
        here, above = rows[i - base], rows[i - base - 1]
        if here[j] <= 0:
            break
        if here[j] == above[j - 1] + (MATCH if passage[j - 1] == item[i - 1] else MISMATCH):
            i, j = i - 1, j - 1
        elif here[j] == above[j] + GAP:
            i -= 1
        else:
            j -= 1
    return float(best) / (MATCH * len(item)), int(j), int(last)


def within_reach(item: np.ndarray, passage: np.ndarray, min_score: float) -> bool:
    """Whether a passage has enough of an item's words for an alignment of ``min_score``, were they all in order."""
    present = set(passage.tolist())
    return sum(word in present for word in item.tolist()) >= min_score * len(item)


def leaks(words: np.ndarray, seeds: Index, min_score: float) -> list[tuple[int, float, int, int]]:
    """``(item, score, first word, last word)`` of the best passage per item that leaked into a text."""
    windows: dict[int, list[list[int]]] = {}
    for at, gram in zip(*(x.tolist() for x in seeds.hits(words))):
        for item, offset in seeds.places[gram]:
            size = len(seeds.items[item])
            # More added words than this bring even a complete copy below the score.
            slack = ceil(MATCH * (1 - min_score) * size / -GAP)
            start, end = max(0, at - offset - slack), at - offset + size + slack
            mine = windows.setdefault(item, [])
            if mine and start <= mine[-1][1] and end - mine[-1][0] <= 4 * (size + 2 * slack):
                mine[-1] = [min(start, mine[-1][0]), max(end, mine[-1][1])]
            else:
                mine.append([start, end])
    found = []
    for item, spans in windows.items():
        scored = []
        for start, end in spans:
            if within_reach(seeds.items[item], words[start:end], min_score):
                score, first, last = align(seeds.items[item], words[start:end])
                scored.append((score, -(start + first), start + last))
        score, first, last = max(scored, default=(-1, 0, 0))
        if score >= min_score:
            found.append((item, score, -first, last))
    return found


def indexes(items: DataFrame) -> Iterator[Index]:
    """Seed indexes of all items (``item_id``, ``text``), block by block."""
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for n in range(blocks):
        rows = items.where(block == n).select("item_id", "text").collect()
        if rows:
            yield build_index([tuple(r) for r in rows])


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``score``, ``start``, ``end``.

    ``score`` is the alignment's share of the perfect score, ``start`` and
    ``end`` bound the best passage in code points.  Items with fewer than three
    words, and null texts, never match.
    """
    schema = "doc_id long, item_id long, score double, start long, end long"
    found = [docs.select("doc_id", "text").mapInPandas(_reporter(seeds, min_score), schema) for seeds in indexes(items)]
    return reduce(DataFrame.union, found or [docs.sparkSession.createDataFrame([], schema)])


def _reporter(seeds: Index, min_score: float):
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = seeds.numbers()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if found := leaks(encode(text, numbers), seeds, min_score):
                    spans = [m.span() for m in re.finditer(r"\S+", text) if plain(m[0])]
                    rows += [(None if pd.isna(doc_id) else int(doc_id), seeds.ids[item], score, spans[first][0], spans[last][1])
                             for item, score, first, last in found]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "start", "end"], dtype=object)

    return report


def without_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns, into which no item leaked."""
    for seeds in indexes(items):
        docs = docs.where(_clean(seeds, min_score)("text"))
    return docs


def _clean(seeds: Index, min_score: float):
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = seeds.numbers()
        for texts in batches:
            yield pd.Series([not leaks(encode(t, numbers), seeds, min_score) for t in texts], dtype="bool")

    return clean
