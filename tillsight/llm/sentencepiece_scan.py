"""SentencePiece encoding and decoding that splits giant documents into chunks.

An encoding is the best path through the pieces that match a text.  A boundary
between chunks has few states: the pieces that may lie across it.  Each chunk
turns into a table of the best score from every state at its start to every
state at its end.  The tables of neighbours are multiplied in pairs, where sums
take the place of products and the larger score that of a sum, until one is left
per document.  On the way back each product gives the state in its middle, so all
boundaries are known, and each chunk traces its own pieces back alone.

Texts without such a boundary, short documents and the inside of a chunk between
two words, are left to the SentencePiece library.

Unigram models score a path by the sum of its pieces.  For BPE models a path
scores 0 if each two neighbours are what merging their joined text gives, and
is ruled out otherwise: exactly one path is left, the one that merging finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.storage import stored

CHUNK_CHARS = 1 << 14
CACHED_PAIRS = 50_000
SMALL_BATCH = 256
SPACE = "▁"
BPE = 2
# What the library subtracts from the lowest score for a character without a piece.
UNKNOWN_PENALTY = 10.0

# Normaliser settings that add to those of a model: no space in front, and none removed.
AS_IT_IS = b"\x1a\x04\x18\x00\x20\x00"

State = tuple[int, int]  # first and last-plus-one character of the piece at a boundary; equal at a clean break


class Lattice:
    """The pieces of one model and the best paths through them."""

    def __init__(self, model: bytes):
        self.processor = sp = processor(model)
        self.inner = processor(model + AS_IT_IS)
        self.bpe = _model_type(model) == BPE
        special = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        known = [i for i in range(sp.get_piece_size()) if not any(test(i) for test in special)]
        self.ids = {sp.id_to_piece(i): i for i in known}
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in known}
        self.longest = max(map(len, self.ids))
        # Score by text; beginnings of pieces that are none themselves have no score.
        self.begun = dict.fromkeys(p[:n] for p in self.ids for n in range(1, len(p))) | self.scores
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.bytes = [i for i in range(sp.get_piece_size()) if sp.is_byte(i)]
        self.unknown = sp.unk_id()
        # No piece crosses the start of a word, nor a line break; the text falls apart there.
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.ids)
        self.fits: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}

    def breaks(self, before: str, after: str) -> bool:
        return self.splits and ("\n" in (before, after) or (after == SPACE != before))

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge gives ``piece``; none for a character or what merging never gives."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                joined = [(-self.scores[p], i) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in self.scores]
                if not joined:
                    break
                at = min(joined)[1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[piece]

    def fit(self, left: str, right: str) -> bool:
        """Whether merging keeps the pieces ``left`` and ``right`` apart; ``left`` is empty after a clean break.

        Undoes the merges of both sides, latest first, and looks whether the
        parts at the border would have been joined before.
        """
        key = (left, right)
        if (known := self.fits.get(key)) is not None:
            return known
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        self.fits[key] = known = self._apart(left, right)
        return known

    def _apart(self, left: str, right: str) -> bool:
        if any(len(p) > 1 and self.split(p) is None for p in (left, right)):
            return False
        if not left:
            return True
        limit, ties = -float("inf"), False
        while True:
            joined = self.scores.get(left + right)
            if joined is not None and (joined > limit or ties and joined == limit):
                return False
            late_left = self.scores[left] if len(left) > 1 else float("inf")
            late_right = self.scores[right] if len(right) > 1 else float("inf")
            if late_left == late_right == float("inf"):
                return True
            # Of equal merges the leftmost comes first.
            if late_left < late_right:
                limit, ties, left = late_left, False, self.split(left)[1]
            else:
                limit, ties, right = late_right, True, self.split(right)[0]

    def score(self, piece: str) -> float | None:
        found = self.scores.get(piece)
        if found is None:
            return (0.0 if self.bpe else self.unknown_score) if len(piece) == 1 else None
        return 0.0 if self.bpe else found

    def forward(self, z: str, state: State, end: int) -> dict[int, tuple[float, int]]:
        """Best score, and start of the last piece, of every position up to ``end`` reachable from ``state``."""
        best = {state[1]: (0.0, state[0])}
        begun, fits, bpe = self.begun, self.fits, self.bpe
        for s in range(state[1], end):
            if (before := best.get(s)) is None:
                continue
            total, left = before[0], z[before[1]:s]
            for e in range(s + 1, end + 1):
                piece = z[s:e]
                if piece in begun:
                    own = begun[piece]
                elif e > s + 1:
                    break
                else:
                    own = None
                if own is None:
                    if e > s + 1:
                        continue
                    own = self.unknown_score
                if not bpe:
                    if e not in best or total + own > best[e][0]:
                        best[e] = (total + own, s)
                elif e not in best:
                    if (fit := fits.get((left, piece))) is None:
                        fit = self.fit(left, piece)
                    if fit:
                        best[e] = (0.0, s)
        return best

    def trace(self, z: str, best: dict[int, tuple[float, int]], first: int, end: int) -> list[int]:
        """Ids of the pieces from ``first`` to ``end`` on the best path."""
        pieces = []
        while end > first:
            start = best[end][1]
            pieces.append(z[start:end])
            end = start
        return [i for piece in reversed(pieces) for i in self.to_ids(piece)]

    def to_ids(self, piece: str) -> list[int]:
        if (found := self.ids.get(piece)) is not None:
            return [found]
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]

    def encode(self, z: str) -> list[int]:
        """Ids of a stretch of normalised text between clean breaks."""
        return self.inner.encode(z)

    def states(self, z: str, at: int) -> list[State]:
        """States that a path may have at a boundary: the pieces that end at it or cross it."""
        if at in (0, len(z)) or self.breaks(z[at - 1], z[at]):
            return [(at, at)]
        return [(s, e) for s in range(max(0, at - self.longest), at) for e in range(at, min(len(z), s + self.longest) + 1)
                if self.score(z[s:e]) is not None and (not self.bpe or self.fit("", z[s:e]))]

    def inner_breaks(self, z: str, start: int, end: int) -> tuple[int, int] | None:
        """First and last clean break after ``start`` and up to ``end``."""
        def is_break(x: int) -> bool:
            return x == len(z) or self.breaks(z[x - 1], z[x])

        first = next((x for x in range(start + 1, end + 1) if is_break(x)), None)
        return first and (first, next(x for x in range(end, start, -1) if is_break(x)))

    def exits(self, z: str, best: dict[int, tuple[float, int]], end: int) -> Iterator[tuple[State, float]]:
        """Scores of the states at ``end`` that continue the paths in ``best``."""
        for s, e in self.states(z, end):
            if s == e:
                if end in best:
                    yield (s, e), best[end][0]
            elif s in best and (not self.bpe or self.fit(z[best[s][1]:s], z[s:e])):
                yield (s, e), best[s][0] + self.score(z[s:e])

    def transfer(self, z: str, start: int, end: int) -> Iterator[tuple[State, State, float]]:
        """Best score between each state at ``start`` and each state at ``end``; pairs without a path are left out."""
        cut = self.inner_breaks(z, start, end)
        tail = list(self.exits(z, self.forward(z, (cut[1], cut[1]), end), end)) if cut else []
        for state in self.states(z, start):
            if state[1] > end or state[1] == end and state[0] < end and state in self.states(z, end):
                yield state, state, 0.0
            elif cut is None:
                yield from ((state, x, score) for x, score in self.exits(z, self.forward(z, state, end), end))
            elif (head := self.forward(z, state, cut[0]).get(cut[0])) is not None:
                # What lies between the breaks adds the same to every path.
                yield from ((state, x, head[0] + score) for x, score in tail)

    def between(self, z: str, start: int, end: int, entry: State, leave: State) -> list[int]:
        """Ids of the pieces that start in a chunk, given the states at both ends."""
        if entry == leave and start != end and entry[0] < start:
            return []
        last = [] if leave[0] == leave[1] else self.to_ids(z[leave[0]:leave[1]])
        cut = self.inner_breaks(z, start, end)
        if cut is None:
            return self.trace(z, self.forward(z, entry, leave[0]), entry[1], leave[0]) + last
        head = self.trace(z, self.forward(z, entry, cut[0]), entry[1], cut[0])
        tail = self.trace(z, self.forward(z, (cut[1], cut[1]), leave[0]), cut[1], leave[0])
        return head + self.encode(z[cut[0]:cut[1]]) + tail + last


def _model_type(model: bytes) -> int:
    """Field 3 of the trainer settings, which are field 2 of a model file; 1 (unigram) if unset."""
    return dict(_fields(dict(_fields(model)).get(2, b""))).get(3, 1)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol-buffer message's fields."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at:at + size]
            at += size


@lru_cache(maxsize=4)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def piece_bytes(model: bytes) -> list[bytes]:
    """What each id stands for in a text; the sign for a space is still in it."""
    sp = processor(model)
    return [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
            else sp.id_to_piece(i).encode() for i in range(sp.get_piece_size())]


def text_of(ids: list[int], pieces: list[bytes]) -> str:
    return b"".join([pieces[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")[1:]


@lru_cache(maxsize=2)
def lattice(model: bytes) -> Lattice:
    return Lattice(model)


def _neighbours(tables: DataFrame) -> DataFrame:
    """Every way through two neighbouring chunks: the first one's ``chunk``, states ``a``, ``middle`` and ``b``, ``score``."""
    second = tables.where("chunk % 2 = 1").select(
        "row", (F.col("chunk") - 1).alias("chunk"), F.col("a").alias("middle"), "b", F.col("score").alias("more"))
    first = tables.where("chunk % 2 = 0").withColumnRenamed("b", "middle")
    return first.join(second, ["row", "chunk", "middle"]).withColumn("score", F.col("score") + F.col("more")).drop("more")


def boundary_states(tables: DataFrame) -> DataFrame:
    """``row``, ``chunk`` and the states ``a`` and ``b`` at both ends of every chunk on the best path of its row.

    ``tables`` has one line for each path through a chunk: ``row``, ``chunk``
    (from 0 to ``last``), ``a``, ``b`` and ``score``.
    """
    half = F.floor(F.col("chunk") / 2).alias("chunk")
    levels = [stored(tables, "chunk-tables")]
    while not levels[-1].where("last > 0").isEmpty():
        products = _neighbours(levels[-1]).groupBy("row", half, "last", "a", "b").agg(F.max("score").alias("score"))
        alone = levels[-1].where("chunk = last and chunk % 2 = 0").withColumn("chunk", half)
        joined = products.unionByName(alone).withColumn("last", F.floor(F.col("last") / 2))
        levels.append(stored(joined.select(tables.columns), "chunk-tables"))
    best = levels.pop().groupBy("row", "chunk").agg(F.max(F.struct("score", "a", "b")).alias("best"))
    states = best.select("row", "chunk", "best.a", "best.b")
    for tables in reversed(levels):
        above = stored(states, "boundary-states").withColumn("chunk", 2 * F.col("chunk"))
        middle = _neighbours(tables).join(above, ["row", "chunk", "a", "b"]).groupBy("row", "chunk", "a", "b").agg(
            F.max(F.struct("score", "middle")).alias("best"))
        parts = F.explode(F.array(F.struct("chunk", "a", F.col("best.middle").alias("b")),
                                  F.struct((F.col("chunk") + 1).alias("chunk"), F.col("best.middle").alias("a"), "b")))
        ends = tables.where("chunk = last").select("row", "chunk").distinct()
        states = middle.select("row", parts.alias("part")).select("row", "part.*").union(
            above.join(ends, ["row", "chunk"]).select("row", "chunk", "a", "b"))
    return states


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows: a task may hold the texts of an encoding and of a decoding worker at once."""
    for batch in batches:
        yield from (batch.slice(start, SMALL_BATCH) for start in range(0, len(batch), SMALL_BATCH))


def encode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every row of ``docs`` (``doc_id``, ``text``).

    ``model`` is the content of a SentencePiece model file.  The ids equal those
    of the SentencePiece library; only a model without byte pieces gives one
    unknown id per character here.  Null and empty texts have no tokens.
    """
    docs = docs.select("doc_id", "text")
    giant = F.coalesce(F.length("text") >= chunk_chars, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = processor(model)
        for some in _small(batches):
            ids = [np.array(own.encode(t.as_py() or ""), np.int32) for t in some["text"]]
            yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    short = docs.where(~giant).mapInArrow(whole, T.StructType([docs.schema["doc_id"]]).add("token_ids", T.ArrayType(T.IntegerType())))
    return short.union(_encode_giants(docs.where(giant), model, chunk_chars))


CHUNK = "row long, doc_id long, chunk long, last long, begin long, start long, end long, part string"


def _encode_giants(docs: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = lattice(model)
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                z = own.processor.normalize(text)
                rows, last = [], (len(z) - 1) // chunk_chars
                for n, start in enumerate(range(0, len(z), chunk_chars)):
                    end = min(len(z), start + chunk_chars)
                    # Pieces at the boundaries, and one character beyond them, must be in sight.
                    begin, stop = max(0, start - own.longest - 1), min(len(z), end + own.longest + 1)
                    rows.append((row, None if pd.isna(doc_id) else int(doc_id), n, last, begin, start, end, z[begin:stop]))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in CHUNK.split(", ")]).astype({"doc_id": "Int64"})

    def tabulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = lattice(model)
        for batch in batches:
            for x in batch.itertuples():
                rows = [(x.row, x.chunk, x.last, *(v + x.begin for v in (*a, *b)), score)
                        for a, b, score in own.transfer(x.part, x.start - x.begin, x.end - x.begin)]
                yield pd.DataFrame(rows, columns=["row", "chunk", "last", "a0", "a1", "b0", "b1", "score"])

    def backtrace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = lattice(model)
        for batch in batches:
            ids = [np.array(own.between(x.part, x.start - x.begin, x.end - x.begin, (x.a0 - x.begin, x.a1 - x.begin),
                                        (x.b0 - x.begin, x.b1 - x.begin)), np.int32) for x in batch.itertuples()]
            yield batch[["row", "doc_id", "chunk"]].astype({"doc_id": "Int64"}).assign(ids=ids)

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    chunks = stored(numbered.mapInPandas(split, CHUNK), "chunks")
    tables = chunks.mapInPandas(tabulate, "row long, chunk long, last long, a0 long, a1 long, b0 long, b1 long, score double")
    ends = [F.struct(F.col(f"{end}0").alias("first"), F.col(f"{end}1").alias("end")).alias(end) for end in "ab"]
    states = boundary_states(tables.select("row", "chunk", "last", *ends, "score")).select(
        "row", "chunk", *(F.col(f"{end}.{part}").alias(f"{end}{n}") for end in "ab" for n, part in enumerate(("first", "end"))))
    traced = chunks.join(states, ["row", "chunk"]).mapInPandas(backtrace, "row long, doc_id long, chunk long, ids array<int>")
    parts = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return traced.groupBy("row", "doc_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("token_ids")).drop("row")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that its ``token_ids`` stand for.

    This is the encoded text again, except that the model's sign for a space,
    U+2581, comes back as a space, as does whatever the model normalises.
    """
    def with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_bytes(model)
        for some in _small(batches):
            texts = [text_of(ids.as_py(), pieces) for ids in some["token_ids"]]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*some.schema.names, "text"])

    return encoded.mapInArrow(with_text, T.StructType(list(encoded.schema)).add("text", T.StringType()))
