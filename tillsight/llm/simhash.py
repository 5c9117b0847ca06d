"""Near-duplicate groups by SimHash fingerprints.

Each text gets a 64-bit fingerprint that changes in few bits when the text
changes a little.  Fingerprints within ``max_bits`` of each other are linked by
a self-join of the binary trie that holds them: two nodes are walked down
together, the bits in which they differ are added up, and a pair of subtrees is
left as soon as the sum exceeds ``max_bits``.  Linked documents form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.storage import stored

SEED = 42
HASH_BLOCK = 1 << 16
# A subtree with more fingerprints than this is split over several tasks.
SUBTREE_ROWS = 1 << 14
# Any corpus is dealt over at least about so many subtrees, to keep all cores busy, and at most so
# many, as they are listed on every task.
LEAST_SUBTREES, MOST_SUBTREES = 16, 1 << 14
# Node pairs that one step of the walk holds, and comparisons made directly.
WALK_BLOCK = 1 << 14
LEAF_PAIRS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash over the word shingles of one text.

    Letters A-Z are lowered and words split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    last = ends[min(shingle_words, len(words)) - 1:]
    ones, total = np.zeros(64, np.int64), len(last)
    for at in range(0, total, HASH_BLOCK):
        part = last[at:at + HASH_BLOCK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts[at:], part)),
                             np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, column: str = "fp") -> DataFrame:
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(column, of_texts("text"))


def subtrees(fps: DataFrame) -> np.ndarray:
    """First fingerprint (unsigned) of each trie subtree that one task can hold.

    Only counts of trie nodes reach the Spark driver, at most 256 per node that
    is too large.
    """
    total = fps.count()
    most = max(min(SUBTREE_ROWS, -(-total // LEAST_SUBTREES)), total // MOST_SUBTREES)
    found: list[int] = [0]

    def cut(counts: dict[int, int], depth: int, prefix: int, level: int) -> Iterator[int]:
        """Walks down until a node is small enough; yields nodes still too large at ``level``."""
        low, high = prefix << (level - depth), (prefix + 1) << (level - depth)
        size = sum(n for p, n in counts.items() if low <= p < high)
        if size <= most:
            found.append(prefix << (64 - depth))
        elif depth == level:
            yield prefix
        else:
            for bit in (0, 1):
                inside = {p: n for p, n in counts.items() if low <= p < high}
                yield from cut(inside, depth + 1, 2 * prefix + bit, level)

    heavy = [0] if total > most else []
    for level in range(8, 65, 8):
        if not heavy:
            break
        above, here = F.expr(f"shiftrightunsigned(fp, {72 - level})"), F.expr(f"shiftrightunsigned(fp, {64 - level})")
        among = fps if level == 8 else fps.join(
            F.broadcast(fps.sparkSession.createDataFrame([(_signed(p),) for p in heavy], "up long")), above == F.col("up"))
        counts = {r[0] % (1 << 64): r[1] for r in among.groupBy(here.alias("p")).count().collect()}
        deeper = []
        for p in heavy:
            below = {k: n for k, n in counts.items() if k >> 8 == p}
            deeper += cut(below, level - 8, p, level)
        heavy = deeper
    return np.unique(np.array(found, np.uint64))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def subtree_pairs(starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of subtrees that can hold fingerprints within ``max_bits``: rows (left, right)."""
    ends = np.append(starts[1:] - np.uint64(1), np.uint64(2**64 - 1))
    # Bits that the first and last fingerprint of a subtree share are fixed for all of it.
    free = starts ^ ends
    for shift in (1, 2, 4, 8, 16, 32):
        free |= free >> np.uint64(shift)
    pairs = []
    for i in range(len(starts)):
        differ = (starts[i] ^ starts[i:]) & ~(free[i] | free[i:])
        near = np.flatnonzero(np.bitwise_count(differ) <= max_bits) + i
        pairs.append(np.stack([np.full(len(near), i), near], axis=1))
    return np.concatenate(pairs)


def near_pairs(a: np.ndarray, b: np.ndarray, max_bits: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``a`` and ``b`` (sorted, distinct, unsigned) within ``max_bits``, in blocks.

    With ``same`` both are one array, and each pair comes once.
    """
    one = np.uint64(1)
    stack = [(0, np.array([[0, len(a), 0, len(b), 0]]))]
    while stack:
        depth, nodes = stack.pop()
        if len(nodes) > WALK_BLOCK:
            half = len(nodes) // 2
            stack += [(depth, nodes[:half]), (depth, nodes[half:])]
            continue
        alo, ahi, blo, bhi, dist = nodes.T
        small = (ahi - alo) * (bhi - blo) <= LEAF_PAIRS
        if small.any():
            yield from _compare(a, b, nodes[small], max_bits, same)
        nodes = nodes[~small]
        if not len(nodes):
            continue
        alo, ahi, blo, bhi, dist = nodes.T
        bit = one << np.uint64(63 - depth)
        keep = ~(bit | (bit - one))
        amid = np.clip(np.searchsorted(a, (a[alo] & keep) | bit), alo, ahi)
        bmid = np.clip(np.searchsorted(b, (b[blo] & keep) | bit), blo, bhi)
        mirrored = same & (alo == blo) & (ahi == bhi)
        children = [np.stack(x, axis=1) for x in (
            (alo, amid, blo, bmid, dist), (amid, ahi, bmid, bhi, dist), (alo, amid, bmid, bhi, dist + 1))]
        children.append(np.stack((amid, ahi, blo, bmid, dist + 1), axis=1)[~mirrored])
        nodes = np.concatenate(children)
        alive = (nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2]) & (nodes[:, 4] <= max_bits)
        if alive.any():
            stack.append((depth + 1, nodes[alive]))


def _compare(a, b, nodes, max_bits, same):
    alo, ahi, blo, bhi, _ = nodes.T
    width, sizes = bhi - blo, (ahi - alo) * (bhi - blo)
    node = np.repeat(np.arange(len(nodes)), sizes)
    at = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    i, j = alo[node] + at // width[node], blo[node] + at % width[node]
    near = np.bitwise_count(a[i] ^ b[j]) <= max_bits
    if same:
        near &= i < j
    if near.any():
        yield i[near], j[near]


def _roots(parent: np.ndarray, of: np.ndarray) -> np.ndarray:
    while True:
        up = parent[of]
        if (up == of).all():
            return of
        of = up


def spanning_links(a: np.ndarray, b: np.ndarray, max_bits: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all near pairs do, at most one per fingerprint."""
    values = a if same else np.concatenate([a, b])
    parent, shift = np.arange(len(values)), 0 if same else len(a)
    for i, j in near_pairs(a, b, max_bits, same):
        while True:
            x, y = _roots(parent, i), _roots(parent, j + shift)
            apart = x != y
            if not apart.any():
                break
            parent[np.maximum(x, y)[apart]] = np.minimum(x, y)[apart]
    roots = _roots(parent, np.arange(len(values)))
    linked = roots != np.arange(len(values))
    return values[linked].view(np.int64), values[roots[linked]].view(np.int64)


def fingerprint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints ``fp``, enough to connect every near pair."""
    starts = subtrees(fps)
    pairs = subtree_pairs(starts, max_bits)
    lefts = [np.flatnonzero(pairs[:, 0] == i) for i in range(len(starts))]
    rights = [np.flatnonzero((pairs[:, 1] == i) & (pairs[:, 0] != i)) for i in range(len(starts))]
    where = [np.concatenate(x) for x in zip(lefts, rights)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy()
            tree = np.searchsorted(starts, fp.view(np.uint64), side="right") - 1
            times = np.array([len(w) for w in where])[tree]
            pair = np.concatenate([where[t] for t in tree]) if len(tree) else np.array([], np.int64)
            tree = np.repeat(tree, times)
            yield pd.DataFrame({"pair": pair, "fp": np.repeat(fp, times), "right": tree != pairs[pair, 0]})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fp"].to_numpy()[~group["right"].to_numpy()].view(np.uint64))
        others = np.sort(group["fp"].to_numpy()[group["right"].to_numpy()].view(np.uint64))
        left, right = pairs[group["pair"].iloc[0]]
        same = left == right
        a, b = spanning_links(values, values if same else others, max_bits, same)
        return pd.DataFrame({"a": a, "b": b})

    dealt = fps.select("fp").mapInPandas(deal, "pair long, fp long, right boolean")
    return dealt.groupBy("pair").applyInPandas(join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fp``, ``root``, ``component_id``.

    ``root`` names the group of linked fingerprints, ``component_id`` is the
    smallest ``doc_id`` in it (null if it has none).  A null text counts as
    empty; texts without words share fingerprint 0 and are linked like others.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fp"), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(least, "root").select("fp", "root", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` within a group count once.  In a group whose
    ids are all null, one row stays.  Columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.groupBy("root").agg(F.min("doc_id").alias("id"), F.min_by("fp", F.struct("doc_id", "fp")).alias("fp"))
    kept = first.select(F.struct(F.col("id").alias("doc_id"), "fp").alias("key"))
    keyed = with_fingerprint(docs.select(F.struct("*").alias("doc"), "text"), shingle_words)
    keyed = keyed.select("doc", F.struct(F.col("doc.doc_id").alias("doc_id"), "fp").alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
