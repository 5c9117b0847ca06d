"""SimHash groups against a comparison of all fingerprints."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillsight.llm import simhash


def plain_fingerprint(text, n):
    words = []
    for w in (text or "").translate({ord(a): " " for a in "\t\n\r\x0b\x0c"}).split(" "):
        if w:
            words.append("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w))
    grams = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """doc_id -> smallest linked doc_id, by comparing everything with everything."""
    root = {d: d for d, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, x in prints:
        for b, y in prints:
            if (x ^ y).bit_count() <= max_bits:
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {d: find(d) for d, _ in prints}


@pytest.mark.parametrize("text", [None, "", " \n\t ", "one", "One two", "a B c", "É a b c d\x0be f", "x y z " * 40])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text, 3) % 2**64 == plain_fingerprint(text, 3)


def test_fingerprint_does_not_depend_on_the_hash_block(monkeypatch):
    text = " ".join(f"w{i * i % 97}" for i in range(500))
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "HASH_BLOCK", 7)
    assert simhash.fingerprint(text, 3) == whole == (plain_fingerprint(text, 3) ^ 1 << 63) - (1 << 63)


def near_values(count, seed=1):
    """Made-up fingerprints: random ones, and some a few bits away from those."""
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2**64, count, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in range(count)], np.uint64)
    return np.unique(np.concatenate([base, base ^ flips]))


def test_trie_walk_finds_every_near_pair(monkeypatch):
    values = near_values(400)
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
            if int(values[i] ^ values[j]).bit_count() <= 2}
    for block, leaf in ((1 << 14, 64), (16, 1)):
        monkeypatch.setattr(simhash, "WALK_BLOCK", block)
        monkeypatch.setattr(simhash, "LEAF_PAIRS", leaf)
        got = [p for i, j in simhash.near_pairs(values, values, 2, True) for p in zip(i.tolist(), j.tolist())]
        assert len(got) == len(set(got)) and set(got) == want
    a, b = values[::2], values[1::2]
    cross = {p for i, j in simhash.near_pairs(a, b, 2, False) for p in zip(i.tolist(), j.tolist())}
    assert {tuple(sorted((2 * i, 2 * j + 1))) for i, j in cross} == {(i, j) for i, j in want if (i + j) % 2}


def test_links_across_subtrees_connect_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", 40)
    crowd = np.uint64(0xABCDEF0123456789) ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    values = np.unique(np.concatenate([near_values(150), crowd]))
    fps = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    assert len(simhash.subtrees(fps)) > 5
    roots = simhash.connected_components(simhash.fingerprint_links(fps, 2)).collect()
    got = {r["node"]: r["root"] for r in roots}
    signed = values.view(np.int64).tolist()
    want = plain_groups([(s, s % 2**64) for s in signed], 2)
    assert len(roots) == len(got)
    assert {s: got.get(s, s) for s in signed} == want


DOCS = [(1, None), (2, ""), (3, "the quick brown fox jumps over it"), (9, "the quick  brown fox JUMPS over it"),
        (4, "something else entirely is said here"), (4, "something else entirely is said here"), (7, " \n"),
        (None, "a text whose id is missing"), (5, "long " * 30_000), (6, "long " * 30_000)]


def test_groups_and_survivors_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in DOCS], "doc_id long, text string, fp string, root int")
    rows = simhash.near_duplicate_groups(docs, 3, 2).collect()
    got = sorted((r["doc_id"] or -1, r["component_id"]) for r in rows)
    assert got == [(-1, None), (1, 1), (2, 1), (3, 3), (4, 4), (4, 4), (5, 5), (6, 5), (7, 1), (9, 3)]
    kept = simhash.keep_one_per_group(docs, 3, 2)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 3, 4, 5]
    empty = docs.where(F.lit(False))
    assert simhash.near_duplicate_groups(empty, 3, 2).count() == simhash.keep_one_per_group(empty, 3, 2).count() == 0
