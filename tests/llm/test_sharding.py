"""Shard placement against a plain walk down the tree."""

import math
from dataclasses import replace

import xxhash
from pyspark.sql import functions as F

from tillsight.llm import sharding


def plain_shard(key, node):
    while node.children:
        def draw(child):
            value = xxhash.xxh64_intdigest(child.name.encode(), xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42))
            return -math.log(((value >> 11) + 0.5) / 2**53) / child.weight
        node = min(node.children, key=draw)
    return node.shard


def placed(spark, tree, count=3000):
    return {r[0]: r[1] for r in spark.range(count).select("id", sharding.shard_of(F.col("id"), tree)).collect()}


def test_placement_equals_a_plain_walk(spark):
    tree = sharding.shard_tree(11)
    got = placed(spark, tree)
    assert all(got[k] == plain_shard(k, tree) for k in range(0, 3000, 7))
    assert set(got.values()) == set(range(11))


def test_a_new_shard_takes_documents_only_into_itself(spark):
    tree = sharding.shard_tree(40)
    before, after = placed(spark, tree), placed(spark, sharding.with_new_region(tree, 40))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {40} and 30 < len(moved) < 130


def test_a_new_weight_moves_documents_only_in_and_out_of_its_subtree(spark):
    tree = sharding.shard_tree(16)
    region = tree.children[0]
    rack = region.children[0]
    heavy = replace(rack, children=(replace(rack.children[0], own_weight=3.0), *rack.children[1:]))
    changed = replace(tree, children=(replace(region, children=(heavy, *region.children[1:])), *tree.children[1:]))
    before, after = placed(spark, tree), placed(spark, changed)
    inside = range(8)
    assert all(after[k] in inside for k in before if before[k] != after[k])


def test_slots_have_no_gaps_with_odd_rows(spark):
    rows = [(i, f"text {i}") for i in range(400)] + [(None, None), (None, ""), (7, "text 7"), (7, "text 7"), (8, "ü" * 90_000)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, slot int, part string")
    got = sharding.assign(docs, sharding.shard_tree(3)).collect()
    assert len(got) == len(rows)
    for shard in range(3):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sorted(r["size"] for r in got)[0] == 16 and max(r["size"] for r in got) == 180_016
    assert sharding.assign(docs.where(F.lit(False)), sharding.shard_tree(3)).count() == 0
