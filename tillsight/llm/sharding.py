"""Spread documents over shards by weighted hash draws down a tree of regions, racks and shards.

At every level each child draws a number from the hash of the document's id and
the child's own name, divided by its weight; the smallest draw wins.  A draw
depends on nothing else, so changing the weight of one subtree moves documents
only into or out of that subtree.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Documents of a shard are numbered in so many independent parts.  It also
# bounds the table of part sizes: shards times this many rows.
PARTS_PER_SHARD = 1024


@dataclass(frozen=True)
class Node:
    """A shard (no children) or a group of nodes; a group weighs what its children weigh."""

    name: str
    own_weight: float = 1.0
    shard: int = -1
    children: tuple[Node, ...] = ()

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Node:
    """A tree of equal shards, filled rack by rack and region by region."""
    leaves = [Node(f"shard-{i}", shard=i) for i in range(shards)]
    racks = _grouped("rack", leaves, per_rack)
    return Node("root", children=tuple(_grouped("region", racks, racks_per_region)))


def _grouped(kind: str, nodes: list[Node], size: int) -> list[Node]:
    return [Node(f"{kind}-{at // size}", children=tuple(nodes[at:at + size])) for at in range(0, len(nodes), size)]


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own, so that documents move only into it."""
    leaf = Node(f"shard-{shard}", own_weight=weight, shard=shard)
    rack = Node(f"rack-of-{leaf.name}", children=(leaf,))
    return replace(tree, children=(*tree.children, Node(f"region-of-{leaf.name}", children=(rack,))))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard of each key.  Null keys all draw alike and share a shard."""
    chosen = _draw(key, F.array(*[_literal(region) for region in tree.children]))
    return _draw(key, _draw(key, chosen["children"])["children"])["shard"]


def _literal(node: Node) -> Column:
    fields = [F.lit(node.name).alias("name"), F.lit(float(node.weight)).alias("weight")]
    if node.children:
        fields.append(F.array(*[_literal(c) for c in node.children]).alias("children"))
    else:
        fields.append(F.lit(node.shard).alias("shard"))
    return F.struct(*fields)


def _draw(key: Column, nodes: Column) -> Column:
    def drawn(node: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node.alias("node"))

    return F.array_min(F.transform(nodes, drawn))["node"]


def assign(docs: DataFrame, tree: Node) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 bytes plus 16 for the row itself; a null text
    has none.  ``slot`` counts the rows of a shard from 0 without gaps, in an
    order that only the ids and texts decide.  Rows equal in id, size and
    checksum take neighbouring slots.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS_PER_SHARD))
    placed = [shard_of(F.col("doc_id"), tree).alias("shard"), part.alias("part")]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *placed)
    # The ids alone decide shard and part, so this reads only their column.
    sizes = docs.select(*placed).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    numbered = rows.withColumn("at", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot"))


def write_shards(docs: DataFrame, tree: Node, path: str) -> None:
    """Writes ``docs``, all columns, into one folder ``shard=N`` per shard below ``path``."""
    docs.withColumn("shard", shard_of(F.col("doc_id"), tree)).write.partitionBy("shard").parquet(path)
