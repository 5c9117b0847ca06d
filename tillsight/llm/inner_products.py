"""Exact search for the vectors with the largest inner products.

Queries are dealt into blocks and all vectors into lanes, and each pair of a
block and a lane is searched by itself.  A lane's vectors are looked at by
descending length, so the search ends where the lengths alone rule out a better
product.  Before that, all vectors are turned by the singular vectors of a
sample, which moves most of their length into the first components: the product
of those, and the lengths of the rest by Cauchy-Schwarz, bound the whole one.
Only products that can still enter a query's list are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import stored

# Vectors that the turn is fitted on.  Any turn keeps products as they are, so this bounds no result.
SAMPLE_ROWS = 2000
# Components per block of queries and per lane of vectors, 8 bytes each.
BLOCK_VALUES, LANE_VALUES = 1 << 18, 1 << 20
TILE_ROWS = 512
# Share of the turned components that the first bound multiplies.
HEAD_SHARE = 0.25
EXACT_FLOAT, LONG = 2.0**53, np.iinfo(np.int64)
FOUND = "query_row long, query_id long, row long, vec_id long, score long"


def _products(queries: np.ndarray, others: np.ndarray, longest: float) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact; beyond a long they are its limits."""
    if longest < EXACT_FLOAT:
        return (queries @ others.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries) @ whole(others).T, LONG.min, LONG.max).astype(np.int64)


def search(queries: np.ndarray, query_rows: np.ndarray, others: np.ndarray, rows: np.ndarray, ids: np.ndarray,
           count: int, turn: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per query the ``count`` best of ``others``: index of the query, index of the other, score."""
    head = int(np.ceil(queries.shape[1] * HEAD_SHARE))
    lengths, query_lengths = np.linalg.norm(others, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    turned = queries @ turn.T
    query_head, query_rest = turned[:, :head], np.linalg.norm(turned[:, head:], axis=1)
    bars = np.full(len(queries), LONG.min)
    best = [np.zeros(0, np.int64)] * 3
    for start in range(0, len(order), TILE_ROWS):
        tile = order[start:start + TILE_ROWS]
        # Scores are whole numbers, so a bound may be off by up to one without losing any.
        slack = 1 + 1e-9 * query_lengths * lengths[tile[0]]
        open_ = np.flatnonzero(query_lengths * lengths[tile[0]] + slack >= bars)
        if not len(open_):
            break
        tile_turned = others[tile] @ turn.T
        bound = query_head[open_] @ tile_turned[:, :head].T
        bound += np.outer(query_rest[open_], np.linalg.norm(tile_turned[:, head:], axis=1)) + slack[open_, None]
        possible = (np.maximum(bound, LONG.min) >= bars[open_, None]) & (query_rows[open_, None] != rows[tile])
        asking, near = np.flatnonzero(possible.any(1)), np.flatnonzero(possible.any(0))
        if not len(asking):
            continue
        possible = possible[np.ix_(asking, near)]
        asking, near = open_[asking], tile[near]
        scores = _products(queries[asking], others[near], query_lengths.max() * lengths[tile[0]])
        scores = np.where(possible, scores, LONG.min)
        last = max(scores.shape[1] - count, 0)
        enough = np.maximum(bars[asking], np.partition(scores, last, axis=1)[:, last])
        i, j = np.nonzero(possible & (scores >= enough[:, None]))
        best = [np.concatenate(both) for both in zip(best, (asking[i], near[j], scores[i, j]))]
        sort = np.lexsort((rows[best[1]], ids[best[1]], -best[2], best[0]))
        best = [column[sort] for column in best]
        place = np.arange(len(best[0])) - np.searchsorted(best[0], best[0])
        best = [column[place < count] for column in best]
        full = place[place < count] == count - 1
        bars[best[0][full]] = best[2][full]
    return best


def _matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors, row numbers and ids of a table, for each number of components."""
    found = {}
    for size in pc.unique(pc.list_value_length(table["vector"])).to_pylist():
        part = table.filter(pc.equal(pc.list_value_length(table["vector"]), size))
        values = pc.list_flatten(part["vector"]).to_numpy().reshape(len(part), size)
        found[size] = values, part["row"].to_numpy(), pc.fill_null(part["vec_id"], LONG.max).to_numpy()
    return found


def _turns(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components in a sample, the singular vectors of that sample."""
    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("row", "vec_id", "vector").toArrow()
    return {size: np.linalg.svd(part[0], full_matrices=True)[2] for size, part in _matrices(sample).items() if size}


def largest_products(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``count`` largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole-numbered doubles;
    other columns are only read by ``is_query``.  Every row is compared with every
    query but itself.  A null vector takes no part, and vectors meet only those
    with as many components.  Ties go to the smaller ``vec_id`` (null last).  A
    repeated row is a row of its own, both as a query and as an answer.
    """
    rows = vectors.where("vector is not null").select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stored(rows, "vectors")
    values = F.size("vector").cast("long")
    total, asked = rows.agg(F.coalesce(F.sum(values), F.lit(0)), F.coalesce(F.sum(F.when(F.col("asks"), values)), F.lit(0))).first()
    lanes, blocks = total // LANE_VALUES + 1, asked // BLOCK_VALUES + 1
    turns = _turns(rows)

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        asking, offered = _matrices(queries), _matrices(others)
        parts = []
        for size in asking.keys() & offered.keys():
            (q, q_rows, q_ids), (x, x_rows, x_ids) = asking[size], offered[size]
            i, j, scores = search(q, q_rows, x, x_rows, x_ids, count, turns.get(size, np.eye(size)))
            parts.append(pa.table({"query_row": q_rows[i], "query_id": q_ids[i], "row": x_rows[j], "vec_id": x_ids[j], "score": scores}))
        return pa.concat_tables(parts) if parts else pa.table({
            name: pa.array([], pa.int64()) for name in ("query_row", "query_id", "row", "vec_id", "score")})

    def dealt(own: str, groups: int, other: str, copies: int) -> list[Column]:
        """A row's own group, and one copy for each group of the other kind."""
        return [F.pmod(F.xxhash64("row"), F.lit(groups)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)]

    queries = rows.where("asks").select("row", "vec_id", "vector", *dealt("block", blocks, "lane", lanes))
    others = rows.select("row", "vec_id", "vector", *dealt("lane", lanes, "block", blocks))
    keys = [F.col("block").cast("long"), F.col("lane").cast("long")]
    # Stored, as counting the rows alone would otherwise leave the vectors out of what is compared.
    found = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(compare, FOUND)
    found = stored(found, "products")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.nullif("vec_id", F.lit(int(LONG.max))).alias("vec_id"), "score")
