"""Scoring a set of query vectors against blocks of rows."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.llm.frames import stored

#: Aims at this many rows, and at most about this many queries, in one block; a task holds one block at a time.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 16384
#: Up to this many blocks, the number of their visits is copied to every task.
BROADCAST_BLOCKS = 1_000_000


def finite(vector: str) -> Column:
    """True for vectors whose components are all present and finite."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(known, F.lit(False)) & (F.size(vector) > 0)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a float64 matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1) if len(flat) else values.reshape(0, 0)


def distances(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row to a query."""
    apart = rows - query
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def nearest_in_blocks(
    rows: DataFrame,
    visits: DataFrame,
    k: int,
    badness: Callable[[np.ndarray, np.ndarray], np.ndarray],
    met: Callable[[int, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """The ``k`` best rows for each query over all blocks it visits.

    ``rows`` has ``block``, ``vec_id`` and ``vector``; ``visits`` has ``block``, ``query_id``, ``query`` and ``limit``,
    a badness that results must not exceed. Rows that share a ``vec_id`` count once, with the best of them. Lower badness
    is better, ties go to the smaller ``vec_id``; a query never finds its own id. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``badness``.

    With ``met``, both sides also have ``places``, a list of integers. It gets a block, the places of its rows and those of
    a query, and tells which rows the query has met in another block; these are not scored again.

    Blocks that no query visits are left out, and a block is copied only as often as its own visits require.
    """
    extra = ["places"] if met else []

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if block.num_rows and asked.num_rows:
            block = block.sort_by("vec_id")
            ids, vectors = block["vec_id"].to_numpy(), matrix(block["vector"])
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            ids = ids[starts]
            places, others = (matrix(t["places"]).astype(np.int32) if met else None for t in (block, asked))
            name = block["block"][0].as_py()
            for i, (query_id, query, limit) in enumerate(zip(asked["query_id"].to_pylist(), matrix(asked["query"]), asked["limit"].to_pylist(), strict=True)):
                if met:
                    new = ~met(name, places, others[i])
                    bad = np.full(len(vectors), np.inf)
                    bad[new] = badness(vectors[new], query)
                else:
                    bad = badness(vectors, query)
                bad = np.minimum.reduceat(bad, starts)
                bad[(ids == query_id) | (bad > limit)] = np.inf
                last = np.partition(bad, k - 1)[k - 1] if len(bad) > k else np.inf
                best = np.flatnonzero(bad < last)
                ties = np.flatnonzero(bad == last)[: k - len(best)] if np.isfinite(last) else best[:0]
                for j in (*best, *ties):
                    found[0].append(query_id)
                    found[1].append(int(ids[j]))
                    found[2].append(float(bad[j]))
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "badness": pa.array(found[2], pa.float64())})

    parts = F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("parts")
    visited = stored(visits.groupBy("block").agg(parts), "block-visits")
    if visited.count() <= BROADCAST_BLOCKS:
        visited = F.broadcast(visited)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    left = rows.join(visited, "block").select("block", every, "vec_id", "vector", *extra)
    part = F.pmod(F.xxhash64("query_id"), F.col("parts")).alias("part")
    right = visits.join(visited, "block").select("block", part, "query_id", "query", "limit", *extra)
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, badness double")
    return best_of(found.groupBy("query_id", "vec_id").agg(F.min("badness").alias("badness")), k)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """Rank the results of each query and keep the first ``k``."""
    order = Window.partitionBy("query_id").orderBy("badness", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "badness")
