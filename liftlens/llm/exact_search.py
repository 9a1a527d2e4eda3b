"""Exact search for the highest inner products with a pivot-distance index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.llm.blocks import BLOCK_ROWS, best_of, finite, matrix, nearest_in_blocks
from liftlens.llm.frames import bounded_sample, stored

#: Components are scaled by this factor and rounded down to integers.
SCALE = 1024
#: Pivots, and distance rings around each; together they bound the index's directory.
PIVOTS = 32
RINGS = 8
#: Pivots and ring widths are chosen on about this many rows.
SAMPLE = 10_000
#: Distances are compared with this relative margin, far above rounding errors of doubles.
MARGIN = 1e-9


def lifted(rows: np.ndarray, radius2: float) -> np.ndarray:
    """Rows with one more component that gives all of them the same length.

    Among such rows the one nearest to a query (whose extra component is 0) has the highest inner product with it.
    """
    return np.hstack([rows, np.sqrt(np.maximum(radius2 - np.einsum("ij,ij->i", rows, rows), 0.0))[:, None]])


def spread_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Rows far from each other, chosen one by one."""
    chosen = [0]
    nearest = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(pivots, len(sample)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def distances_to(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", rows, rows)[:, None] + np.einsum("ij,ij->i", pivots, pivots) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0.0))


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Find the ``k`` other rows with the highest integer inner product for each query, exactly.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Components are first turned into
    ``floor(1024 * x)``. Rows are keyed by their nearest pivot and the distance to it, cut into rings. A query first
    scores the rings nearest to it; its ``k``-th result so far then rules out, by the triangle inequality, every ring
    that cannot hold a better row, and only the others are scored. Returns ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors that are null, hold null or non-finite components, or differ in length from most take no part. Rows that
    share a ``vec_id`` count as one. Ties go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    known = vectors.where(finite("embedding") & F.col("vec_id").isNotNull())
    width = known.groupBy(F.size("embedding")).count().orderBy(F.desc("count"), F.desc("size(embedding)")).first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    known = known.where(F.size("embedding") == width[0]).select("vec_id", whole.alias("vector"))
    radius2 = float(known.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0])
    sample = matrix(bounded_sample(known, "vec_id", SAMPLE).select("vector").toArrow()["vector"])
    if not len(sample):
        sample = matrix(known.limit(1).select("vector").toArrow()["vector"])
    sample = lifted(sample, radius2)
    pivots = spread_pivots(sample, PIVOTS)
    near = distances_to(sample, pivots)
    own = near.argmin(axis=1)
    cuts = np.linspace(0, 1, RINGS + 1)[1:-1]
    bounds = [np.quantile(near[own == p, p], cuts) if (own == p).any() else np.zeros(len(cuts)) for p in range(len(pivots))]

    def index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            away = distances_to(lifted(matrix(batch), radius2), pivots)
            pivot = away.argmin(axis=1)
            distance = away[np.arange(len(pivot)), pivot]
            ring = [p * RINGS + int(np.searchsorted(bounds[p], d)) for p, d in zip(pivot, distance, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(ring, pa.int64()), pa.array(distance)], ["ring", "distance"])

    keyed = F.arrow_udf(index, "ring long, distance double", F.ArrowUDFType.SCALAR_ITER)
    rows = stored(known.withColumn("key", keyed("vector")).select("vec_id", "vector", "key.ring", "key.distance"), "pivot-index")
    # At most PIVOTS * RINGS rows.
    rings = sorted(map(tuple, rows.groupBy("ring").agg(F.min("distance"), F.max("distance"), F.count(F.lit(1))).collect()))
    names = np.array([r[0] for r in rings])
    inner, outer, sizes = (np.array([r[i] for r in rings], dtype=float) for i in (1, 2, 3))
    most = max(1, math.ceil(sizes.max() / BLOCK_ROWS))
    pieces = np.ceil(sizes / BLOCK_ROWS).astype(int)

    def ask(first: bool):
        def visit(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for batch, limits in batches:
                queries = matrix(batch)
                away = distances_to(np.hstack([queries, np.zeros((len(queries), 1))]), pivots)[:, names // RINGS]
                least = np.maximum(np.maximum(away - outer, inner - away), 0.0)
                order = np.argsort(least, axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                opening = np.zeros(least.shape, dtype=bool)
                np.put_along_axis(opening, order, before <= 4 * k, axis=1)
                if first:
                    chosen = opening
                else:
                    # The highest score still wanted, as a distance: products fall as distances grow.
                    square = np.einsum("ij,ij->i", queries, queries) + radius2 + 2 * limits.to_numpy()
                    chosen = ~opening & (least <= np.sqrt(np.maximum(square, 0.0))[:, None] * (1 + MARGIN) + MARGIN)
                yield pa.array([[int(names[r]) * most + i for r in np.flatnonzero(c) for i in range(pieces[r])] for c in chosen], pa.list_(pa.int64()))

        return F.arrow_udf(visit, "array<long>", F.ArrowUDFType.SCALAR_ITER)

    counts = dict(zip(map(int, names), map(int, pieces), strict=True))
    piece = F.pmod(F.xxhash64("vec_id"), F.element_at(F.create_map(*(F.lit(x) for pair in counts.items() for x in pair)), F.col("ring")))
    blocks = rows.select((F.col("ring") * most + piece).alias("block"), "vec_id", "vector")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def score(asked: DataFrame, first: bool) -> DataFrame:
        visits = asked.select(F.explode(ask(first)("query", "limit")).alias("block"), "query_id", "query", "limit")
        return nearest_in_blocks(blocks, visits, k, lambda block, query: -(block @ query))

    opening = stored(score(queries.withColumn("limit", F.lit(math.inf)), True), "first-rings")
    limits = opening.where(F.col("rank") == k).select("query_id", F.col("badness").alias("limit"))
    rest = score(queries.join(limits, "query_id", "left").withColumn("limit", F.coalesce("limit", F.lit(math.inf))), False)
    both = best_of(opening.unionByName(rest).drop("rank"), k)
    return both.select("query_id", "rank", "vec_id", (-F.col("badness")).cast("long").alias("score"))
