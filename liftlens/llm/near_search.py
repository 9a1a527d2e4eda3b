"""Approximate nearest neighbours along shifted Hilbert curves."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.llm.blocks import BLOCK_ROWS, distances, finite, matrix, nearest_in_blocks
from liftlens.llm.frames import bounded_sample

#: Number of curves, the dimensions each one's random projection keeps, and bits per dimension.
CURVES = 16
PROJECTED = 4
BITS = 12
#: A query looks this share of all rows ahead and back on every curve. Vectors without structure need this much; the
#: true neighbours of clustered vectors lie closer.
REACH = 0.05
#: A block holds at least this many times the number of results.
LEAST_ROWS = 4
#: Ranges of the curves are fitted on about this many rows.
SAMPLE = 20_000


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative integers below ``2 ** bits``.

    From the highest bit down, each quadrant is rotated and mirrored so that the curve enters and leaves it next to its
    neighbours; a Gray code over the resulting bits, read dimension by dimension, is the position.
    """
    axes = [grid[:, i].astype(np.uint64) for i in range(grid.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i, axis in enumerate(axes):
            mirrored = (axis & bit) != 0
            swapped = np.where(mirrored, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] = np.where(mirrored, axes[0] ^ below, axes[0] ^ swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(grid), dtype=np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(level)) & np.uint64(1), np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros(len(grid), dtype=np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << np.uint64(1)) | (((axis ^ turn) >> np.uint64(level)) & np.uint64(1))
    return key


class Curves:
    """Random projections with shifted grids, and the key ranges of each curve's blocks."""

    def __init__(self, sample: np.ndarray, blocks: int, curves: int = CURVES, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        width = sample.shape[1]
        kept = min(PROJECTED, width)
        self.projections = [np.linalg.qr(random.normal(size=(width, kept)))[0] for _ in range(curves)]
        self.shifts = random.random((curves, kept)) * 0.25
        spans = [sample @ p for p in self.projections]
        self.low = [s.min(axis=0) for s in spans]
        self.span = [np.maximum(s.max(axis=0) - s.min(axis=0), 1e-12) for s in spans]
        cuts = np.linspace(0, 1, blocks + 1)[1:-1]
        self.bounds = [np.sort(self.keys(sample, c))[(cuts * len(sample)).astype(int)] for c in range(curves)]

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        placed = (vectors @ self.projections[curve] - self.low[curve]) / self.span[curve] * 0.75 + self.shifts[curve]
        return hilbert_keys((np.clip(placed, 0, 1) * (2**BITS - 1)).astype(np.int64), BITS)

    def ranges(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last block of each vector's key on each curve; they differ only for keys that fill whole blocks."""
        keys = [self.keys(vectors, c) for c in range(len(self.bounds))]
        first = [np.searchsorted(b, k, "left") for b, k in zip(self.bounds, keys, strict=True)]
        last = [np.searchsorted(b, k, "right") for b, k in zip(self.bounds, keys, strict=True)]
        return np.array(first).T, np.array(last).T


def met_before(curve: int, places: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which rows a query has met on a curve before ``curve``.

    ``places`` has each row's block on every curve, ``seen`` the first block the query looks at on every curve, then the
    last ones.
    """
    first, last = seen.reshape(2, -1)[:, :curve]
    return ((places[:, :curve] >= first) & (places[:, :curve] <= last)).any(axis=1)


def near_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = CURVES, reach: float = REACH) -> DataFrame:
    """Find about the ``k`` nearest other rows of each query by Euclidean distance.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. On every curve the rows are range-partitioned into
    blocks by their Hilbert key. A query meets the rows of its own and the neighbouring blocks of every curve, scores each
    of them on the first curve where they meet, and the results are merged. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score`` (the distance).

    Vectors that are null, all zero, hold null or non-finite components, or differ in length from most take no part.
    Rows that share a ``vec_id`` count as one. Ties go to the smaller ``vec_id``. Small tables have fewer blocks, so that
    each query meets at least as many rows as it wants results.
    """
    known = vectors.where(finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    width = known.groupBy(F.size("embedding")).agg(F.count(F.lit(1)), F.count_distinct("vec_id"))
    width = width.orderBy(F.desc("count(1)"), F.desc("size(embedding)")).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = known.where(F.size("embedding") == width[0]).select("vec_id", F.col("embedding").alias("vector"))
    sample = matrix(bounded_sample(known, "vec_id", SAMPLE).select("vector").toArrow()["vector"])
    if not len(sample):
        sample = matrix(known.limit(1).select("vector").toArrow()["vector"])
    blocks = max(math.ceil(2 / reach), math.ceil(width[1] / BLOCK_ROWS))
    blocks = max(1, min(blocks, width[2] // (LEAST_ROWS * k)))
    ahead = math.ceil(reach * blocks)
    shared = vectors.sparkSession.sparkContext.broadcast(Curves(sample, blocks, curves))

    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, batch in batches:
            first, last = shared.value.ranges(matrix(batch))
            yield pa.array(list((first + ids.to_numpy()[:, None] % (last - first + 1)).astype(np.int32)), pa.list_(pa.int32()))

    def look(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first, last = shared.value.ranges(matrix(batch))
            seen = np.hstack([np.maximum(first - ahead, 0), np.minimum(last + ahead, blocks - 1)])
            yield pa.array(list(seen.astype(np.int32)), pa.list_(pa.int32()))

    def on_curves(placed: DataFrame, *columns: Column) -> DataFrame:
        return placed.select(F.explode(F.sequence(F.lit(0), F.lit(curves - 1))).alias("curve"), "places", *columns)

    def in_blocks(frame: DataFrame, place: Column) -> DataFrame:
        return frame.withColumn("block", (F.col("curve") * blocks + place).cast("long"))

    # Of equal vectors only those with the smallest ids can be among the results.
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = known.withColumn("rank", rank).where(F.col("rank") <= k + 1)
    rows = rows.withColumn("places", F.arrow_udf(place, "array<int>", F.ArrowUDFType.SCALAR_ITER)("vec_id", "vector"))
    rows = in_blocks(on_curves(rows, F.col("vec_id"), F.col("vector")), F.get("places", "curve"))
    asked = known.where(is_query).withColumn("places", F.arrow_udf(look, "array<int>", F.ArrowUDFType.SCALAR_ITER)("vector"))
    asked = on_curves(asked, F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.lit(math.inf).alias("limit"))
    near = F.sequence(F.get("places", "curve"), F.get("places", F.col("curve") + curves))
    asked = in_blocks(asked.withColumn("near", F.explode(near)), F.col("near"))
    found = nearest_in_blocks(rows, asked, k, distances, lambda block, places, seen: met_before(block // blocks, places, seen))
    return found.withColumnRenamed("badness", "score")
