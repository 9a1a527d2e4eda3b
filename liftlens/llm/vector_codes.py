"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.blocks import finite
from liftlens.llm.frames import stored
from liftlens.operators.skew import skew_safe_join

#: Components are scaled by this factor and rounded down to integers.
SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Scaled components beyond this have no exact sum of squares in 64 bits.
LARGEST = 1 << 26
#: Rows whose distances to all entries are held at once.
BLOCK = 2048
#: Up to this many labels are copied to every task.
BROADCAST_LABELS = 100_000


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part: integers of shape (parts, entries, components of a part)."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(columns: list[pa.Array], books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of each row, and the squared distance to it; ties go to the lower entry.

    ``columns`` has one integer column per dimension. Each column is turned into a dictionary of its different values,
    and the squared differences of every value to all entries are tabulated once. The distance of a part is then a sum
    of looked-up table rows, whatever the number of rows that share a value.
    """
    parts, count, width = books.entries.shape
    rows = len(columns[0])
    codes, errors = np.zeros((rows, parts), dtype=np.uint8 if count <= 256 else np.int32), np.zeros((rows, parts), dtype=np.int64)
    for part in range(parts):
        tables, places = [], []
        for column, entries in zip(columns[part * width : (part + 1) * width], books.entries[part].T, strict=True):
            known = column.dictionary_encode()
            apart = known.dictionary.to_numpy()[:, None] - entries
            tables.append(apart * apart)
            places.append(known.indices.to_numpy())
        for start in range(0, rows, BLOCK):
            block = slice(start, start + BLOCK)
            away = tables[0][places[0][block]]
            for table, place in zip(tables[1:], places[1:], strict=True):
                away += table[place[block]]
            codes[block, part] = away.argmin(axis=1)
            errors[block, part] = away.min(axis=1)
    return codes, errors


def _columns(vectors: pa.Array, width: int) -> list[pa.Array]:
    values = vectors.flatten().to_numpy().reshape(-1, width)
    return [pa.array(np.ascontiguousarray(c)) for c in values.T]


def fit_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Learn the codebooks of integer vectors (``vec_id``, ``vector``) of ``width`` components from all rows.

    They start as the parts of the rows with the smallest ids. In each round every part joins its nearest entry, which
    then moves to the mean of its parts, rounded down; an entry that no part joins stays. Each task adds up its own rows
    and sends one line per entry, so that only sums reach the driver: at most ``parts * entries`` rows.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"]
    start = np.array(first.to_pylist(), dtype=np.int64).reshape(-1, parts, width // parts)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(books.entries.shape, dtype=np.int64)
            counts = np.zeros(books.entries.shape[:2], dtype=np.int64)
            for batch in batches:
                columns = _columns(batch["vector"], width)
                codes, _ = nearest_entries(columns, books)
                for part in range(parts):
                    np.add.at(counts[part], codes[:, part], 1)
                    own = np.stack(columns[part * sums.shape[2] : (part + 1) * sums.shape[2]], axis=1)
                    np.add.at(sums[part], codes[:, part], own)
            used = np.argwhere(counts > 0)
            columns = [used[:, 0], used[:, 1], counts[counts > 0], list(sums[counts > 0])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", "sums"])

        added = vectors.select("vector").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
        exact = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(width // parts)]
        moved = books.entries.copy()
        for part, entry, n, *sums in added.groupBy("part", "entry").agg(F.sum("n"), *exact).collect():
            moved[part, entry] = [int(s) // n for s in sums]
        books = Codebooks(moved)
    return books


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Compress every vector to one codebook entry per part.

    Needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Components become ``floor(256 * x)``, and
    vectors are cut into ``parts`` equal consecutive parts. Returns ``vec_id``, ``label``, ``code`` (two hexadecimal
    digits per part, in order), ``error`` (squared distance to the entries, over all parts), ``label_error`` (``error``
    summed over the rows of one label, nulls together) and ``codebooks_sha256``, a digest of the final codebooks.

    Left out are vectors that are null or empty, hold null or non-finite components or some beyond 262,144, where sums
    are no longer exact, and vectors whose length differs from most or can't be cut evenly. Repeated rows each count.
    With fewer than ``entries`` rows the codebooks are as much smaller. An empty table gives an empty result.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits hold at most 256 entries")
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    known = vectors.where(finite("embedding") & F.forall("embedding", lambda x: F.abs(x) <= LARGEST / SCALE))
    known = known.select("vec_id", "label", whole.alias("vector"))
    widths = known.groupBy(F.size("vector").alias("width")).count().where(F.col("width") % parts == 0)
    width = widths.orderBy(F.desc("count"), F.desc("width")).first()
    label = vectors.schema["label"].dataType.simpleString()
    if width is None:
        columns = f"vec_id long, label {label}, code string, error long, label_error long, codebooks_sha256 string"
        return spark.createDataFrame([], columns)
    known = known.where(F.size("vector") == width[0])
    books = fit_codebooks(known.select("vec_id", "vector"), width[0], parts, entries, rounds)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, errors = nearest_entries(_columns(batch, width[0]), books)
            coded = [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors.sum(axis=1))]
            yield pa.StructArray.from_arrays(coded, ["code", "error"])

    encoded = F.arrow_udf(encode, "code string, error long", F.ArrowUDFType.SCALAR_ITER)
    coded = known.select("vec_id", "label", encoded("vector").alias("_coded")).select("vec_id", "label", "_coded.*")
    keys = {"_unlabelled": F.col("label").isNull(), "_label": F.coalesce(F.col("label").cast("string"), F.lit(""))}
    coded = stored(coded.withColumns(keys), "vector-codes")
    totals = stored(coded.groupBy(*keys).agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= BROADCAST_LABELS:
        summed = coded.join(F.broadcast(totals), list(keys))
    else:
        summed = skew_safe_join(coded, totals, list(keys), "inner")
    return summed.select("vec_id", "label", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
