"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from liftlens.llm.frames import stored

#: Permitted sequence lengths, in words; each document or piece also takes one place for its separator.
CAPACITIES = (512, 1024, 2048, 4096)
#: Documents are packed in groups of about this many bytes of text, one task at a time.
GROUP_BYTES = 8_000_000
#: Ordered documents are packed in at least this many ranges, so that small tables keep their order too, and passes of
#: one document stay apart. Ranges are made up of RANGE_CELLS cells each.
LEAST_RANGES = 16
RANGE_CELLS = 16
#: Cells are summed in this many sections; up to BROADCAST_CELLS of them are copied to every task.
SECTIONS = 4096
BROADCAST_CELLS = 1_000_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def training_cost(capacity: int) -> float:
    """Relative cost of one sequence: its tokens, attention over them, and a fixed part per sequence."""
    return capacity + capacity**2 / 16384 + 128


def cut(text: str | None, most: int) -> list[tuple[int, str | None]]:
    """(words, text) of the pieces of at most ``most`` words each; joined, they give the text again."""
    if text is None:
        return [(0, None)]
    raw = text.encode("utf-8", "surrogatepass")
    words = len(raw.split())
    if words <= most:
        return [(words, text)]
    starts = [m.start() for i, m in enumerate(_WORD.finditer(raw)) if i % most == 0]
    bounds = [0, *starts[1:], len(raw)]
    sizes = [min(most, words - i * most) for i in range(len(starts))]
    return [(n, raw[a:b].decode("utf-8", "surrogatepass")) for n, a, b in zip(sizes, bounds, bounds[1:], strict=False)]


def best_fit(lengths: Sequence[int], capacities: Sequence[int], cost: Callable[[int], float]) -> tuple[list[int], list[int]]:
    """The bin of each item, and the capacity of each bin.

    Longest items first, each into the open bin it fills best. If none has room, a bin opens in the size that costs
    least per word it can still be filled with. At the end every bin shrinks to the smallest size that holds it.
    """
    sizes = sorted(capacities)
    bins, used, chosen, room = [], [], [0] * len(lengths), []
    left = sum(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[i]
        at = bisect_left(room, (need, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free = min((c for c in sizes if c >= need), key=lambda c: cost(c) / min(c, left))
            b = len(bins)
            bins.append(free)
            used.append(0)
        chosen[i] = b
        used[b] += need
        left -= need
        if free > need:
            insort(room, (free - need, b))
    return chosen, [next(c for c in sizes if c >= u) for u in used]


def _in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Number consecutive ranges of ``_position`` with about equal bytes, as ``_bundle``.

    Positions are cut into small cells. Their bytes are added up first within each of `SECTIONS` equal stretches of
    positions and then over these, so that no task has to hold all cells.
    """
    cells = ranges * RANGE_CELLS
    section = F.floor(F.col("_cell") * SECTIONS / cells).alias("_section")
    placed = docs.withColumn("_cell", F.least(F.floor(F.col("_position") * cells), F.lit(cells - 1)).cast("long"))
    sizes = placed.groupBy("_cell").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")).select("_cell", section, "size")
    sizes = stored(sizes, "range-sizes")
    sections = sizes.groupBy("_section").agg(F.sum("size").alias("whole")).orderBy("_section").collect()
    starts = np.cumsum([0, *(r["whole"] for r in sections)]).tolist()
    offsets = docs.sparkSession.createDataFrame([(r["_section"], s) for r, s in zip(sections, starts, strict=False)], "_section long, _start long")
    earlier = Window.partitionBy("_section").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    numbered = sizes.join(F.broadcast(offsets), "_section").withColumn("_before", before)
    middle = (F.col("_before") + F.col("size") / 2) / F.lit(float(max(1, starts[-1])))
    bundles = numbered.select("_cell", F.floor(middle * ranges).cast("long").alias("_bundle"))
    return placed.join(F.broadcast(bundles) if cells <= BROADCAST_CELLS else bundles, "_cell")


def pack_documents(documents: DataFrame, capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = training_cost, order: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of the permitted lengths with little padding.

    Needs ``doc_id`` and ``text``. Documents too long for the largest sequence are cut into pieces. Returns one row per
    piece: ``sequence`` (id), ``capacity``, ``offset`` (its first place in the sequence), ``doc_id``, ``piece`` (from
    0), ``n_words`` and ``text``. A piece takes its words and one separator. Null and empty texts take only a
    separator. Repeated rows are packed as often as they occur. Documents are dealt to groups of about equal size, and
    each group is packed on its own, longest first with ties by ``doc_id``, so a lost task is simply repeated.

    ``order`` names a column with each row's training position, from 0 to 1 (null counts as 1). Groups are then
    consecutive ranges of it with about equal bytes, and sequences are numbered from range to range: read by
    ``sequence``, they keep the order of the documents.
    """
    position = F.lit(None) if order is None else F.least(F.greatest(F.coalesce(F.col(order), F.lit(1.0)), F.lit(0.0)), F.lit(1.0))
    docs = documents.select("doc_id", "text", position.cast("double").alias("_position"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(total / GROUP_BYTES) or 1
    longest = max(capacities) - 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        pieces = [(d, k, n, t) for d, x in zip(table["doc_id"].to_pylist(), table["text"], strict=True) for k, (n, t) in enumerate(cut(x.as_py(), longest))]
        chosen, final = best_fit([n + 1 for _, _, n, _ in pieces], capacities, cost)
        offsets, filled = [], [0] * len(final)
        for b, (_, _, n, _) in zip(chosen, pieces, strict=True):
            offsets.append(filled[b])
            filled[b] += n + 1
        first = table["_bundle"][0].as_py() << 32
        columns = [[first + b for b in chosen], [final[b] for b in chosen], offsets, *map(list, zip(*pieces, strict=True))]
        return pa.table(dict(zip(schema.names, map(pa.array, columns, schema.types), strict=True)))

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    schema = pa.schema([("sequence", pa.int64()), ("capacity", pa.int32()), ("offset", pa.int32()), ("doc_id", to_arrow_type(documents.schema["doc_id"].dataType)), ("piece", pa.int32()), ("n_words", pa.int32()), ("text", pa.string())])
    if order is None:
        # A row's place in the input spreads the copies of a repeated row; a repeated task reads the same rows in the same places.
        bundled = docs.withColumn("_bundle", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    else:
        bundled = _in_ranges(docs, max(groups, LEAST_RANGES))
    bundled = bundled.select("doc_id", "text", "_bundle")
    return bundled.groupBy("_bundle").applyInArrow(pack, f"sequence long, capacity int, offset int, doc_id {doc_type}, piece int, n_words int, text string")
