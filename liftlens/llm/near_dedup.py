"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from liftlens.llm.components import connected
from liftlens.llm.frames import stored
from liftlens.llm.words import distinct, runs, split, word_hashes

#: Documents are compared by their distinct runs of this many words.
SHINGLE = 5
#: Two documents are near duplicates from this percentage of common shingles on.
PERCENT = 75
#: Minima per document, and how many of them form a band. At 75 % similarity two documents miss each other in all bands
#: with a probability of 5 in a million.
MINIMA = 128
BAND = 4
#: Low bits kept of each minimum; 32 minima fill one long.
BITS = 2
#: A pair is confirmed on whole sets only if its estimate comes within this margin. At 75 % similarity it misses fewer
#: pairs than the bands do.
MARGIN = 0.25
#: Documents that share a band are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(11)
_TIMES = (_random.integers(0, 1 << 31, MINIMA, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_PLUS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct shingles of a text, ASCII letters in lower case; a shorter text is one shingle."""
    words = split(text)
    hashes = word_hashes([w.lower() for w in words])
    return distinct(runs(hashes, min(SHINGLE, len(words)))) if words else hashes


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of `MINIMA` hash functions."""
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(small), 1024):
        part = small[None, start : start + 1024] * _TIMES[:, None]
        part += _PLUS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def sketch(hashes: np.ndarray) -> tuple[bytes, list[int]]:
    """Packed low bits of all minima, and one hash for each band of whole minima."""
    least = minima(hashes).astype(np.uint64)
    mixed = (least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    low = (mixed & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    packed = np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=1)
    bands = least.reshape(-1, BAND)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = (keys ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(31)
    return packed.tobytes(), keys.view(np.int64).tolist()


def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        counts, contents, packed, bands = [], [], [], []
        for text in texts:
            found = shingles(text.as_py())
            counts.append(len(found))
            contents.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
            low, keys = sketch(found) if len(found) else (None, None)
            packed.append(low)
            bands.append(keys)
        yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(contents, pa.binary()), pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["n_shingles", "content", "packed", "bands"])


def estimates(packed: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of one packed sketch to others, from equal low bits, corrected for those that agree by chance."""
    unlike = packed ^ other
    unlike = (unlike | (unlike >> np.uint64(1))) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(unlike).sum(axis=1, dtype=np.int64) / MINIMA
    chance = 0.5**BITS
    return (equal - chance) / (1 - chance)


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The hashes of each row, read from the column's own memory."""
    rows = column.combine_chunks()
    _, offsets, data = rows.buffers()
    ends = np.frombuffer(offsets, np.int32)[rows.offset : rows.offset + len(rows) + 1]
    values = np.frombuffer(data, np.uint8)
    return [values[a:b].view(np.uint64) for a, b in zip(ends, ends[1:], strict=False)]


def _links(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """Links between documents of different groups, as ``a`` and ``b``: one for every two groups that a block joins.

    Both frames have ``node``, ``bundle``, ``packed`` and ``hashes``; ``rows`` also ``joined``, the group a document is
    known to belong to. Estimates come first, then the exact count of common shingles.
    """
    fields = ["node", "joined", "packed", "hashes"]
    sizes = F.sum(F.octet_length("hashes") / 8 / BLOCK_SHINGLES)
    parts = rows.groupBy("bundle").agg(F.ceil(sizes).alias("pieces")).join(asked.groupBy("bundle").agg(F.ceil(sizes).alias("parts")), "bundle")

    def dealt(frame: DataFrame, own: str, name: str, other: str, copies: str) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1)).alias(other)
        return frame.join(parts, "bundle").select("bundle", F.pmod(F.xxhash64("node"), F.col(own)).alias(name), everywhere, *fields)

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if block.num_rows and questions.num_rows:
            nodes, groups = block["node"].to_numpy(), block["joined"].to_numpy().copy()
            packed = np.frombuffer(b"".join(x.as_py() for x in block["packed"]), np.uint64).reshape(len(nodes), -1)
            sets = _sets(block["hashes"])
            lengths = np.array([len(x) for x in sets])
            for node, group, low, own in zip(*(questions[f].to_pylist() for f in fields[:3]), _sets(questions["hashes"]), strict=True):
                fits = 100 * np.minimum(lengths, len(own)) >= PERCENT * np.maximum(lengths, len(own))
                near = np.flatnonzero(fits & (groups != group) & (nodes != node))
                near = near[estimates(np.frombuffer(low, np.uint64), packed[near]) >= PERCENT / 100 - MARGIN]
                if not len(near):
                    continue
                every = np.concatenate([sets[i] for i in near])
                shared = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
                common = np.add.reduceat(shared.astype(np.int64), np.cumsum([0, *lengths[near[:-1]]]))
                linked = near[100 * common >= PERCENT * (len(own) + lengths[near] - common)]
                _, first = np.unique(groups[linked], return_index=True)
                found += [(node, int(nodes[i])) for i in linked[first]]
                if len(linked):
                    groups[np.isin(groups, groups[linked])] = groups[linked[0]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    keys = ["bundle", "piece", "part"]
    left = dealt(rows, "pieces", "piece", "part", "parts")
    right = dealt(asked, "parts", "part", "piece", "pieces")
    right = right.toDF(*right.columns)  # Both sides may come from one frame; new names keep their columns apart.
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by 75 % or more, directly or through others.

    Needs ``doc_id`` and ``text``; other columns are ignored. ASCII letters are compared in lower case. A text of fewer
    words is one shingle; texts without words are linked with nothing. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group), ``kept`` (it is that document), ``group`` (a
    number of the group, null without words) and ``text_key`` (``xxhash64`` of the text).

    Documents with equal sets are one node from the start. Nodes that share a band with the node most copied there
    form a neighbourhood, which holds every pair of similar nodes. Each neighbourhood is first compared with its own
    most copied node, and only what isn't linked to it is then compared with all the rest. So a large group of near copies takes
    one comparison each, no pair is left out, and only links between different groups are written.

    Rows without ``doc_id`` can be linked but don't name a group, unless the whole group has none; all its rows then
    count as kept. Repeated rows get the same result.
    """
    find = F.arrow_udf(_sketches, "n_shingles long, content binary, packed binary, bands array<long>", F.ArrowUDFType.SCALAR_ITER)
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketched = docs.select("doc_id", "text_key", find("text").alias("found")).select("doc_id", "text_key", F.xxhash64("found.content").alias("node"), "found.*")
    sketched = stored(sketched.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node"))).drop("content"), "sketches")
    known = sketched.where(F.col("node").isNotNull())

    copies = known.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("sample"))
    nodes = stored(copies.join(known, (F.col("sample") == F.struct("doc_id", "text_key")) & (copies["node"] == known["node"]))
                   .select(copies["node"], "copies", "sample", "packed", "bands").dropDuplicates(["node"]), "nodes")
    banded = nodes.select("node", "copies", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min(F.struct(-F.col("copies"), "node")).alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    under = banded.join(heads, "band").groupBy("node").agg(F.collect_set("head.node").alias("heads"))
    # One star per node: its heads (one a band at most) all hang on the smallest of them.
    stars = under.select(F.array_min("heads").alias("a"), F.explode(F.array_union("heads", F.array("node"))).alias("b")).where("a != b").distinct()
    around = connected(stars).withColumnRenamed("component", "around")

    placed = nodes.join(around, "node").select("node", "copies", "sample", "packed", "around")
    to_hashes = F.arrow_udf(_shingle_bytes, "binary", F.ArrowUDFType.SCALAR_ITER)
    texts = docs.join(placed, (docs["doc_id"].eqNullSafe(F.col("sample.doc_id"))) & (docs["text_key"] == F.col("sample.text_key")))
    sets = texts.select("node", "copies", "packed", "around", to_hashes("text").alias("hashes"))
    sets = stored(sets, "shingle-sets")
    bundles = int((sets.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0) / 8 / BLOCK_SHINGLES) + 1
    sets = sets.withColumn("bundle", F.pmod(F.xxhash64("around"), F.lit(bundles)))
    centres = sets.groupBy("around").agg(F.min(F.struct(-F.col("copies"), "node")).alias("centre")).select(F.col("centre.node").alias("node"))

    alone = sets.withColumn("joined", F.col("node"))
    first = stored(_links(alone, alone.join(centres, "node", "left_semi")), "links")
    joined = first.select(F.col("b").alias("node"), F.col("a").alias("centre")).groupBy("node").agg(F.min("centre").alias("centre"))
    after = sets.join(joined, "node", "left").withColumn("joined", F.coalesce("centre", "node"))
    loose = after.where(F.col("centre").isNull()).join(centres, "node", "left_anti")
    groups = connected(first.unionAll(_links(after, loose))).withColumnRenamed("component", "group")

    labelled = sketched.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    labelled = labelled.select("doc_id", "text_key", "n_shingles", "group")
    smallest = labelled.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("smallest"))
    named = labelled.join(smallest, "group", "left")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    named = named.withColumn("component_id", component)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return named.select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "group", "text_key")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """Only the document with the smallest ``doc_id`` of each group of near duplicates, with all its columns.

    If that id names several texts of the group, one of them stays; repeated rows count once. Texts without words stay.
    """
    found = near_duplicates(documents).where("kept")
    grouped = found.where(F.col("group").isNotNull()).groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("one")).select("one.*")
    chosen = grouped.unionAll(found.where(F.col("group").isNull()).select("doc_id", "text_key")).distinct()
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return documents.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"])


def _shingle_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([shingles(t.as_py()).tobytes() for t in texts], pa.binary())
