"""Removal of long passages that an earlier document already has, word for word."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.words import distinct, runs, slices, split, word_hashes

#: A passage counts as repeated from this many words on.
WINDOW = 50
#: Hashes are dealt to buckets by value, one for about this many bytes of text; a task holds one bucket at a time.
BUCKET_BYTES = 48_000_000

_LOW = np.uint64(32)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of the upper half of the hash."""
    return (((hashes >> _LOW) * np.uint64(buckets)) >> _LOW).astype(np.int64)


def _raw(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _read(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def _by_bucket(columns: dict[str, list[bytes]]) -> pa.RecordBatch:
    """One row per bucket that has anything in it; each column lists the bytes of all buckets in order."""
    filled = [i for i, row in enumerate(zip(*columns.values(), strict=True)) if any(row)]
    arrays = [pa.array(filled, pa.int64()), *(pa.array([c[i] for i in filled], pa.binary()) for c in columns.values())]
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def _by_owner(owners: np.ndarray, hashes: np.ndarray) -> tuple[list[int], list[bytes]]:
    """One entry per document, with its hashes as bytes."""
    order = np.argsort(owners, kind="stable")
    owners, hashes = owners[order], hashes[order]
    starts = np.flatnonzero(np.diff(owners, prepend=owners[:1] - 1)) if len(owners) else np.array([], int)
    ends = np.append(starts[1:], len(owners))
    return owners[starts].tolist(), [_raw(hashes[a:b]) for a, b in zip(starts, ends, strict=True)]


def _earlier(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order by hash and owner; where each hash starts; the smallest owner of each entry's hash."""
    order = np.lexsort((owners, hashes))
    starts = np.append(True, hashes[order][1:] != hashes[order][:-1]) if len(order) else np.zeros(0, bool)
    smallest = owners[order][np.flatnonzero(starts)][np.cumsum(starts) - 1] if len(order) else owners
    return order, starts, smallest


FOUND = "doc_id long, hashes binary"
_FOUND = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary())])


def _repeated_blocks(documents: DataFrame, block: int, buckets: int) -> DataFrame:
    """The blocks of each document whose words also occur elsewhere.

    The index holds every document's non-overlapping blocks with their owner; every other run of ``block`` words probes
    it, by 32 bits of its hash inside its bucket. Repeats within one slice of documents are settled there and sent on
    once, so that a passage in very many documents doesn't fill a bucket.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (rows, words, bounds) in enumerate(slices(batches)):
            every = runs(words, block)
            ids = np.array([r[0] for r in rows], dtype=np.int64)
            row = np.repeat(np.arange(len(rows)), np.diff(bounds))[: len(every)]
            place = np.arange(len(every)) - bounds[row]
            inside = np.arange(len(every)) + block <= bounds[row + 1]
            fixed = inside & (place % block == 0)
            hashes, owners = every[fixed], ids[row[fixed]]
            order, starts, smallest = _earlier(owners, hashes)
            hashes, owners = hashes[order], owners[order]
            counts = np.diff(np.append(np.flatnonzero(starts), len(order)))
            settled = np.repeat(counts, counts) > 1
            here = (hashes[settled], owners[settled])
            hashes, owners = hashes[starts], owners[starts]
            probes = distinct(every[inside & ~fixed])
            cuts = np.arange(buckets + 1)
            block_cuts = np.searchsorted(_bucket(hashes, buckets), cuts)
            probe_cuts = np.searchsorted(_bucket(probes, buckets), cuts)
            names = np.arange(buckets)
            low = np.uint64(0xFFFFFFFF)
            yield _by_bucket({
                "blocks": [_raw((hashes[a:b] & low).astype(np.uint32)) for a, b in zip(block_cuts, block_cuts[1:], strict=False)],
                "owners": [_raw(owners[a:b]) for a, b in zip(block_cuts, block_cuts[1:], strict=False)],
                "probes": [_raw((probes[a:b] & low).astype(np.uint32)) for a, b in zip(probe_cuts, probe_cuts[1:], strict=False)],
                "settled": [_raw(here[0]) if n == turn % buckets else b"" for n in names],
                "settled_owners": [_raw(here[1]) if n == turn % buckets else b"" for n in names],
            })

    def match(table: pa.Table) -> pa.Table:
        upper = np.uint64(table["bucket"][0].as_py()) << _LOW
        blocks, owners = _read(table["blocks"], np.uint32), _read(table["owners"], np.int64)
        known, own, copies = np.unique(blocks, return_inverse=True, return_counts=True)
        repeated = copies > 1
        if len(known):
            for probes in table["probes"]:
                asked = np.frombuffer(probes.as_py(), np.uint32)
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                repeated[at[known[at] == asked]] = True
        hit = repeated[own]
        settled = _read(table["settled"], np.uint64)
        settled = (_bucket(settled, buckets).astype(np.uint64) << _LOW) | (settled & np.uint64(0xFFFFFFFF))
        found = np.concatenate([upper | blocks[hit], settled]), np.concatenate([owners[hit], _read(table["settled_owners"], np.int64)])
        return pa.table(list(_by_owner(found[1], found[0])), schema=_FOUND)

    packed = documents.mapInArrow(anchors, "bucket long, blocks binary, owners binary, probes binary, settled binary, settled_owners binary")
    return packed.groupBy("bucket").applyInArrow(match, FOUND)


def _repeated_windows(candidates: DataFrame, window: int, block: int, buckets: int) -> DataFrame:
    """The windows of each document that also start in a document with a smaller id.

    A window that two documents share covers a block of either, and both blocks were found repeated: only windows over
    repeated blocks are compared. As above, repeats within a slice are settled there.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (rows, words, bounds) in enumerate(slices(batches)):
            hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for (doc_id, found), a, b in zip(rows, bounds, bounds[1:], strict=False):
                if found is None or b - a < window:
                    continue
                own = runs(words[a:b], block)[::block]
                keys = (_bucket(own, buckets).astype(np.uint64) << _LOW) | (own & np.uint64(0xFFFFFFFF))
                marked = np.zeros(b - a + 1, dtype=np.int32)
                marked[np.flatnonzero(np.isin(keys, np.frombuffer(b"".join(found), np.uint64))) * block + 1] = 1
                before = np.cumsum(marked)
                starts = np.arange(b - a - window + 1)
                covers = before[starts + window - block + 1] > before[starts]
                hashes.append(runs(words[a:b], window)[covers])
                owners.append(np.full(len(hashes[-1]), doc_id, dtype=np.int64))
            hashes, owners = np.concatenate(hashes), np.concatenate(owners)
            order, starts, smallest = _earlier(owners, hashes)
            hashes, owners = hashes[order], owners[order]
            later = owners > smallest
            here = (hashes[later], owners[later])
            hashes, owners = hashes[starts], owners[starts]
            cuts = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1))
            names = np.arange(buckets)
            yield _by_bucket({
                "hashes": [_raw(hashes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)],
                "owners": [_raw(owners[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)],
                "settled": [_raw(here[0]) if n == turn % buckets else b"" for n in names],
                "settled_owners": [_raw(here[1]) if n == turn % buckets else b"" for n in names],
            })

    def compare(table: pa.Table) -> pa.Table:
        hashes, owners = _read(table["hashes"], np.uint64), _read(table["owners"], np.int64)
        order, _, smallest = _earlier(owners, hashes)
        later = owners[order] > smallest
        found = np.concatenate([hashes[order][later], _read(table["settled"], np.uint64)])
        whose = np.concatenate([owners[order][later], _read(table["settled_owners"], np.int64)])
        return pa.table(list(_by_owner(whose, found)), schema=_FOUND)

    packed = candidates.mapInArrow(extend, "bucket long, hashes binary, owners binary, settled binary, settled_owners binary")
    return packed.groupBy("bucket").applyInArrow(compare, FOUND)


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    Needs ``doc_id`` (a whole number) and ``text``; other columns are ignored. Maximal repeats of any length from
    ``window`` words on disappear whole. All windows are judged on the input, not on what is left of it. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by single spaces.

    Null texts have no words and give an empty text. Documents without ``doc_id`` stay whole and count as no one's
    predecessor. Rows that share a ``doc_id`` don't remove each other's words.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    block = window // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / BUCKET_BYTES) or 1

    def by_document(found: DataFrame) -> DataFrame:
        return found.groupBy("doc_id").agg(F.collect_list("hashes").alias("found"))

    blocks = by_document(_repeated_blocks(docs.where(F.col("doc_id").isNotNull()), block, buckets))
    candidates = docs.join(blocks, "doc_id", "left").select("doc_id", "found", "text")
    repeated = by_document(_repeated_windows(candidates, window, block, buckets))

    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            total, removed, kept = [], [], []
            for text, hits in zip(texts, found, strict=True):
                words = split(text.as_py())
                total.append(len(words))
                if hits.as_py() and len(words) >= window:
                    again = np.isin(runs(word_hashes(words), window), np.frombuffer(b"".join(hits.as_py()), np.uint64))
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    change[: len(again)] += again
                    change[window:] -= again[: len(change) - window]
                    words = [w for w, covered in zip(words, np.cumsum(change[:-1]), strict=True) if not covered]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "text"])

    kept = F.arrow_udf(keep, "n_words long, n_removed long, text string", F.ArrowUDFType.SCALAR_ITER)
    return docs.join(repeated, "doc_id", "left").select("doc_id", kept("text", "found").alias("kept")).select("doc_id", "kept.*")
