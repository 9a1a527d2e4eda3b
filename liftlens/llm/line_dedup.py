"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.llm.frames import WORD, stored
from liftlens.llm.words import split, word_hashes

#: Two lines match if they share this percentage of their distinct words.
PERCENT = 90
#: Smaller sets match only equal ones, which need no join by word: one more word already costs them more than PERCENT allows.
LEAST_UNEQUAL = -(-PERCENT // (100 - PERCENT))
#: Words are counted in 2 ** this many hashed counters: a table of fixed size, whatever the vocabulary. Any order of the
#: words gives a right join, so words that share a counter do no harm.
COUNTER_BITS = 21
#: Only words that occur this often can be shared by a large group of near copies.
OFTEN = 64
#: Up to this many lines (about 100 MB) are sent to all executors to meet their texts; beyond it, both sides are shuffled.
BROADCAST_LINES = 1_000_000

#: Lines and words described at a time; the number of a line must fit in 16 bits.
_CHUNK_LINES, _CHUNK_WORDS = 1 << 16, 1 << 19
_COUNTERS = np.uint64(64 - COUNTER_BITS)
_HASH = np.uint64((1 << 40) - 1)
_PLACE = ["doc_id", "text_key", "line"]


def _levels(counts: np.ndarray) -> np.ndarray:
    """Frequencies in steps of an eighth of a power of two, from 0 for words that occur once."""
    return np.minimum(8 * np.log2(np.maximum(counts, 1)), 255).astype(np.uint8)


def rarity(documents: DataFrame) -> np.ndarray:
    """The frequency level of the words of each counter over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(seen, (word_hashes(split(text.as_py())) >> _COUNTERS).astype(np.int64), 1)
        used = np.flatnonzero(seen)
        for start in range(0, len(used), 100_000):
            part = used[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(seen[part])], ["counter", "n"])

    found = documents.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return _levels(counts)


def _needed(left: Column, right: Column) -> Column:
    """Common words that two lines of these sizes need."""
    return F.ceil((left + right) * PERCENT / (100 + PERCENT))


def _may_match(a: str, b: str) -> Column:
    """Length, positional and parity filters: false only for pairs that cannot match."""
    na, nb, ia, ib = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.at"), F.col(f"{b}.at")
    longest = F.least(ia, ib) + F.least(na - ia, nb - ib)
    unlike = F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))
    return (F.least(na, nb) * 100 >= F.greatest(na, nb) * PERCENT) & (longest >= _needed(na, nb)) & (unlike <= na + nb - 2 * _needed(na, nb))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Remove every line of which 90 % of the distinct words match an earlier line.

    Needs ``doc_id`` and ``text``; other columns are carried along. Lines are ordered by ``doc_id`` (null first), a hash
    of the text and their place in it; all are judged on the input. Adds ``n_lines`` and ``n_removed``, and the other
    lines stay in ``text`` as they were. Lines without words stay, null texts stay null, and of repeated rows all or none
    lose a line. Result columns replace columns of the same name.

    Words are sorted by rarity. Two lines that match share one of the rarest tenth of their words, so only those are
    joined on, and lengths, positions and a parity sketch of the words rule out nearly all pairs that don't match. A word
    that occurs once joins nothing. Equal lines are settled first, and short ones can have no other match. Then lines are compared with the first one under each
    of their rare words that occur often, which settles large groups of near copies with a few pairs a line. Last, all
    lines are compared, but for pairs of which both are settled. Pairs are confirmed on the words themselves.
    """
    docs = documents.withColumn("_text", F.xxhash64("text"))
    texts = docs.select("doc_id", F.col("_text").alias("text_key"), "text")
    lines = stored(_described(texts, rarity(documents)), "lines")
    same = lines.groupBy("key").agg(F.min(F.struct(*_PLACE, "n", "parity", "single", "often", "rare")).alias("l"), F.count(F.lit(1)).alias("copies"))
    different = stored(same.select("key", "copies", "l.*"), "different-lines")

    def by_word(frame: DataFrame, *columns: str) -> DataFrame:
        found = frame.where(F.col("n") >= LEAST_UNEQUAL).select("key", "n", "parity", "single", *columns, F.posexplode("rare").alias("at", "word"))
        return found.withColumn("at", F.col("at") + F.col("single")).drop("single")

    frequent = by_word(different, "often", *_PLACE).where("at >= often")
    heads = frequent.groupBy("word").agg(F.min(F.struct(*_PLACE, "key", "n", "at", "parity")).alias("a"), F.count(F.lit(1)).alias("lines")).where("lines > 1").select("word", "a.*")
    under = frequent.alias("b").join(heads.alias("a"), (F.col("a.word") == F.col("b.word")) & (F.col("a.key") != F.col("b.key")) & _may_match("a", "b"))
    settled = stored(_later(under, different, texts), "settled-lines")

    flagged = different.join(settled.withColumn("settled", F.lit(True)), "key", "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    rare = by_word(flagged, "settled")
    open_pair = (F.col("a.key") < F.col("b.key")) & ~(F.col("a.settled") & F.col("b.settled"))
    pairs = rare.alias("a").join(rare.alias("b"), (F.col("a.word") == F.col("b.word")) & open_pair & _may_match("a", "b"))
    near = settled.unionAll(_later(pairs, different, texts)).distinct().withColumn("near", F.lit(True))

    first = different.join(near, "key", "left").where("near or copies > 1").select("key", "near", F.struct(*_PLACE).alias("first"))
    again = lines.select("key", *_PLACE).join(first, "key").where(F.col("near") | (F.struct(*_PLACE) > F.col("first")))
    gone = again.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("_gone"))
    gone = stored(gone.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_gone"), "removed-lines")
    joined = docs.join(_small(gone, F.size("_gone")), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left")
    every = F.split("text", "\n")
    kept = F.array_join(F.filter(every, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    removed = F.coalesce(F.size("_gone"), F.lit(0))
    result = joined.withColumns({"n_lines": F.coalesce(F.size(every), F.lit(0)), "n_removed": F.greatest(removed, F.lit(0)), "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)})
    return result.drop("_text", "_id", "_key", "_gone")


def _small(frame: DataFrame, lines: Column) -> DataFrame:
    """The frame, marked to be sent to all executors if it holds few enough lines."""
    return F.broadcast(frame) if (frame.agg(F.sum(lines)).first()[0] or 0) <= BROADCAST_LINES else frame


def _later(pairs: DataFrame, different: DataFrame, texts: DataFrame) -> DataFrame:
    """Keys of the later lines of those pairs (``a`` and ``b``) whose words do match."""
    pairs = stored(pairs.select(F.col("a.key").alias("one"), F.col("b.key").alias("other")).distinct(), "line-pairs")
    keys = pairs.select(F.col("one").alias("key")).unionAll(pairs.select("other")).distinct()
    names = [F.col(c).alias(f"_{c}") for c in _PLACE]
    wanted = stored(different.join(keys, "key", "left_semi").select("key", *names), "compared-lines")
    every = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    found = every.join(_small(wanted, F.lit(1)), F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")) & (F.col("line") == F.col("_line")))
    words = F.array_distinct(F.regexp_extract_all("content", F.lit(WORD), F.lit(0)))
    sets = stored(found.dropDuplicates(["key"]).select("key", F.struct(*_PLACE).alias("place"), words.alias("words")), "line-words")
    both = pairs.join(sets.toDF("one", "place", "words"), "one").join(sets.toDF("other", "other_place", "other_words"), "other")
    common = F.size(F.array_intersect("words", "other_words"))
    same = both.where(common * 100 >= PERCENT * (F.size("words") + F.size("other_words") - common))
    return same.select(F.when(F.col("place") > F.col("other_place"), F.col("one")).otherwise(F.col("other")).alias("key")).distinct()


def _described(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """What the join needs of each line that may match another.

    ``key`` stands for the set of words, ``n`` is its size and ``parity`` a sketch of it. ``rare`` has the rarest words but
    for the ``single`` ones that occur nowhere else, and the words from place ``often`` on occur often.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, sizes, words = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                for number, line in enumerate((text.as_py() or "").encode("utf-8", "surrogatepass").split(b"\n")):
                    found = line.split()
                    if not found:
                        continue
                    rows.append(row)
                    numbers.append(number)
                    sizes.append(len(found))
                    words += found
                    if len(rows) == _CHUNK_LINES or len(words) >= _CHUNK_WORDS:
                        yield _described_lines(batch, rows, numbers, sizes, words, shared.value)
                        rows, numbers, sizes, words = [], [], [], []
            if rows:
                yield _described_lines(batch, rows, numbers, sizes, words, shared.value)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"doc_id {id_type}, text_key long, line int, key long, n int, parity long, single int, often int, rare array<int>")


def _described_lines(batch: pa.RecordBatch, rows: list[int], numbers: list[int], sizes: list[int], words: list[bytes], levels: np.ndarray) -> pa.RecordBatch:
    """Describe lines laid end to end: one sort puts the words of each in order of rarity."""
    hashes = word_hashes(words)
    line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    level = levels[(hashes >> _COUNTERS).astype(np.int64)].astype(np.uint64)
    codes = (line << np.uint64(48)) | (level << np.uint64(40)) | (hashes & _HASH)
    order = np.argsort(codes)
    order = order[np.append(True, np.diff(codes[order]) != 0)]
    codes, hashes = codes[order], hashes[order]
    line, level, low = codes >> np.uint64(48), (codes >> np.uint64(40)) & np.uint64(0xFF), codes & _HASH
    starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    n = np.diff(np.append(starts, len(codes)))
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    keys = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), starts).view(np.int64)
    parity = np.bitwise_xor.reduceat(np.uint64(1) << (mixed >> np.uint64(58)), starts).view(np.int64)

    prefix = n + (-n * PERCENT // 100) + 1
    rare = (np.arange(len(codes)) - np.repeat(starts, n) < np.repeat(prefix, n)) & (level > 0)
    single, often, held = (np.add.reduceat(x, starts, dtype=np.int32) for x in (level == 0, level < _levels(np.array(OFTEN)), rare))
    kept = held > 0
    ends = np.append(0, np.cumsum(held[kept])).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(low[rare].astype(np.uint32).view(np.int32)))
    place = pa.array(np.array(rows)[kept])
    columns = [np.array(numbers, np.int32), keys, n.astype(np.int32), parity, single, often]
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(place), batch.column(1).take(place), *(pa.array(c[kept]) for c in columns), lists],
        ["doc_id", "text_key", "line", "key", "n", "parity", "single", "often", "rare"],
    )
