"""Periodic runs: stretches of a text in which the same words come round again and again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.words import joined, split, word_hashes

#: A run has at least this many words, and at least two periods.
SHORTEST = 12
#: Texts are laid end to end until they reach this many words, then searched together.
SLICE_WORDS = 1 << 19

_PRIME = np.uint64((1 << 31) - 1)
_BASES = (np.uint64(1_284_865_837), np.uint64(1_812_433_253))
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Stretches:
    """Compares stretches of one word sequence by sums of hashes, whatever their length."""

    def __init__(self, words: np.ndarray) -> None:
        self.size = len(words)
        self.sums, self.powers = [], []
        for base, part in zip(_BASES, (words >> np.uint64(32), words & np.uint64(0xFFFFFFFF)), strict=True):
            powers = np.ones(1, np.uint64)
            while len(powers) <= self.size:
                powers = np.append(powers, powers * (powers[-1] * base % _PRIME) % _PRIME)
            self.powers.append(powers)
            self.sums.append(np.append(np.uint64(0), np.cumsum(part % _PRIME * powers[: self.size] % _PRIME)) % _PRIME)

    def equal(self, start: np.ndarray, end: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` up to ``end`` come again ``shift`` words later."""
        same = np.ones(len(start), dtype=bool)
        for sums, powers in zip(self.sums, self.powers, strict=True):
            here = (sums[end] + _PRIME - sums[start]) * powers[shift] % _PRIME
            same &= here == (sums[end + shift] + _PRIME - sums[start + shift]) % _PRIME
        return same

    def around(self, place: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around each ``place`` that comes again ``shift`` words later: its start and end."""
        bounds = []
        for way, most in ((-1, place), (1, self.size - shift - place)):
            least, most = np.zeros_like(place), most.copy()
            while (least < most).any():
                middle = (least + most + 1) // 2
                other = place + way * middle
                same = self.equal(np.minimum(place, other), np.maximum(place, other), shift)
                least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
            bounds.append(place + way * least)
        return bounds[0], bounds[1]


def find_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """All maximal runs in a sequence of word hashes: rows of start, length and smallest period, sorted.

    Each completed block of 1, 2, 4 ... words is a catcher. It waits for its own words to come again at the distances
    that its size covers: a square of that period always holds a whole block in its first half. Appended words are
    compared with the waiting catchers by the hash of the suffix that they complete, a whole level at a time. A hit is a
    square, or part of one; it is followed in both directions, so that all squares of one run end up as the same run.
    Consecutive blocks that hit at one distance belong together, and only the first of them is followed.

    ``longest`` is a length that no run exceeds.
    """
    stretches = Stretches(words)
    found = [np.zeros((0, 3), dtype=np.int64)]
    suffixes, size = words, 1
    while 2 * (2 * size - 1) <= longest and len(suffixes):
        nearest, distances = 2 * size - 1, 2 * size
        padded = np.append(suffixes, np.zeros(nearest + distances, np.uint64))
        catchers = suffixes[::size]
        later = np.lib.stride_tricks.sliding_window_view(padded, distances)[nearest::size][: len(catchers)]
        caught = later == catchers[:, None]
        first = caught.copy()
        first[1:] &= ~caught[:-1]
        block, distance = np.nonzero(first)
        inside = (block * size + distance + nearest) < len(suffixes)
        place, period = (block * size)[inside], (distance + nearest)[inside]
        start, end = stretches.around(place, period)
        length = end - start + period
        whole = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[whole])
        suffixes, size = joined(suffixes[:-size], suffixes[size:]), 2 * size
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's smallest period give the same stretch again.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def _searched(texts: list[list[bytes]], shortest: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, counted from its first word, and its words without the repetitions."""
    sizes = np.array([len(words) for words in texts])
    bounds = np.cumsum(np.append(0, sizes + 1))
    # After each text stands a mark that equals no other, so that no run reaches into the next text.
    marks = word_hashes([b" %d" % i for i in range(len(texts))])
    hashes = np.concatenate([np.append(word_hashes(words), mark) for words, mark in zip(texts, marks, strict=True)])
    runs = find_runs(hashes, int(sizes.max(initial=0)), shortest)
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    cuts = np.searchsorted(runs[:, 0], bounds)
    for words, start, end, a, b in zip(texts, bounds, bounds[1:], cuts, cuts[1:], strict=False):
        own = runs[a:b] - (start, 0, 0)
        left = words if a == b else [w for w, keep in zip(words, kept[start : end - 1], strict=True) if keep]
        yield own[np.lexsort((own[:, 2], own[:, 0]))], b" ".join(left)


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find every periodic run of each document and reduce it to its first period.

    A run is a stretch of at least ``shortest`` words and two periods in which each word equals the one a period later,
    and which no neighbouring word extends. Its period is the smallest one. Needs ``text``; all other columns are
    carried along. ``text`` becomes the words left, joined by single spaces; ``runs`` lists ``start`` (word number from
    0), ``length`` and ``period``, by start, then period. ``n_runs`` is their number.

    Null texts stay null and have no runs, like texts without words, which become empty. Rows are judged one by one, so
    repeated rows give repeated results. Result columns replace columns of the same name.
    """

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, texts, waiting, size = [], [], [], 0
            for i, text in enumerate(batch, 1):
                waiting.append(split(text.as_py()))
                size += len(waiting[-1])
                if size >= SLICE_WORDS or i == len(batch):
                    for own, left in _searched(waiting, shortest):
                        runs.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
                        texts.append(left.decode("utf-8", "surrogatepass"))
                    waiting, size = [], 0
            yield pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(texts, pa.string())], ["runs", "text"])

    schema = "runs array<struct<start: long, length: long, period: long>>, text string"
    searched = F.arrow_udf(search, schema, F.ArrowUDFType.SCALAR_ITER)
    found = documents.withColumn("_found", searched("text"))
    return found.withColumns({
        "text": F.when(F.col("text").isNotNull(), F.col("_found.text")),
        "runs": F.col("_found.runs"),
        "n_runs": F.size("_found.runs").cast("long"),
    }).drop("_found")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """One line per document of `collapse_runs`: its longest run, and digests of all runs and of the words left.

    Of equally long runs the first counts, then the one with the smaller period; documents without runs have nulls there.
    ``exponent_milli`` says how many periods the run holds, in thousandths. ``runs_sha256`` covers one line
    ``start,length,period`` per run, ``collapsed_sha256`` the text (null as empty).
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("_best", best).select(
        "doc_id",
        "n_runs",
        F.col("_best.start").alias("start"),
        (-F.col("_best.col1")).alias("length"),
        F.col("_best.period").alias("period"),
        F.expr("-1000 * _best.col1 div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )
