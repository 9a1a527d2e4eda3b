"""Hashes of words and of runs of words, for work inside Arrow functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def split(text: str | None) -> list[bytes]:
    """The words of a text: what lies between ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of pairs of hashes, in order."""
    mixed = (left * _FIRST + right) ^ (left >> np.uint64(29))
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SECOND
    return mixed ^ (mixed >> np.uint64(29))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, built from runs of 1, 2, 4 ... words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return hashes[:0]
    whole, covered, span = None, 0, 1
    while True:
        if length & span:
            part = hashes[covered : covered + count]
            whole = part if whole is None else joined(whole, part)
            covered += span
        if covered == length:
            return whole
        hashes = joined(hashes[:-span], hashes[span:])
        span *= 2


def slices(batches: Iterable[pa.RecordBatch], most_words: int = 1 << 20) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Rows with their words' hashes laid end to end, about ``most_words`` at a time.

    Each batch holds a text in its last column. Yields the other columns' values per row, all hashes, and the bounds of
    each row's hashes.
    """
    rows, parts, words = [], [], 0
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns[:-1]]
        for i, text in enumerate(batch.columns[-1]):
            rows.append(tuple(c[i] for c in columns))
            parts.append(word_hashes(split(text.as_py())))
            words += len(parts[-1])
            if words >= most_words:
                yield rows, np.concatenate(parts), np.cumsum([0, *map(len, parts)])
                rows, parts, words = [], [], 0
    if rows:
        yield rows, np.concatenate(parts), np.cumsum([0, *map(len, parts)])
