"""Language identification by nearest centroid over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.frames import sample_of_each

#: N-grams of 1 to 3 bytes of lower-cased letters are hashed into this many dimensions.
DIMENSIONS = 1 << 13
#: Centroids are fitted on about this many labelled documents a language.
SAMPLE_PER_LANGUAGE = 400
CLUSTERS = 4
#: A document is rejected as foreign if its cosine to the nearest centroid is below `SLACK` times this quantile of what
#: labelled texts of that language and of like size reach.
QUANTILE = 0.01
SLACK = 0.8
#: A size with fewer labelled texts takes the limit of the next smaller one; the smallest sizes start from LEAST_COSINE.
LEAST_TEXTS = 20
LEAST_COSINE = 0.04
#: Limits for short texts are learned from the openings of labelled ones, of these many characters.
OPENINGS = tuple(1 << n for n in range(2, 13))
UNKNOWN = "und"
#: ASCII bytes that are no letters separate words.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_MIX = np.uint32(2654435761)


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in a whole text, in pieces that keep the working memory small."""
    raw = b" " + text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS) + b" "
    counts = np.zeros(DIMENSIONS, dtype=np.float32)
    shift = np.uint32(32 - (DIMENSIONS.bit_length() - 1))
    for start in range(0, len(raw) - 2, 1 << 20):
        b = np.frombuffer(raw, np.uint8, min(len(raw) - start, (1 << 20) + 2), start).astype(np.uint32)
        two = (b[1:-1] << np.uint32(8)) | b[:-2]
        grams = ((b[:-2] + np.uint32(1 << 25)) * _MIX >> shift, (two + np.uint32(1 << 26)) * _MIX >> shift, ((b[2:] << np.uint32(16)) | two) * _MIX >> shift)
        for g in grams:
            counts += np.bincount(g, minlength=DIMENSIONS)
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vector of n-gram counts."""
    vector = np.log1p(counts) * idf
    return vector / (np.linalg.norm(vector) or 1.0)


def cluster(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Centroids by spherical k-means, started from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(steps):
        own = np.argmax(vectors @ centres.T, axis=1)
        sums = np.vstack([vectors[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def size_level(counts: np.ndarray) -> int:
    """Size of a text in powers of two of its different n-grams."""
    return int(np.count_nonzero(counts)).bit_length()


def least_cosines(texts: list[str], vectors: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The cosine that a text of each size level must reach to count as this language.

    Each half of the texts is held against centroids of the other half, as new documents will be.
    """
    reached: list[list[float]] = [[] for _ in range(DIMENSIONS.bit_length() + 1)]
    for half in (0, 1) if len(texts) > 1 else ():
        centres = cluster(vectors[1 - half :: 2], CLUSTERS)
        for text in texts[half::2]:
            for length in {min(len(text), n) for n in (*OPENINGS, len(text))}:
                counts = ngram_counts(text[:length])
                reached[size_level(counts)].append(float((centres @ weigh(counts, idf)).max()))
    least = [LEAST_COSINE]
    for cosines in reached[1:]:
        least.append(SLACK * float(np.quantile(cosines, QUANTILE)) if len(cosines) >= LEAST_TEXTS else least[-1])
    return np.array(least, dtype=np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of all languages; its size depends on the number of languages, not of documents."""

    languages: list[str]
    centres: np.ndarray
    #: For each centroid, the least cosine by size level.
    least: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or label are left out.

    Document frequencies cover all rows. Centroids are fitted on a sample of about `SAMPLE_PER_LANGUAGE` documents per
    language, drawn by a hash of the id, one task per language.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(DIMENSIONS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
                documents += 1
        names = pa.array(range(-1, DIMENSIONS), pa.int32())
        yield pa.RecordBatch.from_arrays([names, pa.array(np.concatenate([[documents], seen]), pa.int64())], ["gram", "n"])

    found = dict(rows.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n")).collect())
    documents = found.get(-1) or 0
    frequency = np.array([found.get(g) or 0 for g in range(DIMENSIONS)], dtype=np.float64)
    idf = np.log((1 + documents) / (1 + frequency)).astype(np.float32) + np.float32(0.1)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = table["text"].to_pylist()
        vectors = np.vstack([weigh(ngram_counts(t), idf) for t in texts])
        centres = cluster(vectors, CLUSTERS)
        lang = pa.array([table["lang"][0].as_py()] * len(centres))
        least = [least_cosines(texts, vectors, idf)] * len(centres)
        floats = pa.list_(pa.float32())
        return pa.table({"lang": lang, "cluster": pa.array(range(len(centres)), pa.int32()), "centre": pa.array(list(centres), floats), "least": pa.array(least, floats)})

    sample = sample_of_each(rows, "lang", "doc_id", SAMPLE_PER_LANGUAGE)
    fitted = sample.groupBy("lang").applyInArrow(fit, "lang string, cluster int, centre array<float>, least array<float>").collect()
    fitted.sort(key=lambda r: (r["lang"], r["cluster"]))
    return LanguageModel(
        [r["lang"] for r in fitted],
        np.array([r["centre"] for r in fitted], dtype=np.float32).reshape(-1, DIMENSIONS),
        np.array([r["least"] for r in fitted], dtype=np.float32),
        idf,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each whole ``text``; all other columns are carried along.

    Adds ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``accepted``. Null texts, texts without
    a letter and all texts under an empty model get ``und``, score 0 and are not accepted. A text farther from its
    nearest centroid than nearly all labelled texts of that language and of like size keeps that centroid's language but
    is not accepted. Ties go to the language that comes first by name. Rows are judged one by one, so repeated rows get
    the same result. Result columns replace columns of the same name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for texts in batches:
            names, scores, near = [], [], []
            for text in texts:
                if text.as_py() is None or not m.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    near.append(False)
                    continue
                counts = ngram_counts(text.as_py())
                cosines = m.centres @ weigh(counts, m.idf)
                best = int(np.argmax(cosines))
                names.append(m.languages[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
                near.append(bool(cosines[best] >= m.least[best, size_level(counts)]))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(near, pa.bool_())], ["lang", "score", "near"])

    predicted = F.arrow_udf(predict, "lang string, score double, near boolean", F.ArrowUDFType.SCALAR_ITER)
    has_letter = F.col("text").rlike(r"\p{L}")
    guess = predicted(F.when(has_letter, F.col("text")))
    return documents.withColumn("_guess", guess).withColumns({
        "lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score"), "accepted": F.col("_guess.near"),
    }).drop("_guess")
