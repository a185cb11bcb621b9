"""Language identification by the nearest of several centroids for each language.

A text is a vector of its letter trigrams, weighted by TF-IDF and scaled to length
one.  Each language has a few centroids, found by spherical k-means, since the
texts of one language come in kinds; the nearest centroid by cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.llm.arrow_text import text_bytes, text_slices
from cellarstar.llm.sampling import sampled
from cellarstar.session import work_dir

DIMENSIONS = 1 << 12
UNDETERMINED = "und"
SAMPLE = 1500  # documents a language is learned from, at most about
ROWS = 128

# ASCII letters in lower case; other ASCII characters are blanks, other bytes stay.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 0x20
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)


class LanguageModel(NamedTuple):
    """``centroids`` has a row for each entry of ``languages``; languages repeat."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each text."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data]
    grams = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = (text[:-2] == text[2:]) & (grams != 0x202020) if len(text) > 2 else np.zeros(0, bool)
    slot = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
    cells = text[:-2][inside] * DIMENSIONS + slot[inside]
    return np.bincount(cells, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts).astype(np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def spherical_centroids(vectors: np.ndarray, clusters: int, turns: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from vectors that lie far apart."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(clusters, len(vectors)):
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(turns):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centroids)
    return centroids.astype(np.float32)


def fit_languages(docs: DataFrame, clusters: int = 4, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample`` documents of each language (all if it has fewer).

    Rows without a text or language are ignored.
    """
    spark = docs.sparkSession
    known = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # a row for each language
    if not sizes:
        return LanguageModel([], np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    path = f"{work_dir(spark, 'language-sample')}/texts"
    known.filter(sampled(F.element_at(shares, F.col("lang")), "doc_id", "text")).select("lang", "text").write.parquet(path)
    drawn = spark.read.parquet(path)

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(DIMENSIONS, np.int64), 0
        for part in text_slices(batches, "text", max_rows=ROWS):
            total += (trigram_counts(part.column(1)) > 0).sum(axis=0)
            rows += part.num_rows
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()], "rows": [rows]})

    parts = drawn.mapInArrow(frequencies, "total binary, rows long").collect()  # a vector for each partition of the sample
    total = sum(np.frombuffer(p["total"], np.int64) for p in parts)
    weights = (np.log((1 + sum(p["rows"] for p in parts)) / (1 + total)) + 0.1).astype(np.float32)

    def cluster(table: pa.Table) -> pa.Table:
        slices = text_slices(table.to_batches(), "text", max_rows=ROWS)
        vectors = np.vstack([unit_vectors(trigram_counts(part.column(1)), weights) for part in slices])
        found = [c.tobytes() for c in spherical_centroids(vectors, clusters)]
        return pa.table({"lang": [table["lang"][0].as_py()] * len(found), "centroid": pa.array(found, pa.binary())})

    rows = drawn.groupBy("lang").applyInArrow(cluster, "lang string, centroid binary").collect()
    rows.sort(key=lambda r: (-sizes[r["lang"]], r["lang"]))
    return LanguageModel([r["lang"] for r in rows], weights, np.stack([np.frombuffer(r["centroid"], np.float32) for r in rows]))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_similarity: float = 0.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the cosine).

    A text whose cosine to the nearest centroid is below ``min_similarity`` is too far
    from everything learned and gets ``und``, as do null texts and texts without a
    letter (these with score 0).  Of equally near languages the more frequent one
    wins.  Ids may be null or repeat, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, centroids = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        for part in text_slices(batches, "text", max_rows=ROWS):
            counts = trigram_counts(part.column(1))
            score = np.zeros(part.num_rows, np.float32)
            best = np.full(part.num_rows, len(languages))
            if len(languages):
                cosine = unit_vectors(counts, weights) @ centroids.T
                best, score = cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1)
            # Other characters than letters form trigrams too, so the cosine does not tell; the first letter ends the search.
            for i, text in enumerate(part.column(1).to_pylist()):
                if not any(map(str.isalpha, text)):
                    best[i], score[i] = len(languages), 0
            best[score < min_similarity] = len(languages)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names[best], pa.string()), pa.array(score.astype(np.float64))],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
