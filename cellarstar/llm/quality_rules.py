"""Quality rules: fixed limits on a text's statistics, and an isolation forest for odd combinations of them.

A random tree splits the space of statistics at random values.  Documents unlike the
others fall where few documents lie, which would be alone after few splits, so short
paths, averaged over many trees, mark them.  All documents labelled good are counted in
every tree, and decide how short is too short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.llm.arrow_text import covered, range_hashes, scramble, sums_by_text, text_slices, words_of

WHITE_SPACE = " \t\n\r\x0b\f"
MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 20, 30, 8
DEPTH, FEATURES, TREES = 10, 7, 128
LENGTH_STEPS = 1000  # path lengths are told apart to this part of a split

_SYMBOLS, _UPPER, _MARKS = (np.zeros(256, bool) for _ in range(3))
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER[0x41:0x5B] = True
_MARKS[list(b"!?;:()[]{}=+_/\\\"'~^@`")] = True
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The rule statistics of some texts, and the features that trees split on.

    ``word_chars`` counts the characters of words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in windows of eight words that the text has twice.
    """
    words = words_of(texts)
    data, offsets = words.data, words.offsets
    n_words = np.diff(words.first)
    blanks = np.isin(data, np.frombuffer(WHITE_SPACE.encode(), np.uint8))
    chars = sums_by_text(((data & 0xC0) != 0x80) & ~blanks, offsets)
    symbols = sums_by_text(_SYMBOLS[data], offsets)
    lines = [[line for line in text.split("\n") if line.strip(WHITE_SPACE)] for text in texts.to_pylist()]
    repeated_lines = np.array([len(x) - len(set(x)) for x in lines], np.int64)
    at = np.flatnonzero(np.arange(len(words.hashes)) + WINDOW <= words.first[words.text + 1])
    keys = scramble(range_hashes(words.hashes, at, at + WINDOW) ^ scramble(words.text[at].astype(np.uint64) + np.uint64(1)))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = at[counts[which] > 1]
    repeat_words = sums_by_text(covered(twice, twice + WINDOW, len(words.hashes)), words.first)

    again = np.zeros(len(words.hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    per_word, per_char = 1 / np.maximum(n_words, 1), 1 / np.maximum(chars, 1)
    shares = np.stack(
        [
            symbols * per_char,
            repeated_lines / np.maximum([len(x) for x in lines], 1),
            repeat_words * per_word,
            sums_by_text(_UPPER[data], offsets) * per_char,
            sums_by_text(_MARKS[data], offsets) * per_char,
            sums_by_text(again, words.first) * per_word,
            np.minimum(chars * per_word, 40) / 40,
        ],
        axis=1,
    )
    # Roots tell small shares apart, which say more than large ones.
    return dict(zip(STATISTICS, [n_words, chars, symbols, repeated_lines, repeat_words])), np.sqrt(shares)


class IsolationForest(NamedTuple):
    """Complete trees as arrays (tree, node); the children of node n are 2n + 1 and 2n + 2."""

    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray  # (tree, leaf)
    limit: float
    documents: int  # counted in every tree


def usual_path(n: np.ndarray) -> np.ndarray:
    """The mean path length to one of ``n`` points in a random tree."""
    many = np.maximum(n, 2)
    return np.where(n < 2, 0.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many)


def random_trees(low: np.ndarray, high: np.ndarray, seed: int = 1) -> IsolationForest:
    """Trees that split all the space from ``low`` to ``high``, in which nothing is counted yet.

    Cuts may fall where no point lies, so a document unlike all others is soon alone.
    """
    rng, inner = np.random.default_rng(seed), (1 << DEPTH) - 1
    wide = np.flatnonzero(high > low)
    feature, value = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    every = np.arange(TREES)
    lows, highs = (np.broadcast_to(edge, (TREES, 2 * inner + 1, FEATURES)).copy() for edge in (low, high))
    for node in range(inner if len(wide) else 0):
        k = rng.choice(wide, TREES)
        cut = rng.uniform(lows[every, node, k], highs[every, node, k])
        feature[:, node], value[:, node] = k, cut
        for child in (2 * node + 1, 2 * node + 2):
            lows[:, child], highs[:, child] = lows[:, node], highs[:, node]
        highs[every, 2 * node + 1, k] = lows[every, 2 * node + 2, k] = cut
    return IsolationForest(feature, value, np.zeros((TREES, 1 << DEPTH)), -1.0, 0)


def leaf_lengths(counts: np.ndarray) -> np.ndarray:
    """Path length of each leaf (tree, leaf) from the documents in it; a path ends where fewer than two are left."""
    lengths = DEPTH + usual_path(counts)
    for depth in range(DEPTH - 1, -1, -1):
        width = 1 << (DEPTH - depth)
        inside = counts.reshape(len(counts), -1, width).sum(axis=2)
        lengths = np.where(np.repeat(inside < 2, width, axis=1), float(depth), lengths)
    return lengths


def leaves(forest: IsolationForest, points: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, the leaf of every point."""
    every = np.arange(len(points))
    for feature, value in zip(forest.feature, forest.value):
        node = np.zeros(len(points), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (points[every, feature[node]] > value[node])
        yield node - ((1 << DEPTH) - 1)


def path_lengths(forest: IsolationForest, points: np.ndarray) -> np.ndarray:
    """The mean path length of each point."""
    return sum(length[leaf] for length, leaf in zip(forest.length, leaves(forest, points))) / TREES


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("point").to_pylist())).reshape(-1, FEATURES)


def labelled_points(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``good`` and the features, ``point``, of every labelled document that passes the fixed limits.

    An id with several labels has their smallest.  Only features are joined, never texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            stats, features = text_statistics(part.column("text"))
            fine = ~fails_rules(stats)
            points = pa.array([row.tobytes() for row in features[fine]], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").filter(pa.array(fine)), points], ["doc_id", "point"])

    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    points = rows.mapInArrow(run, "doc_id long, point binary")
    return points.join(known.agg(F.min("quality").alias("quality")), "doc_id").select((F.col("quality") == 1).alias("good"), "point")


def fit_quality_rules(docs: DataFrame, labels: DataFrame, clean_loss: float = 0.003) -> IsolationForest:
    """Count all documents labelled good in random trees and set the limit.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1.  The limit is the path length below
    which at most a share ``clean_loss`` of the good documents falls.  Without good
    documents nothing is ever rejected.
    """
    points = labelled_points(docs, labels).persist()
    try:
        return _fit(points, clean_loss)
    finally:
        points.unpersist()


def _fit(points: DataFrame, clean_loss: float) -> IsolationForest:
    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _points(batch)
                columns = [np.arange(FEATURES), found.min(axis=0), found.max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["feature", "low", "high"])

    ranges = points.mapInArrow(edges, "feature long, low double, high double")
    ranges = ranges.groupBy("feature").agg(F.min("low"), F.max("high")).orderBy("feature").collect()  # a row per feature
    low, high = np.array([row[1:] for row in ranges]).reshape(-1, 2).T if ranges else np.zeros((2, FEATURES))
    trees, good = random_trees(low, high), points.filter("good").select("point")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((TREES, 1 << DEPTH), np.int64)
        for batch in batches:
            for row, leaf in zip(counts, leaves(trees, _points(batch))):
                row += np.bincount(leaf, minlength=1 << DEPTH)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts.ravel()[filled])], ["leaf", "n"])

    counts = np.zeros((TREES, 1 << DEPTH), np.int64)
    for row in good.mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n")).collect():  # a row per leaf at most
        counts.flat[row[0]] = row[1]
    documents = int(counts[0].sum())
    if not documents:
        return trees
    forest = trees._replace(length=leaf_lengths(counts), documents=documents)

    def steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.floor(path_lengths(forest, _points(batch)) * LENGTH_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], ["step"])

    by_step = good.mapInArrow(steps, "step long").groupBy("step").count().orderBy("step").collect()  # some thousand rows
    upto = np.cumsum([row["count"] for row in by_step])
    first = int(np.searchsorted(upto, clean_loss * documents, side="right"))
    return forest._replace(limit=by_step[min(first, len(by_step) - 1)]["step"] / LENGTH_STEPS)


def fails_rules(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def passes(stats: dict[str, np.ndarray], lengths: np.ndarray, forest: IsolationForest) -> np.ndarray:
    return ~fails_rules(stats) & (lengths >= forest.limit)


def apply_quality_rules(docs: DataFrame, forest: IsolationForest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every whole text.

    Columns: ``doc_id``, those of ``STATISTICS``, ``base_failed`` (a fixed limit is
    broken), ``path_length`` and ``kept``.  Null and empty texts have no words and
    fail.  Ids may be null or repeat, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            stats, features = text_statistics(part.column(1))
            lengths = path_lengths(shared.value, features)
            verdict = [fails_rules(stats), lengths, passes(stats, lengths, shared.value)]
            columns = [part.column(0), *(pa.array(stats[name]) for name in STATISTICS), *map(pa.array, verdict)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *STATISTICS, "base_failed", "path_length", "kept"])

    kinds = ", ".join(f"{name} long" for name in STATISTICS)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, {kinds}, base_failed boolean, path_length double, kept boolean")


def keep_passing(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` passes the rules; null texts fail."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            stats, features = text_statistics(part.column("text"))
            yield part.filter(pa.array(passes(stats, path_lengths(shared.value, features), shared.value)))

    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    rows = docs.select("text", rest.alias("rest"))
    return rows.mapInArrow(run, rows.schema).select("text", "rest.*").select(*[f"`{name}`" for name in docs.columns])
