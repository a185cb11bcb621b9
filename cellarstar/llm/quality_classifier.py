"""Document quality by attention-based multiple-instance learning.

Only whole documents have labels, yet often a few passages make a document bad.
Every passage is encoded; a gated attention decides how much each one counts; the
weighted mean of the passages is classified.  All parts are learned together
from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.llm.arrow_text import sums_by_text, text_slices, words_of
from cellarstar.llm.sampling import labelled_sample

PASSAGE = 50  # words
HIDDEN, GATE = 24, 12

# Kinds of characters; pairs of neighbouring kinds show a text's form whatever its language.
_KIND = np.zeros(256, np.int64)
for _number, _bytes in enumerate([range(0x41, 0x5B), range(0x30, 0x3A), b" \t", b"\n\r\x0b\f", b".,", b"|", b"#*$%&<>", b"!?", b":;()[]{}=+_-/\\\"'~^@`"], 1):
    _KIND[list(_bytes)] = _number
KINDS = 10
FEATURES = KINDS * KINDS + 2


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (at least one)."""
    words = words_of(texts)
    n_words = np.diff(words.first)
    counts = np.maximum(-(-n_words // PASSAGE), 1)
    before = np.cumsum(counts) - counts
    inside = np.arange(len(words.hashes)) - words.first[words.text]
    passage = before[words.text] + inside // PASSAGE
    # A passage reaches to the first byte of the next one; white space before a text's first word belongs to it.
    opens = inside % PASSAGE == 0
    starts = words.starts[opens]
    starts = np.where(inside[opens] == 0, words.offsets[words.text[opens]], starts)
    bounds = np.repeat(words.offsets[:-1], counts)
    bounds[passage[opens]] = starts
    sizes = np.diff(np.append(bounds, len(words.data)))
    of_byte = np.repeat(np.arange(len(bounds)), sizes)
    kinds = _KIND[words.data]
    pairs = kinds[:-1] * KINDS + kinds[1:]
    same = of_byte[:-1] == of_byte[1:]
    histogram = np.bincount(of_byte[:-1][same] * KINDS * KINDS + pairs[same], minlength=len(bounds) * KINDS * KINDS)
    histogram = np.sqrt(histogram.reshape(len(bounds), -1) / np.maximum(sizes - 1, 1)[:, None])
    again = np.zeros(len(words.hashes), np.int64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    first_word = np.searchsorted(passage, np.arange(len(bounds) + 1))
    size = np.diff(first_word)
    extra = np.stack([sums_by_text(again, first_word) / np.maximum(size, 1), size / PASSAGE], axis=1)
    return np.hstack([histogram, extra]).astype(np.float32), counts


class QualityModel(NamedTuple):
    """Scaling of the features and the parameters by name."""

    mean: np.ndarray
    scale: np.ndarray
    parameters: dict[str, np.ndarray]


def forward(p: dict[str, np.ndarray], x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of documents whose passages stand one after another in ``x``, with all steps on the way."""
    first, doc = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    h = np.tanh(x @ p["encode"] + p["encode_bias"])
    t, s = np.tanh(h @ p["attend"]), 1 / (1 + np.exp(-(h @ p["gate"])))
    weight = (t * s) @ p["weigh"]
    weight = np.exp(weight - np.maximum.reduceat(weight, first)[doc])
    weight /= np.add.reduceat(weight, first)[doc]
    z = np.add.reduceat(h * weight[:, None], first, axis=0)
    score = 1 / (1 + np.exp(-np.clip(z @ p["classify"] + p["bias"], -30, 30)))
    return {"doc": doc, "h": h, "t": t, "s": s, "weight": weight, "z": z, "score": score}


def gradients(p: dict[str, np.ndarray], x: np.ndarray, counts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy."""
    f = forward(p, x, counts)
    doc, h, t, s, weight = f["doc"], f["h"], f["t"], f["s"], f["weight"]
    error = (f["score"] - label) / len(label)
    d_z = error[:, None] * p["classify"]
    toward = (h * d_z[doc]).sum(axis=1)
    d_weight = weight * (toward - np.add.reduceat(weight * toward, np.cumsum(counts) - counts)[doc])
    d_t, d_s = d_weight[:, None] * p["weigh"] * s * (1 - t * t), d_weight[:, None] * p["weigh"] * t * s * (1 - s)
    d_h = weight[:, None] * d_z[doc] + d_t @ p["attend"].T + d_s @ p["gate"].T
    d_x = d_h * (1 - h * h)
    return {
        "encode": x.T @ d_x,
        "encode_bias": d_x.sum(axis=0),
        "attend": h.T @ d_t,
        "gate": h.T @ d_s,
        "weigh": (t * s).T @ d_weight,
        "classify": f["z"].T @ error,
        "bias": error.sum(keepdims=True),
    }


def learn(x: np.ndarray, counts: np.ndarray, label: np.ndarray, epochs: int = 25, rate: float = 0.01, batch: int = 128) -> QualityModel:
    """Fit all parameters by Adam; deterministic for the same rows in the same order."""
    rng = np.random.default_rng(3)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.01
    x = (x - mean) / scale
    shapes = {"encode": (x.shape[1], HIDDEN), "attend": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "weigh": (GATE,), "classify": (HIDDEN,)}
    p = {k: rng.normal(0, 1 / np.sqrt(v[0]), v).astype(np.float32) for k, v in shapes.items()}
    p |= {"encode_bias": np.zeros(HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}
    slow, fast = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    first = np.cumsum(counts) - counts
    for epoch in range(epochs):
        order = rng.permutation(len(counts))
        for at in range(0, len(order), batch):
            docs, step = order[at : at + batch], step + 1
            rows = np.concatenate([np.arange(first[d], first[d] + counts[d]) for d in docs])
            for k, g in gradients(p, x[rows], counts[docs], label[docs]).items():
                g = g + 1e-4 * p[k]
                slow[k] = 0.9 * slow[k] + 0.1 * g
                fast[k] = 0.999 * fast[k] + 0.001 * g * g
                change = slow[k] / (1 - 0.9**step) / (np.sqrt(fast[k] / (1 - 0.999**step)) + 1e-8)
                p[k] = (p[k] - rate * (1 - epoch / epochs) * change).astype(np.float32)
    return QualityModel(mean, scale, p)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 6000) -> QualityModel:
    """Learn from about ``sample`` labelled documents (``labels``: ``doc_id`` and ``label``, 0 or 1).

    All their passages are used, since any of them may have earned the label.  Without labels,
    every document scores one half.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            x, counts = passage_features(part.column(1))
            rows = [passages.tobytes() for passages in np.split(x, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(rows, pa.binary())], ["doc_id", "label", "passages"])

    drawn = labelled_sample(docs, labels, label, sample).select(F.col("doc_id").cast("long"), "text", F.col("label").cast("double"))
    rows = drawn.mapInArrow(run, "doc_id long, label double, passages binary").collect()  # at most about ``sample`` rows
    if not rows:
        x, counts, known = np.zeros((1, FEATURES), np.float32), np.ones(1, np.int64), np.array([0.5])
    else:
        rows.sort(key=lambda r: (r["doc_id"], bytes(r["passages"])))
        each = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
        x, counts, known = np.vstack(each), np.array([len(e) for e in each]), np.array([r["label"] for r in rows])
    return learn(x, counts, known)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every whole text.

    Null and empty texts are one passage without words.  Ids may be null or repeat,
    and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scale, parameters = shared.value
        for part in text_slices(batches, "text"):
            x, counts = passage_features(part.column(1))
            score = forward(parameters, (x - mean) / scale, counts)["score"]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score.astype(np.float64))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
