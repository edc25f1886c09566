"""Document quality by a factorisation machine over hashed words and text structure.

The machine scores a document as ``bias + sum(w_i x_i) + sum_{i<j} <v_i, v_j> x_i x_j``.
The pairwise term is taken as half of "square of sums minus sum of squares", so
scoring is linear in the number of features.  ``x`` holds counts of hashed words
(scaled to unit length), shares of character kinds and repeated words, and the
declared length of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.word_hashes import SPACE_SEPARATED, split_words

WORD_BUCKETS = 1024
STRUCTURE = 13
_KINDS = np.zeros(256, np.uint8)  # 0: letters beyond ASCII
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                b"0123456789", b" \t\r\v\f", b"\n", b".,;:'\"()-?"), 1):
    _KINDS[list(_chars)] = _kind
_KINDS[[b for b in range(128) if not _KINDS[b]]] = 7  # remaining symbols


@dataclass(frozen=True)
class QualityModel:
    """Weights of the machine; ``factors`` has one row for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors ** 2)
        return self.bias + x @ self.weights + 0.5 * pairs.sum(axis=1)


def features(texts: pa.Array, lengths: pa.Array) -> np.ndarray:
    """One row of features for each whole text; null and empty texts have zero counts."""
    out = np.zeros((len(texts), WORD_BUCKETS + STRUCTURE), np.float32)
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    declared = np.nan_to_num(np.asarray(lengths.cast(pa.float64()).fill_null(0)))
    for words in split_words(texts, SPACE_SEPARATED):
        rows, span = words.rows, slice(words.first_row, words.first_row + words.rows)
        row = words.row_of_word()
        cells = row * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        counts = np.bincount(cells, minlength=rows * WORD_BUCKETS).reshape(rows, WORD_BUCKETS)
        size = np.sqrt((counts.astype(np.float64) ** 2).sum(axis=1, keepdims=True))
        out[span, :WORD_BUCKETS] = counts / np.maximum(size, 1)

        kinds = _KINDS[np.frombuffer(b"\0".join(raw[span]) + b"\0", np.uint8)]
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in raw[span]])[:-1]])
        n_bytes = np.maximum([len(t) for t in raw[span]], 1)
        n_words = np.maximum(np.diff(words.bounds), 1)
        repeats = np.zeros(len(row), bool)
        repeats[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
        stats = out[span, WORD_BUCKETS:]
        for kind in range(8):
            stats[:, kind] = np.add.reduceat(kinds == kind, begins, dtype=np.int64) / n_bytes
        stats[:, 7] -= 1 / n_bytes  # the separator behind each text
        stats[:, 8] = np.bincount(row[repeats], minlength=rows) / n_words
        stats[:, 9] = np.sqrt(size[:, 0] / n_words)
        stats[:, 10] = np.log1p(np.diff(words.bounds)) / 10
        stats[:, 11] = n_bytes / n_words / 20
        stats[:, 12] = np.log1p(np.maximum(declared[span], 0)) / 10
    return np.clip(out, -5, 5)


def fit(x: np.ndarray, y: np.ndarray, rank: int = 6, passes: int = 40, seed: int = 11) -> QualityModel:
    """Minimise logistic loss by Adam over shuffled mini-batches.

    Without rows, or with rows of one label only, every score is that label's
    smoothed share (one half without rows).
    """
    rng = np.random.default_rng(seed)
    share = (y.sum() + 0.5) / (len(y) + 1)
    theta = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]),
             rng.normal(0, 0.05, (x.shape[1], rank))]
    if len(np.unique(y)) < 2:
        return QualityModel(float(theta[0][0]), theta[1], np.zeros_like(theta[2]))
    first = [np.zeros_like(t) for t in theta]
    second = [np.zeros_like(t) for t in theta]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(y))
        for begin in range(0, len(y), 256):
            step += 1
            xb, yb = x[order[begin:begin + 256]].astype(np.float64), y[order[begin:begin + 256]]
            sums, squares = xb @ theta[2], xb * xb
            logit = theta[0][0] + xb @ theta[1] + 0.5 * (sums ** 2 - squares @ theta[2] ** 2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - yb) / len(yb)
            slopes = [np.array([error.sum()]), xb.T @ error + 1e-5 * theta[1],
                      xb.T @ (error[:, None] * sums) - theta[2] * (squares.T @ error)[:, None] + 1e-5 * theta[2]]
            for t, g, m, v in zip(theta, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                t -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(float(theta[0][0]), theta[1], theta[2])


def train_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from at most ``sample_rows`` labelled documents.

    The sample is the rows with the smallest hashed ids, so it repeats exactly.
    Rows without an id, a label or a document are not used.
    """
    sample = (labels.select("doc_id", F.col("quality").cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))

    @F.arrow_udf("binary")
    def packed(text: pa.Array, n_chars: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in features(text, n_chars)], pa.binary())

    # The sample has a fixed size bound, so it is broadcast to the texts.
    rows = (documents.select("doc_id", "text", "n_chars").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "label", packed("text", "n_chars").alias("x"))
            .toArrow().sort_by([("doc_id", "ascending"), ("x", "ascending")]))
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, WORD_BUCKETS + STRUCTURE)
    return fit(x, np.asarray(rows["label"], np.float64))


def quality_score(model: QualityModel, text: Column | str = "text", n_chars: Column | str = "n_chars") -> Column:
    """Probability, 0 to 1, that a document is of good quality.

    Null and empty texts are scored from their structure like any other.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array, n_chars: pa.Array) -> pa.Array:
        parts = []
        for begin in range(0, len(text), 1024):  # bounds the dense feature rows in memory
            x = features(text.slice(begin, 1024), n_chars.slice(begin, 1024))
            parts.append(1 / (1 + np.exp(-np.clip(model.logits(x), -30, 30))))
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text, n_chars)
