"""Document quality from a linear model on n-gram indicators scaled by naive Bayes ratios.

Each document is the set of its hashed byte n-grams.  The log ratio of an
n-gram's frequency in good and in bad documents scales its indicator, and a
hinge-loss model is fitted to the scaled indicators by dual coordinate
descent.  A logistic curve, fitted on documents the linear model did not see,
turns the margin into a probability of good quality.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.labelled import held_out, training_rows

FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
NGRAM_BYTES = 4
MAX_TRAINING_ROWS = 5000
_PIECE = 1 << 20
# Documents are also grouped by the size of their n-gram set and how much of it is new text rather than repetition.
SIZE_STEPS, NOVELTY_STEPS = 12, 12
SHAPES = SIZE_STEPS * NOVELTY_STEPS


def ngram_features(text: bytes | None) -> np.ndarray:
    """The shape of a UTF-8 text, then its sorted distinct hashed n-grams of 1 to ``NGRAM_BYTES`` bytes.

    The shape numbers the text's size and its share of distinct n-grams, both in fixed steps.
    """
    present = np.zeros(FEATURES, np.bool_)
    data = text or b""
    for at in range(0, len(data), _PIECE):  # pieces overlap by an n-gram, so nothing is missed
        codes = np.frombuffer(data[at : at + _PIECE + NGRAM_BYTES - 1], np.uint8).astype(np.uint32)
        gram = codes
        for size in range(1, NGRAM_BYTES + 1):
            if size > 1:
                gram = (gram[:-1] << np.uint32(8)) | codes[size - 1 :]
            present[(gram * np.uint32(2654435761) + np.uint32(size * 97531)) >> np.uint32(32 - FEATURE_BITS)] = True
    grams = np.flatnonzero(present).astype(np.int32)
    size = min(int(len(data)).bit_length() // 2 + (len(data) >= 24) + (len(data) >= 96), SIZE_STEPS - 1)
    novelty = min(int(len(grams) / max(len(data), 1) * 4), NOVELTY_STEPS - 1)
    return np.append(np.int32(size * NOVELTY_STEPS + novelty), grams)


def pack_features(features: np.ndarray) -> bytes:
    """A shape and its n-grams in at most ``FEATURES / 8`` bytes and a few: a list, or one bit per n-gram if shorter."""
    shape, grams = features[:1], features[1:]
    if len(grams) * 4 < FEATURES // 8:
        return features.astype("<i4").tobytes()
    present = np.zeros(FEATURES, np.bool_)
    present[grams] = True
    return (-1 - shape).astype("<i4").tobytes() + np.packbits(present).tobytes()


def unpack_features(packed: bytes) -> np.ndarray:
    """The features that :func:`pack_features` was given."""
    shape = np.frombuffer(packed, "<i4", 1)
    if shape[0] >= 0:
        return np.frombuffer(packed, "<i4")
    return np.append(-1 - shape, np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=4))).astype(np.int32))


@dataclass(frozen=True)
class QualityModel:
    """Weights per hashed n-gram, a bias per text shape, and the logistic curve ``slope * margin + offset``."""

    weights: np.ndarray
    bias: np.ndarray
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        grams = features[1:]
        return float(self.weights[grams].sum()) / np.sqrt(max(len(grams), 1)) + float(self.bias[features[0]])

    def score(self, features: np.ndarray) -> float:
        """Probability of good quality, between 0 and 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def log_count_ratios(rows: list[bytes], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per n-gram: log of its smoothed share of good documents' n-grams over that of bad ones."""
    counts = np.full((2, FEATURES), smoothing)
    for packed, label in zip(rows, good):
        counts[int(label), unpack_features(packed)[1:]] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[bytes], scale: np.ndarray, signs: np.ndarray, cost: np.ndarray,
                            epochs: int = 12, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Minimises half the squared weights plus the cost-weighted hinge losses, one dual variable at a time.

    A row's input is ``scale`` at its n-grams divided by the root of their number, a constant 1 for the
    common bias and a 1 for the bias of its shape.  Rows stay packed and are opened one at a time, so memory
    does not follow the length of the texts.  Returns the weights already multiplied by ``scale``, and the
    bias of each shape.
    """
    weights, common, own, duals = np.zeros(FEATURES), 0.0, np.zeros(SHAPES), np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features = unpack_features(rows[i])
            shape, grams = int(features[0]), features[1:]
            inputs = (scale[grams] / np.sqrt(max(len(grams), 1))).astype(np.float32)
            slack = 1 - signs[i] * (float(weights[grams] @ inputs) + common + own[shape])
            new = min(max(duals[i] + slack / (float(inputs @ inputs) + 2), 0.0), cost[i])
            step = (new - duals[i]) * signs[i]
            if step:
                weights[grams] += step * inputs
                common += step
                own[shape] += step
                duals[i] = new
    return weights * scale, own + common


def fit_logistic(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton steps with a small ridge."""
    theta = np.array([1.0, 0.0])
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(inputs @ theta, -30, 30)))
        slope = inputs.T @ (p - good) + 1e-2 * (theta - [1.0, 0.0])
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        theta = theta - np.linalg.solve(curve, slope)
    return float(max(theta[0], 1e-3)), float(theta[1])


def fit_quality_model(rows: list[bytes], labels: np.ndarray) -> QualityModel:
    """The model of labelled, packed feature sets; with one class only, every document gets that class's share."""
    good = labels > 0
    if len(rows) < 8 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(rows) + 2)
        return QualityModel(np.zeros(FEATURES), np.zeros(SHAPES), 1.0, float(np.log(share / (1 - share))))
    kept_back = np.arange(len(rows)) % 4 == 0
    if len(set(good[kept_back])) < 2 or len(set(good[~kept_back])) < 2:
        kept_back = np.zeros(len(rows), bool)
    fitted = np.flatnonzero(~kept_back)
    train, y = [rows[i] for i in fitted], good[fitted]
    cost = np.ones(len(y))
    weights, bias = dual_coordinate_descent(train, log_count_ratios(train, y), np.where(y, 1.0, -1.0), cost)
    model = QualityModel(weights, bias, 1.0, 0.0)
    checked = np.flatnonzero(kept_back) if kept_back.any() else fitted
    margins = np.array([model.margin(unpack_features(rows[i])) for i in checked])
    return QualityModel(weights, bias, *fit_logistic(margins, good[checked].astype(float)))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fits on at most ``max_rows`` labelled documents outside the held-out fold (``labels.quality``: 1 good, 0 bad).

    Spark's driver receives at most 16 KB per document, whatever the length of its text.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [pack_features(ngram_features(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary()), batch.column(2)], names=["doc_id", "features", "label"]
            )

    rows = training_rows(docs, labels, "quality", max_rows).select("doc_id", "text", "label")
    sample = sorted(rows.mapInArrow(features, "doc_id long, features binary, label int").collect(),
                    key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id))
    return fit_quality_model([bytes(r.features) for r in sample], np.array([r.label for r in sample], np.int64))


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, all columns kept, with a ``quality_score`` from the text alone (a null text counts as empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one weight per hashed n-gram
    place = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            texts = batch.column(place).cast(pa.binary())
            scores = np.array([fitted.score(ngram_features(t.as_py())) for t in texts], np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    schema = docs.limit(0).schema.add("quality_score", "double")
    return docs.mapInArrow(scored, schema)


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; ``predicted`` is 1 when the score reaches ``threshold``.

    An empty or null text has a score like any other.  Repeated rows and null ids each return a row; an empty
    table returns none; other columns are ignored.
    """
    return with_quality_score(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )
