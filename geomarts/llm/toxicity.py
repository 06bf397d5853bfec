"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is a bag of sentences.  A sentence's probability of being toxic is
logistic in its words; a document is toxic unless every sentence is clean, so
the sentence probabilities combine by noisy-or.  The word weights are fitted
to the document labels through that combination, which also tells which
sentences are to blame.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.labelled import held_out, training_rows
from geomarts.runtime import Scratch

MAX_TRAINING_ROWS = 8000
MAX_TRAINING_SENTENCES = 250  # of one document, counting only those that differ in their telling words
COUNTED_FEATURES = 500_000
STEM_BYTES = (4, 5, 6, 7, 8)
REMEMBERED_WORDS = 200_000


def _letters() -> bytes:
    """Byte table: lower-cases ASCII letters, ends sentences with a line feed, blanks all other signs."""
    table = bytearray(b" " * 256)
    for code in (*range(48, 58), *range(97, 123), *range(128, 256)):
        table[code] = code
    for code in range(65, 91):
        table[code] = code + 32
    for code in b".!?\n":
        table[code] = 10
    return bytes(table)


LETTERS = _letters()


def sentences(text: bytes | None) -> list[bytes]:
    """Sentences of a UTF-8 text as space-separated lower-case words; lengths add up to the text's."""
    return (text or b"").translate(LETTERS).split(b"\n")


def word_features(word: bytes) -> tuple[bytes, ...]:
    """The word and its stems, so inflected forms share evidence."""
    return (word + b"$", *(word[:n] for n in STEM_BYTES if len(word) >= n))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the word features with evidence, and the bias of a sentence that has any."""

    weights: dict[bytes, float]
    bias: float

    def word(self, word: bytes) -> float:
        """The summed weight of the word's features, 0 without evidence."""
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


class _Remembered(dict):
    """Word weights looked up once; forgets all when full, so memory stays bounded."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = weight = self.model.word(word)
        return weight


def sentence_scores(text: bytes | None, weight_of: _Remembered) -> list[tuple[int, int, float]]:
    """``start, end, probability`` (byte offsets) of each sentence with evidence."""
    found, at = [], 0
    for sentence in sentences(text):
        total = sum(map(weight_of.__getitem__, sentence.split()))
        if total > 0:
            found.append((at, at + len(sentence), float(1 / (1 + np.exp(-min(total + weight_of.model.bias, 30))))))
        at += len(sentence) + 1
    return found


def noisy_or(probabilities: list[float]) -> float:
    """The probability that at least one of independent events happens."""
    return float(-np.expm1(np.log1p(-np.minimum(probabilities, 1 - 1e-12)).sum())) if probabilities else 0.0


def text_features(text: bytes | None) -> set[bytes]:
    """All word features of a text."""
    return {f for word in {w for s in sentences(text) for w in s.split()} for f in word_features(word)}


def is_telling(toxic: Column | int, clean: Column | int, toxic_docs: int, clean_docs: int,
               least: int = 4, ratio: float = 6.0) -> Column | bool:
    """Whether a feature is in at least ``least`` toxic documents and ``ratio`` times as frequent there as in clean ones."""
    return (toxic >= least) & (toxic / max(toxic_docs, 1) >= ratio * (clean + 0.5) / max(clean_docs, 1))


def evidence(text: bytes | None, index: dict[bytes, int]) -> list[tuple[int, ...]]:
    """The telling features of each sentence that has any: every different set once, with its number of sentences in front.

    Of more than ``MAX_TRAINING_SENTENCES`` sets those with the smallest CRC-32 are taken, a random sample.
    """
    found = Counter(
        tuple(sorted({index[f] for w in s.split() for f in word_features(w) if f in index})) for s in sentences(text)
    )
    found.pop((), None)
    chosen = sorted(found, key=lambda hits: (zlib.crc32(repr(hits).encode()), hits))[:MAX_TRAINING_SENTENCES]
    return [(found[hits], *hits) for hits in chosen]


def fit_toxicity_model(names: list[bytes], bags: list[list[tuple[int, ...]]], labels: np.ndarray, steps: int = 300,
                       rate: float = 0.3, ridge: float = 1e-3) -> ToxicityModel:
    """Fits word weights to document labels through the noisy-or of sentence probabilities.

    ``bags`` holds the :func:`evidence` of each document, by places in ``names``.  Full-batch gradient descent
    with per-weight step sizes on the log loss.  Weights stay at or above zero: words give evidence of
    toxicity, never against it.
    """
    toxic = labels > 0
    sizes = [len(hits) - 1 for bag in bags for hits in bag]
    if not sizes:
        return ToxicityModel({}, 0.0)
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    column = np.fromiter((k for bag in bags for hits in bag for k in hits[1:]), np.int32, len(row))
    times = np.fromiter((hits[0] for bag in bags for hits in bag), np.float64, len(sizes))
    owner = np.repeat(np.arange(len(bags), dtype=np.int32), [len(bag) for bag in bags])
    weights, bias = np.full(len(names), 1.0), -1.0
    squares, bias_square = np.full(len(names), 1e-8), 1e-8
    missed = 1e-3  # chance that a document is labelled toxic for another reason; keeps the loss finite
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], len(owner)) + bias, -30, 30)))
        clean = np.exp(np.bincount(owner, times * np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags))) * (1 - missed)
        # The loss falls by p * clean / (1 - clean) per unit of a toxic document's sentence, and rises by p of a clean one's.
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)[owner] * p * times
        slope = np.bincount(column, pull[row], len(names)) / len(bags) + ridge * weights / len(names)
        squares += slope**2
        weights = np.maximum(weights - rate * slope / np.sqrt(squares), 0)
        slope = pull.sum() / len(bags)
        bias_square += slope**2
        bias -= rate * slope / np.sqrt(bias_square)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if w > 1e-3}, float(bias))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word feature, toxic and clean, added up within the task while they fit in memory."""
    seen: tuple[Counter[bytes], Counter[bytes]] = (Counter(), Counter())

    def counted() -> pa.RecordBatch:
        names = sorted(seen[0].keys() | seen[1].keys())
        columns = [pa.array(names, pa.binary()), *(pa.array([seen[k][f] for f in names], pa.int64()) for k in (1, 0))]
        return pa.RecordBatch.from_arrays(columns, names=["feature", "toxic", "clean"])

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            seen[int(label > 0)].update(text_features(text.as_py()))
            if len(seen[0]) + len(seen[1]) > COUNTED_FEATURES:
                yield counted()
                seen[0].clear()
                seen[1].clear()
    yield counted()


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fits on at most ``max_rows`` labelled documents outside the held-out fold (``labels.toxic``: 1 toxic, 0 clean).

    Executors count the words of the sample and find its telling sentences.  Spark's driver receives the telling
    words and at most ``MAX_TRAINING_SENTENCES`` short lists of numbers per document, never texts.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.keep(training_rows(docs, labels, "toxic", max_rows).select("doc_id", "text", "label"))
        toxic_docs, all_docs = sample.agg(F.count_if(F.col("label") > 0), F.count("*")).first()
        counts = sample.select("text", "label").mapInArrow(_feature_counts, "feature binary, toxic long, clean long")
        counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        telling = counts.where(is_telling(F.col("toxic"), F.col("clean"), toxic_docs, all_docs - toxic_docs))
        names = sorted(bytes(r.feature) for r in telling.select("feature").collect())
        shared = docs.sparkSession.sparkContext.broadcast({f: k for k, f in enumerate(names)})

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bags = pa.array([evidence(t.as_py(), shared.value) for t in batch.column(1)], pa.list_(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays([batch.column(0), bags, batch.column(2)], names=["doc_id", "bag", "label"])

        rows = sorted(sample.mapInArrow(found, "doc_id long, bag array<array<int>>, label int").collect(),
                      key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id))
    return fit_toxicity_model(names, [r.bag for r in rows], np.array([r.label for r in rows], np.int64))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted, offending`` of every document, from its text alone.

    ``offending`` lists the sentences whose own probability reaches ``threshold``, as byte offsets
    into the UTF-8 text.  An empty or null text scores 0.  Repeated rows and null ids each return a row; an
    empty table returns none; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the words of the training rows
    spans = "array<struct<start:long,end:long,score:double>>"
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of = _Remembered(shared.value)
        for batch in batches:
            scores, offending = [], []
            for text in batch.column(1):
                found = sentence_scores(text.as_py(), weight_of)
                scores.append(noisy_or([p for _, _, p in found]))
                offending.append([{"start": a, "end": b, "score": p} for a, b, p in found if p >= threshold])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(offending, span_type)],
                names=["doc_id", "score", "offending"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scored, f"doc_id long, score double, offending {spans}").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "offending",
    )
