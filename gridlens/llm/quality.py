"""Text quality from hashed word n-grams: logistic regression trained one text at a time.

Words are runs of letters and digits or runs of other visible characters, so that marks
glued to words count by themselves. A text's features are the hashes of its
words and word pairs, valued by the root of their share. Immediate repetitions of any word
share one feature. Training follows the regularised leader
(FTRL-proximal): each weight is worked out from its summed gradients when it is needed,
and weights that were never useful stay exactly 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlens.llm.texts import WORD, add_columns, held_out, runs, slices, windows, word_hashes

BITS = 20

#: White space 0, letters and digits and all non-ASCII 1, other visible ASCII characters 2.
_KINDS = WORD * 2
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The feature numbers of each text, and their values: the roots of their shares."""
    starts, ends, words = runs(data, bounds, _KINDS)
    single = word_hashes(data, starts, ends)
    pair = windows(single, 2)
    shift = np.uint64(64 - BITS)
    single, pair = (single >> shift).astype(np.uint32), (pair >> shift).astype(np.uint32)
    # Whatever the word, one right after itself is the same feature, and so is one at its second place after.
    pair[single[1:] == single[:-1]] = 0
    again = np.where(single[2:] == single[:-2], np.uint32(1), single[2:])
    for a, b in zip(words[:-1], words[1:], strict=True):
        at, times = np.unique(np.concatenate([single[a:b], pair[a : max(b - 1, a)], again[a : max(b - 2, a)]]), return_counts=True)
        yield at, np.sqrt(times / max(times.sum(), 1))


class Leader:
    """Follow-the-regularised-leader state for one logistic regression."""

    def __init__(self, rate: float = 2.0, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.pull = np.zeros((1 << BITS) + 1)  # the last place is the bias
        self.seen = np.zeros((1 << BITS) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.pull[at]
        size = (self.smooth + np.sqrt(self.seen[at])) / self.rate + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / size)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        at, value = np.append(at, 1 << BITS), np.append(value, 1.0)
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ value, -30, 30))) - label) * value
        seen = self.seen[at]
        self.pull[at] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / self.rate * weights
        self.seen[at] = seen + gradient**2


def learn_quality(docs: DataFrame, labels: DataFrame, most_texts: int = 8000, least_steps: int = 30_000) -> QualityModel:
    """Fit the model on documents (doc_id, text) with labels (doc_id, quality).

    It uses at most ``most_texts`` labelled documents, those with the smallest key hashes, and goes
    over them until it has made ``least_steps`` steps.
    Labels that are null count for nothing. Without any, every text scores 0.5.
    """
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most_texts)
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            for rows, data, bounds in slices(batch, "text"):
                texts += zip(features(data, bounds), rows.column("quality").to_pylist(), rows.column("doc_id").to_pylist(), strict=True)
        texts.sort(key=lambda x: (x[2] * 0x9E3779B97F4A7C15 % (1 << 64), x[2]))
        leader = Leader()
        for _ in range(-(-least_steps // len(texts)) if texts else 0):
            for (at, value), label, _ in texts:
                leader.learn(at, value, int(label > 0))
        weights = leader.weights()
        at = np.flatnonzero(weights[:-1]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights[-1]]), pa.array([at.tobytes()]), pa.array([weights[at].astype(np.float32).tobytes()])],
            ["bias", "at", "weights"],
        )

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    weights, bias = np.zeros(1 << BITS, np.float32), 0.0
    for row in rows.repartition(1).mapInArrow(train, "bias double, at binary, weights binary").collect():
        bias = row.bias
        weights[np.frombuffer(row.at, np.int32)] = np.frombuffer(row.weights, np.float32)
    return QualityModel(bias, weights)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.7, keep_text: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score reaches ``least``); the text is dropped unless ``keep_text`` is set.

    A text without words, or a null one, gets the score of the model's bias alone.
    """

    def score(data, bounds):
        total = np.array([model.weights[at] @ value for at, value in features(data, bounds)])
        value = 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))
        return [value, (value >= least).astype(np.int32)]

    return add_columns(docs, text, "score double, predicted int", score, keep_text=keep_text)


def quality_by_fold(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model of the training folds' labels: doc_id, held_out, score, predicted."""
    out = F.coalesce(held_out(F.col("doc_id"), 4, 2), F.lit(False))
    model = learn_quality(docs, labels.where(~out))
    return score_quality(docs.select("doc_id", out.alias("held_out"), "text"), model)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Score the quality of every document, learning from three quarters of the labels."""
    return quality_by_fold(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels")))
