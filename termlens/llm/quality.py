"""Text quality from random-indexing word vectors and a small neural network.

Each word has a fixed random index vector, and its word vector is the sum of the
index vectors of its neighbours in labelled texts. A document is the mean of its
words' vectors, and the mean of their index vectors tells how much it repeats
itself. The network's probabilities are calibrated by one temperature,
fitted on texts that training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.labelled import labelled_texts, rows_by_score, sigmoid
from termlens.llm.words import IS_SPACE, Slice, hash_runs, runs_of, text_slices

WORDS, SIZE, REACH, HIDDEN = 1 << 16, 32, 2, 24
INPUTS = SIZE + 3
#: Bytes of words; runs of other marks are words of their own.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class QualityModel(NamedTuple):
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _words(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word's vector, and each text's first word."""
    letters, marks = runs_of(IN_WORD[part.data], part.offsets), runs_of(~IN_WORD[part.data] & ~IS_SPACE[part.data], part.offsets)
    starts, ends = np.concatenate([letters[0], marks[0]]), np.concatenate([letters[1], marks[1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    return (hash_runs(part.data, starts, ends) % np.uint64(WORDS)).astype(np.int64), np.searchsorted(starts, part.offsets)


def word_vectors(texts: pa.Array) -> np.ndarray:
    """A column for each word: its unit vector, and below it its index vector.

    A word that the texts don't have is represented by its index vector alone.
    """
    index = np.random.default_rng(5).choice([-1, 0, 0, 0, 0, 0, 0, 1], (SIZE, WORDS)).astype(np.float32)
    near = np.zeros((SIZE, WORDS))
    for part in text_slices(texts):
        words, first = _words(part)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        same = [(text[k:] == text[:-k]).astype(np.float32) for k in range(1, REACH + 1)]
        for own, mine in zip(near, index, strict=True):
            value = mine[words]
            around = np.zeros(len(words), np.float32)
            for k in range(1, REACH + 1):
                around[k:] += value[:-k] * same[k - 1]
                around[:-k] += value[k:] * same[k - 1]
            own += np.bincount(words, around, WORDS)
    known = np.abs(near).sum(0) > 0
    if known.any():
        near[:, known] -= near[:, known].mean(1, keepdims=True)
    return np.concatenate([_unit(np.where(known, near, index).T).T, _unit(index.T).T]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def pooled(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Per text: the direction of its mean word vector, how far contexts and words agree, and its length."""
    out = np.zeros((len(texts), INPUTS))
    for part in text_slices(texts):
        words, first = _words(part)
        count = np.diff(first)
        full = np.flatnonzero(count)
        if len(full):
            mean = np.stack([np.add.reduceat(v[words], first[full]) for v in vectors], 1) / count[full, None]
            agree = [np.log(np.linalg.norm(half, axis=1) + 1e-3) for half in (mean[:, :SIZE], mean[:, SIZE:])]
            out[part.first + full] = np.column_stack([_unit(mean[:, :SIZE]), *agree, np.log(count[full])])
    return out


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def fit_quality(texts: pa.Array, labels: np.ndarray, steps: int = 7000) -> QualityModel:
    """Fit on labelled texts. Without both labels every text gets the labels' mean."""
    vectors, rng = word_vectors(texts), np.random.default_rng(3)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    layers = [rng.normal(0, 0.3, (INPUTS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(rate / (1 - rate)))]
    x = pooled(vectors, texts)
    centre, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(INPUTS), np.ones(INPUTS))
    if len(set(labels.tolist())) < 2:
        return QualityModel(vectors, centre, spread, tuple(layers), 1.0)
    x = (x - centre) / spread
    order = rng.permutation(len(x))
    left_out, own = order[:len(x) // 5], order[len(x) // 5:]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        batch = rng.choice(own, min(64, len(own)), replace=False, shuffle=False)
        inputs = x[batch]
        inputs[rng.random(len(batch)) < 0.5, :SIZE] = 0  # what a text is about must not hide how it is written
        hidden, logit = _forward(layers, inputs)
        error = (sigmoid(logit) - labels[batch]) / len(batch)
        back = error[:, None] * layers[2] * (1 - hidden ** 2)
        slopes = [inputs.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            layers[k] = layers[k] - 0.004 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    logit, truth = _forward(layers, x[left_out])[1], labels[left_out]
    choices = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, -np.where(truth > 0, logit, -logit) / t).mean() for t in choices] if len(truth) else [0]
    return QualityModel(vectors, centre, spread, tuple(layers), float(choices[int(np.argmin(loss))]) if len(truth) else 1.0)


def score_texts(model: QualityModel, texts: pa.Array) -> np.ndarray:
    x = (pooled(model.vectors, texts) - model.centre) / model.spread
    return sigmoid(_forward(model.layers, x)[1] / model.temperature)


def score_quality(docs: DataFrame, labels: DataFrame, training: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", most_labelled: int = 8000) -> DataFrame:
    """One row per row of ``docs``: id, score from 0 to 1, predicted (1 from 0.5 on).

    The classifier is fitted on at most ``most_labelled`` rows of ``labels``,
    with their texts from ``training``, or from ``docs``. Only the text is scored,
    all of it. A null text is empty, and empty texts all get one score. Null and
    repeated ids are rows like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(*labelled_texts(
        docs if training is None else training, labels, label_col, id_col, text_col, most_labelled)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score_texts(model.value, batch.column(1)), pa.float64())], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text_")).mapInArrow(
        scored, f"`{id_col}` {kind}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, training: DataFrame, limit: float = 0.5, id_col: str = "doc_id",
              text_col: str = "text", label_col: str = "quality", most_labelled: int = 8000) -> DataFrame:
    """The rows of ``docs`` whose ``score_quality`` is not below ``limit``, with all their columns."""
    found = labelled_texts(training, labels, label_col, id_col, text_col, most_labelled)
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(*found))
    return rows_by_score(docs, text_col, score_texts, model, lambda scores: scores >= limit)
