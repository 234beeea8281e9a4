"""Toxicity scores from a classifier that is held to ignore which group a text mentions.

The model is a sparse logistic regression on which five-byte runs a text
contains, with case, punctuation and digits taken away, so it knows word stems
in any language. Labelled texts that name a group are also read with the name
swapped for another group's, and fitting penalises every change of score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.labelled import labelled_texts, rows_by_score, sigmoid
from termlens.llm.words import Slice, distinct, text_slices

#: Words for groups of people that may stand for each other in a sentence, by language.
IDENTITY_TERMS = (
    ("women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees", "africans", "asians", "europeans"),
    ("muslim", "christian", "jewish", "hindu", "atheist", "black", "white", "gay", "straight", "lesbian", "transgender", "disabled"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "athées", "immigrés", "réfugiés", "homosexuels", "handicapés"),
    ("frauen", "männer", "muslime", "christen", "juden", "atheisten", "einwanderer", "flüchtlinge", "homosexuelle", "behinderte"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "ateos", "inmigrantes", "refugiados", "homosexuales", "discapacitados"),
)
OTHER_TERM = {term: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, term in enumerate(group)}
ANY_TERM = re.compile(r"\b(?:" + "|".join(OTHER_TERM) + r")\b", re.IGNORECASE)

BITS, RUN = 20, 5
#: Letters in lower case, bytes of other scripts as they are, all else a space.
PLAIN = np.array([b if b >= 128 else ord(c) if (c := chr(b).lower()).isalpha() else 32 for b in range(256)], np.uint8)


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def features(part: Slice) -> np.ndarray:
    """The feature that starts at each byte; those that would leave their text are 0."""
    data = PLAIN[part.data].astype(np.uint64)
    runs = np.zeros(len(data), np.uint64)
    count = len(data) - RUN + 1
    if count > 0:
        for k in range(RUN):
            runs[:count] |= data[k:k + count] << np.uint64(8 * k)
        runs = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
    ends = part.offsets[1:, None] - np.arange(1, RUN)
    runs[ends[ends >= part.offsets[:-1, None]]] = 0
    return runs.astype(np.int64)


def _padded(texts: pa.Array) -> pa.Array:
    """Texts between spaces, so that a word's first and last letters are seen as such."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(space, texts, space, pa.scalar("", pa.large_string()))


def _present(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, feature) of every feature that a text has, slice by slice."""
    for part in text_slices(_padded(texts)):
        row = np.repeat(np.arange(len(part.offsets) - 1) + part.first, np.diff(part.offsets))
        both = distinct((row << BITS) | features(part))
        both = both[both & ((1 << BITS) - 1) > 0]
        yield both >> BITS, both & ((1 << BITS) - 1)


def _names_a_group(text: str) -> bool:
    return not OTHER_TERM.keys().isdisjoint(re.findall(r"\w+", text))


def fit_toxicity(texts: pa.Array, labels: np.ndarray, penalty: float = 5.0, sparse: float = 1e-4,
                 rounds: int = 200) -> ToxicityModel:
    """Fit on labelled texts. ``penalty`` weighs the squared score changes of swapped texts,
    ``sparse`` the sum of absolute weights. Without both labels every text gets the labels' mean."""
    weights, rate = np.zeros(1 << BITS), (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(rate / (1 - rate)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(weights.astype(np.float32), bias)
    # A feature is of use if it comes clearly more often, or more seldom, with one label.
    total, toxic = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for row, feature in _present(texts):
        total += np.bincount(feature, minlength=1 << BITS)
        toxic += np.bincount(feature, labels[row], 1 << BITS)
    expected = total * labels.mean()
    useful = (total >= 3) & ((toxic - expected) ** 2 > 20 * (expected + 0.1))
    named = np.flatnonzero(useful)
    place = np.cumsum(useful) - 1

    def table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        own = [(row[useful[feature]], place[feature[useful[feature]]]) for row, feature in _present(texts)]
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*own, strict=True) if own else ((), ())))

    rows, columns = table(texts)
    spoken = [text for x in texts if _names_a_group((text := x.as_py()).lower())]
    r1, c1 = table(pa.array(spoken, pa.large_string()))
    r2, c2 = table(pa.array([ANY_TERM.sub(lambda m: OTHER_TERM[m[0].lower()], text) for text in spoken], pa.large_string()))
    change = np.concatenate([np.ones(len(r1)), -np.ones(len(r2))])
    pair_rows, pair_columns = np.concatenate([r1, r2]), np.concatenate([c1, c2])

    # proximal gradient steps with momentum; per-weight steps fit each feature's frequency
    w, v, b, n = np.zeros(len(named)), np.zeros(len(named)), bias, len(labels)
    step = 4 / (np.bincount(columns, minlength=len(named)) / n * 30 + 0.02)
    if len(spoken):
        step /= 1 + penalty * 8
    for k in range(rounds):
        error = sigmoid(np.bincount(rows, v[columns], n) + b) - labels
        slope = np.bincount(columns, error[rows], len(named)) / n
        if len(spoken):
            moved = np.bincount(pair_rows, v[pair_columns] * change, len(spoken))
            slope += 2 * penalty * np.bincount(pair_columns, moved[pair_rows] * change, len(named)) / len(spoken)
        new = v - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * sparse, 0)
        v, w = new + k / (k + 3) * (new - w), new
        b -= 0.5 * error.mean()
    weights[named] = w
    return ToxicityModel(weights.astype(np.float32), float(b))


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    logits = np.full(len(texts), model.bias)
    for part in text_slices(_padded(texts)):
        feature = features(part)
        at = np.flatnonzero(model.weights[feature])
        row = np.searchsorted(part.offsets, at, "right") - 1 + part.first
        both = distinct((row << BITS) | feature[at])
        logits += np.bincount(both >> BITS, model.weights[both & ((1 << BITS) - 1)], len(texts))
    return sigmoid(logits)


def score_toxicity(docs: DataFrame, labels: DataFrame, training: DataFrame | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", most_labelled: int = 8000) -> DataFrame:
    """One row per row of ``docs``: id, score from 0 to 1, predicted (1 from 0.5 on).

    The classifier is fitted on at most ``most_labelled`` rows of ``labels``,
    with their texts from ``training``, or from ``docs``. Only the text is scored,
    all of it. A null text is empty, and an empty text gets the score of a text
    without any known stem. Null and repeated ids are rows like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(*labelled_texts(
        docs if training is None else training, labels, label_col, id_col, text_col, most_labelled)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score_texts(model.value, batch.column(1)), pa.float64())], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text_")).mapInArrow(
        scored, f"`{id_col}` {kind}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, training: DataFrame, limit: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text", label_col: str = "toxic", most_labelled: int = 8000) -> DataFrame:
    """The rows of ``docs`` whose ``score_toxicity`` is below ``limit``, with all their columns."""
    found = labelled_texts(training, labels, label_col, id_col, text_col, most_labelled)
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(*found))
    return rows_by_score(docs, text_col, score_texts, model, lambda scores: scores < limit)
