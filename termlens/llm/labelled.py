"""Labelled texts for fitting a classifier on the Spark driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a classifier filters at once.
STEP = 1000


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                   most: int = 8000) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``most`` labelled rows, the same ones for the same rows.

    Rows whose label is neither 0 nor 1, or whose text is null, are left out.
    """
    chosen = (labels.select(F.col(id_col).alias("id_"), F.col(label_col).cast("int").alias("label_"))
              .where("label_ in (0, 1) and id_ is not null").orderBy(F.xxhash64("id_"), "id_", "label_").limit(most))
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
             .join(F.broadcast(chosen), F.col("id") == F.col("id_"))  # at most ``most`` rows of two numbers
             .select("id", "text", "label_").toArrow())
    found = found.take(pa.array(np.argsort(found.column("id").to_numpy(), kind="stable")))
    texts = pa.concat_arrays([pa.array([], pa.large_string()), *(x.cast(pa.large_string()) for x in found.column("text").chunks)])
    return texts, found.column("label_").to_numpy().astype(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def rows_by_score(docs: DataFrame, text_col: str, score: Callable[[object, pa.Array], np.ndarray], model: Broadcast,
                  wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The whole rows whose text has a wanted score, told in the pass that reads them."""
    at = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), STEP):  # whole rows are copied step by step
                part = batch.slice(start, STEP)
                yield part.filter(pa.array(wanted(score(model.value, part.column(at))), pa.bool_()))

    plain = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))  # any name may follow, also one with a dot
    return plain.mapInArrow(kept, plain.schema).toDF(*docs.columns)
