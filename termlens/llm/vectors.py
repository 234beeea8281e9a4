"""Vector tables: usable rows once each, and pairs of blocks for comparing them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector): one row per id whose vector has components, none of them null or not finite.

    Of an id with several vectors the smallest counts. Components stay float if
    they are, else they become double.
    """
    vector = F.col(vector_col)
    if table.schema[vector_col].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & whole)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def block_of(id_col: str, blocks: int | Column) -> Column:
    """The block, from 0, that a row falls in by its id."""
    return F.pmod(F.xxhash64(id_col), F.lit(blocks) if isinstance(blocks, int) else blocks).cast("int")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
