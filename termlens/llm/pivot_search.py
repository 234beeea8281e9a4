"""Exact top-k inner products through a table of pivot distances.

For vectors a and b and any pivot p, | |a-p| - |b-p| | is at most |a-b|, so the
largest such difference over many pivots bounds the inner product
(|a|^2 + |b|^2 - |a-b|^2) / 2 from above. Rows near the same pivots form cells,
and one bound holds for a whole cell. Cells are evaluated in the order of their
bounds, each for many queries in one matrix product, until no bound left reaches
a query's k-th best score.
"""

from __future__ import annotations

from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.llm.vectors import block_of, matrix, usable_vectors

#: Sums of products below this are exact in double precision.
EXACT = float(1 << 53)
#: Rows of a cell.
CELL = 256


def top_scores(table: DataFrame, queries: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
               scale: int = 64, pivots: int = 64, query_block: int = 2048, row_block: int = 16384) -> DataFrame:
    """One row per query and rank: query_id, rank, vec_id, score.

    Components x become floor(scale * x), and the score is the inner product of
    these integers. ``queries`` is a SQL condition on the column ``id``; each row
    that meets it is compared with every other row. The ``k`` highest scores are
    returned, or all if there are fewer; ties go to the smaller id.

    Vectors that are null, empty, or hold null or non-finite components take no
    part, and vectors of different lengths aren't compared. Of a repeated id the
    smallest vector counts. Scores beyond the range of long end at its limits.
    Other columns are ignored.

    Queries and rows meet in blocks of bounded size, one pair of blocks at a time
    in a task, and each pair returns at most ``k`` rows a query.
    """
    rows = usable_vectors(table, id_col, vector_col).select(
        "id", F.size("vector").alias("length"), F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    count = rows.agg(F.count("*").alias("rows"), F.count(F.when(F.expr(queries), 1)).alias("queries")).first()
    row_blocks, query_blocks = -(-count["rows"] // row_block) or 1, -(-count["queries"] // query_block) or 1
    asked = rows.where(queries).withColumn("q", block_of("id", query_blocks)).withColumn(
        "r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    offered = rows.withColumn("r", block_of("id", row_blocks)).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def searched(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        return _search(ours, theirs, k, pivots)

    best = asked.groupBy("length", "q", "r").cogroup(offered.groupBy("length", "q", "r")).applyInArrow(
        searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot."""
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class Cells:
    """Rows in groups of at most CELL, with the range of their distances to each pivot."""

    def __init__(self, rows: np.ndarray, pivots: int):
        chosen = rows[np.random.default_rng(len(rows)).choice(len(rows), min(pivots, len(rows)), replace=False)]
        far = pivot_table(rows, chosen)
        # by nearest pivot, then by the distance to it
        by = far[:, :max(1, len(rows) // CELL)].argmin(1)
        self.order = np.lexsort((far[np.arange(len(rows)), by], by))
        self.starts = np.arange(0, len(rows), CELL)
        far, self.chosen = far[self.order], chosen
        self.low, self.high = np.minimum.reduceat(far, self.starts), np.maximum.reduceat(far, self.starts)
        self.norms = np.maximum.reduceat((rows[self.order] ** 2).sum(1), self.starts)

    def bounds(self, asked: np.ndarray) -> np.ndarray:
        """For each query and cell, a score that no row of the cell exceeds."""
        near, gap = pivot_table(asked, self.chosen), np.zeros((len(asked), len(self.starts)))
        for pivot in range(len(self.chosen)):
            own = near[:, pivot, None]
            np.maximum(gap, np.maximum(self.low[:, pivot] - own, own - self.high[:, pivot]), out=gap)
        norms = (asked ** 2).sum(1)[:, None] + self.norms
        return (norms - gap ** 2) / 2 + 1e-9 * norms + 1e-6  # for the rounding of distances


def _search(ours: pa.Table, theirs: pa.Table, k: int, pivots: int) -> pa.Table:
    """The k best rows of each query; ties go to the smaller id."""
    if not len(ours) or not len(theirs):
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    asked, rows = matrix(ours.column("vector")), matrix(theirs.column("vector"))
    ask_ids, ids = ours.column("id").to_numpy(), theirs.column("id").to_numpy()
    exact = max(np.abs(asked).max(), np.abs(rows).max()) ** 2 * rows.shape[1] < EXACT
    cells = Cells(rows, pivots)
    ids, rows, bound = ids[cells.order], rows[cells.order], cells.bounds(asked)
    best = [np.zeros(0, np.int64)] * 3  # query, row, score
    least = np.full(len(asked), -np.inf)

    def evaluate(cell: int, queries: np.ndarray) -> None:
        """Take the rows of a cell that reach the k-th best score of these queries."""
        start = cells.starts[cell]
        scores = _products(asked[queries], rows[start:start + CELL], exact)
        i, j = np.nonzero((scores >= least[queries, None]) & (ask_ids[queries, None] != ids[start:start + CELL]))
        query, row, score = (np.concatenate(x) for x in zip(best, (queries[i], j + start, scores[i, j]), strict=True))
        order = np.lexsort((ids[row], ~score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        least[query[rank == k - 1]] = score[rank == k - 1]
        best[:] = (x[rank < k] for x in (query, row, score))

    first = bound.argmax(1)
    for cell in np.unique(first):  # so that every query soon has good scores to exclude cells by
        evaluate(cell, np.flatnonzero(first == cell))
    bound[np.arange(len(asked)), first] = -np.inf
    for cell in np.argsort(-bound.max(0), kind="stable"):
        queries = np.flatnonzero((bound[:, cell] >= least) & (bound[:, cell] > -np.inf))
        if len(queries):
            evaluate(cell, queries)
    query, row, score = best
    return pa.table({"query_id": ask_ids[query], "vec_id": ids[row], "score": score})


def _products(asked: np.ndarray, rows: np.ndarray, exact: bool) -> np.ndarray:
    if exact:
        return (asked @ rows.T).astype(np.int64)
    ours, theirs = ([[int(x) for x in row] for row in side] for side in (asked, rows))
    return np.array([[min(max(sum(map(mul, a, b)), -(1 << 63)), (1 << 63) - 1) for b in theirs] for a in ours], np.int64)
