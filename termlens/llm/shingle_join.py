"""Near-duplicate texts: n-gram Jaccard join through a MinHash LSH forest.

A text is the set of its runs of five words. Its MinHash signature is cut into
the labels of several prefix tries. Two texts are candidates when they share a
trie node, and the depth of that node starts at the full label and is shortened
until pairs at the threshold are found with the target recall. Candidates are
then compared exactly on their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.components import connected_components, spanning_links
from termlens.llm.words import mix, shingles_of, text_slices
from termlens.session import shared_dir

SEED = 20240229
SIGNATURE = "id long, set_a long, set_b long, nodes array<long>"


def forest_depth(threshold: float, trees: int, label: int, recall: float) -> int:
    """The longest prefix that finds a pair of this similarity with this recall."""
    for depth in range(label, 1, -1):
        if 1 - (1 - threshold ** depth) ** trees >= recall:
            return depth
    return 1


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                    width: int = 5, trees: int = 24, label: int = 8, recall: float = 0.998,
                    block: int = 512) -> DataFrame:
    """One row per id: id, n_links, component_id, kept.

    Two texts are linked when the Jaccard similarity of their sets of ``width``
    consecutive words is at least ``threshold``; ``component_id`` is the smallest
    id reachable by links, and ``kept`` marks that document. White space and the
    number of repeats of a passage do not count. Null and empty texts link with
    nothing. Rows without an id are left out. Repeated rows count once; if an id
    has several texts, the links of all of them are its own. Other columns are ignored.

    Documents with equal sets are joined first and compared once. The rest of
    each candidate cluster is compared in blocks of about ``block`` texts, so a
    cluster of any size is spread over tasks.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    depth = forest_depth(threshold, trees, label, recall)

    def signed(batches):
        return _signatures(batches, width, trees, depth)

    shared_dir(docs.sparkSession)
    signatures = texts.mapInArrow(signed, SIGNATURE).checkpoint()
    sets = signatures.groupBy("set_a", "set_b").agg(
        F.min("id").alias("rep"), F.count_distinct("id").alias("copies"), F.min("nodes").alias("nodes")).checkpoint()
    nodes = sets.where("nodes is not null").select("rep", F.explode("nodes").alias("node"))
    shared = nodes.groupBy("node").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    clusters = connected_components(
        nodes.join(shared, "node").select(F.col("rep").alias("a"), F.col("low").alias("b"))).checkpoint()
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("parts"))
    members = (clusters.join(blocks, "component")
               .join(sets.groupBy(F.col("rep").alias("node")).agg(F.sum("copies").alias("copies")), "node")
               .join(signatures.groupBy(F.col("id").alias("node")).agg((F.count("*") > 1).alias("repeated")), "node")
               .select(F.col("node").alias("id"), "component", "copies", "parts", "repeated",
                       F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")))

    def shingled(batches):
        return _with_shingles(batches, width)

    def sets_of(some: DataFrame) -> DataFrame:
        return texts.join(some.drop("repeated"), "id").mapInArrow(
            shingled, "id long, component long, copies long, parts int, part int, shingles binary")

    # each set of an id stands for it once; the shingles then travel to each pair of blocks they belong to
    payload = (sets_of(members.where("not repeated")).unionAll(sets_of(members.where("repeated")).distinct())
               .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
               .select("id", "component", "copies", "part", "shingles", F.least("part", "other").alias("i"),
                       F.greatest("part", "other").alias("j")))

    def compared(table):
        return _compare(table, threshold)

    found = payload.groupBy("component", "i", "j").applyInArrow(
        compared, "id long, links long, root long").checkpoint()
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (sets.join(links.withColumnRenamed("id", "rep"), "rep", "left")
               .join(linked.withColumnRenamed("node", "rep"), "rep", "left")
               .select("set_a", "set_b", F.coalesce("component", "rep").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signatures.select("id", "set_a", "set_b").join(classes, ["set_a", "set_b"])
            .groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))


def _signatures(batches: Iterator[pa.RecordBatch], width: int, trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    """Set identity and trie nodes of each text. A text without words is a set of its own."""
    rng = np.random.default_rng(SEED)
    flip, factor = (rng.integers(0, 1 << 64, trees * depth, dtype=np.uint64) for _ in range(2))
    factor |= np.uint64(1)
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column(1)):
            values, first = shingles_of(part, width)
            own = ids[part.first:part.first + len(first) - 1]
            full = np.flatnonzero(np.diff(first))
            set_a, set_b = own.astype(np.int64).copy(), np.zeros(len(own), np.int64)
            nodes = np.zeros((len(full), trees), np.uint64)
            if len(full):
                at = first[full]
                set_a[full] = np.add.reduceat(values, at).view(np.int64)
                set_b[full] = np.add.reduceat(mix(values ^ np.uint64(SEED)), at).view(np.int64) | 1
                for tree in range(trees):
                    node = np.full(len(full), tree + 1, np.uint64)
                    for k in range(tree * depth, tree * depth + depth):
                        node = mix(node ^ np.minimum.reduceat((values ^ flip[k]) * factor[k], at))
                    nodes[:, tree] = node
            size = np.zeros(len(own), np.int32)
            size[full] = trees
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32),
                                             pa.array(nodes.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array(set_a), pa.array(set_b), lists], ["id", "set_a", "set_b", "nodes"])


def _with_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.drop_columns(["text"])
        for part in text_slices(batch.column(batch.schema.get_field_index("text"))):
            values, first = shingles_of(part, width)
            packed = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            rows = rest.slice(part.first, len(packed))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(packed, pa.binary())],
                                             [*rows.schema.names, "shingles"])


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links of the texts of one block, or of two blocks with each other."""
    ids, copies, part = (table.column(c).to_numpy() for c in ("id", "copies", "part"))
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    order = np.lexsort((ids, part))
    ids, copies, part, sets = ids[order], copies[order], part[order], [sets[k] for k in order]
    size = np.array([len(x) for x in sets])
    common = _overlaps(sets, len(ids))
    close = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-6
    close &= np.triu(np.ones(close.shape, bool), 1) & ((part[:, None] != part[None, :]) if i != j else True)
    a, b = np.nonzero(close & (ids[:, None] != ids[None, :]))
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    by_id = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[by_id] = np.arange(len(ids))
    root = ids[by_id][spanning_links(rank[a], rank[b], len(ids))[rank]]
    return pa.table({"id": ids, "links": links.astype(np.int64), "root": root})


def _overlaps(sets: list[np.ndarray], n: int, columns: int = 4096) -> np.ndarray:
    """Number of shingles that each two texts share, from products of 0-1 matrices of so many columns."""
    owner = np.repeat(np.arange(n), [len(x) for x in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    last = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, last, columns):
        span = slice(*np.searchsorted(column, [low, low + columns]))
        has = np.zeros((n, min(columns, last - low)), np.float32)
        has[owner[span], column[span] - low] = 1
        common += has @ has.T
    return common
