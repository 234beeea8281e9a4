"""Near-duplicate vectors: inverted lists with product-quantised residuals.

Every vector lies in the list of its nearest coarse centre. What it differs from
the centre by is stored as one code per subspace. A vector visits the lists
whose centres are nearest to it, estimates its distance to their members from
tables over the codes, and checks the close ones by their exact cosine.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.components import connected_components, spanning_links
from termlens.llm.vectors import block_of, matrix, usable_vectors
from termlens.session import shared_dir

#: About how many rows the centres and codes are fitted on, and at least how many of each length if there are more.
FITTED_ON, FITTED_LEAST = 20_000, 256
CODES = 64
#: Below this number of lists, their sizes travel to every task.
FEW_LISTS = 200_000


class Quantizer:
    """The lists of vectors of one length, and CODES residual centres in each subspace.

    A list's centre is a coarse centre, plus one of a few fine offsets if there are
    more lists than coarse centres. Lists are numbered from ``first``.
    """

    def __init__(self, sample: np.ndarray, lists: int, spaces: int, coarse: int, first: int):
        rng = np.random.default_rng(11)
        most = max(1, len(sample) // 4)
        self.coarse = k_means(sample, min(lists, coarse, most), rng)
        rest = sample - self.coarse[nearest(sample, self.coarse)]
        fine = min(-(-lists // len(self.coarse)), most)
        self.fine = k_means(rest, fine, rng) if fine > 1 else np.zeros((1, sample.shape[1]))
        self.first, self.lists = first, len(self.coarse) * len(self.fine)
        self.probes = min(self.lists, 8 + math.isqrt(min(self.lists, coarse)))
        self.cuts = np.linspace(0, sample.shape[1], min(spaces, sample.shape[1]) + 1).astype(int)
        rest = sample - self.centres(self.visits(sample, 0.0)[0])
        self.books = [k_means(rest[:, a:b], CODES, rng) for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)]

    def centres(self, lists: np.ndarray) -> np.ndarray:
        at = lists - self.first
        return self.coarse[at // len(self.fine)] + self.fine[at % len(self.fine)]

    def visits(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own list; then the rows and lists of all visits.

        A vector within ``reach`` of this one lies in another list only if the
        plane halfway between both centres is within reach too, so the other lists
        are left out. Of the rest, a vector visits the nearest ones, but none after its
        own: their members visit this vector's list instead.
        """
        own, rows, lists = [], [], []
        for k in range(0, len(vectors), 512):
            part = vectors[k:k + 512]
            far = square_distances(part, self.coarse)
            number = np.broadcast_to(np.arange(len(self.coarse)), far.shape)
            if len(self.fine) > 1:
                number = np.argpartition(far, min(8, far.shape[1]) - 1, 1)[:, :8]
                far = np.concatenate([square_distances(part - self.coarse[c], self.fine) for c in number.T], 1)
                number = (number[:, :, None] * len(self.fine) + np.arange(len(self.fine))).reshape(len(part), -1)
            near = np.argpartition(far, min(self.probes, far.shape[1]) - 1, 1)[:, :self.probes]
            far, number = (np.take_along_axis(x, near, 1) for x in (far, number))
            home = far.argmin(1)[:, None]
            own.append(np.take_along_axis(number, home, 1)[:, 0] + self.first)
            between = np.sqrt(((self.centres(number + self.first) - self.centres(own[-1])[:, None]) ** 2).sum(2))
            within = far - np.take_along_axis(far, home, 1) <= 2 * reach * between + 1e-9
            i, j = np.nonzero(within & (number + self.first <= own[-1][:, None]))
            rows.append(i + k)
            lists.append(number[i, j] + self.first)
        return tuple(map(np.concatenate, (own, rows, lists)))

    def encode(self, vectors: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of each vector, and how far it is from what they stand for."""
        rest = vectors - self.centres(home)
        codes = np.stack([nearest(rest[:, a:b], book)
                          for a, b, book in zip(self.cuts[:-1], self.cuts[1:], self.books, strict=True)], 1).astype(np.uint8)
        shown = np.concatenate([book[codes[:, s]] for s, book in enumerate(self.books)], 1)
        return codes, np.sqrt(((rest - shown) ** 2).sum(1))

    def distances(self, vectors: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Squared distance of each vector to each coded member of one list."""
        rest = vectors - self.centres(np.array([home]))
        total = np.zeros((len(vectors), len(codes)), np.float32)
        for space, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:], strict=True)):
            total += square_distances(rest[:, a:b], self.books[space]).astype(np.float32)[:, codes[:, space]]
        return total


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None, :] - 2 * a @ b.T, 0)


def nearest(a: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([square_distances(a[k:k + 4096], centres).argmin(1) for k in range(0, len(a), 4096)])


def k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 6) -> np.ndarray:
    """Centres of at most k clusters. Repeated rows are taken once, so they can't hold all centres."""
    rows = np.unique(rows, axis=0)
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        own = nearest(rows, centres)
        count = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        used = np.flatnonzero(count)
        sums = np.add.reduceat(rows[order], np.searchsorted(own[order], used))
        centres[used] = sums / count[used, None]
    return centres


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95,
                 list_rows: int = 256, spaces: int = 16, block: int = 2048, coarse: int = 4096) -> DataFrame:
    """One row per id: id, n_links, component_id, kept.

    Two vectors are linked when their cosine is at least ``threshold``, computed
    in double precision. ``component_id`` is the smallest id reachable by links,
    and ``kept`` marks that vector. Null and zero vectors, and those with null or
    non-finite components, link with nothing. Vectors of every length are compared,
    each with those of its own length. Of a repeated id the smallest vector counts.
    Rows without an id are left out, and other columns are ignored.

    Equal vectors are joined first and compared once. There is a list for every
    ``list_rows`` vectors, however many there are; above ``coarse`` lists, their
    centres are searched in two steps. Each vector visits the nearest lists that can
    hold a link. Centres and codes are fitted on about FITTED_ON rows; every row is
    indexed. Members and visitors of a list meet in blocks of about ``block``, so a
    list of any size is spread over tasks.
    """
    spark = table.sparkSession
    shared_dir(spark)
    usable = usable_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    kind = usable.schema["vector"].dataType.simpleString()
    groups = usable.groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    ids = table.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    lengths = groups.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows")).checkpoint()
    counts = dict(lengths.collect())  # one row for each length that occurs
    if not counts:
        return _result(ids.withColumn("n_links", F.lit(0).cast("long")).withColumn("component_id", F.col("id")), id_col)
    share = F.greatest(F.lit(FITTED_ON / sum(counts.values())), F.lit(FITTED_LEAST) / F.col("rows"))
    sample = defaultdict(list)
    for row in (groups.join(F.broadcast(lengths), F.size("vector") == F.col("length"))
                .where(F.pmod(F.xxhash64("rep"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("rep").select("vector").toLocalIterator()):
        sample[len(row[0])].append(row[0])
    models, lists = {}, 0
    for length, vectors in sorted(sample.items()):
        models[length] = Quantizer(_unit(np.array(vectors, float)), -(-counts[length] // list_rows), spaces, coarse, lists)
        lists += models[length].lists
    model = spark.sparkContext.broadcast(models)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(0))
            for length in sizes.unique().to_pylist():
                part, own = batch.filter(pc.equal(sizes, length)), model.value[length]
                vectors = _unit(matrix(part.column(0)))
                home, rows, visits = own.visits(vectors, reach)
                codes, errors = own.encode(vectors, home)
                at = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home), pa.ListArray.from_arrays(at, pa.array(visits)),
                     pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(errors)],
                    ["vector", "id", "copies", "home", "visits", "codes", "error"])

    indexed = groups.mapInArrow(
        placed, f"vector {kind}, id long, copies long, home long, visits array<long>, codes binary, error double").checkpoint()
    members = indexed.select("id", "copies", "vector", "codes", "error", F.col("home").alias("list"))
    visitors = indexed.select(F.col("id").alias("id"), F.col("copies").alias("copies"), F.col("vector").alias("vector"),
                              F.col("home").alias("home"), F.explode("visits").alias("list"))
    sizes = (members.groupBy("list").count().withColumnRenamed("count", "members")
             .join(visitors.groupBy("list").count().withColumnRenamed("count", "visitors"), "list")
             .select("list", F.ceil(F.col("members") / block).cast("int").alias("m_parts"),
                     F.ceil(F.col("visitors") / block).cast("int").alias("v_parts")).checkpoint())
    if lists <= FEW_LISTS:
        sizes = F.broadcast(sizes)
    members = members.join(sizes, "list").withColumn("m", block_of("id", F.col("m_parts"))).withColumn(
        "v", F.explode(F.sequence(F.lit(0), F.col("v_parts") - 1)))
    visitors = visitors.join(sizes, "list").withColumn("v", block_of("id", F.col("v_parts"))).withColumn(
        "m", F.explode(F.sequence(F.lit(0), F.col("m_parts") - 1)))

    def compared(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        return _compare(ours, theirs, model.value, threshold)

    found = (visitors.drop("m_parts", "v_parts").groupBy("list", "m", "v")
             .cogroup(members.drop("m_parts", "v_parts").groupBy("list", "m", "v"))
             .applyInArrow(compared, "id long, links long, root long").checkpoint())
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (groups.join(links.withColumnRenamed("id", "rep"), "rep", "left")
               .join(linked.withColumnRenamed("node", "rep"), "rep", "left")
               .select("vector", F.coalesce("component", "rep").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    known = usable.join(classes, "vector").select(F.col("id").alias("id_"), "n_links", "component_id")
    return _result(ids.join(known, F.col("id") == F.col("id_"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")), id_col)


def _result(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _compare(ours: pa.Table, theirs: pa.Table, models: dict[int, Quantizer], threshold: float) -> pa.Table:
    """Links between visitors and members of one list."""
    nothing = pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "root")})
    if not len(ours) or not len(theirs):
        return nothing
    a, b = _unit(matrix(ours.column("vector"))), _unit(matrix(theirs.column("vector")))
    a_ids, b_ids, copies = (t.to_numpy() for t in (ours.column("id"), theirs.column("id"), theirs.column("copies")))
    home = theirs.column("list")[0].as_py()
    model = models[b.shape[1]]
    codes = np.frombuffer(b"".join(theirs.column("codes").to_pylist()), np.uint8).reshape(len(b), -1)
    # A vector within reach of a member is within reach plus the member's own error of its codes.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + theirs.column("error").to_numpy()
    own_copies, from_outside = ours.column("copies").to_numpy(), ours.column("home").to_numpy() != home
    links, back, ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
    for k in range(0, len(a), 256):
        i, j = np.nonzero(model.distances(a[k:k + 256], codes, home) <= reach ** 2 + 1e-4)
        i += k
        i, j = i[a_ids[i] != b_ids[j]], j[a_ids[i] != b_ids[j]]
        close = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
        i, j = i[close], j[close]
        links += np.bincount(i, copies[j], len(a)).astype(np.int64)
        once = from_outside[i]  # the member doesn't visit this vector in turn
        back += np.bincount(j[once], own_copies[i[once]], len(b)).astype(np.int64)
        ends.append((i, j))
    i, j = (np.concatenate(x) for x in zip(*ends, strict=True))
    if not len(i):
        return nothing
    ids, place = np.unique(np.concatenate([a_ids, b_ids]), return_inverse=True)
    root = ids[spanning_links(place[i], place[len(a) + j], len(ids))]
    count = np.zeros(len(ids), np.int64)
    np.add.at(count, place, np.concatenate([links, back]))
    return pa.table({"id": ids, "links": count, "root": root}).filter(pa.array((count > 0) | (root != ids)))
