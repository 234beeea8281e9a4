"""Mixing the sources of a corpus to target weights, by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, take the weights in turn. Together
    they share the size of all; no target exceeds ``most`` times its source's
    size, and what that leaves over is shared by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    cap = most * F.col("source_size")
    # By cap over weight, sources reach their caps one after another. The level of the rest is highest when no more do.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
            .withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target, copies, taken, source.

    Size is the number of words; ``copies`` is how often the mix holds the
    document, at most ``most`` times, and ``taken`` the words it adds. Within a
    source, ordered by size, every document expects target / source size copies.
    Their running sum starts at one random offset, and a document comes once for
    each whole number it crosses, so every size is taken in proportion and the
    words taken stay within about one document of the target. The result depends
    on rows and ``seed`` only, not on their order or partitions.

    A null or empty text has size 0; a null source is a source. Null and repeated
    ids are rows like any other, and other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    # The range partitions hold each source in order, so a row's rank is its place in its partition and what comes before.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
            .repartitionByRange("source", "size", "id").sortWithinPartitions("source", "size", "id")
            .withColumn("at", F.monotonically_increasing_id())
            .withColumn("part", F.shiftright("at", 33)).checkpoint())
    parts = rows.groupBy("source", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.sum("size").alias("words"))
    sizes = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Offsets are multiples of 2**-20, so sums with whole expected copies are exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    per_part = (parts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
                .select(F.col("source").alias("s"), F.col("part").alias("p"), "first")
                .join(source_targets(sizes, weights, most), F.col("s").eqNullSafe(F.col("source")))
                .select("s", "p", "first", "source_size", "target", offset.alias("u"),
                        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("each")))
    rank = F.col("at") + F.col("first")
    crossed = F.floor((rank + 1) * F.col("each") + F.col("u")) - F.floor(rank * F.col("each") + F.col("u"))
    return (rows.join(per_part, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
            .withColumn("copies", crossed.cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), F.col("source").alias(source_col)))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix of ``mix_sources`` holds it, with all its columns.

    Rows with the same id, source and size may stand for each other, so every
    source reaches its target also if ids are repeated or null.
    """
    mix = mix_sources(docs, id_col, text_col, source_col, **options).select(
        F.col(id_col).alias("mix_id"), F.col(source_col).alias("mix_source"), F.col("size").alias("mix_size"), "copies")
    alike = Window.partitionBy("mix_id", "mix_source", "mix_size").orderBy("copies")
    ours = mix.withColumn("mix_n", F.row_number().over(alike)).where("copies > 0")
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"),
                       F.col(source_col).alias("source"), size.alias("size"))
    rows = rows.withColumn("n", F.row_number().over(Window.partitionBy("id", "source", "size").orderBy("id")))
    return (rows.join(ours, F.col("id").eqNullSafe(F.col("mix_id")) & F.col("source").eqNullSafe(F.col("mix_source"))
                      & (F.col("size") == F.col("mix_size")) & (F.col("n") == F.col("mix_n")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
