"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes the session, the documents that the stage before it kept, and
the input folder, which holds the ``labels`` that the classifiers learn from.
``run`` stores every stage's result in the shared folder before the next one
reads it, so a restart or a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm import packing, quality, shingle_join, source_mix, toxicity
from termlens.session import fresh_dir, shared_dir


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The labels, and the documents that they are about."""
    return tuple(spark.read.parquet(f"{root}/{name}.parquet") for name in ("labels", "documents"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half.

    Each row is judged by its text alone, so null and repeated ids don't matter.
    A null text is judged as an empty one.
    """
    return toxicity.drop_toxic(docs, *_inputs(spark, root))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier scores at one half or more, each row judged as in ``drop_toxic``."""
    return quality.keep_good(docs, *_inputs(spark, root))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, null last.

    Repeated rows are copies of each other. Null and empty texts have no words to
    compare, and all of them stay.
    """
    shared_dir(spark)
    # Rows are numbered in the order of their ids, so that a decision on one never meets another with the same id, or none.
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    numbered = (docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .select(F.monotonically_increasing_id().alias("number"), "row").checkpoint())
    copies = shingle_join.near_duplicates(numbered.select(F.col("number").alias("doc_id"), "row.text")).where("not kept")
    return numbered.join(copies.select(F.col("doc_id").alias("number")), "number", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mixture of sources holds them, row by row; a null source is a source."""
    return source_mix.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each document's tokens in the training sequences; a null or empty text has one token."""
    return packing.pack_sequences(docs)


STAGES = [("toxicity", drop_toxic), ("quality", keep_good), ("near duplicates", drop_copies), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of an input folder."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
