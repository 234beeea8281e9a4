"""The corpus operators over the tables of an input folder, as (spark, root) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm import masked_lm, packing, pivot_search, quality, shingle_join, source_mix, token_alignment, token_counts, toxicity, url_rules
from termlens.llm import near_vectors as vectors_join

#: Example rules for the hosts of the crawl: verdict, and host with path.
HOST_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
              ("block", "com/de/"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


#: Rows whose id has this remainder test a classifier and never train it: divisor, remainder.
TOXICITY_TEST, QUALITY_TEST = (5, 0), (3, 1)


def _held_out(test: tuple[int, int]):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % test[0] == test[1]


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more, and the group each belongs to."""
    return vectors_join.near_vectors(_table(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is labelled toxic, and whether it could have been trained on."""
    labels = _table(spark, root, "labels").where(~_held_out(TOXICITY_TEST))
    return toxicity.score_toxicity(_table(spark, root, "documents"), labels).select(
        "doc_id", _held_out(TOXICITY_TEST).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the host rules allow or block each crawled page."""
    return url_rules.judge_urls(_table(spark, root, "pages"), HOST_RULES)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products for every vector whose id is divisible by 20."""
    return pivot_search.top_scores(_table(spark, root, "embeddings"), "id % 20 = 0")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_sequences(_table(spark, root, "documents"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a masked language model of the corpus."""
    return masked_lm.score_documents(_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mixture of sources takes."""
    return source_mix.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_texts(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share four fifths of their five-word runs, and the group each belongs to."""
    return shingle_join.near_duplicates(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is labelled good, and whether it could have been trained on."""
    labels = _table(spark, root, "labels").where(~_held_out(QUALITY_TEST))
    return quality.score_quality(_table(spark, root, "documents"), labels).select(
        "doc_id", _held_out(QUALITY_TEST).alias("held_out"), "score", "predicted")


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are."""
    return token_alignment.align_tokenizers(_table(spark, root, "documents"))
