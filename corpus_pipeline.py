"""Convert raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` holds the `labels`
and `benchmark` tables. All stages but the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import bpe
from pricetide.llm.bottom_k import SimilaritySettings
from pricetide.llm.columns import has_words
from pricetide.llm.cotraining import filter_by_quality
from pricetide.llm.decontamination import drop_contaminated
from pricetide.llm.near_duplicates import drop_near_duplicates
from pricetide.llm.pieces import resolve_tokenizer_path
from pricetide.llm.queries import BYTE_LEVEL_VOCABULARY, read
from pricetide.llm.steps import store
from pricetide.llm.substrings import remove_repeats


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and documents that the co-trained classifier flags as low quality or toxic."""
    return filter_by_quality(docs, read(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep a single row with the lowest id per cluster."""
    return drop_near_duplicates(docs, SimilaritySettings(shingle_words=5, percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 50 or more words, then drop documents with no words left."""
    return remove_repeats(docs, min_words=50).filter(has_words(F.col("text")))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE `ids` and token count, `n_tokens`."""
    encoded = bpe.encode(docs, resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
