"""The training-data operators applied to a folder of tables.

Every job is a function of (spark, data_dir), where data_dir holds documents, labels,
benchmark and embeddings as Parquet, and covers the whole of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartsignal.llm.decontamination import benchmark_leaks
from cartsignal.llm.language import language_predictions
from cartsignal.llm.language_model import language_model_scores
from cartsignal.llm.mixing import mix_documents
from cartsignal.llm.near_duplicates import near_duplicates
from cartsignal.llm.neighbours import nearest_neighbours
from cartsignal.llm.quality import quality_scores
from cartsignal.llm.sharding import shard_documents
from cartsignal.llm.similar_vectors import near_duplicate_vectors
from cartsignal.llm.token_lengths import default_vocabulary, encoded_lengths, length_histogram
from cartsignal.llm.toxicity import toxicity_scores


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their four-word runs."""
    return near_duplicates(table(spark, data_dir, "documents"), width=4)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1, takes of each document."""
    return mix_documents(table(spark, data_dir, "documents"))


def benchmark_leak_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents over 16 shards of equal row counts."""
    return shard_documents(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, learning from part of the labels."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, learning from part of the labels."""
    return toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every context limit keeps of the documents' tokens."""
    return length_histogram(encoded_lengths(table(spark, data_dir, "documents"), default_vocabulary()))


def document_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a word model learned from six sevenths of them."""
    return language_model_scores(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return language_predictions(table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors of cosine 0.9 or more."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
