"""From raw documents to sharded training data.

Each stage is a function of (spark, docs, data_dir) that returns the documents it
leaves; its result is written and read again before the next one starts. Mixing cuts
them into pieces. The last stage deals the pieces over shards one by one, so that every
shard has the mix's share of each source, and adds each piece's shard and its slot there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.llm.decontamination import decontaminated
from cartsignal.llm.mixing import mixed
from cartsignal.llm.near_duplicates import without_near_duplicates
from cartsignal.llm.quality import good_documents
from cartsignal.llm.sharding import place
from cartsignal.session import materialize

SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw blocks of text until the sources have their target weights; a row is a document's piece of a block."""
    return mixed(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of every piece, and its slot there."""
    return place(docs, F.xxhash64("doc_id", "text"), F.xxhash64("text"), SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
