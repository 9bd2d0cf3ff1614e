"""Token counts for every context limit, from the exact histogram of document lengths."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartsignal.llm.words import text_slices
from cartsignal.session import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space long enough to exhaust the pattern's stack; the last one belongs to the word that follows.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
STEP = 1024                 # lengths whose sums are added up together


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_count(coder, text: str) -> int:
    """Tokens of a text. Very long white space is encoded as the one piece that the pattern makes of it."""
    total, start = 0, 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        total += len(coder.encode_ordinary(text[start:space.start()])) + len(coder._encode_single_piece(text[space.start():end]))
        start = end
    return total + len(coder.encode_ordinary(text[start:]))


def encoded_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens of every row; null and empty texts have none."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        coder = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for part in text_slices(batches):
            sizes = [token_count(coder, t) if t else 0 for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What a context limit keeps, for every length that occurs.

    `lengths` has n_tokens. Returns one row for each distinct value: n_tokens, documents
    and tokens (of that length), longer_documents and longer_tokens (of greater lengths),
    total_tokens, kept_tokens (what is left if every document is cut to n_tokens) and
    quantile (the share of documents of this length or less). A limit between two lengths
    keeps the lower row's kept_tokens, plus longer_documents for each token above it.

    Suffix sums run within steps of lengths and over the steps, so no task needs them all.
    """
    sizes = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    sizes = sizes.withColumn("step", F.floor(F.col("n_tokens") / STEP))
    later = lambda w: w.rowsBetween(1, W.unboundedFollowing)
    add = lambda name, w: F.coalesce(F.sum(name).over(w), F.lit(0))
    steps = sizes.groupBy("step").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    all_steps, beyond = W.partitionBy(F.lit(0)), later(W.partitionBy(F.lit(0)).orderBy("step"))
    steps = steps.select("step", add("d", beyond).alias("step_documents"), add("t", beyond).alias("step_tokens"),
                         F.sum("d").over(all_steps).alias("all_documents"), F.sum("t").over(all_steps).alias("total_tokens"))
    within = later(W.partitionBy("step").orderBy("n_tokens"))
    found = sizes.withColumn("d", add("documents", within)).withColumn("t", add("tokens", within)).join(steps, "step")
    found = found.withColumn("longer_documents", F.col("d") + F.col("step_documents")).withColumn(
        "longer_tokens", F.col("t") + F.col("step_tokens"))
    return found.select("n_tokens", "documents", "tokens", "longer_documents", "longer_tokens", "total_tokens",
                        (F.col("total_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("kept_tokens"),
                        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"))


def default_vocabulary() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
