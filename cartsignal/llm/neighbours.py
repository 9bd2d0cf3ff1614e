"""Nearest neighbours by an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by its own centroids; a pair
of centroids is a cell of the index. A query ranks both lists of centroids by inner
product and walks their pairs in order of the summed products, with a heap, until the
cells passed hold the wanted share of all vectors. The vectors in those cells are then
ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartsignal.session import materialize

CENTROIDS = 64              # for each half
SHARE = 0.55                # of the index that a query searches
SAMPLE = 16_384             # vectors that the centroids are fitted on, at most
STRIPS = 8                  # the index is dealt out by groups of first centroids
ENTRY_BLOCK, QUERY_BLOCK = 16_384, 4_096
WALK_QUERIES = 256          # queries whose cells one task picks


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - 0.5 * (centroids ** 2).sum(axis=1), axis=1)


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Plain k-means on a bounded sample; fewer distinct vectors give fewer centroids."""
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[np.random.default_rng(1).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        own = nearest_centroid(vectors, centroids)
        for k in np.unique(own):
            centroids[k] = vectors[own == k].mean(axis=0)
    return centroids


def cells_by_promise(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Mark the cells to search: the best pairs by left[i] + right[j], until they hold `wanted` vectors."""
    rows, columns = np.argsort(-left, kind="stable").tolist(), np.argsort(-right, kind="stable").tolist()
    marks, held = np.zeros(sizes.shape, bool), 0
    best = [(-(left[rows[0]] + right[columns[0]]), 0, 0)]
    while best and held < wanted:
        _, a, b = heapq.heappop(best)
        i, j = rows[a], columns[b]
        marks[i, j] = True
        held += sizes[i, j]
        if b + 1 < len(columns):
            heapq.heappush(best, (-(left[i] + right[columns[b + 1]]), a, b + 1))
        if b == 0 and a + 1 < len(rows):
            heapq.heappush(best, (-(left[rows[a + 1]] + right[j]), a + 1, 0))
    return marks


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding of vectors that can be ranked, one for each id.

    Null ids and vectors, zero vectors, and those with null or non-finite components take no
    part. Of several vectors with one id, the smallest counts.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).dropna()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.filter(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    return materialize(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest_neighbours(table: DataFrame, query_modulo: int = 20, count: int = 20) -> DataFrame:
    """The nearest vectors, by inner product, to every vector whose id is divisible by `query_modulo`.

    `table` has vec_id and embedding. Returns for each query its `count` nearest found, itself
    excluded: query_id, rank (from 1), vec_id and score (the inner product of the original
    vectors), ties to the smaller vec_id. Only vectors of one length have an inner product, so
    each length has an index of its own. Queries with no other vector of their length have no rows.
    """
    vectors = usable_vectors(table)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("vectors"), F.count_if(F.col("vec_id") % query_modulo == 0).alias("queries"))
    found = [indexed_neighbours(vectors.filter(F.size("embedding") == r["length"]), query_modulo, count)
             for r in lengths.filter("vectors > 1 and queries > 0").orderBy("length").collect()]
    if not found:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)


def indexed_neighbours(vectors: DataFrame, query_modulo: int, count: int) -> DataFrame:
    """The nearest neighbours among usable vectors of one length."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    known = matrix(sample["embedding"].combine_chunks())
    half = known.shape[1] // 2
    first, second = (fit_centroids(part, CENTROIDS) for part in (known[:, :half], known[:, half:]))

    def quantise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("embedding"))
            cell = nearest_centroid(x[:, :half], first) * len(second) + nearest_centroid(x[:, half:], second)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["vec_id", "embedding", "cell"])

    entries = materialize(vectors.mapInArrow(quantise, "vec_id long, embedding array<double>, cell int"))
    counts = np.zeros(len(first) * len(second), np.int64)
    for row in entries.groupBy("cell").agg(F.count("*").alias("n")).collect():      # CENTROIDS ** 2 at most
        counts[row["cell"]] = row["n"]
    counts = counts.reshape(len(first), len(second))
    wanted = max(SHARE * counts.sum(), count + 1)
    strip_sizes = [int(counts[s::STRIPS].sum()) for s in range(STRIPS)]
    blocks = max(strip_sizes) // ENTRY_BLOCK + 1
    turns = int(counts.sum()) // query_modulo // QUERY_BLOCK + 1
    walks = int(counts.sum()) // query_modulo // WALK_QUERIES + 1

    def visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                x, rows = matrix(part.column("embedding")), []
                left, right = x[:, :half] @ first.T, x[:, half:] @ second.T
                for i in range(len(x)):
                    marks = cells_by_promise(left[i], right[i], counts, wanted)
                    rows += [(i, s, np.packbits(marks[s::STRIPS]).tobytes()) for s in range(STRIPS) if marks[s::STRIPS].any()]
                who, strip, marks = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(who)), part.column("embedding").take(pa.array(who)),
                     pa.array(strip, pa.int32()), pa.array(marks, pa.binary())], ["query_id", "vector", "strip", "marks"])

    def rank(queries: pa.Table, found: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if queries.num_rows and found.num_rows:
            found = found.sort_by("vec_id")
            ids, x = found["vec_id"].to_numpy(), matrix(found["embedding"].combine_chunks())
            cell = found["cell"].to_numpy()
            place = (cell // len(second) // STRIPS) * len(second) + cell % len(second)
            for at in range(0, queries.num_rows, 128):
                part = queries.slice(at, 128)
                q = matrix(part["vector"].combine_chunks())
                scores = q @ x.T
                for i, (query, marks) in enumerate(zip(part["query_id"].to_pylist(), part["marks"].to_pylist())):
                    open_cells = np.unpackbits(np.frombuffer(marks, np.uint8)).astype(bool)
                    near = np.flatnonzero(open_cells[place] & (ids != query))
                    if len(near) > count:
                        least = np.partition(scores[i, near], len(near) - count)[len(near) - count]
                        near = near[scores[i, near] >= least - 1e-9 * (1 + abs(least))]
                    exact = (x[near] * q[i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:count]
                    out += zip([query] * len(best), ids[near[best]].tolist(), exact[best].tolist())
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    every = lambda n: F.explode(F.expr(f"sequence(0, {n - 1})"))
    queries = entries.filter(F.col("vec_id") % query_modulo == 0).select("vec_id", "embedding").repartition(walks, "vec_id")
    queries = queries.mapInArrow(visits, "query_id long, vector array<double>, strip int, marks binary")
    queries = queries.withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int")).withColumn("block", every(blocks))
    blocked = entries.withColumn("entry_strip", F.floor(F.col("cell") / len(second)).cast("int") % STRIPS)
    blocked = blocked.withColumn("entry_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    blocked = blocked.withColumn("entry_turn", every(turns))
    found = queries.groupBy("strip", "block", "turn").cogroup(
        blocked.groupBy("entry_strip", "entry_block", "entry_turn")).applyInArrow(rank, "query_id long, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
