"""Near-duplicate vectors by lattice hashing.

Eight random projections of a vector are a point near one of the points of the lattice E8;
that point is the vector's cell. Each of several tables has its own projections, and a
vector is listed in its cell and in the neighbouring one that it lies closest to. Vectors
listed together whose sketches (the signs of 256 further projections) differ little are
candidates. Candidates, followed from one to the next, form families, and within a family
the cosines of all pairs are computed from the vectors, so every link in it is found and
counted once. A vector travels to its family only, not to every cell.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.components import components
from cartsignal.llm.groups import changes, whole_groups
from cartsignal.llm.words import mix
from cartsignal.session import materialize

SCALE = 1.6             # larger cells find more near vectors, and more others
NEAR, FAR = 0.448, 0.008    # measured shares of pairs listed together in a table: cosine 0.9, and unrelated ones
MISS = 1e-3             # share of the pairs of cosine 0.9 that no table may list together
CELL_ROWS = 2_000       # unrelated vectors that may be listed with a vector in a table
SKETCH = 256            # signs in a sketch
BLOCK = 1_000           # vectors that one side of a comparison holds
SCAN = 20_000           # entries that a task reads at once


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return point


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row of eight numbers, and the neighbour of that point in the row's direction."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    point = np.where(nearer[:, None], whole, half)
    # Of the 240 shortest steps, two coordinates by 1 or all by 1/2 with an even number down, take the one most along the rest.
    rest, rows = x - point, np.arange(len(x))
    order = np.argsort(-np.abs(rest), axis=1)
    two = np.zeros_like(x)
    for k in (0, 1):
        two[rows, order[:, k]] = np.where(rest[rows, order[:, k]] >= 0, 1, -1)
    every = np.where(rest >= 0, 0.5, -0.5)
    odd = np.flatnonzero((every < 0).sum(axis=1) % 2)
    every[odd, order[odd, -1]] *= -1
    along = (rest * two).sum(axis=1) >= (rest * every).sum(axis=1)
    return point, point + np.where(along[:, None], two, every)


def table_sizes(rows: int) -> tuple[int, int]:
    """Lattice points that make up a cell, and tables, for so many vectors.

    More points keep cells small in a large table; more tables then keep the share of missed pairs.
    """
    points = max(1, math.ceil(math.log(max(rows, 1) / CELL_ROWS) / -math.log(FAR)))
    return points, math.ceil(math.log(MISS) / math.log(1 - NEAR ** points))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cells(units: np.ndarray, points: int, tables: int) -> np.ndarray:
    """The cells, as 64-bit numbers, that list each unit vector: 2**points for every table."""
    length = units.shape[1]
    spread = np.random.default_rng([length, 8]).normal(size=(length, tables * points * 8)) / SCALE
    factors = mix(np.arange(1, 9, dtype=np.uint64))
    both = []
    for point in lattice_points((units @ spread).reshape(-1, 8)):
        both.append(mix(((2 * point).astype(np.int64).view(np.uint64) * factors).sum(axis=1, dtype=np.uint64)).reshape(-1, tables, points))
    found = np.broadcast_to(mix(np.arange(tables, dtype=np.uint64) + np.uint64(length << 20)), both[0].shape[:2])[:, :, None]
    for k in range(points):
        found = np.concatenate([mix(found * np.uint64(31) + side[:, :, k:k + 1]) for side in both], axis=2)
    return found.reshape(len(units), -1)


def _vectors(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the batch's vectors, one pair for each length."""
    lists = batch["embedding"]
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for length in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == length)
        yield rows, lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)


def _mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell equal vectors by a digest; none for vectors that take no part."""
    for batch in batches:
        marks: list[bytes | None] = [None] * batch.num_rows
        for rows, values in _vectors(batch):
            for i in np.flatnonzero(np.isfinite(values).all(axis=1) & values.any(axis=1)):
                marks[rows[i]] = hashlib.blake2b(values[i].tobytes(), digest_size=16).digest()
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(marks, pa.binary())], ["vec_id", "mark"])


def _candidates(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) that join the vectors of each cell whose sketches are alike.

    At cosine 0.9 a sign differs with a chance of 0.144. The bound lies 4.5 standard deviations above.
    """
    p = math.acos(0.9) / math.pi
    most = int(SKETCH * p + 4.5 * math.sqrt(SKETCH * p * (1 - p)))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["cell", "i", "j"]
        for rows in whole_groups(batches, keys, SCAN):
            node, mine, i, j = (rows[c].to_numpy() for c in ("node", "mine", "i", "j"))
            signs = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
            cuts, joined = [*changes(rows, keys).tolist(), len(node)], []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                at = np.arange(start, stop)
                left, right = at[mine[at] == i[start]], at[mine[at] == j[start]]
                apart = sum(np.bitwise_count(signs[left, k][:, None] ^ signs[right, k]).astype(np.int16) for k in range(signs.shape[1]))
                x, y = np.nonzero(apart <= most)
                x, y = left[x], right[y]
                x, y = x[node[x] != node[y]], y[node[x] != node[y]]
                if not len(x):
                    continue
                label, before = node.copy(), None
                while before is None or (label[at] != before).any():
                    before = label[at]
                    np.minimum.at(label, x, label[y])
                    np.minimum.at(label, y, label[x])
                joined.append(at[label[at] != node[at]])
                joined[-1] = np.stack([node[joined[-1]], label[joined[-1]]])
            if joined:
                a, b = np.concatenate(joined, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return _blocks(entries, "cell").repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j").mapInArrow(
        compare, "a long, b long").distinct()


def _blocks(rows: DataFrame, key: str) -> DataFrame:
    """Rows of groups with more than one, cut into blocks, and repeated for every pair (i, j) of their group's blocks."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    cut = rows.join(sizes, key).withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    cut = cut.withColumn("mine", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return cut.withColumn("i", F.least("mine", "other")).withColumn("j", F.greatest("mine", "other")).drop("size", "blocks", "other")


def _links(members: DataFrame, least: float) -> DataFrame:
    """Per vector and comparison with linked ones: node, the smallest node joined there, and the rows linked."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["family", "i", "j"]
        for rows in whole_groups(batches, keys, BLOCK):
            cuts = [*changes(rows, keys).tolist(), rows.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                group = rows.slice(start, stop - start)
                node, mine, copies = (group[c].to_numpy() for c in ("node", "mine", "copies"))
                label, links = node.copy(), np.zeros(len(node), np.int64)
                for own, values in _vectors(group):
                    units = unit_rows(values)
                    left, right = (np.flatnonzero(mine[own] == group[c][0].as_py()) for c in ("i", "j"))
                    x, y = np.nonzero(units[left] @ units[right].T >= least)
                    x, y = own[left[x]], own[right[y]]
                    x, y = x[node[x] != node[y]], y[node[x] != node[y]]
                    np.add.at(links, x, copies[y])
                    if group["i"][0] != group["j"][0]:
                        np.add.at(links, y, copies[x])
                    before = None
                    while before is None or (label != before).any():
                        before = label.copy()
                        np.minimum.at(label, x, label[y])
                        np.minimum.at(label, y, label[x])
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(label[some]), pa.array(links[some])], ["a", "b", "links"])

    return _blocks(members, "family").repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(
        compare, "a long, b long, links long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least `least` (0.9 or more).

    `vectors` has vec_id and embedding; other columns are ignored. Returns one row for each input row:
    vec_id; n_links, the other rows linked with it; component_id, the smallest vec_id reachable by links,
    itself included; kept, whether vec_id is that one.

    Vectors that are null, empty or zero, or hold null or non-finite components, and rows without vec_id,
    link with nothing. Vectors of different lengths aren't linked. Equal vectors are linked as one, so copies
    cost nothing; very large families are compared in blocks. A pair of cosine 0.9 is missed with a chance
    of 1 in 1,000 unless others lead from one to the other; more similar pairs are missed more rarely.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    marks = materialize(rows.mapInArrow(_mark, "vec_id long, mark binary"))
    classes = marks.where("vec_id is not null and mark is not null").groupBy("mark").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = materialize(classes)
    chosen = rows.join(marks.join(classes, "mark").where("vec_id = node").select("node", "copies", "vec_id").distinct(), "vec_id")
    nodes = materialize(chosen.where(F.forall("embedding", lambda c: c.isNotNull())).dropDuplicates(["node"]).drop("vec_id"))
    points, tables = table_sizes(nodes.count())

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, values in _vectors(batch):
                units = unit_rows(values)
                spread = np.random.default_rng([units.shape[1], SKETCH]).normal(size=(units.shape[1], SKETCH))
                signs = np.packbits(units @ spread > 0, axis=1)
                places = cells(units, points, tables).view(np.int64)
                ends = np.arange(len(own) + 1, dtype=np.int32) * places.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].take(pa.array(own)), pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel())),
                     pa.array([line.tobytes() for line in signs], pa.binary())], ["node", "cells", "sketch"])

    entries = nodes.mapInArrow(listed, "node long, cells array<long>, sketch binary")
    entries = materialize(entries.select("node", F.explode(F.array_distinct("cells")).alias("cell"), "sketch"))
    joined = components(_candidates(entries)).withColumnRenamed("component", "family")
    families = joined.unionByName(joined.select(F.col("family").alias("node"), "family").distinct())
    links = materialize(_links(families.join(nodes, "node"), least))
    found = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    told = classes.join(found, "node", "left").join(components(links.select("a", "b")), "node", "left").select(
        "mark", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    known = marks.withColumn("mark", F.when(F.col("vec_id").isNotNull(), F.col("mark"))).join(told, "mark", "left")
    component = F.coalesce("component", "vec_id")
    return known.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
