"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. Every shard owns several of them (its virtual
nodes), and a row's key hashes to a cell; the row goes to the next virtual node
clockwise whose shard is not full. Which rows overflow, and where to, follows from the
number of rows in each cell alone, so only those counts (at most CELLS) are gathered;
rows are then placed by their rank within the cell.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

CELLS = 4096
PARTS = 16              # each cell is ranked in so many parts, so that no task gets a whole cell
VIRTUAL_NODES = 64


def virtual_nodes(df: DataFrame, shards: int, nodes: int) -> dict[int, int]:
    """Ring cell -> shard. A shard's cells depend on its number; a taken cell passes to the next free one."""
    if shards * nodes > CELLS:
        raise ValueError(f"{shards} shards of {nodes} virtual nodes need more than {CELLS} cells")
    drawn = (df.sparkSession.range(shards * nodes)
             .select("id", F.pmod(F.xxhash64("id", F.lit("node")), F.lit(CELLS)).alias("cell")).orderBy("id").collect())
    owner: dict[int, int] = {}
    for row in drawn:
        cell = row["cell"]
        while cell in owner:
            cell = (cell + 1) % CELLS
        owner[cell] = row["id"] // nodes
    return owner


def fill_ring(counts: dict[int, int], owner: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place each cell's rows clockwise. Returns (cell, first rank, end rank, shard, first slot) pieces.

    `room` says how many rows each shard takes; it must add up to at least all rows.
    """
    waiting: deque[tuple[int, int, int]] = deque()
    used, pieces, step = [0] * len(room), [], 0
    while step < CELLS or waiting:
        cell = step % CELLS
        if step < CELLS and counts.get(cell):
            waiting.append((cell, 0, counts[cell]))
        shard = owner.get(cell)
        while shard is not None and waiting and used[shard] < room[shard]:
            source, low, high = waiting.popleft()
            taken = min(high - low, room[shard] - used[shard])
            pieces.append((source, low, low + taken, shard, used[shard]))
            used[shard] += taken
            if low + taken < high:
                waiting.appendleft((source, low + taken, high))
        step += 1
    return pieces


def place(df: DataFrame, key: Column, tie: Column, shards: int, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (0, 1, ... within each shard) to every row.

    Row counts of shards differ by at most one. `key` decides the place on the ring and
    `tie` the order of rows with equal keys; rows equal in both are interchangeable.
    Null keys are one more key. Existing columns named shard or slot are replaced.
    An empty table gives an empty result.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    spot = F.struct(F.pmod(F.xxhash64(key), F.lit(CELLS)).alias("cell"), F.pmod(F.xxhash64(key, tie, F.lit(1)), F.lit(PARTS)).alias("part"),
                    F.xxhash64(key, F.lit(2)).alias("order"), tie.alias("tie"))
    rows = df.select(F.struct(*names).alias("row"), spot.alias("at"))
    parts = rows.groupBy(F.col("at.cell").alias("cell"), F.col("at.part").alias("part")).agg(F.count("*").alias("size"))
    before = W.partitionBy("cell").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("cell", "part", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    counts = {r["cell"]: r["size"] for r in parts.groupBy("cell").agg(F.sum("size").alias("size")).collect()}
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    pieces = df.sparkSession.createDataFrame(fill_ring(counts, virtual_nodes(df, shards, nodes), room),
                                             "cell long, low long, high long, shard int, slot long")
    ranked = rows.withColumn("rank", F.row_number().over(W.partitionBy("at.cell", "at.part").orderBy("at.order", "at.tie")) - 1)
    found = ranked.join(F.broadcast(parts.select("cell", "part", "before")),           # at most CELLS * PARTS rows
                        (F.col("at.cell") == F.col("cell")) & (F.col("at.part") == F.col("part"))).drop("cell", "part")
    rank = F.col("rank") + F.col("before")
    found = found.join(F.broadcast(pieces),                                            # about CELLS rows
                       (F.col("at.cell") == F.col("cell")) & (rank >= F.col("low")) & (rank < F.col("high")))
    return found.select(*(F.col("row").getField(n).alias(n) for n in names), "shard",
                        (F.col("slot") + rank - F.col("low")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents over shards of equal row counts.

    Returns for each input row doc_id, size (UTF-8 bytes of the text plus 1), text_crc32
    (of the text, as an unsigned number; null texts count as empty), law ('rows': shards'
    row counts are at most one apart), shard, slot, and grown_shard, which this law leaves null.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = place(sized, F.col("doc_id"), F.col("text_crc32"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
