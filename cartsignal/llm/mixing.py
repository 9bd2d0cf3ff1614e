"""Mixing sources to target weights.

Each source's texts, one after another, are one stream of words, packed into blocks of
a fixed length. The mix is a row of slots, cut into output shards. Every source has as
many slots as its target asks for, and a pseudorandom permutation deals all slots out
over the shards: the number of a source's slots in a shard is thus a multinomial draw,
given the totals. A second permutation, one for each source, maps the source's slots to
its blocks; it starts anew when all blocks are used, so blocks are used equally often,
give or take one. Slots and the texts of the blocks then meet in a join by block index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartsignal.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
PASSES = 12             # of the permutation; with 4, shards' counts of a source spread ten times too far
BLOCK_WORDS = 64
SHARD_SLOTS = 8192      # blocks in an output shard
PARTS = 4096            # each source's texts are laid out in so many parts
SLOT_RUN = 65_536       # slots that one row is expanded to at a time
WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++)"
LAST_SPACE = r"(?:[\x20\x09-\x0D]++\z)?"


def scale(size: Column) -> tuple[Column, Column]:
    """Of a range's size: the largest power of two within it, and about the root of that."""
    bits = F.floor(F.log2(F.greatest(size, F.lit(1)) + F.lit(0.5)))
    return F.pow(F.lit(2.0), bits).cast("long"), F.pow(F.lit(2.0), F.floor(bits / 2) + 1).cast("long")


def permuted(index: Column, size: Column, top: Column, root: Column, seed: Column) -> Column:
    """Pseudorandom place, from 0 to size - 1, of each index in that range; one to one.

    `top` and `root` are scale(size). The indexes below the largest power of two are
    scrambled bit by bit, then the range is turned round, so that the next pass reaches
    the indexes left out. Holds for ranges up to 2**42.
    """
    def turned(x: Column, turn: Column) -> Column:
        high = ((x - x % root) / root).cast("long")
        scrambled = (x.bitwiseXOR(high) * 648_053 + seed + turn).bitwiseAND(top - 1)
        return size - 1 - F.when(x < top, scrambled).otherwise(x)

    return F.aggregate(F.array(*(F.lit(7919 * k).cast("long") for k in range(PASSES))), index.cast("long"), turned)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words each source gives to the mix: source_key, source_size, target.

    In order of their keys, sources weigh weights[0], weights[1], ..., repeating, and share
    as many words as there are. No target exceeds `most` times its source's words; what is
    above is shared by weight among the others. With sources in order of that cap by unit of
    weight, the capped ones come first, and the level of the rest follows from running sums.
    """
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(W.orderBy("source_key")) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("source_size") * most).withColumn("level_cap", F.col("cap") / F.col("weight"))
    everything = W.partitionBy(F.lit(0)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    later = W.partitionBy(F.lit(0)).orderBy("level_cap", "source_key").rowsBetween(W.currentRow, W.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - (F.sum("cap").over(everything) - F.sum("cap").over(later))
    levels = weighed.withColumn("level", rest / F.sum("weight").over(later))
    level = F.max(F.when(F.col("level") <= F.col("level_cap"), F.col("level"))).over(everything)
    return levels.select("source_key", "source_size", F.least(F.col("cap").cast("double"), level * F.col("weight")).alias("target"))


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, slot by slot: shard, place in the shard, source_key and block."""
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.filter("source_size > 0").withColumn("blocks", blocks).withColumn(
        "slots", F.round(F.col("blocks") * F.col("target") / F.col("source_size")).cast("long"))
    everything = W.partitionBy(F.lit(0))
    plan = plan.withColumn("all_slots", F.sum("slots").over(everything)).withColumn(
        "base", F.sum("slots").over(everything.orderBy("source_key").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("slots"))
    for name in ("blocks", "all_slots"):
        top, root = scale(F.col(name))
        plan = plan.withColumn(name + "_top", top).withColumn(name + "_root", root)
    plan = plan.withColumn("seed", F.crc32(F.col("source_key").cast("binary")) % 1_000_003)
    runs = plan.filter("slots > 0").withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOT_RUN})")))
    slots = runs.repartition("source_key", "run").withColumn(
        "index", F.explode(F.expr(f"sequence(run * {SLOT_RUN}, least(slots, (run + 1) * {SLOT_RUN}) - 1)")))
    place = permuted(F.col("base") + F.col("index"), *(F.col("all_slots" + s) for s in ("", "_top", "_root")), F.lit(17))
    block = permuted(F.col("index") % F.col("blocks"), *(F.col("blocks" + s) for s in ("", "_top", "_root")), F.col("seed"))
    return slots.select(((place - place % SHARD_SLOTS) / SHARD_SLOTS).cast("long").alias("shard"),
                        (place % SHARD_SLOTS).alias("place"), "source_key", block.alias("block"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """The documents with source_key, by which sources are told apart and ordered, and size in words."""
    key = F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce(F.col("source").cast("string"), F.lit("")))
    return docs.withColumn("source_key", key).withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def laid_out(rows: DataFrame, sized: DataFrame, *ties: Column) -> DataFrame:
    """Add start, the place of each row's first word in its source's stream of words.

    `rows` and `sized` hold the same documents' doc_id, source_key and size; `ties` orders
    rows that are equal in these.
    """
    part = F.pmod(F.xxhash64("doc_id", "size"), F.lit(PARTS))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = sized.groupBy("source_key", part.alias("part")).agg(F.sum("size").alias("size"))
    parts = parts.select("source_key", "part", before(W.partitionBy("source_key").orderBy("part")).alias("part_start"))
    within = W.partitionBy("source_key", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "size", *ties)
    laid = rows.withColumn("part", part).withColumn("start", before(within)).join(parts, ["source_key", "part"])
    return laid.withColumn("start", F.col("start") + F.col("part_start")).drop("part", "part_start")


def drawn_pieces(docs: DataFrame, sized: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """The texts of the blocks in all slots, cut where documents meet.

    Returns source_key and start (of the piece's document), shard, place, number (the
    piece's, within its document) and document: the input row, whose text is the piece.
    """
    names = [c for c in docs.columns if c != "text"]
    rows = sized_documents(docs.select(F.struct(*names).alias("others"), "text", "doc_id", "source")).filter("size > 0")
    laid = laid_out(rows, sized, F.xxhash64("text"))
    # The first piece fills up a block that is begun; the others start blocks of their own.
    room = F.least(F.col("size"), block_words - F.col("start") % block_words).cast("string")
    cut = F.concat(F.lit(rf"\A{SPACED_WORD}{{"), room, F.lit(rf"}}{LAST_SPACE}|{SPACED_WORD}{{1,{block_words}}}{LAST_SPACE}"))
    pieces = laid.select("source_key", "start", "others", F.posexplode_outer(F.regexp_extract_all("text", cut, F.lit(0))).alias("number", "piece"))
    pieces = pieces.withColumn("block", F.expr(f"start div {block_words}") + F.col("number"))
    # The slots come from a row for each source, which makes them look small enough to broadcast; they are not.
    found = pieces.join(mix_slots(targets, block_words).hint("merge"), ["source_key", "block"])
    row = F.struct(*((F.col("piece") if c == "text" else F.col("others").getField(c)).alias(c) for c in docs.columns))
    return found.select("source_key", "start", "shard", "place", "number", row.alias("document"))


def mix_pieces(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: the texts of all drawn blocks.

    Returns for each piece of a document in a block shard, place (the block's slot in the shard),
    source_key, start and number, which order the pieces of a slot, and document: the input
    row with all its columns, whose text is the piece, white space included. A source's words
    differ from its target by about a block at most.
    """
    sized = materialize(sized_documents(docs).select("doc_id", "source_key", "size"))
    return drawn_pieces(docs, sized, materialize(source_targets(sized, weights, most)), block_words)


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes of each document, counted in the pieces that it holds.

    Returns for each input row doc_id, source, size (its words; null texts have none),
    source_size, target (its source's words in all, and in the mix) and taken, which
    counts repeats and is at most `most` times size. A source's taken words differ from its
    target by about a block at most. Null is a source of its own, the last one. Texts without words
    give nothing. Which parts a source gives depends on doc_id and size alone, so reruns agree.
    """
    sized = materialize(sized_documents(docs).select("doc_id", "source", "source_key", "size"))
    targets = materialize(source_targets(sized, weights, most))
    pieces = drawn_pieces(docs.select("doc_id", "source", "text"), sized, targets, block_words)
    taken = pieces.groupBy("source_key", "start").agg(F.sum(F.regexp_count("document.text", F.lit(WORD))).alias("taken"))
    found = laid_out(sized, sized).join(taken, ["source_key", "start"], "left").join(targets, "source_key")
    return found.select("doc_id", "source", "size", "source_size", "target",
                        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix as rows like the documents: one for each piece, with its document's columns."""
    return mix_pieces(docs).select("document.*")
