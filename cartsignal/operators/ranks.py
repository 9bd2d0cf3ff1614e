"""Ranks of decayed activity within a shopper's products and a product's shoppers.

rank = 1 + the number of rows in the same group with a strictly larger value,
so ties share the lowest rank. A row holds a pair's sums of one type over all
horizons, so no horizon needs rows of its own: within a group, the rows are
sorted once per horizon. A shopper's group has at most a row per product. One
product, though, may hold a large share of all pairs, so its shoppers with the
same sums are first counted together (a map-side partial aggregate), only the
distinct sums are ranked, and the wanted pairs look their ranks up. A zero sum
ranks right after all sums above zero, so pairs without a type cost no rows:
their rank follows from one count per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, HORIZONS

RANK_KINDS = (("sort", "user_id"), ("isort", "sku_id"))


def ranks_within(group: str, ties: Column, horizons) -> Column:
    """Per horizon, 1 + the number of pairs with a larger sum of the same type in the row's group; a row stands for `ties` pairs."""
    rows = Window.partitionBy(group, "type")
    return F.array(*[(F.sum(ties).over(rows) - F.sum(ties).over(rows.orderBy(f"w_{i}")) + 1).cast("int") for i in horizons])


def rank_name(kind: str, i: int, k: int) -> str:
    return f"{kind}_{i}d_{k}"


def rank_columns(horizons=HORIZONS) -> list[str]:
    """Wide rank names: horizon ascending, sort before isort, then type."""
    return [rank_name(kind, i, k) for i in horizons for kind, _ in RANK_KINDS for k in ACTION_TYPES]


def _ranks(sums: DataFrame, pairs: DataFrame | None, horizons) -> tuple[DataFrame, dict]:
    """(one row per pair, SQL text of its rank by (kind, horizon, type))."""
    values = [f"w_{i}" for i in horizons]
    above = sums.where(F.col("type").isin(*ACTION_TYPES))
    of_products = above.groupBy("sku_id", "type", *values).agg(F.count(F.lit(1)).alias("_ties")).select(
        "sku_id", "type", *values, ranks_within("sku_id", F.col("_ties"), horizons).alias("isort"))
    rows = sums.select("*", ranks_within("user_id", F.lit(1), horizons).alias("sort"))
    if pairs is not None:
        rows = rows.join(pairs.select("user_id", "sku_id"), ["user_id", "sku_id"], "left_semi")
    rows = rows.join(of_products, ["sku_id", "type", *values], "left").groupBy("user_id", "sku_id").agg(
        F.min("_first").alias("_first"),
        F.map_from_entries(F.collect_list(F.struct("type", F.struct("sort", "isort")))).alias("_seen"))
    for kind, key in RANK_KINDS:
        counts = above.groupBy(key).agg(*[
            F.expr(f"count_if(type = {k} AND w_{i} > 0) AS _{kind}_{i}_{k}") for i in horizons for k in ACTION_TYPES])
        rows = rows.join(counts, key, "left")
    return rows, {
        (kind, i, k): f"if(_first <= {i}, CAST(coalesce(_seen[{k}].{kind}[{at}], _{kind}_{i}_{k} + 1, 1) AS INT), 0)"
        for kind, _ in RANK_KINDS for at, i in enumerate(horizons) for k in ACTION_TYPES}


def multi_horizon_ranks(sums: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per pair and horizon of pair_type_sums, its ranks sort_1..6 and isort_1..6; 0 where inactive.

    The sums are read by several branches, so pass a stored table. All pairs are ranked;
    with `pairs` (user_id, sku_id), only those are returned.
    """
    horizons = [int(c[2:]) for c in sums.columns if c.startswith("w_")]
    rows, told = _ranks(sums, pairs, horizons)
    names = [(kind, k) for kind, _ in RANK_KINDS for k in ACTION_TYPES]
    by_horizon = ", ".join(
        f"struct({i} AS horizon, {', '.join(f'{told[kind, i, k]} AS {kind}_{k}' for kind, k in names)})" for i in horizons)
    return rows.select("user_id", "sku_id", F.expr(f"inline(array({by_horizon}))"))


def pair_ranks(sums: DataFrame, pairs: DataFrame, horizons=HORIZONS) -> DataFrame:
    """The ranks of multi_horizon_ranks in one row per pair: sort_{i}d_{k} and isort_{i}d_{k}."""
    rows, told = _ranks(sums, pairs, horizons)
    return rows.select("user_id", "sku_id", *[F.expr(f"{text} AS {rank_name(*name)}") for name, text in told.items()])


def ranks_by_pair(ranks: DataFrame, horizons=HORIZONS) -> DataFrame:
    """The rows of multi_horizon_ranks side by side: per pair, sort_{i}d_{k} and isort_{i}d_{k}."""
    return ranks.groupBy("user_id", "sku_id").agg(*[
        F.expr(f"max(if(horizon = {i}, {kind}_{k}, NULL)) AS {rank_name(kind, i, k)}")
        for i in horizons for kind, _ in RANK_KINDS for k in ACTION_TYPES])
