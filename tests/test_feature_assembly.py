"""The feature maps against the component jobs they are defined by, joined one by one."""

import pytest
from pyspark.sql import functions as F

from cartsignal.plans import features as FT
from cartsignal.plans import jobs


def as_dict(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def check(mapped, keys, component, names, rename=None, missing=0.0):
    rename = rename or {}
    comp = as_dict(component, keys)
    for key, feats in mapped.items():
        row = comp.get(key)
        for n in names:
            want = missing if row is None or row[rename.get(n, n)] is None else float(row[rename.get(n, n)])
            got = feats[n]
            assert (got is None and want is None) or got == pytest.approx(want, abs=1e-9), (key, n, got, want)


@pytest.fixture(scope="module")
def pair_maps(spark, sf001):
    df = jobs.pair_scoring_set(spark, sf001)
    return {(r["user_id"], r["sku_id"]): r["features"] for r in df.collect()}


def test_pair_counts_and_ranks(spark, sf001, pair_maps):
    check(pair_maps, ["user_id", "sku_id"], jobs.multi_horizon_counts(spark, sf001),
          [c for c in FT.PAIR_FEATURES if c.startswith("action_")])
    ranks = jobs.multi_horizon_ranks(spark, sf001).collect()
    by_pair = {}
    for r in ranks:
        for kind in ("sort", "isort"):
            for k in range(1, 7):
                by_pair.setdefault((r["user_id"], r["sku_id"]), {})[f"{kind}_{r['horizon']}d_{k}"] = r[f"{kind}_{k}"]
    for key, feats in pair_maps.items():
        for name, value in by_pair[key].items():
            assert feats[name] == value, (key, name)


def test_pair_weights_sum_over_brands(spark, sf001, pair_maps):
    sums = jobs.pair_decayed_actions(spark, sf001).groupBy("user_id", "sku_id").agg(
        *[F.sum(f"weight_{k}").alias(f"weight_{k}") for k in range(1, 7)])
    check(pair_maps, ["user_id", "sku_id"], sums, [f"weight_{k}" for k in range(1, 7)])


def test_pair_dimension_features(spark, sf001, pair_maps):
    by_user = {(k[0],): v for k, v in pair_maps.items()}
    by_sku = {(k[1],): v for k, v in pair_maps.items()}
    check(by_user, ["user_id"], jobs.user_profile(spark, sf001), list(FT.USER_PROFILE_COLUMNS))
    check(by_user, ["user_id"], jobs.user_conversion_ratios(spark, sf001), [c for c in FT.PAIR_FEATURES if c.startswith("user_") and c.endswith("ratio")])
    check(by_sku, ["sku_id"], jobs.product_profile(spark, sf001), ["sku_cate", "sku_brand", *[c for c in FT.PAIR_FEATURES if c[:2] in ("a1", "a2", "a3")]],
          rename={"sku_cate": "cate", "sku_brand": "brand"})
    check(by_sku, ["sku_id"], jobs.comment_profile(spark, sf001), ["has_bad_comment", "bad_comment_rate"] + [f"comment_num_{v}" for v in range(5)])
    check(by_sku, ["sku_id"], jobs.product_conversion_ratios(spark, sf001), [c for c in FT.PAIR_FEATURES if c.startswith("product_")])
    check(by_sku, ["sku_id"], jobs.product_popularity(spark, sf001), ["cnt", "trend"])


def test_pair_rows_are_the_candidates(spark, sf001, pair_maps):
    cands = {(r["user_id"], r["sku_id"]) for r in jobs.target_pair_candidates(spark, sf001).collect()}
    assert set(pair_maps) == cands


def test_user_features_match_components(spark, sf001):
    maps = {(r["user_id"],): r["features"] for r in jobs.user_scoring_set(spark, sf001).collect()}
    check(maps, ["user_id"], jobs.multi_horizon_user_counts(spark, sf001), [c for c in FT.USER_FEATURES if c.startswith("action_")])
    check(maps, ["user_id"], jobs.user_decayed_actions(spark, sf001), [f"weight_{k}" for k in range(1, 7)])
    check(maps, ["user_id"], jobs.user_interaction_count(spark, sf001), ["inter_num"])
    all_time = jobs.user_conversion_ratios(spark, sf001)
    check(maps, ["user_id"], all_time.select("user_id", *[F.col(c).alias(f"{c}_all") for c in all_time.columns[1:]]),
          [c for c in FT.USER_FEATURES if c.endswith("_all")])
    profiles = jobs.active_user_profiles(spark, sf001)
    check(maps, ["user_id"], profiles, [c for c in FT.USER_FEATURES if c.startswith(("age_", "sex_", "user_lv_cd_", "reg_time_"))], missing=None)
