"""The best scores of baskets, against all scores of made-up likeness."""

from collections import Counter, defaultdict
from random import Random

from cartsignal.operators.suggestions import best_scores


def test_best_scores_read_only_the_best_of_long_lists(spark):
    draw = Random(3)
    # Made-up thousandths of likeness, so that ties are common; product 0 is like all others.
    like = {(0, q): draw.randint(1, 9) for q in range(1, 400)}
    like |= {(p, q): draw.randint(1, 9) for p in range(1, 9) for q in draw.sample(range(9, 400), 5 * p)}
    baskets = {u: draw.sample(range(9), 1 + u % 3) for u in range(30)} | {30: [0]}
    needed = {u: 7 if u % 2 else 60 for u in baskets}
    likeness = spark.createDataFrame([(p, q, n) for (p, q), n in like.items()], "basket_sku long, sku_id long, n int").selectExpr(
        "basket_sku", "sku_id", "cast(n / 1000 as decimal(28,15)) as likeness")
    found = defaultdict(dict)
    for r in best_scores(spark.createDataFrame([(u, p) for u, b in baskets.items() for p in b], "user_id long, basket_sku long"),
                         likeness, spark.createDataFrame(list(needed.items()), "user_id long, needed long")).collect():
        found[r.user_id][r.sku_id] = r.score
    for u, basket in baskets.items():
        scores = Counter()
        for (p, q), n in like.items():
            scores[q] += n * (p in basket)
        best = lambda s: sorted(((-x, q) for q, x in s.items() if x > 0))[:needed[u]]
        assert best({q: round(s * 1000) for q, s in found[u].items()}) == best(scores)
    assert len(found[30]) == needed[30]
