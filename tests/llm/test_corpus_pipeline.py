"""The chain of stages on small made-up tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from cartsignal.session import materialize

DOCS = "doc_id long, text string, lang string, source string, shard string, label string"


def sentence(draw, size):
    return " ".join("".join(draw.choices("abcdefghijklm", k=draw.randint(2, 7))) for _ in range(size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented texts: good ones of three sources, shouted junk, near copies, leaks, nulls, blanks, repeated rows."""
    draw = random.Random(11)
    root = str(tmp_path_factory.mktemp("corpus"))
    items = [(i, sentence(draw, 20)) for i in range(3)]
    rows = [(i, sentence(draw, 150) + ".", "x", "abc"[i % 3], "s", "l") for i in range(300)]
    labels = [(i, 1, 0) for i in range(300)]
    for i in range(300, 400):
        rows.append((i, "!! ".join(sentence(draw, 40).upper().split()), "x", "a", None, None))
        labels.append((i, 0, 0))
    rows += [(500 + i, rows[i][1] + " tail", "x", "b", None, None) for i in range(10)]
    rows += [(600 + i, f"{sentence(draw, 60)} {text} {sentence(draw, 60)}.", "x", "c", None, None) for i, text in items]
    rows += [(700, None, None, None, None, None), (701, "", None, "a", None, None), (None, sentence(draw, 30), None, None, None, None), rows[0]]
    spark.createDataFrame(rows, DOCS).write.parquet(root + "/documents.parquet")
    spark.createDataFrame(labels + [(None, 1, None)], "doc_id long, quality int, toxic int").write.parquet(root + "/labels.parquet")
    spark.createDataFrame(items + [(None, None)], "item_id long, text string").write.parquet(root + "/benchmark.parquet")
    return root


def test_stages_leave_good_distinct_clean_documents(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        left[name] = docs.collect()
        if name != "sharding":
            assert docs.columns == columns
    ids = {name: {r.doc_id for r in rows} for name, rows in left.items()}
    assert ids["quality"] >= set(range(300)) and len(ids["quality"] & set(range(300, 400))) < 10
    assert ids["near_duplicates"] >= set(range(300)) and not ids["near_duplicates"] & set(range(500, 510))
    assert ids["near_duplicates"] & {600, 601, 602} and not ids["decontamination"] & {600, 601, 602}
    assert ids["decontamination"] >= set(range(300))

    mixed, dealt = left["mixing"], left["sharding"]
    assert Counter((r.doc_id, r.text) for r in mixed) == Counter((r.doc_id, r.text) for r in dealt)
    sizes = Counter(int(r.shard) for r in dealt)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == corpus_pipeline.SHARDS
    for source in "abc":
        share = sum(r.source == source for r in dealt) / len(dealt)
        for shard, size in sizes.items():
            here = sum(r.source == source for r in dealt if int(r.shard) == shard)
            assert abs(here - share * size) < 5 * (size * share * (1 - share)) ** 0.5 + 1


def test_chain_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    assert docs.isEmpty() and "slot" in docs.columns
