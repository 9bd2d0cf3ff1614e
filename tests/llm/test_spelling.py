"""Spelling variants against comparing every word with every other one. All words are made up for the tests."""

import random

import numpy as np
import pytest

from cartsignal.llm import spelling
from cartsignal.llm.spelling import near_words, spelling_variants, vocabulary


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute(counts, factor=10):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= factor * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    return out


def words_of(dice, number, letters, lengths):
    found = {"".join(dice.choice(letters) for _ in range(dice.randint(*lengths))) for _ in range(number)}
    return {w: dice.choice([1, 2, 9, 20, 90, 200, 2000]) for w in found}


def test_scan_finds_all_pairs_of_a_sorted_list():
    words = sorted(words_of(random.Random(1), 400, "abé", (3, 8)))
    for shared in ("", "zz"):
        listed = [shared + w for w in words]
        every = np.ones(2 * len(listed), bool)
        at, to = near_words(listed * 2, np.repeat([0, 1], len(listed)), every, every, len(shared))
        pairs = {(a, b) for a, x in enumerate(listed) for b, y in enumerate(listed) if one_edit(x, y)}
        assert sorted(zip(at.tolist(), to.tolist())) == sorted(pairs | {(a + len(listed), b + len(listed)) for a, b in pairs})


@pytest.mark.parametrize("block", [10_000, 7])
def test_variants_equal_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    counts = words_of(random.Random(2), 500, "abéc", (1, 7)) | {"aaaaaaaaaaaa": 5, "aaaaaaaaaaab": 500, "aaaaaaaaaabb": 50_000}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: r for r in spelling_variants(rows).collect()}
    told = {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in found.items()}
    assert told == brute(counts)
    for word, r in found.items():
        while told[word][0]:
            word = told[word][0]
        assert r["root"] == word
    assert found["aaaaaaaaaaaa"]["root"] == "aaaaaaaaaabb"


def test_vocabulary_of_odd_texts(spark):
    docs = spark.createDataFrame([("Straßen-STRAßEN straßen1 short",), (None,), ("",), ("Élèves123ÉLÈVES Élèves",),
                                  ("longword " * 50_000,), ("once-only",)], "text string")
    assert {tuple(r) for r in vocabulary(docs, shortest=6).collect()} == {
        ("straßen", 3), ("Élèves", 2), ("longword", 50_000)}


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, 4), ("", 5), ("word", 2), ("word", 3), ("ward", 50)], "word string, n long")
    assert {tuple(r) for r in spelling_variants(rows).collect()} == {
        ("word", "ward", "ward", 5, 1, 50), ("ward", None, "ward", 50, 1, None)}
    assert spelling_variants(rows.limit(0)).count() == 0
