"""Linked vectors against the cosines of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from cartsignal.llm import similar_vectors
from cartsignal.llm.similar_vectors import lattice_points, near_duplicate_vectors, table_sizes


def brute(rows):
    ids = [i for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    known = dict(rows)
    links = {i: {j for j in ids if j != i and len(known[i]) == len(known[j])
                 and np.dot(known[i], known[j]) >= 0.9 * np.linalg.norm(known[i]) * np.linalg.norm(known[j])} for i in ids}
    out = {}
    for i, _ in rows:
        reached, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        out[i] = (len(links.get(i, ())), min(reached), min(reached) == i)
    return out


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 1.5
    point, beside = lattice_points(x)
    for p in (point, beside):
        assert ((2 * p) % 1 == 0).all() and (p.sum(axis=1) % 2 == 0).all()
        assert all(len(set((line % 1).tolist())) == 1 for line in p)
    assert np.allclose(((beside - point) ** 2).sum(axis=1), 2)
    assert (((x - point) ** 2).sum(axis=1) <= ((x - beside) ** 2).sum(axis=1) + 1e-9).all()
    assert (((x - point) ** 2).sum(axis=1) <= 1 + 1e-9).all()      # no point of space is farther from the lattice


@pytest.mark.parametrize("block, cell_rows", [(1_000, 2_000), (20, 2_000), (1_000, 50)])
def test_links_equal_all_cosines(spark, monkeypatch, block, cell_rows):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", cell_rows)
    dice = np.random.default_rng(2)
    centres = dice.normal(size=(40, 32))
    values = [c + dice.normal(size=32) * noise for c in centres for noise in (0, 0, 0.1, 0.2, 0.25)]
    values += [centres[0] + dice.normal(size=32) * 0.05 for _ in range(60)] + [centres[1]] * 30
    values += [dice.normal(size=7) for _ in range(5)] + [np.ones(7), np.ones(7) * 1e200, np.ones(7) * 1e-200]
    rows = [(3 * i + 5, v.tolist()) for i, v in enumerate(dice.permutation(np.array(values, dtype=object)))]
    rows += [(1, None), (2, [0.0] * 32), (3, [float("nan")] + [1.0] * 31), (4, [None] + [1.0] * 31), (9_999, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table).collect()}
    scaled = [(i, v if v is None or None in v or len(v) != 7 else (np.array(v) / np.abs(v).max()).tolist()) for i, v in rows]
    assert found == brute(scaled)


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 5, 6), (2, [1.0, 2.1], 5, 6), (None, [1.0, 2.0], 5, 6)],
                                 "vec_id int, embedding array<float>, node int, mark int")
    assert {tuple(r) for r in near_duplicate_vectors(rows).collect()} == {(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)}
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


def test_large_tables_get_smaller_cells():
    sizes = [table_sizes(n) for n in (0, 1_000, 10**6, 10**8)]
    assert [points for points, _ in sizes] == [1, 1, 2, 3]
    assert all((1 - similar_vectors.NEAR ** points) ** tables <= 1e-3 for points, tables in sizes)
