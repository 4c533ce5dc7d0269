"""Nearest vectors against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.llm import vector_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, every, k):
    """(score, id) of the k best other rows of each query, by id."""
    usable = {i: np.array(v, dtype="float32").astype("float64") for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids, table = list(usable), np.array(list(usable.values()))
    found = {}
    for i in ids:
        if i % every == 0:
            scores = table @ usable[i]
            found[i] = sorted((-s, j) for s, j in zip(scores.tolist(), ids, strict=True) if j != i)[:k]
    return found


def searched(spark, rows, every, k=20):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = {}
    for r in vector_neighbours.nearest_vectors(table, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def recall(got, wanted):
    hits = sum(len({j for _, j in got.get(i, ())} & {j for _, j in best}) for i, best in wanted.items())
    return hits / sum(map(len, wanted.values()))


def test_scattered_and_clustered_vectors_are_found(spark):
    draw = np.random.default_rng(3)
    scattered = draw.standard_normal((4000, 24)) * draw.uniform(0.2, 3, (4000, 1))
    clustered = draw.standard_normal((40, 24)).repeat(100, axis=0) + 0.1 * draw.standard_normal((4000, 24))
    for table in (scattered, clustered):
        rows = [(i, v.tolist()) for i, v in enumerate(table.astype("float32"))]
        got, wanted = searched(spark, rows, 20), brute_force(rows, 20, 20)
        assert got.keys() == wanted.keys() and all(len(best) == 20 for best in got.values())
        assert recall(got, wanted) >= 0.9
        for i, best in got.items():
            assert best == sorted(best)
            assert all(-far == pytest.approx(float(np.dot(rows[i][1], rows[j][1])), abs=1e-9) for far, j in best)


def test_far_leaves_are_left_out():
    draw = np.random.default_rng(4)
    table = draw.standard_normal((50, 24)).repeat(200, axis=0) + 0.02 * draw.standard_normal((10_000, 24))
    longest = np.linalg.norm(table, axis=1).max()
    cells = vector_neighbours._fit_cells(table[::10], np.arange(1000), longest, 4, 7)
    own = cells.cell_of(cells.project_rows(table), np.arange(10_000))
    assert np.bincount(own, minlength=16).max() < 2000
    tree = vector_neighbours._Cell(np.arange(10_000), table, cells, 10)
    verified = []
    rows = tree.scaled

    class Counted:
        def __getitem__(self, part):
            verified.append(part.stop - part.start)
            return rows[part]

    tree.scaled = Counted()
    tree.search(np.array([0]), table[:1], np.array([-np.inf]))
    assert sum(verified) < 7000


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0, 0.5]) for i in range(300)]  # one vector many times: ties go to the smaller ids
    rows += [(300, None), (320, [0.0, 0.0, 0.0]), (340, [1.0, None, 1.0]), (360, [math.nan, 1.0, 1.0]), (380, [math.inf, 1.0, 1.0]), (400, [1.0])]
    rows += [(None, [9.0, 9.0, 9.0]), (500, [2.0, 1.0, 0.0]), (500, [2.0, 1.0, 0.0])]
    got = searched(spark, rows, 20, 5)
    assert got.keys() == {*range(0, 300, 20), 500}
    assert [j for _, j in got[0]] == [500, 1, 2, 3, 4] and [j for _, j in got[500]] == [0, 1, 2, 3, 4]


def test_few_or_no_rows(spark):
    rows = [(i, [float(i), 1.0]) for i in range(4)]
    assert searched(spark, rows, 1) == brute_force(rows, 1, 20)
    assert searched(spark, [], 1) == {} and searched(spark, rows[:1], 1) == {}
