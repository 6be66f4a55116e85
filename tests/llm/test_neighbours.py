"""The permutation index against a full search."""

import numpy as np
from pyspark.sql import functions as F

from carelens.llm import neighbours

VECTORS = "vec_id bigint, embedding array<double>, score int"


def search(spark, rows, k):
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, k)
    return [tuple(r) for r in found.orderBy("query_id", "rank").collect()]


def exact(rows, k):
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for i in np.flatnonzero(ids % 10 == 0):
        score = (matrix * matrix[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        yield from ((int(ids[i]), n + 1, int(ids[j]), float(score[j])) for n, j in enumerate(order))


def test_small_tables_are_searched_in_full(spark):
    rng = np.random.default_rng(0)
    rows = [(i, (rng.normal(size=6) * rng.uniform(0.1, 9)).tolist(), i) for i in range(120)]
    rows += [(200 + i, rows[3][1], 0) for i in range(4)]
    odd = [(300, None, 0), (310, [0.0] * 6, 0), (320, [float("nan")] * 6, 0), (None, rows[0][1], 0), (330, [1.0, None], 0)]
    got, expected = search(spark, rows + odd, 7), list(exact(rows, 7))
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected], rtol=1e-12)


def test_fewer_rows_than_asked_for_and_none(spark):
    assert [r[:3] for r in search(spark, [(10, [1.0], 0), (11, [2.0], 0)], 5)] == [(10, 1, 11)]
    assert search(spark, [(10, [1.0], 0)], 5) == []
    assert search(spark, [], 5) == []


def test_copies_keep_their_ties_and_leave_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_RERANKED", 50)
    rng = np.random.default_rng(2)
    common = rng.normal(size=16)
    common /= np.linalg.norm(common)
    near = [common * 1.1 + 0.05 * rng.normal(size=16) for _ in range(8)]
    vectors = [common] * 600 + near + list(rng.normal(size=(900, 16)) * 0.2)
    rows = [(int(i), v.tolist(), 0) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    asked = {r[0] for r in rows[:608] if r[0] % 10 == 0}
    got, expected = ([r[:3] for r in found if r[0] in asked] for found in (search(spark, rows, 12), exact(rows, 12)))
    assert got == sorted(expected) and len(got) == 12 * len(asked)


def test_recall_over_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 150)
    monkeypatch.setattr(neighbours, "LEAST_RERANKED", 50)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.random.default_rng(1).normal(size=(3000, 32)))]
    got, expected = ({r[::2] for r in found} for found in (search(spark, rows, 10), exact(rows, 10)))
    pairs = {(q, v) for q, _, v, _ in search(spark, rows, 10)}
    wanted = {(q, v) for q, _, v, _ in exact(rows, 10)}
    assert len(got) == len(expected) and len(pairs & wanted) >= 0.9 * len(wanted)
