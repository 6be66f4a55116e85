"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import hard_negatives as module
from carelens.llm.hard_negatives import hard_negatives, whole_numbers

SCHEMA = "vec_id bigint, label int, vector array<bigint>"


def slow_negatives(rows, k=5, percent=80):
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows
                   if i is not None and label is not None and v is not None and None not in v}, key=lambda r: r[0])
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for positive, one, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and -percent * positive <= -100 * s[0] <= -100 * positive][:k]
            found += [(anchor, one, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(found)


def made_up_rows(seed, count, width, spread):
    """Rows around a few centres, with copies and ties."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, width)) * 20
    vectors = np.floor(centres[rng.integers(0, 8, count)] + rng.normal(size=(count, width)) * spread).astype(int)
    vectors[count // 2: count // 2 + count // 5] = vectors[0]
    return [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("width, spread", [(3, 5), (16, 10)])
def test_negatives_equal_full_comparison(spark, monkeypatch, width, spread):
    # Small blocks and a small sample, so that the tree has three levels and searches are cut too.
    for name, value in {"SAMPLE": 300, "FAN_OUT": 4, "LEAST_SPLIT": 8, "BLOCK_ROWS": 20, "BLOCK_SEARCHES": 7}.items():
        monkeypatch.setattr(module, name, value)
    rows = made_up_rows(width, 700, width, spread)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == slow_negatives(rows)


def test_odd_rows(spark):
    rows = made_up_rows(5, 60, 4, 10)
    rows += [(None, 1, [1, 2, 3, 4]), (200, None, [1, 2, 3, 4]), (210, 1, None), (220, 1, [1, None, 3, 4]), rows[10],
             (230, 1, [0, 0, 0, 0]), (240, 2, [0, 0, 0, 0]), (250, 1, []), (260, 2, [7]), (270, 9, [5, 5, 5, 5])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit("x")).withColumn("score", F.lit(1))
    found = sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))
    assert found == slow_negatives(rows)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_numbers_beyond_double_precision(spark):
    big = 1 << 29
    rows = [(0, 0, [big, 1]), (1, 0, [big, 3]), (2, 1, [big, 2]), (3, 1, [big, 3]), (4, 1, [big, 4])]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == slow_negatives(rows)
    assert [r[3] for r in slow_negatives(rows)] == [3, 2]


def test_subtrees_are_ruled_out():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, 3))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    tree = module.HyperplaneTree(rows[:2000], 1.0, 2)
    leaf = tree.place(rows)
    inner, outer = np.full(50, 0.3), np.full(50, 0.4)
    pairs = set(zip(*(v.tolist() for v in tree.search(rows[:50], inner, outer))))
    angles = np.arccos(np.clip(rows[:50] @ rows.T, -1, 1))
    needed = {(a, int(leaf[b])) for a, b in zip(*np.nonzero((angles >= 0.3) & (angles <= 0.4)))}
    assert needed <= pairs and len(pairs) < 50 * tree.leaves / 2


def test_whole_numbers(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([1.0, float("nan")],), ([1.0, None],), (None,)], "v array<double>")
    assert [r[0] for r in rows.select(whole_numbers(F.col("v"), 256)).collect()] == [[128, -1], None, None, None]
