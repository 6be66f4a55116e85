"""Near-duplicate documents and vectors, compared with a check of every pair."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from carelens.llm import near_duplicates, vector_duplicates
from carelens.llm.links import bucket_edges
from carelens.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from carelens.llm.shingles import similarity_sketch
from carelens.llm.vector_duplicates import similar_vector_groups
from carelens.llm.work import WorkTables
from llm.helpers import connected, prose

DOCS = "doc_id bigint, text string, score double, id string"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def family(seed, count, words):
    """A text and copies of it with a few words changed each."""
    rng, base = random.Random(seed), prose(seed, words).split()
    yield " ".join(base)
    for n in range(count):
        copy = list(base)
        for _ in range(rng.randrange(1, words // 9)):
            copy[rng.randrange(words)] = f"new{n}"
        yield " ".join(copy)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 400])
def test_document_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "LEAST_WEIGHT", 1)
    texts = [t for seed in range(6) for t in family(seed, 12, 60)] + [prose(s, 40) for s in range(50, 60)]
    texts += [None, "", " \t\n", "One", "one", "two words", "Two words", texts[0].upper(), prose(7, 4000)]
    rows = [(3 * i + 1, t, 0.5, "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[0], None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), width=2).collect()
    sets = {i: shingles(t, 2) for i, t, *_ in rows if i is not None}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = connected(sets, links)
    assert len(got) == len(rows) and len(links) > 50
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert row.n_shingles == len(sets[row.doc_id])
            assert (row.component_id, row.kept) == (expected[row.doc_id], expected[row.doc_id] == row.doc_id)


@pytest.mark.parametrize("part", [2048, 20])
def test_every_pair_of_a_bucket_is_compared(spark, monkeypatch, part):
    monkeypatch.setattr("carelens.llm.links.BUCKET_ROWS", part)
    sketches = np.random.default_rng(6).integers(0, 256, (100, 32)).astype(np.uint8)
    rows = [(1, i, s.tobytes()) for i, s in enumerate(sketches)]
    rows += [(1, 100 + i, (s ^ (np.arange(32) < 20)).astype(np.uint8).tobytes()) for i, s in enumerate(sketches)]
    posts = spark.createDataFrame(rows, "bucket bigint, id bigint, sketch binary")
    edges = bucket_edges(posts, WorkTables(spark), 20).collect()
    assert sorted(tuple(sorted(e)) for e in {frozenset(e) for e in edges}) == [(i, 100 + i) for i in range(100)]


def largest_cluster(monkeypatch, module):
    """Lets ``module`` tell the rows of its largest cluster of candidates."""
    seen, blocks = [], module.comparison_blocks

    def watched(members, *others):
        seen.append(members.groupBy("cluster").count().agg({"count": "max"}).first()[0] or 0)
        return blocks(members, *others)

    monkeypatch.setattr(module, "comparison_blocks", watched)
    return seen


def test_documents_of_one_template_are_not_compared_in_full(spark, monkeypatch):
    seen = largest_cluster(monkeypatch, near_duplicates)
    frame = [f"form{i}" for i in range(200)]  # similarity 0.5
    rows = [(i, " ".join(frame + [f"x{i}y{k}" for k in range(100)]), None, None) for i in range(800)]
    assert near_duplicate_groups(spark.createDataFrame(rows, DOCS), width=2).where("not kept").count() == 0
    assert seen[0] < 10


def test_vectors_of_one_direction_are_not_compared_in_full(spark, monkeypatch):
    seen = largest_cluster(monkeypatch, vector_duplicates)
    rng = np.random.default_rng(8)
    matrix = np.ones(64) + rng.normal(size=(2000, 64))  # mean cosine 0.5
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<double>")
    assert similar_vector_groups(frame).where("n_links > 0").count() == 0
    assert seen[0] < 100


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 80)
    rows = [(5, text, 1.0, "a"), (2, text, 2.0, "b"), (2, text, 2.0, "b"), (9, "else", None, "c"), (None, text, None, None)]
    got = without_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.id or "") for r in got) == [(0, ""), (2, "b"), (9, "c")]


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_sketch_fills_and_estimates():
    rng = np.random.default_rng(0)
    one = similarity_sketch(np.array([5], np.uint64), 64)
    assert len(np.unique(one)) == 64
    common, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (800, 100, 100))
    same = similarity_sketch(np.concatenate([common, a]), 1024) == similarity_sketch(np.concatenate([b, common]), 1024)
    assert abs(same.mean() - 0.8) < 0.05


@pytest.mark.parametrize("block", [1000, 7])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = [c + rng.normal(size=24) * s for c in centres for s in np.linspace(0, 0.6, 12)]
    rows = [(i * 2, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1001, rows[0][1], 0), (1003, [7 * x for x in rows[5][1]], 0), rows[0]]
    odd = [(2001, None, 0), (2003, [0.0] * 24, 0), (2005, [None] + [1.0] * 23, 0), (2007, [float("nan")] * 24, 0),
           (2009, [float("inf")] + [0.0] * 23, 0), (2011, [], 0), (2013, [1.0], 0), (None, rows[0][1], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, id int")
    got = similar_vector_groups(frame).collect()
    ids, matrix = [r[0] for r in rows], np.array([r[1] for r in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = matrix @ matrix.T >= 0.9
    expected = connected(set(ids), [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked)) if ids[a] != ids[b]])
    counts = dict(zip(ids, (linked.sum(axis=1) - 1).tolist()))
    assert len(got) == len(rows) + len(odd)
    for row in got:
        if row.vec_id in counts:
            assert (row.n_links, row.component_id) == (counts[row.vec_id], expected[row.vec_id])
        else:
            assert (row.n_links, row.component_id, row.kept) == (0, row.vec_id, True)


@pytest.mark.parametrize("part", [2048, 20])
def test_vector_pairs_in_crowded_buckets(spark, monkeypatch, part):
    monkeypatch.setattr("carelens.llm.links.BUCKET_ROWS", part)
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(8000, 16))
    matrix[4000:4300] = matrix[:300] + 0.4 * rng.normal(size=(300, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vector_groups(frame).collect()}
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = matrix @ matrix.T >= 0.9
    expected = connected(range(8000), [(int(a), int(b)) for a, b in zip(*np.nonzero(linked)) if a < b])
    assert got == {i: (n - 1, expected[i]) for i, n in enumerate(linked.sum(axis=1).tolist())}


def test_no_vectors(spark):
    assert similar_vector_groups(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
