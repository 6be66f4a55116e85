"""Runs of a repeated passage against a word-by-word search for every period."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from carelens.llm.periodic_runs import find_runs, inverse, repeated_runs, run_digests, transform


def slow_runs(words):
    """(start, length, period) of every run, by trying each period from the smallest up."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def passages(rng, size, kinds):
    words = []
    while len(words) < size:
        passage = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 7, 11, 20, 45, 90]))]
        words += (passage * rng.choice([1, 1, 2, 4, 5, 9]))[:rng.randrange(1, 400)]
    return words[:size]


def test_transform_round_trip():
    rows = np.random.default_rng(1).integers(0, 2013265921, (3, 64)).astype(np.uint64)
    assert (inverse(transform(rows)) == rows).all()


def test_runs_equal_slow_search():
    rng = random.Random(1)
    for _ in range(400):
        words = passages(rng, rng.choice([0, 1, 3, 10, 50, 200, 600]), rng.choice([1, 2, 3, 5, 50]))
        assert [(s, n, p) for s, n, p in find_runs(np.array(words, int)).tolist()] == sorted(
            slow_runs(words), key=lambda r: (r[0], r[2]))


def test_runs_of_very_long_texts():
    passage = np.random.default_rng(2).integers(0, 1000, 20_000)
    assert find_runs(np.tile(passage, 5)).tolist() == [[0, 100_000, 20_000]]
    assert find_runs(np.zeros(300_000, int)).tolist() == [[0, 300_000, 1]]


def test_documents_and_digests(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{w}" for w in passages(rng, 300, 40)) for _ in range(20)]
    texts += [None, "", " \t\n ", "a", "no no no no no no", "  Na\tna\x0bna na na na na\r\n ", "é x " * 5, "x" * 100_000]
    rows = list(enumerate(texts)) + [(4, texts[4]), (None, "b " * 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit(1)).withColumn("start", F.lit(2))
    found = sorted(map(tuple, run_digests(docs).collect()), key=lambda r: (r[0] is None, r))
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = sorted(slow_runs(words), key=lambda r: (r[0], r[2]))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        expected.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], *[
            hashlib.sha256(t.encode()).hexdigest() for t in (
                "".join("%d,%d,%d\n" % run for run in runs), " ".join(w for i, w in enumerate(words) if i not in dropped))]))
    assert found == sorted(expected, key=lambda r: (r[0] is None, r))
    assert {r["doc_id"]: r["collapsed"] for r in repeated_runs(docs).collect()}[24] == "no"


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
