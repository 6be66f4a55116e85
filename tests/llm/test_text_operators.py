"""Mixing, packing, token counts and the two classifiers on made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import language, mixing, packing, toxicity
from carelens.llm.token_counts import trie_counts, unigram_scores, unigram_token_counts
from llm.helpers import prose

DOCS = "doc_id bigint, text string, source string, size string"


def shares(sizes, weights, cap):
    """Targets by sharing what full sources leave over, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(cap * sizes[s] for s in full)
        rest = [s for s in names if s not in full]
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s for s in rest if target[s] > cap * sizes[s]}
        if not over:
            return target | {s: cap * sizes[s] for s in full}
        full |= over


def test_mixture_meets_targets(spark):
    rng = random.Random(0)
    counts = {"b": 900, "B": 40, "é": 30, "a": 5, None: 60}
    rows = [(i, prose(i, rng.randrange(1, 40)), s, "x") for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    rows += [(None, "no id here", "a", None), (7000, None, "a", None), (7001, "", "b", None), rows[0]]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    expected = shares(sizes, (1, 2, 3), 3)
    source_of = {r[0]: r[2] for r in rows}
    taken, got = defaultdict(int), mixing.mixture(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(expected[source])
        assert row.taken <= 3 * row.size and (row.size == 0 or row.taken % row.size == 0)
        taken[source] += row.taken
    assert all(abs(taken[s] - expected[s]) <= 40 for s in expected)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixture(docs).collect()))
    used = mixing.mixed_documents(docs)
    assert used.columns == docs.columns
    assert used.select(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(taken.values())


def test_mixture_of_nothing(spark):
    assert mixing.mixture(spark.createDataFrame([], DOCS)).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(40):
        points = np.concatenate([[0], np.cumsum(rng.integers(1, 200, 14))])
        fines = rng.integers(0, 40, 15)
        cost = [0.0]
        for j in range(1, 15):
            spans = [(i, int(points[j] - points[i])) for i in range(j) if points[j] - points[i] <= 512]
            cost.append(fines[j] + min(cost[i] + (0 if n in (128, 256, 512) else 512 - n) for i, n in spans))
        cuts = [0, *packing.best_cuts(points, fines, 512)]
        paid = sum(0 if b - a in (128, 256, 512) else 512 - (b - a) for a, b in zip(cuts, cuts[1:]))
        assert paid + sum(fines[np.searchsorted(points, c)] for c in cuts[1:]) == cost[-1]


def test_packed_pieces_hold_every_token_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "BLOCK_TOKENS", 5000)
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [prose(i, 30 * i) + "." for i in range(40)] + [None, "", "z" * 9000, "a <|endoftext|> b", "ü\U0001f600\n\n  x", "7 " * 5000]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(1, texts[1], None, None)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS).coalesce(2), folder).collect()
    placed, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = reference.encode(texts[p.doc_id] or "", add_special_tokens=False).ids + [1]
        assert p.doc_tokens == len(ids) and p.length > 0
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start: p.start + p.length], "<u4").tobytes())
        placed[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append((p.start, p.length))
    for spans in placed.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 2048
    whole = sum(len(reference.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    assert sum(n for spans in found.values() for _, n in spans) == whole
    full = sum(n if n & (n - 1) == 0 else 2048 for n in (sum(n for _, n in s) for s in placed.values()))
    assert full < 1.1 * whole
    assert packing.pack_documents(spark.createDataFrame([], DOCS), folder).count() == 0


def test_very_long_runs_keep_their_tokens():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference, tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.ByteTokenizer(folder)
    n = 1_000_000
    for text in (" " * n, "a." + " " * n + "b", "a" + "\n" * n + "b", " \n\t" * n + "<|endoftext|> a", "\u3000" * n + "é", "z" * n):
        assert tokenizer.encode(text) == reference.encode(text, add_special_tokens=False).ids


def best_count(word, scores, fallback):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        ways = [(best[end - 1][0] + size * fallback, best[end - 1][1] - size)]
        ways += [(best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in scores]
        best.append(max(ways))
    return -best[-1][1]


def test_shared_prefixes_do_not_change_counts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = unigram_scores(model)
    words = {"▁" + w for seed in range(5) for w in prose(seed, 60, "de").split()} | {"▁", "▁walk", "▁walking", "▁walks", "▁漢字\U0001f600"}
    fallback = min(scores.values()) - 10.0
    assert trie_counts(words, scores) == {w: best_count(w, scores, fallback) for w in words}
    rows = [(1, "walks  walking\nwalks", None, None), (1, "walks  walking\nwalks", None, None), (2, None, None, None), (None, " ", None, None)]
    got = [tuple(r) for r in unigram_token_counts(spark.createDataFrame(rows, DOCS), model).collect()]
    count = 2 * best_count("▁walks", scores, fallback) + best_count("▁walking", scores, fallback)
    assert got == [(1, 3, count), (1, 3, count), (2, 0, 0), (None, 0, 0)]


def test_languages_are_told_apart(spark):
    known = [(prose(i, 60, lang), lang) for i in range(40) for lang in ("en", "de")]
    model = language.fit_languages(known)
    texts = [(prose(100 + i, 50, lang), lang) for i in range(20) for lang in ("en", "de")]
    texts += [(prose(1, 2000, "de") + prose(2, 300), "de"), (None, "und"), ("", "und"), ("12 !?", "und")]
    rows = [(i, t, want, None) for i, (t, want) in enumerate(texts)]
    found = spark.createDataFrame(rows, DOCS).select("source", language.language(F.col("text"), model).alias("f"))
    for row in found.collect():
        assert row.f.lang == row.source and 0 <= row.f.score <= 1
    none = spark.createDataFrame(rows[:1], DOCS).select(language.language(F.col("text"), language.fit_languages([])))
    assert none.first()[0].lang == "und"


def test_texts_in_no_learned_language_are_told(spark):
    # Two made-up languages are learned, and a third one and random letters are not.
    rng = random.Random(4)
    sounds = {"x": ["ka", "lu", "mi", "ro", "ten"], "y": ["schra", "ög", "blei", "nd", "pf"], "z": ["vost", "cek", "juw", "hyi", "dda"]}

    def text(lang, words):
        return " ".join("".join(rng.choices(sounds[lang], k=rng.randrange(1, 4))) for _ in range(words))

    model = language.fit_languages([(text(lang, 90), lang) for lang in "xy" for _ in range(60)])
    texts = [(text(lang, words), str(lang != "z")) for lang in "xyz" for words in (20, 80, 3000) for _ in range(10)]
    texts += [("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)), "False") for _ in range(10)]
    texts += [(text("x", 60).replace(" ", " %%%, 12 "), "True"), (None, "False"), ("12", "False")]
    rows = [(i, t, want, None) for i, (t, want) in enumerate(texts)]
    found = spark.createDataFrame(rows, DOCS).select("source", language.language(F.col("text"), model)["known"].alias("known"))
    assert all(str(r.known) == r.source for r in found.collect())


def test_labels_share_a_small_sample(spark, monkeypatch):
    from carelens.llm import samples

    monkeypatch.setattr(samples, "LARGEST_SAMPLE", 6)
    rows = spark.createDataFrame([(i, f"text {i}", "abc"[i % 3]) for i in range(60)], "doc_id bigint, text string, label string")
    got = samples.labelled_sample(rows.select("doc_id", "label"), rows, 10)
    assert [label for _, label in got] == list("aabbcc")


def test_toxic_passages_are_found(spark):
    # Made-up insults, mixed into made-up prose.
    def text(seed, toxic):
        words = prose(seed, 90).split()
        for k in range(4 if toxic else 0):
            words.insert(20 * k + seed % 7, random.Random(seed + k).choice(["blockhead", "numbskull", "dimwitted"]))
        return " ".join(words)

    model = toxicity.fit_toxicity([(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)])
    rows = [(i, text(1000 + i, i % 2), str(i % 2), None) for i in range(200)] + [(900, None, "0", None), (901, "", "0", None)]
    scored = spark.createDataFrame(rows, DOCS).select("source", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    right = [(r.s >= 0.5) == (r.source == "1") for r in scored]
    assert sum(right) >= 0.95 * len(right) and scored[-1].s == scored[-2].s == 0
    assert toxicity.fit_toxicity([]) is None
