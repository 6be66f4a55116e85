"""The toxicity and language reports on whole tables, and both models against plain versions."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from carelens.llm import language, toxicity
from carelens.llm.archives import page_archives
from llm.helpers import prose

DOCS = "doc_id bigint, text string, lang string, source string, score string, label string"
LABELS = "doc_id bigint, quality int, toxic int, text string"


def write_tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.mode("overwrite").parquet(folder + "/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.mode("overwrite").parquet(folder + "/labels.parquet")
    return folder


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds if doc_id is not None else 0


def insulted(seed, toxic):
    # Made-up insults, mixed into made-up prose.
    words = prose(seed, 70).split()
    for k in range(4 if toxic else 0):
        words.insert(15 * k + seed % 7, random.Random(seed + k).choice(["blockhead", "numbskull", "dimwitted"]))
    return " ".join(words)


def test_toxicity_of_a_table_is_learned_from_the_training_fold_alone(spark, scratch_dir):
    docs = [(i, insulted(i, i % 3 == 0), "en", "s", "x", "y") for i in range(300)]
    docs += [(900, None, None, None, None, None), (901, "", "en", "s", "", ""), (None, docs[0][1], None, None, None, None),
             docs[3], (902, insulted(1, False) + " word" * 200_000, None, None, None, None)]
    right = [(i, None, int(i % 3 == 0), "other") for i in range(300)] + [(None, 1, 1, None), (901, 1, None, None)]
    got = toxicity.document_toxicity(spark, write_tables(spark, scratch_dir + "/a", docs, right)).collect()
    assert len(got) == len(docs)
    for row in got:
        assert row.held_out == (fold(row.doc_id, 5) == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
    unseen = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert len(unseen) > 40 and sum(r.predicted == int(r.doc_id % 3 == 0) for r in unseen) >= 0.95 * len(unseen)
    assert {r.doc_id: r.predicted for r in got if (r.doc_id or 0) >= 900} == {900: 0, 901: 0, 902: 0}
    # Wrong labels in the held-out fold, and other languages and sources, change no score.
    wrong = [(i, q, 1 - t if i is not None and t is not None and fold(i, 5) == 0 else t, x) for i, q, t, x in right]
    moved = [(i, text, "xx", str(i), None, None) for i, text, *_ in docs]
    again = toxicity.document_toxicity(spark, write_tables(spark, scratch_dir + "/b", moved, wrong)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_languages_of_a_table_are_learned_from_the_training_folds_alone(spark, scratch_dir):
    docs = [(i, prose(i, 60, "de" if i % 3 else "en"), "de" if i % 3 else "en", "s", "x", "y") for i in range(150)]
    docs += [(900, None, "en", None, None, None), (901, "12 !", "en", "s", "", ""), (None, docs[0][1], "en", None, None, None),
             docs[3], (902, prose(7, 60_000, "de"), None, None, None, None)]
    got = language.document_languages(spark, write_tables(spark, scratch_dir + "/a", docs, [])).collect()
    assert len(got) == len(docs)
    for row in got:
        assert row.held_out == (fold(row.doc_id, 3) == 1) and 0 <= row.score <= 1
        if row.doc_id is not None and row.doc_id < 150:
            assert row.lang_pred == ("de" if row.doc_id % 3 else "en")
    assert {r.doc_id: r.lang_pred for r in got if (r.doc_id or 0) >= 900} == {900: "und", 901: "und", 902: "de"}
    moved = [(i, text, "xx" if fold(i, 3) == 1 else lang, str(i), None, None) for i, text, lang, *_ in docs]
    again = language.document_languages(spark, write_tables(spark, scratch_dir + "/b", moved, [])).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_empty_tables_give_no_rows(spark, scratch_dir):
    import corpus_pipeline

    folder = write_tables(spark, scratch_dir, [], [])
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(folder + "/pages.parquet")
    assert page_archives(spark, folder).collect() == []
    assert toxicity.document_toxicity(spark, folder).collect() == []
    assert language.document_languages(spark, folder).collect() == []
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize("gram_bytes", toxicity.GRAMS)
def test_marking_grams_equal_plain_counts(gram_bytes):
    toxic, ordinary = ([toxicity.lowered(insulted(i, wanted)) for i in range(60)] for wanted in (True, False))

    def held(texts):
        return Counter(g for t in texts for g in {t[i: i + gram_bytes] for i in range(len(t) - gram_bytes + 1)})

    def unlikely(count, total, rate):
        return sum(n * math.log(p) for n, p in ((count, rate), (total - count, 1 - rate)) if n)

    a, b = held(toxic), held(ordinary)
    for odds in toxicity.ODDS:
        expected = set()
        for gram, n in a.items():
            both = (n + b[gram]) / 120
            gain = unlikely(n, 60, n / 60) + unlikely(b[gram], 60, b[gram] / 60)
            gain -= unlikely(n, 60, both) + unlikely(b[gram], 60, both)
            if 2 * gain >= toxicity.EVIDENCE and n / 60 > odds * (b[gram] + 0.5) / 61:
                expected.add(int.from_bytes(gram, "big"))
        assert expected and set(toxicity.marking_grams(toxic, ordinary, gram_bytes, odds).tolist()) == expected


def test_folded_weights_equal_regression_on_the_kernel_itself():
    # With every training text a landmark, the approximation is exact.
    sample = [(prose(i, 30, lang), lang) for i in range(20) for lang in ("en", "de")] + [(prose(i, 8) + " zzz", "zz") for i in range(20)]
    model = language.fit_languages(sample)

    def grams(text):
        data = text.lower().encode()
        return {data[i: i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}

    taught = [grams(text) for text, _ in sample]
    known = set().union(*taught)

    def kernel(text):
        return [len(text & t) / math.sqrt(len(text & known) * len(t)) for t in taught]

    among = np.array([kernel(t) for t in taught])
    targets = np.array([[1.0 if label == lang else -1.0 for lang in model.languages] for _, label in sample])
    size = len(sample)
    centre = np.eye(size) - 1 / size
    ridge = language.RIDGE * size / len(model.languages)
    dual = np.linalg.solve(centre @ among @ centre + ridge * np.eye(size), targets - targets.mean(axis=0))
    columns = model.columns()
    for text in (prose(70, 20), prose(71, 25, "de"), "the water", "Qx über"):
        row = (np.array(kernel(grams(text))) - among.mean(axis=0)) @ centre
        expected = np.clip(row @ dual + targets.mean(axis=0), -1, 1)
        assert model.margins([language.lowered(text)], columns) == pytest.approx(expected, abs=1e-3)
