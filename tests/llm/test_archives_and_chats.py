"""Archives with damage made for the test, quotation links, and the pipeline from end to end."""

import glob
import gzip
import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelens.llm.archives import read_archives, record, salvage, write_archives
from carelens.llm.quotations import reply_ordered
from llm.helpers import prose


def test_archives_return_every_page(spark, scratch_dir):
    long, page = "é" * 700, "page_id bigint, url string, html string, digest string"
    rows = [(1, "http://a/ b\r\nX: y", long, "x"), (8, "http://a/" + "b" * 100_000, "long address", "x"), (9, None, long, "x"), (4, "u", long, None), (2, "u", "short", None),
            (3, "u", "short", None), (5, "u", None, None), (6, "u", "\r\n\r\nWARC/1.1\r\n" * 90, None), (None, "u", long, None)]
    write_archives(spark.createDataFrame(rows, page).repartition(3), scratch_dir + "/warc")
    got = {r.page_id: r for r in read_archives(spark, scratch_dir + "/warc").collect()}
    assert len(got) == len(rows) and not any(r.damage for r in got.values())
    for page_id, _, html, _ in rows:
        payload, row = (html or "").encode(), got[page_id]
        revisit = html == long and page_id != 9
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload


def test_damage_costs_only_the_records_it_hits(spark, scratch_dir):
    rows = [(i, "u", prose(i, 200)) for i in range(30)]
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1), scratch_dir + "/warc")
    with open(glob.glob(scratch_dir + "/warc/part-*")[0], "rb") as file:
        data = file.read()
    whole = list(salvage(data))
    order = [r["page_id"] for r in whole]
    assert sorted(order) == list(range(30))
    hit, cut = whole[7], whole[20]["position"] + 40
    broken = bytearray(data[:cut] + data[whole[22]["position"]:])  # bytes lost in the middle
    broken[hit["position"] + hit["size"] // 2] ^= 255
    found = list(salvage(bytes(b"junk" + broken + data[:50])))
    assert [r["page_id"] for r in found if "damage" not in r] == order[:7] + order[8:20] + order[22:]
    gaps = [r for r in found if "damage" in r]
    assert [(g["position"], g["size"]) for g in gaps][:2] == [(0, 4), (4 + hit["position"], hit["size"])]
    assert len(gaps) == 4 and sum(r["size"] for r in found) == len(broken) + 54
    assert list(salvage(b"")) == []


def test_archives_compressed_as_one_stream_lose_only_damaged_records():
    plain = [record({"page_id": i, "url": "u", "html": prose(i, 3000).encode(), "revisits": False,
                     "digest": hashlib.sha1(prose(i, 3000).encode()).hexdigest()}, "now") for i in range(20)]

    def found(data):
        rows = list(salvage(data))
        return [r["page_id"] for r in rows if "damage" not in r], [r for r in rows if "damage" in r]

    broken = bytearray(b"".join(plain))
    broken[len(b"".join(plain[:7])) + len(plain[7]) // 2] ^= 1
    everything = list(range(20))
    for data in (bytes(broken), gzip.compress(bytes(broken))):
        pages, gaps = found(data)
        assert pages == everything[:7] + everything[8:]
        assert [g.get("inner_size", g["size"]) for g in gaps] == [len(plain[7])]
    packed = gzip.compress(b"".join(plain))
    pages, gaps = found(packed[: len(packed) * 3 // 4] + gzip.compress(plain[0]))
    assert pages[-1] == 0 and pages[:-1] == everything[: len(pages) - 1] and len(pages) > 13 and gaps
    assert found(packed[:-9])[0] == everything
    hit = bytearray(packed)
    hit[len(packed) // 2] ^= 255
    pages, gaps = found(bytes(hit) + gzip.compress(plain[3]))
    assert pages[:9] == everything[:9] and pages[-1] == 3 and gaps


def test_replies_follow_what_they_quote(spark):
    # A made-up mail thread.
    rows = [
        (1, 0, "ann", "Shall we meet on Monday?\nI am free then."),
        (1, 1, "bob", "> Shall we meet on  monday\n\nTuesday suits me better."),
        (1, 2, "cat", "Unrelated: the lift is broken."),
        (1, 3, "ann", "> > Shall we meet on Monday?\n> Tuesday suits me better.\nFine."),
        (1, 4, "dan", ">The lift is broken\n> UNRELATED: the lift is broken.\nAgain?"),
        (1, 5, "eve", "> Nobody wrote this.\nHello"), (1, 6, "eve", None), (1, 7, "eve", "> Fine."),
        (2, 0, "bob", "> Fine.\nOther conversation"), (2, 0, "bob", "> Fine.\nOther conversation"), (None, 1, "x", "y"),
        (2, None, "ann", "> Other conversation\nWhen was this sent?"),
    ]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("depth", F.lit(9))
    got = [(r.conv_id, r.thread, r.turn, r.parent, r.depth, r.text) for r in reply_ordered(frame).collect()]
    assert got == [
        (None, None, 1, None, 0, "y"),
        (1, 0, 0, None, 0, "Shall we meet on Monday?\nI am free then."), (1, 0, 1, 0, 1, "Tuesday suits me better."),
        (1, 0, 3, 1, 2, "Fine."), (1, 0, 7, 3, 3, ""), (1, 2, 2, None, 0, "Unrelated: the lift is broken."),
        (1, 2, 4, 2, 1, "Again?"), (1, 5, 5, None, 0, "Hello"), (1, 6, 6, None, 0, None),
        (2, None, None, None, 0, "When was this sent?"), (2, 0, 0, None, 0, "Other conversation"),
    ]
    assert reply_ordered(frame.where("false")).count() == 0


def test_nested_quotes_lead_to_the_message_that_quoted_them(spark):
    # A made-up mail thread.
    rows = [
        (1, 0, "ann", "Is the door open?"), (1, 1, "bob", "> Is the door open?\nIt was at noon."), (1, 2, "cat", "Lunch?"),
        (1, 3, "dan", "> > Is the door open?\n> [cut]\nNow it is shut."),  # answers turn 1, of which only its quote is left
        (1, 4, "eve", "> > Lunch?\nYes."),  # nobody quoted this before, so it answers the writer
        (1, 5, "fay", ">>> Is the door open?\nThanks."),
    ]
    got = reply_ordered(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {r.turn: r.parent for r in got} == {0: None, 1: 0, 2: None, 3: 1, 4: 2, 5: 3}


@pytest.mark.parametrize("seed", range(3))
def test_parents_equal_a_search_through_all_earlier_messages(spark, seed):
    rng = random.Random(seed)
    words = ["one", "two", "three", "four", "five"]
    rows = [(c, t, "x", "\n".join(rng.choice(["", "", "> ", "> > ", ">>>"]) + rng.choice(words) for _ in range(rng.randrange(4))))
            for c in range(4) for t in range(12)]

    def lines(text):
        for line in text.split("\n"):
            word = line.lstrip("> ")
            if word:
                yield line[: len(line) - len(word)].count(">"), word

    expected = {}
    for c, t, _, text in rows:
        earlier = [(u, set(lines(other))) for d, u, _, other in rows if d == c and u < t]
        votes = defaultdict(lambda: [0, 0, 0])
        for level, word in lines(text):
            for rank, shown in ((0, 0),) if level == 1 else ((1, level - 1), (2, 0)) if level else ():
                origin = max((u for u, known in earlier if (shown, word) in known), default=None)
                if origin is not None:
                    votes[origin][rank] += 1
        expected[c, t] = max(votes, key=lambda u: (votes[u], u), default=None)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert {(r.conv_id, r.turn): r.parent for r in reply_ordered(frame).collect()} == expected


def test_messages_that_share_a_turn_are_all_returned(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be brief."), (1, 0, "user", "Where is the key?"), (1, 0, "user", None),
            (1, 0, "user", "Where is the key?"), (1, 1, "bot", "> Where is the key?\nUnder the mat."), (1, 1, "bot", "No idea.")]
    got = reply_ordered(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert [(r.thread, r.turn, r.parent, r.depth, r.role, r.text) for r in got] == [
        (0, 0, None, 0, "system", "Be brief."), (0, 0, None, 0, "user", None), (0, 0, None, 0, "user", "Where is the key?"),
        (0, 1, 0, 1, "bot", "No idea."), (0, 1, 0, 1, "bot", "Under the mat.")]


def test_pipeline_from_documents_to_sequences(spark, scratch_dir):
    import corpus_pipeline

    rows = [(i, prose(i % 90, 120, "de" if i % 3 else "en"), "de" if i % 3 else "en", f"s{i % 4}", 0) for i in range(120)]
    rows += [(500, None, None, None, None), (501, "", "en", "s0", 0), (None, "12345", "en", "s0", 5), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(scratch_dir + "/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id bigint, quality int, toxic int").write.parquet(
        scratch_dir + "/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p.doc_id for p in packed} <= set(range(90)) and len({p.doc_id for p in packed}) > 40
