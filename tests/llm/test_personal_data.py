"""Personal data against plain patterns, and disguised identifiers.  All identifiers here are made up for the test."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from carelens.llm.personal_data import KINDS, document_spans, find_personal_data, personal_spans, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def slow_spans(text):
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(part) <= 255 for part in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15,
    }
    return [(kind, *m.span()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text) if checks[kind](m[0])]


TEXTS = [
    "ann.lee+x@mail.example.com, a@b, @c.d, x@y.z_w@v.u, e@f..g, a@b.c@d.e, é@x.y, %@-.-",
    "1.2.3.4.5.6.7.8 300.1.1.1 1.2.3 001.002.003.0004 9.9.9.9999",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 5500005555555559 4012888888881881, 1  2, 7",
    "+1 (555) 010-9999. +44 20 7946 0958) +1+1 555 +123456789012345678 +12 ((((( 3", "", " ", "no data 🙂 +49 30 123456 here",
]


@pytest.mark.parametrize("text", TEXTS)
def test_plain_spans_equal_patterns(text):
    assert plain_spans(text) == slow_spans(text)


def test_plain_spans_of_random_texts():
    import random

    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("1234567890@.ab-+ ()_", [3] * 10 + [4, 4, 2, 2, 1, 2, 2, 1, 1, 1], k=rng.randrange(60)))
        assert plain_spans(text) == slow_spans(text)


@pytest.mark.parametrize("kind, disguise", [
    ("email", "ann (at) mail [dot] example {dot} com"), ("email", "ann at mail dot example dot com"),
    ("email", "ann[at]mail.example.com"), ("email", "аnn@mаil.example.com"), ("email", "ann＠mail．example．com"),
    ("email", "ann.7 at mail.example.com"), ("email", "ann @ mail dot example dot com"), ("email", "ann@ma\u200bil.example.com"),
    ("phone", "+1 (five five five) 010-nine nine nine nine"), ("phone", "+1 555 0l0 9999"),
    ("phone", "+٤٩ ٣٠ ١٢٣٤٥٦"), ("card", "4111 1111 one one one one 1111"), ("ip", "1O2.16O.1.1"),
    ("phone", "plus four nine one five five five one two three four"), ("phone", "+４９ ３０ １２３４５６"),
    ("card", "four one one one one one one one one one one one one one one one"), ("card", "4111–1111–1111–1111"),
    ("ip", "one nine two dot one six eight dot one one dot two three"), ("ip", "𝟏𝟗𝟐.𝟏𝟔𝟖.𝟏.𝟏"),
])
def test_disguises_lead_back_to_their_characters(kind, disguise):
    for before, after in (("", ""), ("Ünï 🙂 a@b.c seven, two (x): ", " ; ok")):
        found = [(k, (before + disguise + after)[a:b], d) for k, a, b, d in personal_spans(before + disguise + after)]
        assert [f for f in found if f[2]] == [(kind, disguise, True)]


def test_longer_disguised_span_is_added():
    assert personal_spans("аnn@mail.com") == [("email", 0, 12, True), ("email", 1, 12, False)]


@pytest.mark.parametrize("text", [
    "look at example.com", "meet at noon dot", "one two three", "the one at home", "years 1999–2003", "а б в г", "at dot at dot at"])
def test_ordinary_text_has_no_spans(text):
    assert personal_spans(text) == []


@pytest.mark.parametrize("part", ["1", "1 ", "@a", "a.", "+1", "one ", " dot a", "1.", "(at)", "a at b"])
def test_long_texts_take_linear_time(part):
    personal_spans(part * 200_000)


def test_documents(spark, scratch_dir):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(50, None), (1, TEXTS[1]), (None, "a@b.c"), (51, "x (at) b.cd a@b.c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("spans", F.lit(1)).withColumn("kind", F.lit(2))
    assert find_personal_data(docs.limit(0)).count() == 0
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        plain = [":".join(map(str, span)) for span in slow_spans(text or "")]
        every = ["email:0:11", "email:12:17"] if doc_id == 51 else plain
        expected.append((doc_id, *[sum(p.startswith(kind) for p in plain) for kind in KINDS],
                         hashlib.sha256(",".join(plain).encode()).hexdigest(), ",".join(every)))
    found = map(tuple, document_spans(spark, scratch_dir).collect())
    assert sorted(found, key=str) == sorted(expected, key=str)
