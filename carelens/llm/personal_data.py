"""Personal data in texts, also where it is disguised: emails, IP addresses, card and phone numbers.

Plain identifiers are found in the text as it stands.  A text with signs of a disguise
is then rewritten by two transducers, and searched again:

1. letters, digits and signs that only look like ASCII ones (Cyrillic, Greek, full-width,
   mathematical, digits of other scripts) become ASCII, one character for one;
2. invisible characters go, spelled digits and letters within numbers become digits, and
   words or brackets for ``@``, ``.`` and ``+`` become those signs ("ann (at) mail dot com",
   "plus four nine ...").

The second one notes every replacement with its place in the text, so that a span found
in the rewritten text leads back to the characters that it came from.  Such a span is
added if no plain one of its kind holds it.

All patterns take time in proportion to the text, however it is made.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every number is read once: an address never begins inside one.
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")  # characters before ``free`` are used up
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        # Long parts are too large unless they begin with zeros.
        if found[1] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            yield found.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", found[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            yield found.span()


_FINDERS = dict(zip(KINDS, (_emails, _ips, _cards, _phones)))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all identifiers written as usual, by kind, then start."""
    return [(kind, *span) for kind, find in _FINDERS.items() for span in find(text)]


def _lookalikes() -> dict[int, str]:
    """Characters that stand for one ASCII letter, digit or sign of an identifier."""
    table = {}
    # Full-width forms, and mathematical letters and digits.
    for code in [*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)]:
        plain = unicodedata.normalize("NFKC", chr(code))
        if len(plain) == 1 and plain.isascii():
            table[code] = plain
    # Digits of all scripts.
    for code in range(0x80, 0x20000):
        if unicodedata.decimal(chr(code), None) is not None:
            table[code] = str(unicodedata.decimal(chr(code)))
    # Cyrillic and Greek letters with the shape of a Latin one, and other dots, hyphens and at signs.
    pairs = ("аa еe оo рp сc уy хx ѕs іi јj ԁd һh ԛq ԝw ɡg ɑa ıi АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ЅS ІI ЈJ "
             "αa οo ρp νv ιi κk ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX ․. 。. ‐- ‑- ‒- –- −- ﹫@")
    table.update({ord(pair[0]): pair[1] for pair in pairs.split()})
    return table


LOOKALIKES = _lookalikes()
_LOOKALIKE_SIGNS = frozenset(map(chr, LOOKALIKES))

#: Words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {
    "en": "zero one two three four five six seven eight nine",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve",
}
_DIGIT_OF = {word: str(digit) for words in DIGIT_WORDS.values() for digit, word in enumerate(words.split())}
_SPELLED = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + r")\b"
_DOT = "(?:dot|punkt|point|punto)"
# A spelled digit counts only beside another digit: a single "one" or "six" stays a word.
_DIGIT = re.compile(rf"\b{_SPELLED}|[0-9]+", re.I)
_BETWEEN = re.compile(rf"[ ,.()-]{{1,3}}| {_DOT} ", re.I)
_SPELLED_WORD = re.compile(rf"\b{_SPELLED}")
# O and l in a number stand for 0 and 1.
_LETTER_IN_NUMBER = re.compile("(?<=[0-9])[OolI](?=[0-9.]|[ -][0-9])")
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")
_BRACKETED = re.compile(rf" ?[(\[{{<] ?(?:(at|@)|{_DOT}|\.) ?[)\]}}>] ?", re.I)
# Bare words count only in a whole address.  "at" is a common word: the dots have to be words
# too ("ann at mail dot com"), or the name has to hold a digit or sign ("ann.7 at mail.com").
_BARE = re.compile(rf"(?<![\w.%+-])(?:[\w.%+-]{{1,64}}+(?: {_DOT} [\w%+-]{{1,64}}+){{0,4}}+(?: at | ?@ ?)"
                   rf"[\w-]{{1,64}}+(?: {_DOT} [\w-]{{1,64}}+){{1,6}}"
                   r"|(?=[a-z]*[0-9._%+-])[\w.%+-]{1,64}+ (?:at|@) [\w-]{1,64}+(?:\.[\w-]{1,64}+){1,6})", re.I)
_BARE_SIGN = re.compile(rf" (?:(at|@)|{_DOT}) | ?(@) ?", re.I)
_SPELLED_DOT = re.compile(rf"(?<=[0-9]) {_DOT} (?=[0-9])", re.I)
_SPELLED_PLUS = re.compile(r"\bplus (?=[0-9])", re.I)


class Rewritten:
    """A text under replacement that knows where each of its characters came from."""

    def __init__(self, text: str):
        self.text = text
        self._steps: list[list[tuple[int, int, int, int]]] = []

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply ``edits`` (start, end, new text), given in order and without overlap."""
        pieces, places, done, size = [], [], 0, 0
        for start, end, new in edits:
            size += start - done
            pieces += [self.text[done:start], new]
            places.append((size, size + len(new), start, end))
            size, done = size + len(new), end
        if places:
            self.text = "".join([*pieces, self.text[done:]])
            self._steps.append(places)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text from which the characters ``start`` to ``end`` came."""
        for places in reversed(self._steps):
            start, end = _before(places, start)[0], _before(places, end - 1)[1]
        return start, end


def _before(places: list[tuple[int, int, int, int]], at: int) -> tuple[int, int]:
    """The characters that one character was before a replacement."""
    i = bisect_right(places, at, key=lambda place: place[0]) - 1
    if i < 0:
        return at, at + 1
    _, new_end, start, end = places[i]
    return (start, end) if at < new_end else (at - new_end + end, at - new_end + end + 1)


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Replacements that turn spelled digits into digits; one space or comma between two of them goes too."""
    found = list(_DIGIT.finditer(text))
    beside = [bool(_BETWEEN.fullmatch(text, a.end(), b.start())) for a, b in zip(found, found[1:])]
    edits = []
    for i, word in enumerate(found):
        digit = _DIGIT_OF.get(word[0].lower())
        before, after = i > 0 and beside[i - 1], i < len(beside) and beside[i]
        if digit and (before or after):
            if before and found[i - 1][0].lower() in _DIGIT_OF and text[found[i - 1].end():word.start()] in (" ", ", "):
                edits.append((found[i - 1].end(), word.start(), ""))
            edits.append((*word.span(), digit))
    return edits


def undisguised(text: str) -> Rewritten | None:
    """``text`` with its disguises taken off; None if it has none."""
    plain = text if text.isascii() or _LOOKALIKE_SIGNS.isdisjoint(text) else text.translate(LOOKALIKES)
    out = Rewritten(plain)
    if not plain.isascii():
        out.replace([(*m.span(), "") for m in _INVISIBLE.finditer(out.text)])
    if _SPELLED_WORD.search(out.text.lower()):
        out.replace(_spelled_digits(out.text))
        out.replace([(*m.span(), ".") for m in _SPELLED_DOT.finditer(out.text)])
        out.replace([(*m.span(), "+") for m in _SPELLED_PLUS.finditer(out.text)])
    out.replace([(*m.span(), "0" if m[0] in "Oo" else "1") for m in _LETTER_IN_NUMBER.finditer(out.text)])
    out.replace([(*m.span(), "@" if m[1] else ".") for m in _BRACKETED.finditer(out.text)])
    if _BARE_SIGN.search(out.text):
        out.replace([(*m.span(), "@" if m[1] or m[2] else ".") for whole in _BARE.finditer(out.text)
                     for m in _BARE_SIGN.finditer(out.text, *whole.span())])
    return out if out.text != text else None


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all identifiers in ``text``, by kind, then start."""
    plain = plain_spans(text)
    found = [(*span, False) for span in plain]
    rewritten = undisguised(text)
    if rewritten is not None:
        taken = {kind: [(a, b) for k, a, b in plain if k == kind] for kind in KINDS}
        for kind, start, end in plain_spans(rewritten.text):
            start, end = rewritten.source(start, end)
            near = bisect_right(taken[kind], start, key=lambda span: span[0])
            if not near or taken[kind][near - 1][1] < end:
                found.append((kind, start, end, True))
        found.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [personal_spans(text) if text else [] for text in batch.column("text").to_pylist()]
        flat = [span for row in rows for span in row]
        kind, start, end, disguised = zip(*flat) if flat else ((),) * 4
        spans = pa.StructArray.from_arrays(
            [pa.array(kind, pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
             pa.array(disguised, pa.bool_())], ["kind", "start", "end", "disguised"])
        bounds = np.concatenate([[0], np.cumsum([len(row) for row in rows])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)], names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with ``spans``: kind, start, end and disguised, by kind, then start.

    Places count characters from 0, ``end`` not included.  The kinds are email, ip (four
    parts up to 255), card (13 to 19 digits with a right check digit) and phone (a plus sign
    and 9 to 15 digits).  A null or empty text has no spans.  Repeated rows and rows
    without doc_id are each returned; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_search, f"doc_id bigint, spans {SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the table ``documents``: counts and a digest of the plain spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    found = found.withColumn("plain", plain)
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
