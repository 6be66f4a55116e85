"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the byte n-grams (1 to 3 bytes,
lower case) that two texts share, whatever their number, divided by the
geometric mean of the two texts' own counts.  Landmark documents span a
Nyström approximation of it, on which one kernel ridge regression per language
separates that language from the rest.

The kernel is an inner product of presence vectors, so the products with all
landmarks fold into one weight per n-gram and language.  A batch of texts is
scored by one product of its presence matrix with these weights.

Presence says little about a long text, in which most n-grams occur, nor about
how much of a text is in which language.  Texts are therefore scored in blocks
of equal size, and the answer for a text is the mean over all its blocks.

The regressions always name the most likely of the learned languages.  Whether a text
is in it at all shows in how familiar its n-grams are, letters only: on average, the
share of the language's training texts that hold them.  The limit lies between the training texts in
their own language and in the best other one, as if their own had not been learned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.samples import labelled_sample, remainder

#: Training documents and landmarks per language.
SAMPLE, LANDMARKS = 400, 40
RIDGE = 1e-2
#: Bytes of text in one row of the presence matrix.
BLOCK = 512
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def ngram_codes(text: np.ndarray) -> np.ndarray:
    """Codes of all 1-, 2- and 3-byte n-grams; shorter ones are padded with zero bytes on the left."""
    a = text.astype(np.int32)
    two = (a[:-1] << 8) | a[1:]
    return np.concatenate([a, two, (two[:-1] << 8) | a[2:]]) if len(a) > 2 else np.concatenate([a, two])


def lowered(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


def blocks(text: np.ndarray) -> list[np.ndarray]:
    """Cut a text into blocks of equal size, of about ``BLOCK`` bytes."""
    return np.array_split(text, max(1, round(len(text) / BLOCK)))


def letters(text: np.ndarray) -> np.ndarray:
    """A lower-case text with one space for every run of other bytes than letters."""
    letter = _LETTER[text]
    return np.where(letter, text, 32).astype(np.uint8)[letter | np.concatenate([[True], letter[:-1]])[:len(text)]]


def presence(texts: list[np.ndarray], column_of: np.ndarray, width: int) -> np.ndarray:
    """One row per text with 1 for each known n-gram in it, divided by the row's length."""
    rows = np.zeros((len(texts), width + 1), np.float32)  # column 0 gathers unknown n-grams
    for row, text in zip(rows, texts):
        row[column_of[ngram_codes(text)]] = 1
    rows = rows[:, 1:]
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    #: Per language, the share of its training texts with each known n-gram (0: unknown ones).
    shares: np.ndarray
    #: The least familiarity of a text that is in its likeliest language.
    limit: float = 0.0

    def columns(self) -> np.ndarray:
        table = np.zeros(1 << 24, np.int32)
        table[self.codes] = np.arange(1, len(self.codes) + 1)
        return table

    def margins(self, text: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        """The mean regression output of a text's blocks for each language, -1 to 1."""
        total = np.zeros(len(self.languages))
        for first in range(0, len(text), 64):
            rows = presence(text[first: first + 64], columns, len(self.codes))
            total += np.clip(rows @ self.weights + self.offset, -1, 1).sum(axis=0)
        return total / len(text)

    def familiarity(self, text: list[np.ndarray], language: int, columns: np.ndarray) -> float:
        """The mean share of a text's n-grams in one language."""
        total, count = 0.0, 0
        for first in range(0, len(text), 64):
            known = columns[ngram_codes(letters(np.concatenate(text[first: first + 64])))]
            total, count = total + float(self.shares[language][known].sum()), count + len(known)
        return total / max(count, 1)

    def least_familiarity(self, texts: list[np.ndarray], labels: np.ndarray, columns: np.ndarray) -> float:
        """The limit that keeps the training texts in their languages, and few of them without."""
        own, other, sizes = [], [], np.bincount(labels)
        for text, label in zip(texts, labels.tolist()):
            known, n = columns[ngram_codes(letters(text))], int(sizes[label])
            if n > 1 and len(known):  # the text itself doesn't count
                own.append(np.where(known > 0, (n * self.shares[label][known] - 1) / (n - 1), 0).mean())
            margins = self.margins([text], columns)
            margins[label] = -np.inf
            if len(sizes) > 1:
                other.append(self.familiarity([text], int(margins.argmax()), columns))
        if not own:
            return 0.0
        low = float(np.quantile(own, 0.02))  # a few labels may be wrong
        apart = low - float(np.median(other)) if other else 0.4 * low
        return low - max(0.1 * low, apart * 2 / 3)


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModel | None:
    """Fit the ridge regressions on (text, language) pairs; None without pairs."""
    if not sample:
        return None
    languages = sorted({label for _, label in sample})
    # One block from anywhere in each document: a training row is as long as a scored one.
    cut = [blocks(lowered(text)) for text, _ in sample]
    texts = [parts[zlib.crc32(parts[0]) % len(parts)] for parts in cut]
    labels = np.array([languages.index(label) for _, label in sample])
    marks = np.concatenate([np.flatnonzero(labels == i)[:LANDMARKS] for i in range(len(languages))])
    codes = np.unique(np.concatenate([ngram_codes(texts[i]) for i in marks]))
    model = LanguageModel(languages, codes, np.empty(0), np.empty(0), np.empty(0))
    columns = model.columns()
    rows = presence(texts, columns, len(codes))
    landmarks = rows[marks]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    large = values > 1e-6 * values.max()
    root = vectors[:, large] / np.sqrt(values[large])  # Nyström: K(x, landmarks) @ root
    features = (rows @ landmarks.T) @ root
    targets = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)
    mean, centre = features.mean(axis=0), targets.mean(axis=0)
    moved = features - mean
    ridge = np.linalg.solve(moved.T @ moved + RIDGE * len(sample) * np.eye(moved.shape[1]) / len(languages),
                            moved.T @ (targets - centre))
    model.weights = (landmarks.T @ (root @ ridge)).astype(np.float32)
    model.offset = centre - mean @ ridge
    model.shares = np.zeros((len(languages), len(codes) + 1), np.float32)
    for text, label in zip(texts, labels):
        model.shares[label, np.unique(columns[ngram_codes(letters(text))])] += 1
    model.shares /= np.bincount(labels)[:, None]
    model.shares[:, 0] = 0
    model.limit = model.least_familiarity(texts, labels, columns)
    return model


def language(text: Column, model: LanguageModel | None) -> Column:
    """The language of a text column as a struct (lang, score, known), score 0 to 1.

    ``known`` is false where the text is probably in none of the learned languages, ``lang`` being the
    nearest.  A null text and one without any letter get ``und``, 0 and false, as do all without a model.
    Only the text counts, so repeated rows get equal answers.
    """
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        columns = model.columns()
        for batch in texts:
            names, scores, known = [], [], []
            for text in batch:
                parts = blocks(lowered(text.as_py() or ""))
                margins = model.margins(parts, columns)
                best = int(margins.argmax())
                names.append(model.languages[best])
                scores.append(min(max((float(margins[best]) + 1) / 2, 0.0), 1.0))
                # A short text tells less, so it may be less familiar.
                limit = model.limit * (1 - 1 / max(sum(map(len, parts)), 1) ** 0.5)
                known.append(model.familiarity(parts, best, columns) >= limit)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(known, pa.bool_())], ["lang", "score", "known"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("known"))
    if model is None:
        return unknown
    found = F.arrow_udf(identify, "lang string, score double, known boolean")(text)
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def language_sample(docs: DataFrame) -> list[tuple[str, str]]:
    """The training sample: documents of known language outside the held-out fold."""
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    known = lettered.where(remainder("doc_id", 3) != 1).select("doc_id", F.col("lang").alias("label"))
    return labelled_sample(known, lettered, SAMPLE)


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from fitting."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = (remainder("doc_id", 3) == 1).alias("held_out")
    found = docs.select("doc_id", held_out, language(F.col("text"), fit_languages(language_sample(docs))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
