"""Toxicity by compression distance.

Two zstandard dictionaries are trained.  The ordinary one holds frequent words
of ordinary text.  The toxic one holds the same words, and before them the
passages that set toxic text apart.  A window of text that compresses shorter
with the toxic dictionary speaks for toxicity.  The bytes saved in windows
beyond a calibrated threshold are summed over the whole text, and a second
threshold on that sum separates the classes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.samples import labelled_sample, remainder

#: Training documents of each class, bytes in a window, and the compression level.
SAMPLE, WINDOW, LEVEL = 2400, 64, 6
#: Bytes of an n-gram; matches shorter than that are not used by the compressor either.  Six suit insults
#: in letters of two bytes or built from common syllables, five the short ones; calibration chooses.
GRAMS = (5, 6)
#: Least log-likelihood ratio of an n-gram that marks toxic text.
EVIDENCE = 16.0
#: Least ratio of its shares in toxic and ordinary texts.  A high one suits insults that ordinary text
#: never has, a low one those built from common syllables; calibration chooses.
ODDS = (20.0, 8.0, 4.0)
TOXIC_BYTES, COMMON_WORDS = 6144, 600
#: Weight of the share of ordinary texts misjudged against that of toxic texts missed.
ORDINARY_ERROR = 10


def lowered(text: str | None) -> bytes:
    return b" " + (text or "").lower().encode("utf-8", "replace") + b" "


def windows(text: bytes) -> Iterator[bytes]:
    """Cut a text into windows that end at a space where one is near, and share that space."""
    start, size = 0, len(text)
    while start < size - 1:
        end = start + WINDOW
        if end < size:
            space = text.find(b" ", end, end + 24)
            end = space + 1 if space >= 0 else end + 24
        yield text[start:end]
        start = end - 1


def grams(text: bytes, gram: int) -> np.ndarray:
    """The n-gram of ``gram`` bytes that starts at each byte, as a number."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    size = max(0, len(data) - gram + 1)
    codes = np.zeros(size, np.uint64)
    for k in range(gram):
        codes = (codes << np.uint64(8)) | data[k: k + size]
    return codes


def _log_likelihood(count: np.ndarray, total: int, rate: np.ndarray) -> np.ndarray:
    rate = np.clip(rate, 1e-12, 1 - 1e-12)
    return count * np.log(rate) + (total - count) * np.log(1 - rate)


def marking_grams(toxic: list[bytes], ordinary: list[bytes], gram: int, odds: float) -> np.ndarray:
    """The n-grams that occur in significantly and ``odds`` times more toxic than ordinary texts."""
    (codes, a), (others, n) = (np.unique(np.concatenate([np.unique(grams(t, gram)) for t in texts]), return_counts=True)
                               for texts in (toxic, ordinary))
    place = np.minimum(np.searchsorted(others, codes), len(others) - 1)
    b = np.where(others[place] == codes, n[place], 0)
    one, two = len(toxic), len(ordinary)
    apart = _log_likelihood(a, one, a / one) + _log_likelihood(b, two, b / two)
    together = (a + b) / (one + two)
    ratio = 2 * (apart - _log_likelihood(a, one, together) - _log_likelihood(b, two, together))
    return codes[(ratio >= EVIDENCE) & (a / one > odds * (b + 0.5) / (two + 1))]


def toxic_passages(toxic: list[bytes], marks: np.ndarray, gram: int) -> bytes:
    """Runs of marking n-grams in toxic text, the most frequent last, without those that add no n-gram."""
    runs: Counter[bytes] = Counter()
    for text in toxic:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.isin(grams(text, gram), marks), [0]])))
        runs.update(text[a: b + gram - 1] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))
    covered, chosen, size = set(), [], 0
    for run, _ in sorted(runs.items(), key=lambda item: (-item[1], item[0])):
        new = set(grams(run, gram).tolist())
        if not new <= covered and size + len(run) < TOXIC_BYTES:
            covered |= new
            chosen.append(run)
            size += len(run) + 1
    return b"\0".join(reversed(chosen)) + b"\0"


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    gram: int
    least_gain: int = 1
    threshold: float = 1.0
    #: Bytes that a window may save on average before it counts: the allowance for long texts.
    allowance: float = 0.0

    def gains(self) -> callable:
        """A function from a text to the bytes that the toxic dictionary saves in each window."""
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=self.gram, write_content_size=0, write_checksum=0, write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        toxic, ordinary = (zstandard.ZstdCompressor(compression_params=params, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress for content in (self.toxic, self.ordinary))
        return lambda text: [len(ordinary(w)) - len(toxic(w)) for w in windows(lowered(text))]

    def score(self, gains: list[int]) -> float:
        """0 to 1; one half at the threshold."""
        saved = self.saved(gains)
        return saved / (saved + self.threshold)

    def saved(self, gains: list[int]) -> float:
        """Bytes saved beyond the allowance for a text of this length."""
        return max(0.0, sum(g for g in gains if g >= self.least_gain) - self.allowance * len(gains))

    def calibrate(self, toxic: list[list[int]], ordinary: list[list[int]]) -> float:
        """Set the thresholds that best separate the gains of these texts; returns how well they do.

        A class's share of the sample is not its share of the corpus, so errors on
        ordinary text weigh more.
        """
        best, chosen = -1.0, (1, 1.0, 0.0)
        sizes = [np.array([len(gains) for gains in texts]) for texts in (toxic, ordinary)]
        for least in range(1, 9):
            sums = [np.array([sum(g for g in gains if g >= least) for gains in texts]) for texts in (toxic, ordinary)]
            noise = sums[1].sum() / max(1, sizes[1].sum())
            for allowance in (2 * noise, 4 * noise, 8 * noise):
                one, two = (np.sort(np.maximum(0, total - allowance * size)) for total, size in zip(sums, sizes))
                limits = np.unique(one[one > 0])
                missed, right = np.searchsorted(one, limits) / len(one), np.searchsorted(two, limits) / len(two)
                quality = (1 - missed) - ORDINARY_ERROR * (1 - right)
                if len(limits) and quality.max() > best:
                    limit = limits[quality.argmax()]
                    below = two[two < limit].max(initial=0.0)  # halfway to the ordinary text next to it
                    best, chosen = quality.max(), (least, float(limit + below) / 2, allowance)
        self.least_gain, self.threshold, self.allowance = chosen
        return float(best)


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel | None:
    """Train the dictionaries on two thirds of the (text, label) pairs and the thresholds on the rest."""
    toxic, ordinary = ([text for text, label in sample if label == wanted] for wanted in (1, 0))
    if len(toxic) < 3 or len(ordinary) < 3:
        return None
    taught = [[lowered(t) for i, t in enumerate(texts) if i % 3] for texts in (toxic, ordinary)]
    words = Counter(word for text in taught[1] for word in text.split())
    common = b" ".join(word for word, _ in reversed(words.most_common(COMMON_WORDS))) + b" " * 8
    best, chosen = -2.0, None
    for gram, odds in product(GRAMS, ODDS):
        passages = toxic_passages(taught[0], marking_grams(*taught, gram, odds), gram)
        model = ToxicityModel(passages + common, common, gram)
        gains = model.gains()
        quality = model.calibrate(*([gains(text) for text in texts[::3]] for texts in (toxic, ordinary)))
        if quality > best:
            best, chosen = quality, model
    return chosen


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """The score of a text column, 0 to 1; toxic from one half.

    Null and empty texts score 0, and so do all without a model.  Only the text counts, so
    repeated rows get equal scores.
    """
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains = model.gains()
        for batch in texts:
            yield pa.array([model.score(gains(text.as_py())) for text in batch], pa.float64())

    return F.arrow_udf(score, "double")(text) if model else F.lit(0.0)


def toxicity_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """The training sample: labelled documents outside the held-out fold."""
    known = labels.where(remainder("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return labelled_sample(known, docs, SAMPLE)


def document_toxicity(spark, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labelled ones is held out from fitting."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(toxicity_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"),
                         toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
