"""Stretches of text that repeat one passage over and over, found by block convolution.

A run is a stretch of consecutive words with smallest period q that holds at least
``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words, and that no neighbouring word
extends.  At every dyadic scale the text is cut into blocks of B words.  A run whose
period lies in that scale's range covers a whole block and the words q further on,
so the sum of squared differences between the block and the words at distance q is
zero.  A number-theoretic transform gives these sums for all distances at once, in
whole numbers; every zero seeds an extension word by word in both directions.

Two exact tests save most transforms in ordinary text.  A block takes part only if
each of its words occurs again within the scale's largest period, and a seed only if
no run of a smaller scale covers it: there, longer periods are multiples of the run's.

All texts of an Arrow slice are searched as one sequence of word numbers, with a
number of its own after each text, which no run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.work import slices, utf8_bytes

LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Blocks of up to this many words are compared directly, without a transform.
DIRECT_BLOCK = 4
#: Transformed values held at once.
TRANSFORMED = 1 << 20
#: A prime with 2**27 dividing PRIME - 1, and a primitive root of it.
PRIME, ROOT = 2013265921, 31
_P = np.uint64(PRIME)

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo PRIME, by doubling."""
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        size = min(done, count - done)
        out[done: done + size] = out[:size] * np.uint64(pow(base, done, PRIME)) % _P
        done += size
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row (a power of two long), in bit-reversed order."""
    size = rows.shape[1]
    half = size // 2
    while half:
        turn = _powers(pow(ROOT, (PRIME - 1) // (2 * half), PRIME), half)
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % _P, (low + _P - high) * turn % _P], axis=2)
        half //= 2
    return rows.reshape(-1, size)


def inverse(rows: np.ndarray) -> np.ndarray:
    """Undo :func:`transform`."""
    size, half = rows.shape[1], 1
    while half < size:
        turn = _powers(pow(ROOT, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half)
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * turn % _P
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P], axis=2)
        half *= 2
    return rows.reshape(-1, size) * np.uint64(pow(size, -1, PRIME)) % _P


def mismatch_sums(words: np.ndarray, starts: np.ndarray, block: int, first: int, last: int) -> np.ndarray:
    """Per block start and distance ``first`` to ``last``: the sum of squared differences modulo PRIME.

    Words beyond the end count as 0.  A zero can be a multiple of PRIME, so callers check it.
    """
    width = block + last - first
    size = 1 << (width - 1).bit_length()
    padded = np.concatenate([words, np.zeros(last + block, np.uint64)])
    pattern = np.zeros((len(starts), size), np.uint64)
    pattern[:, :block] = padded[starts[:, None] + np.arange(block)]
    window = np.zeros((len(starts), size), np.uint64)
    window[:, :width] = padded[starts[:, None] + np.arange(first, first + width)]
    squares = np.cumsum(window[:, :width] ** np.uint64(2) % _P, axis=1)
    later = squares[:, block - 1:].copy()
    later[:, 1:] -= squares[:, :width - block]
    own = (pattern ** np.uint64(2) % _P).sum(axis=1, keepdims=True)
    reversed_pattern = np.roll(pattern[:, ::-1], 1, axis=1)  # turns the convolution into a correlation
    product = inverse(transform(reversed_pattern) * transform(window) % _P)[:, :last - first + 1]
    return (own + later + np.uint64(2) * (_P - product)) % _P


def _stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all maximal stretches of ``period`` that are long enough for a run."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= max(LEAST_WORDS, LEAST_REPEATS * period)
    return starts[long], ends[long]


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the word ``period`` further right."""
    done, size = 0, 64
    while True:
        if step > 0:
            a, b = at + done, min(at + done + size, len(words) - period)
        else:
            a, b = max(0, at - done - size + 1), at - done + 1
        if a >= b:
            return done
        same = words[a:b] == words[a + period: b + period]
        if not same.all():
            return done + int((same if step > 0 else same[::-1]).argmin())
        done, size = done + b - a, size * 2


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers as rows (start, length, period), by start, then period."""
    words = words.astype(np.uint64)
    total = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(total, total, np.int64)  # distance to the next occurrence of the same word
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    found: list[tuple[int, int, int]] = []
    block = 2
    while True:
        # The largest dyadic block that a run of period q must cover has 2 * block - 1 <= 3 * q.
        first, last = -(-(2 * block - 1) // 3), -(-(4 * block - 1) // 3) - 1
        if LEAST_REPEATS * first > total:
            break
        if block <= DIRECT_BLOCK:
            for period in range(first, min(last, total - 1) + 1):
                starts, ends = _stretches(words, period)
                found += zip(starts.tolist(), ends.tolist(), [period] * len(starts))
        else:
            found += _runs_of_scale(words, again, found, block, first, last)
        block *= 2
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    rows = sorted((start, period, end - start) for (start, end), period in smallest.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _runs_of_scale(words: np.ndarray, again: np.ndarray, known: list, block: int, first: int, last: int) -> list:
    """Runs with a period from ``first`` to ``last``, as (start, end, period); ``known`` has the smaller ones."""
    total = len(words)
    blocks = total // block
    near = again[:blocks * block].reshape(-1, block).max(axis=1) <= last
    starts = np.flatnonzero(near) * block
    reach = np.zeros(total, np.int64)  # the farthest end of a known run that begins at or before a word
    for start, end, _ in known:
        reach[start] = max(reach[start], end)
    reach = np.maximum.accumulate(reach)
    starts = starts[reach[starts] < starts + block + last]
    seeds = []
    step = max(1, TRANSFORMED // (2 * block))
    for at in range(0, len(starts), step):
        part = starts[at: at + step]
        row, distance = np.nonzero(mismatch_sums(words, part, block, first, last) == 0)
        begin, period = part[row], distance + first
        new = (begin + period + block <= total) & (reach[begin] < begin + period + block)
        seeds.append(np.stack([period[new], begin[new]], axis=1))
    found, covered = [], (0, 0)
    if seeds:
        seeds = np.concatenate(seeds)
        seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
    for period, begin in np.asarray(seeds).tolist():
        if covered[0] == period and begin < covered[1]:
            continue  # within the stretch that an earlier seed of this period has given
        right = _reach(words, begin, period, 1)
        covered = (period, begin + right)
        if right < block:
            continue  # a multiple of PRIME, not a match
        start, end = begin - _reach(words, begin - 1, period, -1), begin + right + period
        if end - start >= LEAST_REPEATS * period:
            found.append((start, end, period))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield _runs_of_texts(part)


def _runs_of_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The runs and the shortened text of every row of (doc_id, text)."""
    data, bounds = utf8_bytes(batch.column("text"))
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], ~inside])[:-1]))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate([~inside, [True]])[1:])) + 1
    sizes, letters = ends - begins, data[inside]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    numbers = texts.dictionary_encode().indices.to_numpy() if len(sizes) else np.empty(0, np.int32)

    # One number of its own after each text: word i of text t stands at i + t.
    firsts = np.searchsorted(begins, bounds)
    text_of = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
    sequence = np.full(len(numbers) + batch.num_rows, 0, np.int64)
    sequence[np.arange(len(numbers)) + text_of] = numbers + 1
    sequence[firsts[1:] + np.arange(batch.num_rows)] = len(numbers) + 1 + np.arange(batch.num_rows)
    runs = find_runs(sequence)
    owner = np.searchsorted(firsts[1:] + np.arange(batch.num_rows), runs[:, 0])

    change = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = (np.cumsum(change)[:-1] == 0)[np.arange(len(numbers)) + text_of]
    # Every kept word is followed by one space, but for the last of its text.
    letters, long = letters[np.repeat(kept, sizes)], sizes[kept] + 1
    at = np.cumsum(long)
    joined = np.full(int(long.sum()), 32, np.uint8)
    filled = np.ones(len(joined), bool)
    filled[at - 1] = False
    joined[filled] = letters
    stops = np.concatenate([[0], at])[np.concatenate([[0], np.cumsum(np.bincount(text_of[kept], minlength=batch.num_rows))])]
    whole = joined.tobytes()
    shortened = [whole[a: max(a, b - 1)] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]

    starts = runs[:, 0] - (firsts[:-1] + np.arange(batch.num_rows))[owner]
    values = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                        ["start", "length", "period"])
    counts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))])
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values),
        pa.array(shortened, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its runs and the text without their repeats.

    ``runs`` lists start (word number from 0), length and period in words, by start and
    period.  ``collapsed`` joins by one space the words that no run contains after its
    first period.  Words are split at spaces and the characters 0x09 to 0x0D and compared
    exactly.  A null or blank text has no runs and an empty ``collapsed``.  Repeated rows
    and rows without doc_id are each returned; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _search, f"doc_id bigint, runs {RUNS}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; ties go to the smallest start, then the smallest period."""
    ranked = F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))
    return F.array_min(ranked)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest run, and SHA-256 digests of all runs and of the collapsed text."""
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat_ws(
        "", F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    found = repeated_runs(docs).withColumn("strongest", strongest_run(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.start", "strongest.length",
        "strongest.period", F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
