"""Packing token streams into sequences of bounded length, in the order of the documents.

Documents are laid end to end and cut into windows.  Cuts may fall at document
ends, at sentence ends, and inside very long sentences.  Dynamic programming
finds the cuts with the least sum of padding and truncation penalties.  A
window that starts at position p and ends at q pads ``length - (q - p)`` tokens,
so the best start for q is the least ``cost + p`` within reach, which a monotone
queue keeps at its head.  Windows of a power of two need no padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space (as ``\s`` in ``SPLIT``) so long that searching it with ``SPLIT`` could fail.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Penalties in tokens of padding for a cut at a sentence end and inside a sentence.
SENTENCE_CUT, INNER_CUT = 4, 32
#: Sentences longer than this many tokens may be cut inside, every so many tokens.
LONG_SENTENCE, INNER_STEP = 256, 64
#: The shortest sequence that goes unpadded.
SHORTEST = 128
#: Tokens planned at once; the last window of a plan is planned again with what follows.
BLOCK_TOKENS = 1 << 20


class ByteTokenizer:
    """The byte-level BPE whose ranks are in ``<folder>/byte_bpe_50k.tiktoken``."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        self.ends_sentence = np.zeros(len(ranks) + 1, bool)
        self.ends_sentence[[r for token, r in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True

    def encode(self, text: str) -> list[int]:
        ids, begin = [], 0
        for gap in LONG_GAP.finditer(text):
            # A gap is one piece, but for its last character where a word follows.
            end = gap.end() - (gap.end() < len(text) and not text.startswith(END_OF_TEXT, gap.end()))
            ids += self._split(text[begin: gap.start()])
            ids += self._encoding._encode_single_piece(text[gap.start(): end])
            begin = end
        return ids + self._split(text[begin:])

    def _split(self, text: str) -> list[int]:
        if END_OF_TEXT in text:
            return self._encoding.encode(text, allowed_special="all")
        return self._encoding.encode_ordinary(text)


def cut_points(ends: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, in order from 0, and the penalty of each."""
    points = np.union1d(np.concatenate([[0], ends]), sentences)
    gaps = np.diff(points)
    inner = [np.arange(points[i] + INNER_STEP, points[i + 1], INNER_STEP) for i in np.flatnonzero(gaps > LONG_SENTENCE)]
    every = np.union1d(points, np.concatenate(inner)) if inner else points
    penalty = np.full(len(every), INNER_CUT)
    penalty[np.searchsorted(every, points)] = SENTENCE_CUT
    penalty[np.searchsorted(every, np.concatenate([[0], ends]))] = 0
    return every, penalty


def best_cuts(points: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Window ends among ``points`` with the least padding plus penalties; no window exceeds ``length``."""
    place, fines = points.tolist(), penalty.tolist()
    index = dict(zip(place, range(len(place))))
    powers = [p for p in (1 << k for k in range(length.bit_length())) if SHORTEST <= p < length]
    cost, start = [0] * len(place), [0] * len(place)
    queue = deque([(0, 0, 0)])  # (cost + position, position, index), both rising
    for j in range(1, len(place)):
        at = place[j]
        while queue[0][1] < at - length:
            queue.popleft()
        least, _, origin = queue[0]
        least += length - at
        for power in powers:
            i = index.get(at - power)
            if i is not None and cost[i] < least:
                least, origin = cost[i], i
        cost[j], start[j] = least + fines[j], origin
        key = cost[j] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, at, j))
    cuts, j = [], len(place) - 1
    while j:
        cuts.append(place[j])
        j = start[j]
    return cuts[::-1]


class _Stream:
    """Documents of one task that are not yet cut, as (id, tokens in all, tokens before, tokens)."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int):
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.waiting: list[tuple] = []
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, len(ids), 0, ids))
        self.held += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Cut what waits into pieces; unless it is the ``last`` time, the last window goes on waiting."""
        tokens = np.concatenate([w[3] for w in self.waiting])
        ends = np.cumsum([len(w[3]) for w in self.waiting])
        cuts = best_cuts(*cut_points(ends, np.flatnonzero(self.ends_sentence[tokens]) + 1), self.length)
        if not last:
            cuts = cuts[:-1]
        stop = cuts[-1] if cuts else 0
        bounds = np.union1d(np.concatenate([[0], ends[ends < stop]]), cuts).astype(np.int64)
        owner = np.searchsorted(ends, bounds[:-1], side="right")
        window = np.searchsorted(cuts, bounds[:-1], side="right")
        opened = np.concatenate([[0], cuts]).astype(np.int64)[window]
        begins = np.concatenate([[0], ends[:-1]])
        before = np.array([w[2] for w in self.waiting])
        pieces = pa.RecordBatch.from_arrays([
            pa.array([self.waiting[i][0] for i in owner.tolist()], pa.int64()),
            pa.array(bounds[:-1] - begins[owner] + before[owner]), pa.array(np.diff(bounds)),
            pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64()),
            pa.array(np.array([w[1] for w in self.waiting])[owner]), pa.array(window + self.sequence),
            pa.array(bounds[:-1] - opened),
        ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts)
        first = int(np.searchsorted(ends, stop, side="right"))
        rest = self.waiting[first:]
        if rest:
            doc_id, total, done, ids = rest[0]
            cut = max(0, stop - int(begins[first]))
            rest[0] = (doc_id, total, done + cut, ids[cut:])
        self.waiting, self.held = rest, len(tokens) - stop
        return pieces


def _packed(tokenizer_folder: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_folder)
        stream = _Stream(length, tokenizer.ends_sentence, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                stream.add(doc_id, np.array(tokenizer.encode(text.as_py() or "") + [end_id], np.uint32))
                if stream.held >= BLOCK_TOKENS:
                    yield stream.pack(last=False)
        if stream.waiting:
            yield stream.pack(last=True)
    return run


def pack_documents(docs: DataFrame, tokenizer_folder: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces and place each piece in a sequence of at most ``length`` tokens.

    ``docs`` has (doc_id, text).  A document is its tokens followed by ``end_id``; a null or
    empty text is that id alone.  Per piece: doc_id, start (tokens of the document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (its place in the sequence, without gaps).

    Each task packs its own rows in order, without a shuffle, so documents stay whole
    where they can and a document longer than a sequence continues in the next one.
    Repeated rows are packed each time.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _packed(tokenizer_folder, length, end_id),
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint")


def document_sequences(spark, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
