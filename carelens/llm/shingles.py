"""Word-shingle sets of whole texts as 64-bit hashes, and their fast similarity sketches.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
All steps work on the bytes of many texts at once, so the cost per text is a
few array operations.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_ROOT = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every input bit moves every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, size: int) -> np.ndarray:
    """The first powers of ``base``, modulo 2**64."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, in order, and each text's bounds in that array."""
    size = len(data)
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    word = ~_SPACE[data]
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True  # a word never runs from one text into the next
    begins = np.flatnonzero(word & (edge[:-1] | ~np.concatenate([[False], word[:-1]])))
    ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate([word[1:], [False]]))) + 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * _powers(_ROOT, size), out=total[1:])
    return mix((total[ends] - total[begins]) * _powers(pow(_ROOT, -1, 1 << 64), size)[begins]), np.searchsorted(begins, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as the one member; a
    text without words has none.
    """
    words, at = word_hashes(data, bounds)

    def run(count: int, starts: np.ndarray) -> np.ndarray:
        out = np.full(len(starts), count, np.uint64)
        for k in range(count):
            out = mix(out * _U(_ROOT) + words[starts + k])
        return out

    every = run(width, np.arange(max(0, len(words) - width + 1)))
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        sets.append(np.unique(every[a: b - width + 1]) if b - a >= width else run(b - a, np.array([a][: b - a])))
    return sets


def set_signature(members: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set: equal sets have equal signatures."""
    sums = [int(mix(members ^ _U(salt)).sum(dtype=np.uint64)) for salt in (0x243F6A8885A308D3, 0x13198A2E03707344)]
    return tuple(s - (1 << 64) if s >> 63 else s for s in sums)


def similarity_sketch(members: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch: the smallest (round, hash) value that landed in each bin.

    In each of the first ``bins`` rounds a fresh hash throws every member into
    one bin.  Round ``bins + j`` throws all members into bin ``j``, so every bin
    of a non-empty set fills.  Two sets agree in a bin with a probability equal
    to their Jaccard similarity, and the share of agreeing bins concentrates
    around it as if the bins were independent.
    """
    sketch = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    low = _U((1 << 48) - 1)
    done, at_once = 0, max(1, min(bins, -(-4 * bins // len(members))))
    while done < bins and sketch.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(bins, done + at_once), dtype=np.uint64)[:, None]
        hashes = mix(members[None, :] ^ mix(rounds + _U(1)))
        bin_of = ((hashes >> _U(32)) * _U(bins)) >> _U(32)
        np.minimum.at(sketch, bin_of.ravel().astype(np.int64), ((rounds << _U(48)) | (mix(hashes) & low)).ravel())
        done += at_once
    empty = np.flatnonzero(sketch == np.iinfo(np.uint64).max)
    if len(empty):
        rounds = (empty + bins).astype(np.uint64)[:, None]
        sketch[empty] = ((rounds << _U(48)) | (mix(members[None, :] ^ mix(rounds + _U(1))) & low)).min(axis=1)
    return mix(sketch)
