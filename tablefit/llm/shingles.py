"""Hashes of words and word shingles of many texts at once, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Texts are hashed together up to this many bytes, which bounds the working arrays.
CHUNK = 1 << 20
#: White space between words: space and the characters 9 to 13.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[32, 9, 10, 11, 12, 13]] = False
ODD = 0x9E3779B97F4A7C15
INVERSE = pow(ODD, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * CHUNK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _hash_run(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``data[start:end]`` from one running sum."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(ODD)[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE)[starts])


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words in UTF-8 bytes, and the byte at which each starts."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + 2 * CHUNK, "right"))
        if to == at:  # one word longer than the tables: hash its blocks, then their hashes
            word, to = data[low:ends[at]], at + 1
            cuts = np.append(np.arange(0, len(word), CHUNK), len(word))
            blocks = [_hash_run(word[a:b], np.array([0]), np.array([b - a]))[0]
                      for a, b in zip(cuts, cuts[1:], strict=False)]
            hashes[at] = mixed(np.bitwise_xor.reduce(
                np.array(blocks) * (2 * np.arange(len(blocks), dtype=np.uint64) + np.uint64(1)),
                keepdims=True))[0]
        else:
            hashes[at:to] = _hash_run(data[low:ends[to - 1]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return hashes, starts


def shingle_hashes(texts: Sequence[str | None], width: int = 5
                   ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(hashes, bounds)`` for one run of texts after another.

    Text ``i`` of a run has the shingles ``hashes[bounds[i]:bounds[i + 1]]``, one for each
    ``width`` words in a row.  A text with fewer words has one shingle of all its
    words; one without words has none.
    """
    run: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > CHUNK:
            yield _shingle_run(run, width)
            run, size = [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield _shingle_run(run, width)


def _shingle_run(run: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    words, starts = word_hashes(np.frombuffer(b"\n".join(run), dtype=np.uint8))
    begins = np.cumsum([0] + [len(data) + 1 for data in run])
    first = np.searchsorted(starts, begins)
    n_words = np.diff(first)
    # words of one text in a row: pad each text's end so that all have a window or more
    missing = np.where((n_words > 0) & (n_words < width), width - n_words, 0)
    if missing.any():
        words = np.insert(words, np.repeat(first[1:], missing), np.uint64(0))
        n_words = n_words + missing
    first = np.concatenate([[0], np.cumsum(n_words)])
    total = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        total += words[k:k + len(total)] * np.uint64(pow(INVERSE, k + 1, 1 << 64))
    counts = np.maximum(n_words - width + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    picked = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return mixed(total[picked]), bounds
