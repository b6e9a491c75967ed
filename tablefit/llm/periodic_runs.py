"""Find passages that repeat themselves back to back, and collapse them to one copy.

A run is a stretch of words that equals itself ``period`` words further on, at least
four times over.  Stretches are caught while words are appended: as soon as a block of
``2**k`` words is complete, a catcher holds its name and compares it with the name of
the last ``2**k`` words after every word appended ``2**k`` to ``2**(k+1) - 1`` words later.
A hit is a square whose halves share that block; followed to both sides word by word
it grows into its run, which takes in all later squares of the same stretch.  Each word
meets one catcher for every power of two, so a text of n words costs n log n.

A run with a period of that size holds such a block and its next copy, so none is missed.
Names only suggest hits; the words themselves decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run is at least so many words and so many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4

_MIX, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for every word, equal for equal words only."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(number.__getitem__, words), dtype=np.uint64, count=len(words))


def _first_difference(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """The nearest place from ``at`` on, going by ``step``, whose word differs ``lag`` words later.

    ``step`` is 1 or -1.  Places are compared in slices of growing length.
    """
    size, end = 16, len(words) - lag if step > 0 else -1
    while at != end:
        to = min(at + size, end) if step > 0 else max(at - size, end)
        low, high = (at, to) if step > 0 else (to + 1, at + 1)
        unequal = np.flatnonzero(words[low:high] != words[low + lag:high + lag])
        if len(unequal):
            return low + int(unequal[0 if step > 0 else -1])
        at, size = to, 4 * size
    return end


def _uncovered(starts: np.ndarray, ends: np.ndarray, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which stretches lie in no run found so far."""
    if not runs:
        return np.ones(len(starts), dtype=bool)
    held = np.array(sorted((start, start + length) for start, length, _ in runs))
    reach = np.maximum.accumulate(held[:, 1])
    before = np.searchsorted(held[:, 0], starts, "right") - 1
    return (before < 0) | (reach[before] < ends)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``, by start and period."""
    runs: list[tuple[int, int, int]] = []
    names, block = words + np.uint64(1), 1
    while LEAST_PERIODS * block <= len(words) >= LEAST_WORDS:
        # names[i] stands for the last ``block`` words up to i; each completed block meets the
        # suffixes that end ``block`` to 2 * block - 1 words after it
        suffixes = names[2 * block - 1:]
        caught = np.flatnonzero(suffixes == np.repeat(names[block - 1::block], block)[:len(suffixes)])
        if len(caught):
            starts, lags = caught - caught % block, block + caught % block
            # a stretch inside a run of a smaller period has that period too
            new = _uncovered(starts, starts + lags + block, runs)
            order = np.lexsort((starts[new], lags[new]))
            starts, lags = starts[new][order], lags[new][order]
            changes = np.flatnonzero(np.diff(lags, prepend=0))
            for places, lag in zip(np.split(starts, changes[1:]), lags[changes].tolist(), strict=False):
                at = 0
                while at < len(places):
                    start = int(places[at])
                    end = _first_difference(words, start, lag, 1) + lag
                    first = _first_difference(words, start, lag, -1) + 1 if end > start + lag else start
                    if end - first >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                        runs.append((first, end - first, lag))
                    # squares that merge into this stretch need no second look
                    at = max(at + 1, int(np.searchsorted(places, end - lag - block, "right")))
        longer = np.zeros_like(names)
        longer[block:] = (names[:-block] * _MIX + names[block:]) * _SPREAD
        names, block = longer ^ (longer >> np.uint64(29)), 2 * block
    return sorted((start, length, period) for start, length, period in runs)


def repeats(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """True for words that any run holds after its first period."""
    dropped = np.zeros(n_words, dtype=bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return dropped


_FOUND = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("start", "length", "period")]
                      + [T.StructField("text", T.StringType())])


@F.pandas_udf(_FOUND)
def _runs_and_rest(texts: pd.Series) -> pd.DataFrame:
    found = []
    for text in texts:
        # bytes split at the space and the characters 9 to 13 only
        words = (text or "").encode("utf-8", "surrogatepass").split()
        runs = find_runs(word_numbers(words))
        if runs:
            words = [word for word, gone in zip(words, repeats(len(words), runs), strict=True) if not gone]
        starts, lengths, periods = map(list, zip(*runs, strict=True)) if runs else ([], [], [])
        found.append((starts, lengths, periods, b" ".join(words).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(found, columns=_FOUND.names)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the runs of every text, and the text without their repeats.

    Adds ``runs``, an array of ``start`` (number of the first word, from 0), ``length`` and
    ``period`` in words, by start and period, and ``collapsed``, the words that no run holds
    after its first period, joined by one space.  Columns with these names are replaced.

    Words are separated by spaces and the characters 9 to 13.  A null or empty text has no
    runs and collapses to an empty one.  Each row is judged by itself, so repeated rows,
    null ids and other columns don't matter.  One text is held in memory at a time
    besides its batch.
    """
    kept = [docs[c] for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.select(F.struct(*kept).alias("_row"), _runs_and_rest(docs[text]).alias("_found"))
    return found.select("_row.*",
                        F.arrays_zip(*[F.col("_found")[name].alias(name)
                                       for name in ("start", "length", "period")]).alias("runs"),
                        F.col("_found")["text"].alias("collapsed"))
