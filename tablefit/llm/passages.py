"""Describe every passage of a text by its letters and by how its words repeat."""

from __future__ import annotations

import numpy as np

from tablefit.llm.shingles import IN_WORD, word_hashes

PASSAGE_WORDS = 64

#: Kinds of bytes whose shares describe a passage, besides word lengths and repeats.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-",
         "!", "?", "|", "*", "#$%&", "<>=/\\^~`@_+", "()[]{}")
N_FEATURES = len(KINDS) + 6
_KIND = np.full(256, len(KINDS), dtype=np.int64)
for _k, _chars in enumerate(KINDS):
    _KIND[[ord(c) for c in _chars]] = _k
_KIND[~IN_WORD] = len(KINDS) + 1


def describe(text: str | None) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers for every 64 words of the whole text.

    A null text or one without words has a single row of zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words, starts = word_hashes(data)
    if not len(words):
        return np.zeros((1, N_FEATURES), dtype=np.float32)
    firsts = np.arange(0, len(words), PASSAGE_WORDS)
    n_words = np.diff(np.append(firsts, len(words)))
    begins = np.append(starts[firsts], len(data))
    wide = len(KINDS) + 2
    passage = np.repeat(np.arange(len(firsts)), np.diff(begins))
    seen = np.bincount(passage * wide + _KIND[data[begins[0]:]], minlength=len(firsts) * wide)
    seen = seen.reshape(-1, wide)[:, :-1]
    n_bytes = seen.sum(axis=1)
    of_word = np.arange(len(words)) // PASSAGE_WORDS
    order = np.lexsort((words, of_word))
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])
    same = [np.append(np.zeros(lag, dtype=bool), words[lag:] == words[:-lag])[:len(words)]
            for lag in (1, 2, 3)]
    repeats = [np.add.reduceat(x.astype(np.int64), firsts) for x in (new, *same)]
    return np.column_stack([seen / n_bytes[:, None], n_bytes / n_words / 10,
                            *[r / n_words for r in repeats]]).astype(np.float32)
