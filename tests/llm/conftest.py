"""Small documents for the corpus operators; all texts, names and keys are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies int, _words string"


def prose(seed: int, n: int) -> str:
    """``n`` words, a tenth of them "the" and the rest out of 400 invented ones."""
    draw = random.Random(seed)
    return " ".join("the" if draw.random() < 0.1 else f"w{draw.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, copies, near copies and columns with clashing names."""
    base = prose(1, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    texts = [base, base, near, None, "", "  \n\t ", "one two", "one two", prose(2, 30_000),
             prose(3, 80) + "\n" + prose(3, 80), "é ü 漢字 " * 30, "x" * 5000, prose(4, 200), None]
    rows = [(i, text, None if i % 3 else "en", None if i % 5 == 4 else f"s{i % 3}",
             None if text is None else len(text), 7, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
