"""Ranked search against a direct computation of every score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tablefit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(items, docs, k=10):
    terms = lambda text: TERM.findall((text or "").translate(LOWERED))
    counted = [(doc, Counter(found)) for doc, text in docs if (found := terms(text))]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 100 - 75 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def made_up(seed, n_docs, n_items):
    draw = random.Random(seed)
    words = [f"{'Wé'[:1 + i % 2]}{i}" for i in range(150)]
    text = lambda n: draw.choice(" -_,").join(words[min(149, int(draw.expovariate(0.05)))] for _ in range(n))
    docs = [(i, text(draw.randrange(1, 80))) for i in range(n_docs)]
    return [(i, text(draw.randrange(30))) for i in range(n_items)], docs


@pytest.mark.parametrize("items_at_once", [1000, 7])
def test_search_equals_brute_force(spark, items_at_once):
    items, docs = made_up(3, 500, 20)
    docs += [(1, docs[3][1]), (600, None), (601, ""), (602, "-- !"), (None, docs[4][1]), (603, "w1 " * 50_000),
             *[(700 + i, docs[5][1]) for i in range(15)]]
    items += [(4, docs[5][1]), (4, "other"), (None, "W1 w2 w1"), (90, None), (91, "..."), (92, "unknown")]
    asked = spark.createDataFrame([(*row, "clash") for row in items], "item_id long, text string, doc_id string")
    stored = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, item int").repartition(3)
    found = lexical_search.search(asked, stored, items_at_once=items_at_once).collect()
    assert sorted(map(tuple, found), key=repr) == expected(items, docs)


def test_search_of_empty_tables(spark, odd_docs, no_docs):
    asked = spark.createDataFrame([(1, "the w1")], "item_id int, text string")
    assert lexical_search.search(asked, no_docs).count() == 0
    assert lexical_search.search(asked.limit(0), odd_docs).count() == 0
    assert lexical_search.search(asked, odd_docs).count() > 0
