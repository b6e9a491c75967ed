"""Lines that many documents share, and passages that repeat back to back."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablefit.llm import line_dedup, periodic_runs
from tests.llm.conftest import SCHEMA

WHITE = " \t\n\x0b\x0c\r"
LOWERED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def key_of(line):
    key = line.strip(WHITE).translate(LOWERED)
    return key if len(key) >= 20 else None


def expected_rest(rows):
    """``(text, dropped lines)`` of every row; null ids count as the smallest one."""
    rank = lambda doc: -1 if doc is None else doc
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if key := key_of(line):
                holders.setdefault(key, set()).add(rank(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines
                if not (key := key_of(line)) or len(holders[key]) < 3 or max(holders[key]) == rank(doc)]
        out.append((doc, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


def shared_lines(n_docs=300):
    draw = random.Random(8)
    common = [f"Shared line number {i} of the site" for i in range(60)]
    rows = []
    for doc in range(n_docs):
        lines = [draw.choice([draw.choice(common), draw.choice(common).upper() + "  ", f"own line {draw.random()}",
                              "short", "", "\tÉtude numéro vingt-deux, Straße\r"]) for _ in range(draw.randrange(12))]
        if doc % 3:
            lines.insert(draw.randrange(len(lines) + 1), "All rights reserved by everyone")
        rows.append((doc, "\n".join(lines)))
    return rows + [(5, rows[5][1]), (7, "All rights reserved by everyone\nother text"), (None, rows[9][1]),
                   (None, None), (1000, None), (1001, ""), (1002, "\n\n"), (1003, "x" * 100_000 + "\n" + "y " * 9)]


@pytest.mark.parametrize("sampled", [0.01, 1.0])
def test_shared_lines_stay_in_one_document(spark, monkeypatch, sampled):
    monkeypatch.setattr(line_dedup, "SAMPLED", sampled)
    rows = shared_lines()
    docs = spark.createDataFrame([(doc, text, 1, "clash") for doc, text in rows],
                                 "doc_id long, text string, n_lines int, _doc string").repartition(5)
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == ["doc_id", "text", "_doc", "n_lines", "n_dropped"]
    found = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in left.collect()]
    assert sorted(found, key=repr) == expected_rest(rows)


def test_bitmaps_list_runs_of_lines(spark):
    lines = [f"this line stands in all of them {i}" for i in range(6)]
    text = "\n".join([*lines[:3], "mine", *lines[3:]])
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(run) for run in r["dropped"]] for r in line_dedup.keep_bitmaps(docs).collect()}
    assert found == {0: [(0, 2), (4, 6)], 1: [(0, 2), (4, 6)]}


def test_lines_of_odd_documents(odd_docs, no_docs):
    left = line_dedup.drop_repeated_lines(odd_docs)
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in left.collect()),
                  key=repr) == expected_rest(rows)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((*run, period) for run, period in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(100))]
        for _ in range(draw.randrange(4) if words else 0):
            period, start = draw.randrange(1, len(words) // 4 + 2), draw.randrange(len(words))
            for i in range(start + period, draw.randrange(start, len(words) + 1)):
                words[i] = words[i - period]
        assert periodic_runs.find_runs(np.array(words, dtype=np.uint64)) == expected_runs(words)


def test_long_texts_of_one_period():
    words = np.arange(200_000, dtype=np.uint64) % np.uint64(30_011)
    assert periodic_runs.find_runs(words) == [(0, 200_000, 30_011)]
    assert periodic_runs.find_runs(np.zeros(200_000, dtype=np.uint64)) == [(0, 200_000, 1)]


def test_collapsed_texts(spark, odd_docs, no_docs):
    texts = ["so  it goes\non it goes on it goes on it goes on it goes away", "no\xa0no " * 3, "a a a a a a b", None, ""]
    docs = spark.createDataFrame([(None, text, 3) for text in texts], "doc_id long, text string, runs int")
    found = periodic_runs.collapse_runs(docs).collect()
    assert [r["collapsed"] for r in found] == ["so it goes on away", "no\xa0no no\xa0no no\xa0no", "a b", "", ""]
    assert [[tuple(run) for run in r["runs"]] for r in found] == [[(1, 14, 3)], [], [(0, 6, 1)], [], []]
    odd = periodic_runs.collapse_runs(odd_docs)
    assert odd.columns == [*SCHEMA.replace(",", "").split()[::2], "runs", "collapsed"]
    for r in odd.collect():
        words = (r["text"] or "").encode().split()
        assert [tuple(run) for run in r["runs"]] == expected_runs(words) if len(words) < 1000 else True
    assert periodic_runs.collapse_runs(no_docs).count() == 0
