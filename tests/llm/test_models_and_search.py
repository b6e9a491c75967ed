"""Main text, quality model, vector search and archive audit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.llm import fixity, main_text, quality_model, vector_search
from tablefit.llm.dom import read_page

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<div class="cookie-banner">We use cookies.</div><nav><ul><li><a href=x>Home</a><li><a>News</a></ul></nav>
<article><h1>Boats &amp; wind</h1><p>The  boats\n came <b>back</b>.<p>Short.
<div class="comments"><p>I was there and saw it all, every minute of it.</p></div></article>
<aside class="sidebar"><p>Ten more stories that you will like a lot.</p></aside><footer>&copy; us</footer>"""


def test_main_text_of_odd_pages(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<<<>&#xZ; </p>", "x"),
            (5, "<div>" * 3000 + "deep", "x"), (6, "<body><p>" + "word " * 50_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r["page_id"]: r for r in main_text.extract(pages).collect()}
    assert found[1]["text"] == "Boats & wind\nThe boats came back.\nShort."
    assert found[2]["text"] == found[3]["text"] == "" and found[2]["n_chars"] == 0
    assert len(found) == 6 and found[6]["n_chars"] == 249_999
    assert main_text.extract(pages.limit(0)).count() == 0


def test_messages_give_exact_marginals():
    forest = main_text.Forest.of([read_page("<div><p>a</p><p>b</p></div><ul></ul>")])
    draws = np.random.default_rng(2)
    unary, pair = draws.normal(size=len(forest.parents)), draws.normal(size=(main_text.N_EDGES, 2, 2))
    n = len(unary)
    weight = np.zeros((2,) * n)
    for states in np.ndindex(*weight.shape):
        inner = sum(pair[forest.edges[i], states[forest.parents[i]], states[i]] for i in range(1, n))
        weight[states] = math.exp(inner + sum(u for u, s in zip(unary, states, strict=True) if s))
    exact = [weight.take(1, axis=i).sum() / weight.sum() for i in range(n)]
    assert np.allclose(main_text.marginals(forest, unary, pair)[0], exact)


def test_quality_model_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = quality_model.score(docs, quality_model.train(docs, labels)).join(labels, "doc_id") \
        .where(quality_model.held_out(F.col("doc_id"))).toPandas()
    assert ((scored["score"] >= quality_model.GOOD) == scored["quality"]).mean() >= 0.95


def test_quality_scores_of_odd_documents(odd_docs, no_docs, spark):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.train(odd_docs, no_labels)
    assert {r["score"] for r in quality_model.score(odd_docs, model).collect()} == {0.5}
    assert quality_model.score(no_docs, model).count() == 0


def test_search_equals_brute_force(spark):
    draws = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draws.integers(-3, 4, 8) / 4]) for i in range(300)]
    rows += [(i + 300, v) for i, v in rows[:30]]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [1.0]), (905, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    exact = {i: np.floor(256 * np.pad(v, (0, 8 - len(v)))) for i, v in rows + odd[4:]}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    queries = vectors.where("vec_id % 50 = 0 and vec_id < 300")
    for settings in ({}, {"queries_at_once": 2, "block": 64, "cells": 4}):
        assert sorted(map(tuple, vector_search.search(queries, vectors, **settings).collect())) == expected
    assert vector_search.search(queries.limit(0), vectors).count() == 0
    assert vector_search.search(queries, vectors.limit(0)).count() == 0


def test_search_of_repeated_ids_and_large_components(spark):
    vectors = [(50, [1.0, 0.0]), (50, [2.0, 0.0]), (50, [1.0, 0.0]), (3, [5.0, 1.0]), (4, [7e4, 0.0]), (5, [8e4, 0.0]),
               (6, [1e5, -1.0]), (7, [1e5, 0.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    expected = []
    for at in (0, 1, 2, 6):
        scores = sorted((-sum(a * b for a, b in zip(whole[at][1], v, strict=True)), i)
                        for n, (i, v) in enumerate(whole) if n != at)[:5]
        expected += [(whole[at][0], rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    found = vector_search.search(df.where("vec_id in (50, 6)"), df).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    huge = spark.createDataFrame([(1, [5e6, 3e6]), (2, [-5e6, 1.0])], "vec_id long, embedding array<double>")
    assert vector_search.search(huge.where("vec_id = 1"), huge).first()["score"] == -(1_280_000_000 ** 2) + 768_000_000 * 256
    with pytest.raises(ValueError, match="64 bits"):
        vector_search.search(spark.createDataFrame([(1, [1e12])], huge.schema), huge)


def test_pages_with_open_heads_and_telling_names():
    body = "<h1>Boats come back</h1><p>The boats came back before the wind turned, and nobody could say why.</p>" \
           "<p>By noon it had changed, and the harbour was quiet again.</p>"
    texts = "Boats come back\nThe boats came back before the wind turned, and nobody could say why.\n" \
            "By noon it had changed, and the harbour was quiet again."
    pages = [f"<head><title>T</title><article>{body}</article>", f'<body><main id="top">{body}</main></body>',
             f'<body><article class="post tag-legal has-top-image">{body}</article></body>',
             f'<body><article><section id="search-engines">{body}</section></article></body>']
    assert main_text.main_texts(pages, main_text.learned()) == [texts] * 4


def test_audit_finds_the_damage_and_nothing_else(spark):
    pages = spark.range(500).select("id", F.concat(F.lit("http://a.example/"), "id").alias("url"),
                                    F.when(F.col("id") % 9 > 0, F.repeat(F.lit("é"), F.col("id").cast("int"))).alias("html"))
    record = fixity.warc_record(F.col("id"), F.col("url"), F.col("html"))
    mine = fixity.manifest(pages, "id", record, 3)
    theirs = mine.where("id != 17").withColumn("sha256", F.when(F.col("id").isin(0, 321), "bad")
                                               .otherwise(F.col("sha256")))
    settings = {"range_bytes": 2000, "fan_out": 3}
    places = {(r["segment"], r["offset"]): r["id"] for r in mine.collect()}
    found = {places[r["segment"], r["offset"]]: r["damage"] for r in fixity.audit(mine, theirs, **settings).collect()}
    assert found == {0: "changed", 321: "changed", 17: "missing"}
    assert {r["damage"] for r in fixity.audit(theirs, mine, **settings).collect()} == {"changed", "extra"}
    assert fixity.audit(mine, mine).count() == fixity.audit(mine.limit(0), mine.limit(0)).count() == 0


def test_lost_and_resized_records_leave_the_others_in_place(spark):
    record = fixity.warc_record(F.col("id"), F.col("url"), F.col("html"))
    columns = "id long, url string, html string"
    # made-up pages, some without an id or a body, one stored twice
    pages = {(n, 0): f"page {n}" for n in range(200)} | {(None, 0): "lone", (7, 1): "again", (8, 0): None}
    damaged = {k: v for k, v in pages.items() if k not in ((0, 0), (150, 0))} \
        | {(3, 0): "longer than it was", (199, 0): "", (900, 0): "new", (901, 0): "new too"}
    sides = [spark.createDataFrame([(n, None, body) for (n, _), body in held.items()], columns)
             for held in (pages, damaged)]
    index = fixity.manifest(sides[0], "id", record, 4)
    theirs = fixity.replica_manifest(sides[1], index, "id", record)
    assert theirs.count() == len(damaged)
    found = fixity.audit(index, theirs, range_bytes=500, fan_out=3).collect()
    ids = {(r["segment"], r["offset"]): r["id"] for r in [*theirs.collect(), *index.collect()]}
    assert sorted((ids[r["segment"], r["offset"]], r["damage"]) for r in found) == \
        [(0, "missing"), (3, "changed"), (150, "missing"), (199, "changed"), (900, "extra"), (901, "extra")]
    nothing = fixity.replica_manifest(sides[0].limit(0), index, "id", record)
    assert fixity.audit(index, nothing).count() == len(pages)
    same = fixity.replica_manifest(sides[0], index, "id", record)
    assert fixity.audit(index, same).count() == 0
