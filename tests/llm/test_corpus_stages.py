"""Near-duplicates, source mix, packing and the whole pipeline."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablefit.llm import near_duplicates, packing, source_mix
from tablefit.llm.bin_slack import pack_counts
from tablefit.llm.components import components
from tests.llm.conftest import prose

SHARED = "doc_id long, text string"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_links(texts):
    sets = {i: s for i, t in texts.items() if (s := shingles(t))}
    return [(a, b) for a, b in combinations(sorted(sets), 2)
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]


@pytest.mark.parametrize(("block", "size", "signatures"), [(256, 1 << 23, 2048), (7, 1 << 23, 3), (256, 3000, 5)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block, size, signatures):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", size)
    monkeypatch.setattr(near_duplicates, "SIGNATURES", signatures)
    draw, texts = random.Random(5), {}
    for group in range(6):
        words = prose(group, 150).split()
        for _ in range(12):
            some = list(words)
            for _ in range(draw.randrange(9)):
                some[draw.randrange(150)] = "new"
            texts[len(texts)] = " ".join(some)
    texts |= {100: "a b", 101: "a b", 102: "a c", 103: None, 104: "", 105: texts[3]}
    docs = spark.createDataFrame(list(texts.items()), SHARED)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    links, root = expected_links(texts), {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert {i: r["n_links"] for i, r in found.items()} == {i: sum(i in x for x in links) for i in texts}
    assert {i: r["class_id"] for i, r in found.items()} == root


def test_one_document_of_each_class_stays(odd_docs, no_docs):
    left = near_duplicates.one_of_each(odd_docs)
    assert left.columns == odd_docs.columns
    assert {r["doc_id"] for r in left.collect()} == set(range(14)) - {1, 2, 7}
    assert near_duplicates.one_of_each(no_docs).count() == 0


def test_rows_of_one_id_are_judged_each_by_itself(spark):
    texts = {name: prose(i, 90) for i, name in enumerate("abcd")}
    near = texts["b"] + " more"
    rows = [(1, texts["a"]), (1, texts["a"]), (2, texts["b"]), (5, near), (5, texts["c"]), (None, texts["a"]),
            (None, texts["d"]), (6, None), (6, None), (7, "")]
    left = near_duplicates.one_of_each(spark.createDataFrame(rows, SHARED))
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [(1, texts["a"]), (2, texts["b"]), (5, texts["c"]), (None, texts["d"]), (6, None), (7, "")], key=repr)


def test_prefix_is_as_long_as_the_recall_allows():
    assert near_duplicates.prefix_length(0.8, 20, 8, 0.999) == 5
    with pytest.raises(ValueError):
        near_duplicates.prefix_length(0.1, 2, 8, 0.999)


def test_texts_that_only_share_a_passage_stay_apart_in_a_node():
    passage, rest = prose(0, 120), [prose(i, 60) for i in range(1, 9)]
    texts = [f"{passage} {r}" for r in rest] + [f"{passage} {rest[2]} more", f"{passage} {rest[5]} again"]
    signed = near_duplicates.signatures(pd.Series(texts), 20, 5, 5, 1)
    rows = pd.DataFrame({"id": range(10), "node": 1, "signature": signed["signature"]})
    rows = pd.concat([rows, rows.assign(node=2, id=rows["id"] + 20)], ignore_index=True)
    pairs = near_duplicates.alike_in_nodes(rows, ["node"], near_duplicates.least_agreement(0.8, 100))
    assert sorted(zip(pairs["a"], pairs["b"], strict=True)) == [(2, 8), (5, 9), (22, 28), (25, 29)]
    cut = list(near_duplicates.whole_groups(iter([rows.iloc[:4], rows.iloc[4:4], rows.iloc[4:15], rows.iloc[15:]]), ["node"]))
    assert [len(part) for part in cut] == [10, 10]


def test_like_pairs_rarely_agree_in_fewer_places():
    least = near_duplicates.least_agreement(0.8, 100)
    agreeing = np.random.default_rng(3).binomial(100, 0.8, 200_000)
    assert (agreeing < least).mean() < 2e-4 and (agreeing < least + 2).mean() > 1e-4


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    assert {r["id"]: r["root"] for r in components(edges).collect()} == {i: 0 for i in range(1, 41)} | {60: 50}


def test_mix_reaches_targets(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randrange(60), [None, "a", "b", "c"][min(3, i % 7)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix(docs).toPandas()
    assert mixed["copies"].between(0, 2).all()
    words = mixed["size"].sum()
    for _, source in mixed.groupby("source", dropna=False):
        target = source["target"].iloc[0]
        assert target <= 2 * source["size"].sum() + 1e-6
        assert abs((source["copies"] * source["size"]).sum() - target) <= 120
    assert mixed.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * words)
    again = source_mix.mix(docs.repartition(7)).toPandas()
    assert again.sort_values("doc_id")["copies"].tolist() == mixed.sort_values("doc_id")["copies"].tolist()


def test_full_sources_share_their_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    assert found["a"] == pytest.approx(20)  # full; the rest goes 1 : 2
    assert found["b"] == pytest.approx(295 / 3) and found[None] == pytest.approx(590 / 3)


def test_taking_repeats_rows(odd_docs, no_docs):
    copies = {r["doc_id"]: r["copies"] for r in source_mix.mix(odd_docs).collect()}
    taken = source_mix.take_mix(odd_docs)
    assert taken.columns == odd_docs.columns and taken.count() == sum(copies.values())
    assert source_mix.take_mix(no_docs).count() == 0


def test_bins_are_full_when_they_can_be():
    draw = random.Random(3)
    counts = {n: draw.randrange(1, 50) for n in draw.sample(range(1, 51), 25)}
    bins, packed = 0, dict.fromkeys(counts, 0)
    for times, filling in pack_counts(counts, 100):
        assert sum(n * used for n, used in filling.items()) <= 100
        bins += times
        for n, used in filling.items():
            packed[n] += times * used
    assert packed == counts
    assert bins <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_packing_round_trip(odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = odd_docs.limit(1).withColumn("doc_id", F.lit(99).cast("long")) \
        .withColumn("text", F.lit("one<|endoftext|>  two <|endoftext|>\n"))
    docs = odd_docs.unionByName(marked).cache()
    pieces = packing.pack(docs, keep_ids=True).toPandas()
    assert 50256 in pieces[pieces["doc_id"] == 99]["ids"].iloc[0]
    for doc in docs.collect():
        mine = pieces[pieces["doc_id"] == doc["doc_id"]].sort_values("piece")
        ids = np.concatenate(mine["ids"].tolist())
        assert ids.tolist() == [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert mine["start"].tolist() == (mine["length"].cumsum() - mine["length"]).tolist()
        assert (mine["length"].iloc[1:] == 1024).all()
    assert [zlib.crc32(np.array(i, "<u4").tobytes()) for i in pieces["ids"]] == pieces["ids_crc32"].tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 1024
    assert packing.pack(no_docs).count() == 0


def test_pipeline_over_stored_documents(spark, sf001):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 0 and 4 <= len(corpus_pipeline.STAGES) <= 5
    assert packed.where("ids IS NULL OR size(ids) != length").count() == 0
