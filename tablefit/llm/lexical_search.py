"""Rank documents for many queries at once by the terms they share.

Documents are cut down to the terms that any query holds.  Each block of them becomes a
document FP-tree: terms are ordered by frequency, so documents with the same leading terms
share a path, and a node stands for all documents below it.  A node knows the greatest
term frequency of every term and the least length norm among its documents, which bound
every score below it.  Each query descends depth first, the better child first, and leaves
out every subtree whose bound is under its k-th best score so far; what it reaches is
scored exactly.

All sums are integers, so results don't depend on how the table is partitioned.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.text import read_table
from tablefit.sources.storage import new_store, table_path

#: Letters A to Z in lower case, digits and all bytes beyond ASCII stay; the rest parts terms.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Documents below which a node isn't split further.
LEAF = 16
#: Cells (documents times terms) of one block.
BLOCK_CELLS = 1 << 22
#: A document without an id comes after all others of the same score.
NO_ID = 1 << 63


def terms_of(text: str | None) -> list[bytes]:
    """The terms of the whole text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Tree:
    """The FP-tree of one block of documents.

    Node ``i`` holds the documents ``low[i]:high[i]``.  Of its children, ``child[i]`` has the
    next term that tells its documents apart and ``child[i] + 1`` those without it; a leaf has 0.
    ``bounds`` and ``shares`` are the values of every term for nodes and documents.
    """

    doc_ids: list[int]
    low: list[int]
    high: list[int]
    child: list[int]
    bounds: np.ndarray
    shares: np.ndarray


def shares(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What each term adds to a score, for a weight of 1."""
    tf = tf.astype(np.int64)
    return 1_000_000_000 * tf // np.maximum(1000 * tf + 8 * norm[:, None], 1)


def grow(doc_ids: list[int], tf: np.ndarray, norm: np.ndarray) -> Tree:
    """The tree of documents with term frequencies ``tf``, whose columns go by falling frequency."""
    # in the order of their paths, the documents of any node are neighbours
    paths = [path.tobytes() for path in np.packbits(tf > 0, axis=1)]
    order = sorted(range(len(paths)), key=paths.__getitem__, reverse=True)
    tf, norm = tf[order], norm[order]
    low, high, child = [0], [len(order)], [0]
    for node in range(2 * len(order)):
        if node == len(low):
            break
        start, end = low[node], high[node]
        if end - start <= LEAF:
            continue
        differ = np.flatnonzero((tf[start] > 0) != (tf[end - 1] > 0))
        if len(differ):
            middle = start + int(np.count_nonzero(tf[start:end, differ[0]]))
            child[node] = len(low)
            low, high, child = [*low, start, middle], [*high, middle, end], [*child, 0, 0]
    most = np.zeros((len(low), tf.shape[1]), dtype=tf.dtype)
    least = np.zeros(len(low), dtype=np.int64)
    for node in reversed(range(len(low))):
        if child[node]:
            two = slice(child[node], child[node] + 2)
            most[node], least[node] = most[two].max(axis=0), least[two].min()
        else:
            most[node], least[node] = tf[low[node]:high[node]].max(axis=0), norm[low[node]:high[node]].min()
    return Tree([doc_ids[i] for i in order], low, high, child, shares(most, least), shares(tf, norm))


def descend(tree: Tree, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
    """Put the tree's documents into ``best``, a heap of the ``k`` highest ``(score, -doc_id)``."""
    bounds = (tree.bounds[:, terms] @ weights).tolist()
    open_nodes = [0]
    while open_nodes:
        node = open_nodes.pop()
        if bounds[node] <= 0 or (len(best) == k and bounds[node] < best[0][0]):
            continue
        if first := tree.child[node]:
            # the last one is visited first
            open_nodes += sorted((first, first + 1), key=bounds.__getitem__)
            continue
        start = tree.low[node]
        scores = tree.shares[start:tree.high[node], terms] @ weights
        for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
            found = (int(scores[i]), -tree.doc_ids[start + i])
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every document with a term: its length, and the query terms it holds with their frequencies."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = sent.value.get
        for batch in batches:
            for at in range(0, len(batch), 500):
                some, rows = batch.iloc[at:at + 500], []
                for text in some["text"]:
                    words = terms_of(text)
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    rows.append((len(words), list(found), list(found.values())))
                counted = pd.DataFrame(rows, columns=["n_terms", "terms", "tf"], index=some.index)
                yield pd.concat([some["doc_id"], counted], axis=1)[counted["n_terms"] > 0]

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInPandas(count, "doc_id long, n_terms long, terms array<int>, tf array<long>")


def _search_group(items: list[tuple[int, str | None]], docs: DataFrame, k: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score``: the best documents of every task, for items given by number."""
    spark = docs.sparkSession
    asked = {item: Counter(terms_of(text)) for item, text in items}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    path = table_path(new_store(spark), "terms")
    _count_terms(docs, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[term] = n
    # columns of a block go by falling frequency
    column = np.empty(len(df), dtype=np.int64)
    column[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()]
    queries = {}
    for item, terms in asked.items():
        numbers = [vocabulary[term] for term in terms]
        queries[item] = (column[numbers], np.array([weight[i] * times for i, times in
                                                    zip(numbers, terms.values(), strict=True)], dtype=np.int64))
    sent = spark.sparkContext.broadcast((column, {item: query for item, query in queries.items() if len(query[0])}))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        column, queries = sent.value
        size = min(4096, max(64, BLOCK_CELLS // max(1, len(column))))
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in queries}
        for batch in batches:
            for at in range(0, len(batch), size):
                block = batch.iloc[at:at + size]
                tf = np.zeros((len(block), len(column)), dtype=np.int32)
                row = np.repeat(np.arange(len(block)), block["terms"].map(len))
                tf[row, column[np.concatenate(block["terms"].to_list()).astype(np.int64)]] = \
                    np.concatenate(block["tf"].to_list())
                norm = 25 + 75 * block["n_terms"].to_numpy(np.int64) * n_docs // n_terms
                ids = [NO_ID if pd.isna(doc) else int(doc) for doc in block["doc_id"].astype("Int64")]
                tree = grow(ids, tf, norm)
                for item, (terms, weights) in queries.items():
                    descend(tree, terms, weights, best[item], k)
        rows = [(item, None if -doc == NO_ID else -doc, score) for item, found in best.items()
                for score, doc in found]
        if rows:
            yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype({"doc_id": "Int64"})

    return counted.mapInPandas(search, "item long, doc_id long, score long")


def search(items: DataFrame, docs: DataFrame, k: int = 10, items_at_once: int = 1000) -> DataFrame:
    """The ``k`` documents of highest score above 0 for every item.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``.  Terms are longest
    runs of letters, digits and characters beyond ASCII; only A to Z change case.  A term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))`` over the ``N`` documents that have terms; a document's
    length norm is 25 plus 75 times its terms over their mean, and each term of the item adds
    ``weight * (10**9 * tf div (1000 * tf + 8 * norm))``.  Returns ``item_id``, ``rank`` from 1, ``doc_id``
    and ``score``; equal scores go by ``doc_id``, one without an id last.

    Items go out in groups of at most ``items_at_once``, each against all documents; a task keeps
    ``k`` documents per item.  Rows that share an ``item_id`` are ranked each by itself, and rows that
    share a ``doc_id`` are different documents.  Items or documents without terms have no results.
    """
    path = table_path(new_store(items.sparkSession), "items")
    items.select("item_id", "text").withColumn("_item", F.monotonically_increasing_id()).write.parquet(path)
    stored = items.sparkSession.read.parquet(path)
    results, group = [], []
    for item in stored.select("_item", "text").toLocalIterator():
        group.append(tuple(item))
        if len(group) == items_at_once:
            results.append(_search_group(group, docs, k))
            group = []
    if group or not results:
        results.append(_search_group(group, docs, k))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(stored.select("_item", "item_id"), F.col("item") == F.col("_item")) \
        .select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item, to see which documents leak it."""
    return search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
