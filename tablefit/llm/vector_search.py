"""Exact search for the highest inner products with a vector-approximation file.

Every component is stored as one of a few cells.  Cells bound the inner product
with a query from above and below, so whole blocks are scanned by their cells and
the exact vectors are read from the best bound down, only until no bound left can
beat the scores already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.text import read_table

#: Whole numbers up to this are exact in float64.
EXACT = 1 << 53


def quantised(vector: Column) -> Column:
    """``floor(256 * x)`` of each component as double; null if the vector can't take part."""
    usable = vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def matrix(vectors: pd.Series, width: int, kind: type = np.float64) -> np.ndarray:
    """The vectors as rows of numbers of that kind, short ones filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(kind) if len(vectors) else np.zeros((0, width), kind)
    rows = np.zeros((len(vectors), width), kind)
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


class CellFile:
    """A block of vectors as cells of equal width per component, beside the exact rows."""

    def __init__(self, exact: np.ndarray, cells: int) -> None:
        self.exact = exact
        low = exact.min(axis=0)
        self.half = np.maximum(np.ceil((exact.max(axis=0) - low + 1) / cells), 1) / 2
        self.low = low
        self.cells = ((exact - low) // (2 * self.half)).astype(np.uint8 if cells <= 256 else np.uint16)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query and vector the score at the cells' middles, and per query how far it may be off."""
        middles = self.cells * (2 * self.half) + (self.low + self.half)
        asked = queries.astype(np.float64)
        slack = np.abs(asked) @ self.half
        if self.exact.dtype != np.float64:  # numbers this large are rounded here
            slack = slack + np.abs(asked) @ np.abs(middles).max(axis=0) * 1e-9
        return asked @ middles.T, slack


def best_of_block(queries: np.ndarray, block: CellFile, ids: np.ndarray, k: int, floor: np.ndarray,
                  step: int = 16) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query, rows, scores)`` with each query's ``k`` best rows of the block that reach ``floor``.

    Exact vectors are read ``step`` at a time by falling bound.
    """
    middle, slack = block.bounds(queries)
    hopeful = np.flatnonzero((middle.max(axis=1) + slack) >= floor)
    for q in hopeful:
        upper = middle[q] + slack[q]
        # the k-th best lower bound is surely reached, so lower upper bounds are out
        sure = floor[q]
        if len(ids) > k:
            sure = max(sure, np.partition(upper, -k)[-k] - 2 * slack[q])
        left = np.flatnonzero(upper >= sure)
        left = left[np.argsort(-upper[left], kind="stable")]
        found, scores = left[:0], np.zeros(0, queries.dtype)
        for at in range(0, len(left), step):
            if len(scores) >= k and upper[left[at]] < scores[k - 1]:
                break
            some = left[at:at + step]
            found = np.append(found, some)
            scores = np.append(scores, block.exact[some] @ queries[q])
            order = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[order], scores[order]
        if len(found):
            yield q, found, scores


def _largest(vectors: DataFrame) -> tuple[int, float]:
    """Components of the longest vector, and the largest component without its sign."""
    size = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    return tuple(x or 0 for x in vectors.agg(F.max(F.size("vector")), F.max(size)).first())


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, cells: int = 64,
           queries_at_once: int = 20_000, block: int = 4096) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, exactly.

    Both tables have an integer ``vec_id`` and an array ``embedding``, of which
    ``floor(256 * x)`` counts.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Vectors that are null or hold a null or non-finite
    component take no part.  Vectors of other lengths are filled up with zeros.  Vectors whose
    scores might not fit in 64 bits raise an error.

    A query isn't its own candidate: one row with its id and vector is left out.  Other rows of the
    same id are candidates, and queries of the same id are ranked each by itself.

    Queries go out in groups of at most ``queries_at_once``, each against all vectors;
    a task keeps ``k + 1`` results per query of one group.
    """
    usable = lambda table: table.select(F.col("vec_id").cast("long").alias("vec_id"),
                                        quantised(F.col("embedding")).alias("vector")) \
        .where("vector is not null")
    asked = usable(queries).withColumn("_query", F.monotonically_increasing_id()).checkpoint(eager=True)
    n = asked.count()
    groups = max(1, -(-n // queries_at_once))
    found = T.StructType().add("_query", "long").add("query_id", "long").add("vec_id", "long") \
        .add("score", "long").add("_own", "boolean")
    (width_a, most_a), (width_b, most_b) = _largest(asked), _largest(usable(vectors)) if n else (0, 0)
    width, highest = max(width_a, width_b), max(1, min(width_a, width_b)) * most_a * most_b
    if max(highest, most_a, most_b) >= 1 << 62:
        raise ValueError("components are so large that scores might not fit in 64 bits")
    kind = np.float64 if max(highest, most_a, most_b) < EXACT else np.int64
    results = []
    for group in range(groups):
        # rows hash evenly, so a group stays near the size it is meant to have
        mine = asked.where(F.pmod(F.xxhash64("_query"), F.lit(groups)) == group).toPandas()
        sent = queries.sparkSession.sparkContext.broadcast(
            (mine["_query"].to_numpy(np.int64), mine["vec_id"].to_numpy(np.int64), matrix(mine["vector"], width, kind)))

        def best(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            numbers, query_ids, asked_vectors = sent.value
            top = [(np.zeros(0, np.int64), np.zeros(0, kind), np.zeros(0, bool)) for _ in query_ids]
            floor = np.full(len(query_ids), -np.inf)
            for batch in batches:
                for at in range(0, len(batch) if len(query_ids) else 0, block):
                    rows = batch.iloc[at:at + block]
                    ids = rows["vec_id"].to_numpy(np.int64)
                    cell_file = CellFile(matrix(rows["vector"], width, kind), cells)
                    for few in range(0, len(query_ids), 1024):
                        part = slice(few, few + 1024)
                        for q, near, scores in best_of_block(asked_vectors[part], cell_file, ids, k + 1, floor[part]):
                            q += few
                            own = (ids[near] == query_ids[q]) & (cell_file.exact[near] == asked_vectors[q]).all(axis=1)
                            held = [np.append(a, b) for a, b in zip(top[q], (ids[near], scores, own), strict=True)]
                            order = np.lexsort((held[0], -held[1]))[:k + 1]
                            top[q] = tuple(column[order] for column in held)
                            if len(order) == k + 1:
                                floor[q] = top[q][1][-1]
            counts = [len(near) for near, _, _ in top]
            if sum(counts):
                near, scores, own = (np.concatenate(column) for column in zip(*top, strict=True))
                yield pd.DataFrame({"_query": np.repeat(numbers, counts), "query_id": np.repeat(query_ids, counts),
                                    "vec_id": near, "score": scores.astype(np.int64), "_own": own})

        results.append(usable(vectors).mapInPandas(best, found))
    merged = results[0]
    for more in results[1:]:
        merged = merged.union(more)
    order = Window.partitionBy("_query").orderBy(F.desc("score"), "vec_id", F.desc("_own"))
    first_own = F.min(F.when(F.col("_own"), F.col("_at"))).over(Window.partitionBy("_query"))
    # k + 1 rows hold the k best beside the query's own row
    ranked = merged.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= k + 1) \
        .withColumn("_mine", first_own)
    return ranked.where(F.col("_mine").isNull() | (F.col("_at") != F.col("_mine"))) \
        .withColumn("rank", F.col("_at") - F.coalesce((F.col("_at") > F.col("_mine")).cast("int"), F.lit(0))) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors.where("vec_id % 50 = 0"), vectors)
