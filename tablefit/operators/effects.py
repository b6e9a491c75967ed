"""Penalized logistic regression on numbers and on every level of text attributes.

Each level of each attribute has its own indicator, null included, so no level is a
baseline: the penalty makes the estimates unique, and an attribute's estimates sum to 0.
Rare levels are drawn towards 0.

Newton steps find the estimates, each in one pass over the rows.  A row stays short, with
one level number per attribute however many levels there are.  What a pass sums up, and
what reaches the driver, is one number per pair of levels that occur together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.deploy import ship_package
from tablefit.operators.linear import INTERCEPT
from tablefit.operators.ranking import join_on_keys
from tablefit.sources.storage import checkpoint_root

#: Steps end when no estimate moves by more than this; they are this many at most.
STILL, MOST_STEPS = 1e-9, 100
#: Columns of a pass's sums that aren't columns of the second derivatives.
GRADIENT, LIKELIHOOD = -1, -2


def newton_sums(batches: Iterator[pd.DataFrame], x: list[str], levels: list[str],
                beta: np.ndarray) -> Iterator[pd.DataFrame]:
    """Sums over rows at ``beta``: second derivatives above the diagonal or on it, gradient, log-likelihood.

    ``beta`` holds the intercept, a number per column of ``x``, then one per level.
    """
    k, first = len(beta), len(x) + 1
    dense, gradient, likelihood = np.zeros((first, k)), np.zeros(k), 0.0
    keys, sums = np.zeros(0, np.int64), np.zeros(0)
    pairs = np.triu_indices(len(levels), 1)
    for rows in batches:
        d = np.column_stack([np.ones(len(rows)), rows[x].to_numpy(float)])
        at, y = rows[levels].to_numpy(np.int64), rows["y"].to_numpy(float)
        eta = d @ beta[:first] + beta[at].sum(axis=1)
        mu = 1 / (1 + np.exp(-eta))
        w, left = mu * (1 - mu), y - mu
        each = lambda v: np.bincount(at.ravel(), np.repeat(v, len(levels)), minlength=k)
        dense[:, :first] += np.triu((d * w[:, None]).T @ d)
        dense += np.stack([each(w * column) for column in d.T])
        gradient[:first] += left @ d
        gradient += each(left)
        likelihood += float(y @ eta - np.logaddexp(0, eta).sum())
        together = (np.minimum(at[:, pairs[0]], at[:, pairs[1]]) * k + np.maximum(at[:, pairs[0]], at[:, pairs[1]]))
        keys, where = np.unique(np.concatenate([keys, together.ravel()]), return_inverse=True)
        sums = np.bincount(where, np.concatenate([sums, np.repeat(w, len(pairs[0]))]), minlength=len(keys))
    i, j = np.nonzero(dense)
    own = np.arange(first, k)  # an indicator's square is itself
    yield pd.DataFrame({
        "i": np.concatenate([i, own, keys // k, np.arange(k), [0]]),
        "j": np.concatenate([j, own, keys % k, np.full(k, GRADIENT), [LIKELIHOOD]]),
        "v": np.concatenate([dense[i, j], dense[0, first:], sums, gradient, [likelihood]])})


def solve_sparse(i: np.ndarray, j: np.ndarray, v: np.ndarray, diagonal: np.ndarray, right: np.ndarray,
                 tolerance: float = 1e-8) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients; ``i < j`` are its entries off the diagonal."""
    k = len(right)
    times = lambda u: diagonal * u + np.bincount(i, v * u[j], minlength=k) + np.bincount(j, v * u[i], minlength=k)
    found, rest = np.zeros(k), right.copy()
    scaled = rest / diagonal
    way, size = scaled, rest @ scaled
    enough = tolerance ** 2 * size
    for _ in range(20 * k):
        if size <= enough:
            break
        image = times(way)
        step = size / (way @ image)
        found, rest = found + step * way, rest - step * image
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return found


def fit_levels(coded: DataFrame, x: list[str], levels: list[str], n_levels: int, penalty: float) -> np.ndarray:
    """Penalized estimates for ``y`` (0/1), numbers ``x`` and level numbers ``levels`` of the rows of ``coded``.

    Level numbers follow those of the intercept and ``x``.
    """
    ship_package(coded.sparkSession)
    k = 1 + len(x) + n_levels
    weight = np.array([0.0] + [penalty] * (k - 1))
    beta, last, best = np.zeros(k), np.zeros(k), np.inf
    for _ in range(MOST_STEPS):
        now = beta
        total = coded.mapInPandas(lambda rows: newton_sums(rows, x, levels, now), "i long, j long, v double") \
            .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
        i, j, v = (total[c].to_numpy() for c in "ijv")
        cost = weight @ beta ** 2 / 2 - v[j == LIKELIHOOD].sum()
        if cost > best + 1e-9 * abs(best):  # too far: go halfway back
            beta = (beta + last) / 2
            continue
        best, last = cost, beta
        gradient, diagonal = np.zeros(k), weight.copy()
        gradient[i[j == GRADIENT]] = v[j == GRADIENT]
        diagonal[i[i == j]] += v[i == j]
        off = j > i
        # a level or number that no row has keeps its penalty alone on the diagonal
        step = solve_sparse(i[off], j[off], v[off], diagonal, gradient - weight * beta)
        beta = beta + step
        if np.abs(step).max() < STILL:
            return beta
    raise RuntimeError(f"no end of the estimates' movement within {MOST_STEPS} steps")


def level_effects(df: DataFrame, label: str, numeric: Sequence[str], attributes: Sequence[str],
                  penalty: float = 1.0) -> DataFrame:
    """Estimates of ``label`` (0/1) on standardized ``numeric`` columns and on attribute levels.

    They minimize the negative log-likelihood plus ``penalty / 2`` times their sum of
    squares, the intercept's excluded.  Returns ``attribute``, ``level``, ``n_rows``,
    ``n_bad`` (rows with label 1) and ``estimate``: one row per attribute and level, and
    one with a null level for the intercept and each number.  ``numeric`` must hold no
    nulls; a constant one has estimate 0.  Estimates are null if all rows share one label.
    """
    if not penalty > 0:
        raise ValueError(f"penalty must be above 0, not {penalty}")
    spark = df.sparkSession
    checkpoint_root(spark)
    x, levels = [f"x{i}" for i in range(len(numeric))], [f"a{i}" for i in range(len(attributes))]
    # read several times, so the work behind it is done once
    rows = df.select(F.col(label).cast("double").alias("y"),
                     *[F.col(c).cast("double").alias(n) for c, n in zip(numeric, x)],
                     *[F.col(c).cast("string").alias(n) for c, n in zip(attributes, levels)]).checkpoint()
    bad = F.coalesce(F.sum("y"), F.lit(0.0)).cast("long")
    whole = rows.agg(F.count(F.lit(1)).alias("n"), bad.alias("bad"), *[F.avg(c).alias(f"mean_{c}") for c in x],
                     *[F.stddev_pop(c).alias(f"sd_{c}") for c in x]).first()
    each = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(n).alias("level"))
                     for c, n in zip(attributes, levels)])
    counts = rows.select("y", F.inline(each)).groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n_rows"), bad.alias("n_bad"))

    names = [INTERCEPT, *numeric]
    found: list[tuple] = []
    values = [None] * len(names)
    if 0 < whole["bad"] < whole["n"]:
        index = StringIndexer(inputCols=levels, outputCols=[f"{n}_at" for n in levels], handleInvalid="keep",
                              stringOrderType="alphabetAsc").fit(rows)
        # the last place of every attribute is for null
        places = [[*held, None] for held in index.labelsArray]
        starts = np.cumsum([len(names), *map(len, places)]).tolist()
        coded = index.transform(rows).select(
            "y", *[((F.col(c) - whole[f"mean_{c}"]) / whole[f"sd_{c}"] if whole[f"sd_{c}"] > 0 else F.lit(0.0)).alias(c)
                   for c in x],
            *[(F.col(f"{n}_at") + start).cast("int").alias(n) for n, start in zip(levels, starts)]).checkpoint()
        beta = fit_levels(coded, x, levels, starts[-1] - starts[0], penalty).tolist()
        values = beta[:len(names)]
        found = [(c, v, w) for (c, v), w in zip([(c, v) for c, held in zip(attributes, places) for v in held],
                                                beta[len(names):], strict=True)]
    estimates = spark.createDataFrame(found, "attribute string, level string, estimate double")
    overall = spark.createDataFrame(
        [(c, None, whole["n"], whole["bad"], v) for c, v in zip(names, values)],
        "attribute string, level string, n_rows long, n_bad long, estimate double")
    return overall.unionByName(join_on_keys(counts, estimates, ["attribute", "level"], "left"))
