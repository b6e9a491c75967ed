"""The best set of predictors of every size, out of all possible sets."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tablefit.operators.linear import complete_cases
from tablefit.operators.moments import COMOMENT_COL, N_COL, cell_moments, unpack_triangle

#: All sets are tried, so each further predictor doubles the work.
MOST_PREDICTORS = 20
#: Shares of the empty set's residuals below which two sets tie, and a set fits exactly.
TIE, NOTHING = 1e-9, 1e-12
#: Share of a predictor's variation that must be left beside the others for it to count.
LEFT = 1e-10

SCHEMA = "n_attributes int, attributes array<string>, n_rows long, rss double, r_squared double, bic double, is_best boolean"


def residuals_of_sets(pooled: np.ndarray) -> np.ndarray:
    """Residual sum of squares of every set of predictors, bit ``j`` standing for predictor ``j``.

    ``pooled`` is the centred cross-product matrix with the label last.  A set comes from the one
    without its highest predictor by sweeping that one out of what is left.
    """
    p = len(pooled) - 1
    rss = np.empty(1 << p)
    own = np.diag(pooled)

    def visit(members: int, left: np.ndarray, following: int) -> None:
        rss[members] = max(0.0, left[p, p])
        for j in range(following, p):
            rest = left
            if left[j, j] > LEFT * own[j]:
                rest = left - np.outer(left[:, j], left[j]) / left[j, j]
            visit(members | 1 << j, rest, j + 1)

    visit(0, pooled, 0)
    return rss


def best_subsets(df: DataFrame, label: str, predictors: Sequence[str]) -> DataFrame:
    """For each number of predictors the set whose least-squares fit of ``label`` leaves least.

    One pass over the complete rows gives the moments that all fits share.  Returns ``n_attributes``,
    ``attributes``, ``n_rows``, ``rss``, ``r_squared``, ``bic`` and ``is_best``, which marks the least bic.  Of sets
    that tie, the one with the earlier predictor where they first differ wins.
    """
    spark, p = df.sparkSession, len(predictors)
    if p > MOST_PREDICTORS:
        raise ValueError(f"{p} predictors have 2**{p} sets; at most {MOST_PREDICTORS} can be tried")
    columns = [*predictors, label]
    used = complete_cases(df.select(*columns), columns)
    moments = cell_moments(used, [], columns).first()
    if moments is None or not moments[N_COL]:
        return spark.createDataFrame([], SCHEMA)
    n = int(moments[N_COL])
    rss = residuals_of_sets(unpack_triangle(moments[COMOMENT_COL], p + 1))
    whole = float(rss[0])
    sizes = np.array([members.bit_count() for members in range(1 << p)])
    rows = []
    for size in range(p + 1):
        sets = np.flatnonzero(sizes == size)
        tied = sets[rss[sets] <= rss[sets].min() + TIE * whole].tolist()
        chosen = min(([j for j in range(p) if members >> j & 1], members) for members in tied)
        left = float(rss[chosen[1]])
        left = 0.0 if left < NOTHING * whole else left
        bic = n * math.log(left / n) + (size + 1) * math.log(n) if left > 0 else None
        rows.append([size, [predictors[j] for j in chosen[0]], n, left, 1 - left / whole if whole > 0 else None, bic])
    known = [row[5] for row in rows if row[5] is not None]
    best = next((row[0] for row in rows if known and row[5] == min(known)), None)
    return spark.createDataFrame([[*row, row[0] == best] for row in rows], SCHEMA)
