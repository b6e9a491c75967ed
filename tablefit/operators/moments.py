"""Mergeable second-order moments, the sufficient statistics of linear models.

A *cell* is the set of rows sharing the model's group key and the values of
every categorical term.  Within a cell each indicator column is constant, so
the whole design's centred cross-products follow from the cell's row count,
the means of the numeric columns, and their centred co-moments.  Spark
computes those with hash aggregations whose partial (map-side) step merges
sums, so a hot group costs no more than a cold one and no rows leave their
partition; the solver pools cells with the parallel-variance formula.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.deploy import ship_package
from tablefit.operators.ranking import join_on_keys

N_COL = "_n"
MEAN_COL = "_mean"
COMOMENT_COL = "_comoment"


def cell_moments(df: DataFrame, by: Sequence[str], numeric: Sequence[str],
                 factors: Sequence[str] = ()) -> DataFrame:
    """Row count, means and centred co-moments of ``numeric`` per cell.

    Returns one row per distinct ``by + factors`` value with ``_n`` (rows),
    ``_mean`` (one mean per numeric column) and ``_comoment`` (the upper
    triangle, row-major, of the centred cross-product matrix).  Rows must
    already be complete cases for the columns used.

    Two passes: a cheap pass of per-cell means, then plain sums of products
    of deviations from those means (joined back by cell; null keys match).
    Sums of deviations stay tiny, so the co-moments keep full precision even
    for columns with a large offset, and plain sums compile to far tighter
    code than one running covariance per pair.
    """
    keys = list(by) + list(factors)
    k = len(numeric)
    cols = [F.col(c).cast("double") for c in numeric]
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    shifts = grouped.agg(*[F.avg(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    joined = join_on_keys(df, shifts, keys) if keys else df.crossJoin(shifts)
    devs = [F.col(c).cast("double") - F.col(f"_s{i}") for i, c in enumerate(numeric)]
    sums = [F.count(F.lit(1)).alias(N_COL)]
    sums += [F.first(f"_s{i}").alias(f"_s{i}") for i in range(k)]
    sums += [F.sum(devs[i]).alias(f"_d{i}") for i in range(k)]
    sums += [F.sum(devs[i] * devs[j]).alias(f"_p{i}_{j}") for i in range(k) for j in range(i, k)]
    g2 = joined.groupBy(*keys) if keys else joined.groupBy()
    raw = g2.agg(*sums)
    n = F.col(N_COL)
    means = [F.col(f"_s{i}") + F.col(f"_d{i}") / n for i in range(k)]
    comoments = [F.col(f"_p{i}_{j}") - F.col(f"_d{i}") * F.col(f"_d{j}") / n
                 for i in range(k) for j in range(i, k)]
    empty = F.array().cast("array<double>")
    return raw.select(*keys, n.alias(N_COL),
                      (F.array(*means) if means else empty).alias(MEAN_COL),
                      (F.array(*comoments) if comoments else empty).alias(COMOMENT_COL))


def unpack_triangle(flat: Sequence[float], k: int) -> np.ndarray:
    """Symmetric ``k x k`` matrix from its row-major upper triangle."""
    out = np.zeros((k, k))
    if k:
        iu = np.triu_indices(k)
        out[iu] = np.asarray(flat, dtype=float)
        out = out + np.triu(out, 1).T
    return out


def pool_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One cell per value of ``keys``, holding the moments of all rows behind its cells."""
    ship_package(cells.sparkSession)

    def pool(pdf: pd.DataFrame) -> pd.DataFrame:
        k = len(pdf[MEAN_COL].iloc[0])
        total, mean, pooled = merge_cells(
            pdf[N_COL].to_numpy(dtype=float), np.stack(pdf[MEAN_COL].tolist()),
            np.stack([unpack_triangle(c, k) for c in pdf[COMOMENT_COL]]))
        row = [*pdf[list(keys)].iloc[0], int(total), mean, pooled[np.triu_indices(k)]]
        return pd.DataFrame([row], columns=[*keys, N_COL, MEAN_COL, COMOMENT_COL])

    ordered = cells.select(*keys, N_COL, MEAN_COL, COMOMENT_COL)
    return ordered.groupBy(*keys).applyInPandas(pool, ordered.schema)


def merge_cells(counts: np.ndarray, means: np.ndarray,
                comoments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Pool cells into one count, mean vector and centred co-moment matrix.

    ``counts`` has shape (c,), ``means`` (c, k), ``comoments`` (c, k, k).
    Uses the parallel-variance combination: the pooled matrix is the sum of
    within-cell co-moments plus ``n_c * d d'`` with ``d`` the cell mean minus
    the pooled mean.
    """
    total = float(counts.sum())
    mean = (counts[:, None] * means).sum(axis=0) / total
    dev = means - mean
    pooled = comoments.sum(axis=0) + np.einsum("c,ci,cj->ij", counts, dev, dev)
    return total, mean, pooled
