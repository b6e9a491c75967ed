"""Least squares with one intercept per category, for any number of categories.

Taking each category's means away from its rows leaves the same slopes as an indicator per
category would give, so only the shared terms are solved together.  Each intercept then
follows from its category's means.  Memory and time grow with the number of categories,
which stay rows of a table, and not with its cube.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.deploy import ship_package
from tablefit.functions.stats import t_two_sided_p
from tablefit.operators.linear import (ALIAS_TOLERANCE, INTERCEPT, complete_cases, solve_least_squares)
from tablefit.operators.moments import COMOMENT_COL, MEAN_COL, N_COL, cell_moments, unpack_triangle


@dataclass(frozen=True)
class AbsorbedFit:
    """The shared slopes, and one row of moments per category for its intercept."""

    n_rows: int
    rank: int
    rss: float
    tss: float
    slopes: np.ndarray
    spread: np.ndarray
    cells: DataFrame

    @property
    def df_resid(self) -> int:
        return self.n_rows - self.rank

    @property
    def r_squared(self) -> float | None:
        return 1 - self.rss / self.tss if self.tss > 0 else None

    @property
    def adj_r_squared(self) -> float | None:
        if self.r_squared is None or self.df_resid <= 0:
            return None
        return 1 - (1 - self.r_squared) * (self.n_rows - 1) / self.df_resid


def fit_absorbing(df: DataFrame, label: str, numeric: Sequence[str], category: str) -> AbsorbedFit | None:
    """Fit ``label`` on ``numeric`` with an intercept per ``category``; None without a complete row.

    A term that the categories and earlier terms already give has a NaN slope.
    """
    columns = [*numeric, label]
    used = complete_cases(df.select(category, *columns), [category, *columns])
    cells = cell_moments(used, [category], columns).checkpoint(eager=True)
    k = len(columns)
    mean = [F.get(MEAN_COL, F.lit(i)) for i in range(k)]
    n, groups, *sums = cells.agg(
        F.sum(N_COL), F.count(F.lit(1)), *[F.sum(F.col(N_COL) * m) for m in mean],
        *[F.sum(F.get(COMOMENT_COL, F.lit(i))) for i in range(k * (k + 1) // 2)]).first()
    if not n:
        return None
    centre = [total / n for total in sums[:k]]
    within = unpack_triangle(sums[k:], k)
    between = cells.agg(*[F.sum(F.col(N_COL) * (m - F.lit(c)) ** 2) for m, c in zip(mean, centre, strict=True)]).first()
    everything = np.diag(within) + np.array(between)
    # what hardly varies within categories is a sum of their indicators
    given = np.flatnonzero(np.diag(within)[:-1] <= ALIAS_TOLERANCE * everything[:-1])
    within[given, :] = within[:, given] = 0.0
    fit = solve_least_squares(float(n), np.zeros(k), within)
    rank = groups + fit["rank"] - 1
    residual = n - rank
    # the plain fit counted one intercept; its covariances are put right for all of them
    scale = fit["df_resid"] / residual if residual > 0 else math.nan
    return AbsorbedFit(int(n), int(rank), fit["rss"], float(everything[-1]), fit["beta"], fit["cov"] * scale, cells)


def _statistics(estimate: float, variance: float, dof: int) -> tuple:
    if math.isnan(estimate):
        return None, None, None, None
    error = math.sqrt(variance) if variance >= 0 else None
    t = estimate / error if error else None
    return estimate, error, t, None if t is None else t_two_sided_p(t, dof)


def absorbed_coefficients(fit: AbsorbedFit, numeric: Sequence[str], category: str,
                          level_name: str = "{col}={level}") -> DataFrame:
    """One row per term, as an indicator for every category but the smallest would give it.

    Columns ``term``, ``estimate``, ``std_error``, ``t_value`` and ``p_value``: the intercept, the other
    categories in ascending order, then the shared terms.
    """
    spark = fit.cells.sparkSession
    ship_package(spark)
    first = fit.cells.orderBy(category).first()
    known = ~np.isnan(fit.slopes)
    slopes = np.where(known, fit.slopes, 0.0)
    spread = np.where(np.outer(known, known), fit.spread, 0.0)
    sigma2 = fit.rss / fit.df_resid if fit.df_resid > 0 else math.nan
    dof, base_n, base_mean, base_level = fit.df_resid, first[N_COL], np.array(first[MEAN_COL]), first[category]
    schema = "_order int, _level double, _text string, term string, estimate double, std_error double, " \
             "t_value double, p_value double"
    names = [c.split()[0] for c in schema.split(", ")]

    def intercepts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for level, n, mean in zip(batch[category], batch[N_COL], batch[MEAN_COL], strict=True):
                base = level == base_level
                away = np.asarray(mean) - (0.0 if base else base_mean)
                variance = sigma2 * (1 / n + (0.0 if base else 1 / base_n)) + away[:-1] @ spread @ away[:-1]
                term = INTERCEPT if base else level_name.format(col=category, level=level)
                rows.append((0 if base else 1, None if isinstance(level, str) else float(level), str(level), term,
                             *_statistics(float(away[-1] - away[:-1] @ slopes), variance, dof)))
            yield pd.DataFrame(rows, columns=names)

    shared = [(2 + i, None, None, c, *_statistics(float(fit.slopes[i]), float(fit.spread[i, i]), dof))
              for i, c in enumerate(numeric)]
    terms = fit.cells.select(category, N_COL, MEAN_COL).mapInPandas(intercepts, schema)
    return terms.unionByName(spark.createDataFrame(shared, schema)).orderBy("_order", "_level", "_text") \
        .drop("_order", "_level", "_text")
