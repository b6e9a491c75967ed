"""Least squares with an inference summary, for one model or one per group.

The plan is: complete cases -> :func:`cell_moments` (hash aggregations
with map-side merging) -> one tiny pandas call per model group that pools
its cells, detects aliased terms and solves the centred normal equations
(for a single model the few cell rows are solved on the driver).
Only ``groups x cells x p^2`` numbers cross the shuffle, however many rows
the table has, and a hot group is no slower than a cold one.

Models come back as ordinary rows: group keys, fit statistics, an array of
coefficient structs and the factor levels seen in training, so they can be
written to Parquet, queried, joined to data and scored with Column
arithmetic (:func:`predict_column`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.deploy import ship_package
from tablefit.functions.stats import clean, t_two_sided_p
from tablefit.operators.moments import (COMOMENT_COL, MEAN_COL, N_COL, cell_moments,
                                        merge_cells, unpack_triangle)

INTERCEPT = "(Intercept)"

#: A term is aliased when less than this fraction of its centred sum of
#: squares is left after projecting it on the intercept and earlier terms.
ALIAS_TOLERANCE = 1e-10

COEFFICIENT_TYPE = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("var", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])

LEVELS_TYPE = T.StructType([
    T.StructField("var", T.StringType()),
    T.StructField("levels", T.ArrayType(T.StringType())),
])

FIT_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("df_resid", T.LongType()),
    T.StructField("rss", T.DoubleType()),
    T.StructField("tss", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()),
    T.StructField("adj_r_squared", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(COEFFICIENT_TYPE)),
    T.StructField("factor_levels", T.ArrayType(LEVELS_TYPE)),
    T.StructField("leverage_root", T.ArrayType(T.ArrayType(T.DoubleType()))),
]


@dataclass(frozen=True)
class Design:
    """The right-hand side of a model: ordered numeric and categorical terms.

    ``terms`` lists ``("num", column)`` or ``("factor", column)`` in output
    order.  A factor expands to one indicator per level present except the
    first in sort order (binary order for text, numeric order for numbers);
    ``level_name`` formats an indicator's term name from ``col`` and ``level``.
    """

    label: str
    terms: tuple[tuple[str, str], ...]
    level_name: str = "{col}{level}"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def numeric(self) -> list[str]:
        return [c for k, c in self.terms if k == "num"]

    @property
    def factors(self) -> list[str]:
        return [c for k, c in self.terms if k == "factor"]

    @property
    def columns(self) -> list[str]:
        return [c for _, c in self.terms]


def all_terms(df: DataFrame, label: str, exclude: Sequence[str] = (),
              factors: Sequence[str] = (), level_name: str = "{col}{level}") -> Design:
    """``label ~ . - exclude``: every other column as a term, in table order.

    Text columns and those named in ``factors`` become categorical terms.
    """
    types = dict(df.dtypes)
    terms = []
    for c in df.columns:
        if c == label or c in exclude:
            continue
        kind = "factor" if (c in factors or types[c] == "string") else "num"
        terms.append((kind, c))
    return Design(label, tuple(terms), level_name)


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null (and no NaN) in ``columns``."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return df.filter(cond)


def _fit_schema(by_fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(list(by_fields) + FIT_FIELDS)


def _key_value(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, np.generic):
        return value.item()
    return value


def _level_text(value) -> str:
    if isinstance(value, (np.integer,)):
        return str(int(value))
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _sorted_levels(values: pd.Series) -> list:
    uniq = list(pd.unique(values))
    if all(isinstance(v, str) for v in uniq):
        return sorted(uniq)  # code-point order equals binary UTF-8 order
    return sorted(uniq, key=float)


def solve_least_squares(total: float, mean: np.ndarray, pooled: np.ndarray) -> dict:
    """Solve the centred normal equations with sequential alias detection.

    ``pooled`` is the centred cross-product matrix of the p design columns
    followed by the label.  A column is aliased when almost none of its
    centred variation is left after the intercept and the earlier kept
    columns; a large constant offset therefore does not alias a column.
    """
    p = pooled.shape[0] - 1
    sxx, sxy, syy = pooled[:p, :p], pooled[:p, p], pooled[p, p]
    kept: list[int] = []
    for j in range(p):
        sjj = sxx[j, j]
        if not sjj > 0:
            continue
        if kept:
            scale = 1.0 / np.sqrt(np.diag(sxx)[kept])
            a = sxx[np.ix_(kept, kept)] * np.outer(scale, scale)
            b = sxx[kept, j] * scale / math.sqrt(sjj)
            try:
                frac = 1.0 - float(b @ np.linalg.solve(a, b))
            except np.linalg.LinAlgError:
                continue
        else:
            frac = 1.0
        if frac > ALIAS_TOLERANCE:
            kept.append(j)
    beta = np.full(p, np.nan)
    cov = np.full((p, p), np.nan)
    rank = len(kept) + 1
    df_resid = total - rank
    if kept:
        scale = 1.0 / np.sqrt(np.diag(sxx)[kept])
        a = sxx[np.ix_(kept, kept)] * np.outer(scale, scale)
        a_inv = np.linalg.inv(a) * np.outer(scale, scale)
        b_kept = a_inv @ sxy[kept]
        beta[kept] = b_kept
        rss = float(syy - b_kept @ sxy[kept])
    else:
        a_inv = np.zeros((0, 0))
        b_kept = np.zeros(0)
        rss = float(syy)
    rss = max(rss, 0.0)
    sigma2 = rss / df_resid if df_resid > 0 else float("nan")
    if kept:
        cov[np.ix_(kept, kept)] = sigma2 * a_inv
    m_kept = mean[kept]
    intercept = float(mean[p] - m_kept @ b_kept)
    var0 = sigma2 / total + (float(m_kept @ (sigma2 * a_inv) @ m_kept) if kept else 0.0)
    # rows g with x'(X'X)^-1 x = sum((g x)^2) for a row's terms x, intercept first
    root = np.zeros((rank, p + 1))
    root[0, 0] = 1.0 / math.sqrt(total)
    if kept:
        e, v = np.linalg.eigh(a)
        factor = v.T / np.sqrt(np.maximum(e, ALIAS_TOLERANCE / p))[:, None] * scale
        root[1:, np.array(kept) + 1] = factor
        root[1:, 0] = -factor @ m_kept
    tss = float(syy)
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (total - 1) / df_resid if df_resid > 0 else float("nan")
    return dict(beta=beta, cov=cov, intercept=intercept, var0=var0, rank=rank,
                df_resid=df_resid, rss=rss, tss=tss, sigma2=sigma2, r2=r2, adj=adj, root=root)


def _coef_row(term, var, level, est, var_est, dof):
    est = clean(est)
    se = clean(math.sqrt(var_est)) if var_est is not None and var_est >= 0 else None
    if est is None:
        se = None
    t = est / se if (est is not None and se is not None and se > 0) else None
    p = t_two_sided_p(t, dof) if t is not None else None
    return {"term": term, "var": var, "level": level, "estimate": est,
            "std_error": se, "t_value": clean(t), "p_value": clean(p)}


def fit_cells(pdf: pd.DataFrame, design: Design, by: Sequence[str], kind: str = "linear") -> dict:
    """Fit one model from the cell rows of one group (runs in an executor)."""
    numeric, factors = design.numeric, design.factors
    k = len(numeric) + 1
    counts = pdf[N_COL].to_numpy(dtype=float)
    cell_means = np.stack([np.asarray(m, dtype=float) for m in pdf[MEAN_COL]]).reshape(len(pdf), k)
    cell_com = np.stack([unpack_triangle(c, k) for c in pdf[COMOMENT_COL]])
    levels = {f: _sorted_levels(pdf[f]) for f in factors}
    cols = []  # (term, var, level_text, numeric index or None, level value)
    for kind_t, var in design.terms:
        if kind_t == "num":
            cols.append((var, var, None, numeric.index(var), None))
        else:
            for lv in levels[var][1:]:
                text = _level_text(lv)
                cols.append((design.level_name.format(col=var, level=text), var, text, None, lv))
    p = len(cols)
    c = len(pdf)
    means = np.zeros((c, p + 1))
    comom = np.zeros((c, p + 1, p + 1))
    dest = np.array([i for i, col in enumerate(cols) if col[3] is not None] + [p], dtype=int)
    src = np.array([col[3] for col in cols if col[3] is not None] + [k - 1], dtype=int)
    means[:, dest] = cell_means[:, src]
    comom[:, dest[:, None], dest[None, :]] = cell_com[:, src[:, None], src[None, :]]
    for i, col in enumerate(cols):
        if col[3] is None:
            means[:, i] = (pdf[col[1]] == col[4]).to_numpy(dtype=float)
    total, mean, pooled = merge_cells(counts, means, comom)
    fit = solve_least_squares(total, mean, pooled)
    dof = fit["df_resid"]
    coefs = [_coef_row(INTERCEPT, None, None, fit["intercept"], fit["var0"], dof)]
    for i, (term, var, level, _, _) in enumerate(cols):
        coefs.append(_coef_row(term, var, level, fit["beta"][i], fit["cov"][i, i], dof))
    row = {b: _key_value(pdf[b].iloc[0]) for b in by}
    row.update(kind=kind, label=design.label, n_rows=int(total), rank=int(fit["rank"]),
               df_resid=int(dof), rss=clean(fit["rss"]), tss=clean(fit["tss"]),
               sigma2=clean(fit["sigma2"]), r_squared=clean(fit["r2"]),
               adj_r_squared=clean(fit["adj"]), coefficients=coefs,
               factor_levels=[{"var": f, "levels": [_level_text(v) for v in levels[f]]}
                              for f in factors],
               leverage_root=fit["root"].tolist())
    return row


def fit_linear(df: DataFrame, design: Design, by: Sequence[str] = ()) -> DataFrame:
    """Least squares of ``design.label`` on ``design`` per ``by`` group.

    Rows with a null or NaN in the label or any term are left out; a null
    group key forms its own group.  Returns one model row per group (see
    :data:`FIT_FIELDS`).
    """
    by = list(by)
    used = complete_cases(df.select(*by, design.label, *design.columns),
                          [design.label, *design.columns])
    return fit_moments(cell_moments(used, by, [*design.numeric, design.label], design.factors), design, by)


def fit_moments(cells: DataFrame, design: Design, by: Sequence[str] = ()) -> DataFrame:
    """The models of :func:`fit_linear` from the :func:`cell_moments` of their rows.

    A group may have several cells of the same levels, as when moments of several
    deliveries are kept side by side.
    """
    by = list(by)
    ship_package(cells.sparkSession)
    schema = _fit_schema([cells.schema[b] for b in by])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([fit_cells(pdf, design, by)], columns=schema.fieldNames())

    if by:
        return cells.groupBy(*by).applyInPandas(solve, schema)
    # one model: its cells (one per combination of factor levels, never data
    # rows) are solved on the driver, as a normal-equation solver does
    local = cells.toPandas()
    rows = [fit_cells(local, design, by)] if len(local) else []
    return cells.sparkSession.createDataFrame(rows, schema)


def coefficient_table(models: DataFrame, keys: Sequence[str] = (),
                      extra: Sequence[str] = ()) -> DataFrame:
    """One row per model and term: the stored coefficient structs as columns."""
    return models.select(*keys, *extra, F.inline("coefficients")).drop("var", "level")


def values_by_name(numeric: Sequence[str], factors: Sequence[str]) -> tuple[Column, Column]:
    """A row's numeric predictors and its categorical ones, each as a map from name to value."""
    num_map = (F.create_map(*[x for c in numeric for x in (F.lit(c), F.col(c).cast("double"))])
               if numeric else F.create_map().cast("map<string,double>"))
    fac_map = (F.create_map(*[x for c in factors for x in (F.lit(c), F.col(c).cast("string"))])
               if factors else F.create_map().cast("map<string,string>"))
    return num_map, fac_map


def leverage_column(coefficients: Column, root: Column, numeric: Sequence[str],
                    factors: Sequence[str]) -> Column:
    """``x'(X'X)^-1 x`` of each row: its terms ``x`` against the model's training rows ``X``.

    Null when a predictor is null; terms without a coefficient don't count.
    """
    num_map, fac_map = values_by_name(numeric, factors)
    terms = F.transform(coefficients, lambda t: (
        F.when(t["var"].isNull(), F.lit(1.0))
        .when(t["level"].isNull(), F.element_at(num_map, t["var"]))
        .otherwise((F.element_at(fac_map, t["var"]) == t["level"]).cast("double"))))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return total(F.transform(root, lambda g: F.pow(
        total(F.zip_with(g, terms, lambda weight, x: weight * x)), F.lit(2.0))))


def predict_column(coefficients: Column, levels: Column, numeric: Sequence[str],
                   factors: Sequence[str]) -> Column:
    """The model's prediction for each row, as one JVM-side expression.

    ``coefficients`` and ``levels`` are the model row's columns, joined to the
    data.  The prediction is null when a predictor is null or a factor value
    was not seen in training; aliased terms contribute nothing.
    """
    num_map, fac_map = values_by_name(numeric, factors)

    def term_value(acc, t):
        est = F.coalesce(t["estimate"], F.lit(0.0))
        contribution = (
            F.when(t["var"].isNull(), est)
            .when(t["level"].isNull(), est * F.element_at(num_map, t["var"]))
            .otherwise(F.when(F.element_at(fac_map, t["var"]) == t["level"], est)
                       .otherwise(F.lit(0.0))))
        return acc + contribution

    raw = F.aggregate(coefficients, F.lit(0.0), term_value)
    seen = F.aggregate(
        levels, F.lit(True),
        lambda ok, lv: ok & F.coalesce(
            F.array_contains(lv["levels"], F.element_at(fac_map, lv["var"])), F.lit(False)))
    nulls = F.lit(False)
    for c in numeric:
        nulls = nulls | F.col(c).isNull()
    for c in factors:
        nulls = nulls | F.col(c).isNull()
    return F.when(nulls | ~seen, F.lit(None).cast("double")).otherwise(raw)
