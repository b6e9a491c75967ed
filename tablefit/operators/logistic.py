"""Unpenalized logistic regression by iteratively reweighted least squares.

All groups are fitted together.  Each Newton step is one pass over the
rows: every partition is reduced with NumPy to ``X'WX``, ``X'(y - p)`` and
the log-likelihood per group, and Spark adds those sums up per group.  The
groups' coefficients (``groups x p`` numbers, never data rows) are solved
for on the driver and broadcast for the next step.
Groups that have converged drop out of later passes.  Features are centred
and scaled per group first, which keeps ``X'WX`` well conditioned for raw
prices and odometer readings; estimates and their covariance are mapped
back to the original scale at the end.

A group reports ``converged = false``, with null statistics, when it has a
single class, a constant or collinear term, no finite maximum of the likelihood
(separation: the steps stop shrinking while the likelihood levels off), or no
convergence within ``max_iter`` steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.deploy import ship_package
from tablefit.functions.stats import clean, normal_two_sided_p
from tablefit.operators.linear import INTERCEPT, complete_cases
from tablefit.operators.parallel import spread
from tablefit.operators.ranking import join_on_keys

#: A fit is final when no standardised coefficient moves by more than this, relative to its size.
STILL = 1e-8

LOGISTIC_COEFFICIENT = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("z_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def _group_key(row, by):
    return tuple(row[b] for b in by)


def _normal_key(values) -> tuple:
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
        elif isinstance(v, np.generic):
            out.append(v.item())
        else:
            out.append(v)
    return tuple(out)


def newton_sums(rows: DataFrame, by: list[str], key_fields: list[T.StructField], p: int,
                betas: dict) -> list:
    """Per group at the given coefficients: its key, then X'WX (upper triangle),
    X'(y - mu) and the log-likelihood as one column each.

    Each partition yields one row per group, and Spark merges these before the
    shuffle, as for any sum.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast({k: np.asarray(v, dtype=float) for k, v in betas.items()})
    zcols = [f"_z{j}" for j in range(p)]
    iu = np.triu_indices(p + 1)

    def reduce_batches(batches):
        coefs, total = shared.value, {}
        for pdf in batches:
            groups = pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]
            for key, grp in groups:
                key = _normal_key(key if isinstance(key, tuple) else (key,))
                beta = coefs.get(key)
                if beta is None:
                    continue
                x = np.column_stack([np.ones(len(grp)), grp[zcols].to_numpy(dtype=float)])
                y = grp["_y"].to_numpy(dtype=float)
                eta = x @ beta
                mu = 1.0 / (1.0 + np.exp(-eta))
                w = mu * (1.0 - mu)
                h = x.T @ (x * w[:, None])
                softplus = np.where(eta > 30, eta, np.log1p(np.exp(np.minimum(eta, 30))))
                sums = np.concatenate([h[iu], x.T @ (y - mu), [float((y * eta - softplus).sum())]])
                total[key] = total.get(key, 0.0) + sums
        yield pd.DataFrame([[*key, *sums] for key, sums in total.items()], columns=schema.names)

    size = (p + 1) * (p + 2) // 2 + p + 2
    names = [f"_sum{i}" for i in range(size)]
    schema = T.StructType(key_fields + [T.StructField(n, T.DoubleType()) for n in names])
    partial = rows.mapInPandas(reduce_batches, schema)
    return partial.groupBy(*by).agg(*[F.sum(n).alias(n) for n in names]).collect()


def fit_logistic(df: DataFrame, label: str, features: Sequence[str], by: Sequence[str] = (),
                 max_iter: int = 50) -> DataFrame:
    """Maximum-likelihood logistic regression of ``label`` (0/1) per ``by`` group.

    Returns one row per group: the keys, ``kind``, ``label``, ``n_rows``,
    ``converged``, ``iterations``, ``log_likelihood`` and ``coefficients``
    (term, estimate, std_error, z_value, p_value; intercept first).
    """
    spark = df.sparkSession
    by = list(by)
    feats = list(features)
    p = len(feats)
    used = spread(complete_cases(df.select(*by, label, *feats), [label, *feats])) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    stats = used.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(label).cast("double")).alias("_pos"),
        *[F.avg(F.col(c).cast("double")).alias(f"_m{j}") for j, c in enumerate(feats)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{j}") for j, c in enumerate(feats)])
    groups = stats.collect()
    info = {}
    for r in groups:
        key = _group_key(r, by)
        means = [r[f"_m{j}"] for j in range(p)]
        scales = [r[f"_s{j}"] for j in range(p)]
        ok = 0 < r["_pos"] < r["_n"] and all(s is not None and s > 0 for s in scales)
        info[key] = dict(n=r["_n"], means=means, scales=scales, ok=ok, beta=np.zeros(p + 1),
                         ll=None, done=not ok, converged=False, iterations=0, cov=None,
                         steady=0, moved=math.inf)

    # one row per group: small, and its size is the number of groups just collected
    stats_small = F.broadcast(
        stats.select(*by, *[f"_m{j}" for j in range(p)], *[f"_s{j}" for j in range(p)]))
    scaled = join_on_keys(used, stats_small, by) if by else used.crossJoin(stats_small)
    z_cols = [F.when(F.col(f"_s{j}") > 0,
                     (F.col(c).cast("double") - F.col(f"_m{j}")) / F.col(f"_s{j}"))
              .otherwise(F.lit(0.0)).alias(f"_z{j}") for j, c in enumerate(feats)]
    rows = scaled.select(*by, F.col(label).cast("double").alias("_y"), *z_cols)

    key_fields = [T.StructField(b, used.schema[b].dataType) for b in by]
    try:
        for it in range(1, max_iter + 2):
            active = {k: v["beta"] for k, v in info.items() if not v["done"]}
            if not active:
                break
            for r in newton_sums(rows, by, key_fields, p, active):
                key = _group_key(r, by)
                g = info[key]
                flat = np.array(r[len(by):], dtype=float)
                h = np.zeros((p + 1, p + 1))
                h[np.triu_indices(p + 1)] = flat[:(p + 1) * (p + 2) // 2]
                h = h + np.triu(h, 1).T
                grad = flat[(p + 1) * (p + 2) // 2:-1]
                ll = float(flat[-1])
                g["iterations"] = it
                g["ll"] = ll
                try:
                    cov = np.linalg.inv(h)
                except np.linalg.LinAlgError:
                    g["done"], g["converged"] = True, False
                    continue
                if not np.all(np.isfinite(cov)) or np.linalg.cond(h) > 1e14:
                    g["done"], g["converged"] = True, False
                    continue
                step = cov @ grad
                size = float(np.max(np.abs(step) / np.maximum(1.0, np.abs(g["beta"]))))
                if size < STILL:
                    g["done"], g["converged"], g["cov"] = True, True, cov
                    continue
                # one contrary row among n holds a coefficient near log n, which steps of
                # about 1 reach in as many passes; longer runs have no end
                moved = float(np.max(np.abs(step)))
                g["steady"] = g["steady"] + 1 if moved > 0.7 * g["moved"] else 0
                g["moved"] = moved
                if g["steady"] > 5 + math.log(g["n"]):
                    g["done"], g["converged"] = True, False
                    continue
                if it > max_iter:
                    g["done"], g["converged"] = True, False
                    continue
                g["beta"] = g["beta"] + step
    finally:
        used.unpersist()

    out = []
    for key, g in info.items():
        terms = [INTERCEPT] + feats
        coefs = []
        if g["converged"]:
            means = np.array(g["means"], dtype=float)
            scales = np.array(g["scales"], dtype=float)
            a = np.zeros((p + 1, p + 1))
            a[0, 0] = 1.0
            a[0, 1:] = -means / scales
            a[np.arange(1, p + 1), np.arange(1, p + 1)] = 1.0 / scales
            est = a @ g["beta"]
            cov = a @ g["cov"] @ a.T
            for t, e, v in zip(terms, est, np.diag(cov)):
                se = math.sqrt(v) if v > 0 else None
                z = e / se if se else None
                coefs.append({"term": t, "estimate": clean(e), "std_error": clean(se),
                              "z_value": clean(z), "p_value": clean(normal_two_sided_p(z))})
        else:
            coefs = [{"term": t, "estimate": None, "std_error": None, "z_value": None,
                      "p_value": None} for t in terms]
        out.append(list(key) + ["logistic", label, int(g["n"]), bool(g["converged"]),
                                int(g["iterations"]),
                                clean(g["ll"]) if g["converged"] else None, coefs])
    schema = T.StructType(
        [T.StructField(b, used.schema[b].dataType) for b in by]
        + [T.StructField("kind", T.StringType()), T.StructField("label", T.StringType()),
           T.StructField("n_rows", T.LongType()), T.StructField("converged", T.BooleanType()),
           T.StructField("iterations", T.IntegerType()),
           T.StructField("log_likelihood", T.DoubleType()),
           T.StructField("coefficients", T.ArrayType(LOGISTIC_COEFFICIENT))])
    return spark.createDataFrame(out, schema)
