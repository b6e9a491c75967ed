"""Least squares and ridge on small built rows with awkward shapes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablefit.operators.linear import Design, coefficient_table, fit_linear, predict_column


def _rows(spark, n=40, seed=1):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=n)
    b = rng.normal(size=n)
    g = np.where(rng.random(n) < 0.5, "p", "q")
    y = 2 + 3 * a - b + (g == "q") * 0.5 + rng.normal(scale=0.1, size=n)
    rows = [(float(y[i]), float(a[i]), float(b[i]), float(2 * a[i]), 7.0, 1e9 + float(b[i]),
             str(g[i]), "k") for i in range(n)]
    return spark.createDataFrame(rows, "y double, a double, b double, a2 double, c double, "
                                       "big double, g string, k string")


def _coef(models):
    return {r.term: r for r in coefficient_table(models).collect()}


def test_collinear_and_constant_terms_are_null(spark):
    df = _rows(spark)
    d = Design("y", (("num", "a"), ("num", "a2"), ("num", "c"), ("num", "b")))
    c = _coef(fit_linear(df, d))
    assert c["a2"].estimate is None and c["a2"].std_error is None
    assert c["c"].estimate is None
    assert abs(c["a"].estimate - 3) < 0.1 and abs(c["b"].estimate + 1) < 0.1


def test_large_offset_is_stable(spark):
    df = _rows(spark)
    plain = _coef(fit_linear(df, Design("y", (("num", "a"), ("num", "b")))))
    shifted = _coef(fit_linear(df, Design("y", (("num", "a"), ("num", "big")))))
    assert abs(plain["b"].estimate - shifted["big"].estimate) < 1e-6
    assert abs(plain["b"].std_error - shifted["big"].std_error) < 1e-6


def test_exact_fit_and_too_few_rows(spark):
    exact = spark.createDataFrame([(float(1 + 2 * x), float(x)) for x in range(5)], "y double, x double")
    c = _coef(fit_linear(exact, Design("y", (("num", "x"),))))
    assert abs(c["x"].estimate - 2) < 1e-12 and c["x"].std_error < 1e-6
    two = spark.createDataFrame([(1.0, 0.0, 5.0), (3.0, 1.0, 2.0)], "y double, x double, z double")
    m = fit_linear(two, Design("y", (("num", "x"), ("num", "z")))).first()
    assert m.n_rows == 2 and m.rank == 2
    terms = {t.term: t for t in m.coefficients}
    assert terms["z"].estimate is None and terms["x"].std_error is None


def test_null_label_and_factor_levels(spark):
    df = _rows(spark).union(spark.createDataFrame(
        [(None, 1.0, 1.0, 2.0, 7.0, 1.0, "p", "k")], _rows(spark).schema))
    models = fit_linear(df, Design("y", (("num", "a"), ("factor", "g"), ("factor", "k"))))
    m = models.first()
    assert m.n_rows == 40
    assert [t.term for t in m.coefficients] == ["(Intercept)", "a", "gq"]
    scored = spark.createDataFrame([(1.0, "q", "k"), (1.0, "zz", "k"), (None, "p", "k")],
                                   "a double, g string, k string").crossJoin(
        models.select("coefficients", "factor_levels"))
    preds = [r.p for r in scored.select(predict_column(
        F.col("coefficients"), F.col("factor_levels"), ["a"], ["g", "k"]).alias("p")).collect()]
    c = {t.term: t.estimate for t in m.coefficients}
    assert abs(preds[0] - (c["(Intercept)"] + c["a"] + c["gq"])) < 1e-12
    assert preds[1] is None and preds[2] is None
