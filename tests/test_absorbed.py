"""One intercept per category without a column per category, and the best sets of predictors."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tablefit.operators.absorbed import absorbed_coefficients, fit_absorbing
from tablefit.operators.linear import Design, coefficient_table, fit_linear
from tablefit.operators.subsets import best_subsets


def rows(n_groups, per_group, seed=1):
    draws = np.random.default_rng(seed)
    n = n_groups * per_group
    g = np.repeat(np.arange(n_groups), per_group)
    a, b = draws.normal(size=n) + g % 7, draws.integers(0, 5, n).astype(float)
    return pd.DataFrame({"g": g, "a": a, "b": b, "same": 2 * a - b, "of_group": (g % 3).astype(float),
                         "y": 3 + g % 11 + 0.5 * a - b + draws.normal(size=n)})


def test_intercepts_equal_those_of_indicators(spark):
    df, terms = spark.createDataFrame(rows(9, 12)), ["of_group", "a", "b", "same"]
    design = Design("y", (("factor", "g"), *[("num", c) for c in terms]), "{col}={level}")
    want = coefficient_table(fit_linear(df, design)).toPandas()
    fit = fit_absorbing(df, "y", terms, "g")
    got = absorbed_coefficients(fit, terms, "g", "{col}={level}").toPandas()
    assert got.term.tolist() == want.term.tolist()
    for c in ("estimate", "std_error", "t_value", "p_value"):
        assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-7, atol=1e-9, equal_nan=True), c
    assert fit_absorbing(df.limit(0), "y", terms, "g") is None


def test_a_hundred_thousand_intercepts(spark):
    frame = rows(100_000, 3)
    fit = fit_absorbing(spark.createDataFrame(frame), "y", ["a", "b"], "g")
    within = frame[["a", "b", "y"]] - frame.groupby("g")[["a", "b", "y"]].transform("mean")
    beta = np.linalg.lstsq(within[["a", "b"]].to_numpy(), within.y.to_numpy(), rcond=None)[0]
    assert np.allclose(fit.slopes, beta) and fit.rank == 100_002
    assert absorbed_coefficients(fit, ["a", "b"], "g").where("std_error > 0").count() == 100_002


def test_best_sets_equal_all_fits(spark):
    frame = rows(20, 5).assign(c=lambda f: f.a + f.b)[["a", "b", "c", "of_group", "y"]]
    names = ["a", "b", "c", "of_group"]
    found = {r["n_attributes"]: r for r in best_subsets(spark.createDataFrame(frame), "y", names).collect()}
    for size in range(5):
        left = {}
        for some in combinations(names, size):
            x = np.column_stack([np.ones(len(frame)), frame[list(some)]])
            left[some] = float(((frame.y - x @ np.linalg.lstsq(x, frame.y, rcond=None)[0]) ** 2).sum())
        tied = [some for some in left if left[some] <= min(left.values()) * (1 + 1e-9)]
        assert found[size]["rss"] == pytest.approx(min(left.values()))
        assert tuple(found[size]["attributes"]) == min(tied, key=lambda s: [names.index(c) for c in s])
    assert sum(r["is_best"] for r in found.values()) == 1
