"""Penalized effects of attribute levels against Newton steps on a dense table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablefit.operators.effects import level_effects
from tablefit.plans import auction


def _newton(x, y, penalty):
    """The penalized optimum, intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (mu * (1 - mu))[:, None]).T @ x + ridge, x.T @ (y - mu) - ridge @ beta)
    return beta


def test_effects_equal_newton(spark):
    draw = np.random.default_rng(3)
    n = 600
    rows = pd.DataFrame({
        "bad": draw.integers(0, 2, n), "price": draw.normal(9000, 800, n), "flat": 7,
        "make": draw.choice(["A", "a", "a ", "", "NULL", "__unknown"], n),
        "buyer": draw.choice([5, 61, 7], n), "only": "x"})
    rows["make"] = rows.make.where(draw.random(n) > 0.1, None)
    schema = "bad int, price double, flat int, make string, buyer int, only string"
    table = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(), schema)
    got = level_effects(table, "bad", ["price", "flat"], ["make", "buyer", "only"], 2.0).toPandas()
    keys = [(a, None if pd.isna(v) else v) for a, v in zip(got.attribute, got.level)]
    found = dict(zip(keys, got.estimate))
    columns, names = [(rows.price - rows.price.mean()) / rows.price.std(ddof=0)], [("price", None)]
    for c in ("make", "buyer", "only"):
        text = rows[c].map(lambda v: None if pd.isna(v) else str(v))
        for v in [*text.dropna().unique(), *([None] if text.isna().any() else [])]:
            columns.append((text.isna() if v is None else text == v).astype(float))
            names.append((c, v))
            row = got.iloc[keys.index((c, v))]
            assert row.n_rows == columns[-1].sum() and row.n_bad == rows.bad[columns[-1] == 1].sum()
    want = dict(zip([("(Intercept)", None), *names], _newton(np.column_stack(columns), rows.bad, 2.0)))
    want["flat", None] = 0.0
    assert len(keys) == len(want) and found == pytest.approx(want, abs=1e-6)


def test_one_label_or_no_rows(spark):
    table = spark.createDataFrame([(1, 2.0, "a"), (1, 3.0, None)], "bad int, x double, make string")
    got = level_effects(table, "bad", ["x"], ["make"]).toPandas()
    assert len(got) == 4 and got.estimate.isna().all() and got.n_bad.sum() == 6
    none = level_effects(table.limit(0), "bad", ["x"], ["make"]).toPandas()
    assert none.attribute.tolist() == ["(Intercept)", "x"] and (none.n_rows == 0).all()
    with pytest.raises(ValueError):
        level_effects(table, "bad", ["x"], ["make"], 0.0)


def test_attributes_of_bad_buys(spark, sf01):
    got = auction.badbuy_logistic_all_attributes(spark, sf01).toPandas()
    assert not got.duplicated(["attribute", "level"]).any() and got.estimate.notna().all()
    levels = got[got.attribute.isin(auction.ATTRIBUTES)]
    assert set(levels.attribute) == set(auction.ATTRIBUTES)
    sums = levels.groupby("attribute").agg({"estimate": "sum", "n_rows": "sum", "n_bad": "sum"})
    assert np.abs(sums.estimate).max() < 1e-4
    assert sums.n_rows.nunique() == 1 and sums.n_bad.nunique() == 1
