"""Pruning paths, ranking quality on later rows, and bootstrap intervals."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from tablefit.plans import abalone


def test_bootstrap_of_rings(spark, sf001):
    found = abalone.abalone_rings_bootstrap(spark, sf001, n_resamples=300).toPandas().set_index("term")
    table = pd.read_parquet(os.path.join(sf001, "abalone.parquet")).dropna()
    levels = sorted(table.sex.unique())[1:]
    x = np.column_stack([np.ones(len(table)), *[table.sex == v for v in levels],
                         table.drop(columns=["sex", "rings"])]).astype(float)
    y, draws = table.rings.to_numpy(float), np.random.default_rng(5)
    fits = []
    for _ in range(600):
        rows = draws.integers(0, len(y), len(y))
        fits.append(np.linalg.lstsq(x[rows], y[rows], rcond=None)[0])
    sd = np.std(fits, axis=0, ddof=1)
    found = found.loc[["(Intercept)", *[f"sex{v}" for v in levels], *table.columns[1:-1]]]
    assert np.allclose(found.estimate, np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-6)
    assert (found.n_fits == 300).all() and np.allclose(found.boot_std_error, sd, rtol=0.3)
    assert (abs(found.ci_low - np.quantile(fits, 0.025, axis=0)) < 0.7 * sd).all()
    assert (abs(found.ci_high - np.quantile(fits, 0.975, axis=0)) < 0.7 * sd).all()
