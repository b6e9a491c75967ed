"""Abalone jobs: least squares with inference, the copies workload, packing."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from tablefit.functions.stats import t_two_sided_p
from tablefit.plans import abalone as jobs


def _numpy_fit(frame: pd.DataFrame):
    p = frame.dropna()
    levels = sorted(p.sex.unique())
    cols = [np.ones(len(p))] + [(p.sex == lv).to_numpy(float) for lv in levels[1:]]
    cols += [p[c].to_numpy(float) for c in jobs.ABALONE_COLUMNS[1:-1]]
    x = np.column_stack(cols)
    y = p.rings.to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    dof = len(y) - x.shape[1]
    sigma2 = ((y - x @ beta) ** 2).sum() / dof
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    names = ["(Intercept)"] + [f"sex{lv}" for lv in levels[1:]] + jobs.ABALONE_COLUMNS[1:-1]
    return names, beta, se, dof, len(y)


def test_rings_lm_matches_numpy(spark, sf01):
    names, beta, se, dof, n = _numpy_fit(pd.read_parquet(os.path.join(sf01, "abalone.parquet")))
    got = jobs.abalone_rings_lm(spark, sf01).toPandas().set_index("term")
    assert list(got.columns) == ["n_rows", "estimate", "std_error", "t_value", "p_value"]
    assert list(got.index) == names
    assert (got.n_rows == n).all()
    assert np.allclose(got.estimate, beta, rtol=1e-8, atol=1e-8)
    assert np.allclose(got.std_error, se, rtol=1e-8)
    assert np.allclose(got.t_value, beta / se, rtol=1e-7)
    assert np.allclose(got.p_value, [t_two_sided_p(t, dof) for t in beta / se], rtol=1e-6,
                       atol=1e-300)


def test_rings_lm_ignores_partitioning(spark, sf01, scratch):
    frame = pd.read_parquet(os.path.join(sf01, "abalone.parquet")).sample(frac=1.0, random_state=3)
    for i, part in enumerate(np.array_split(frame, 5)):
        part.to_parquet(os.path.join(scratch, f"part-{i}.parquet"))
    spark.read.parquet(scratch).write.parquet(os.path.join(scratch, "abalone.parquet"))
    a = jobs.abalone_rings_lm(spark, sf01).toPandas().set_index("term")
    b = jobs.abalone_rings_lm(spark, scratch).toPandas().set_index("term")
    assert np.allclose(a.estimate, b.loc[a.index].estimate, rtol=1e-10, atol=1e-10)


def test_copies_are_independent_equal_fits(spark, sf01):
    single = jobs.abalone_rings_lm(spark, sf01).toPandas().set_index("term")
    got = jobs.abalone_rings_lm_copies(spark, sf01, copies=6).toPandas()
    assert len(got) == 6 * len(single)
    assert sorted(got.copy_id.unique()) == list(range(1, 7))
    for _, grp in got.groupby("copy_id"):
        g = grp.set_index("term").loc[single.index]
        assert np.allclose(g.estimate, single.estimate, rtol=1e-9, atol=1e-9)
        assert np.allclose(g.std_error, single.std_error, rtol=1e-9)


def test_pack_and_unpack_round_trip(spark, sf01):
    table = pd.read_parquet(os.path.join(sf01, "abalone.parquet"))
    packed = jobs.abalone_packed_columns(spark, sf01).toPandas()
    assert len(packed) == 1
    assert all(len(packed[c].iloc[0]) == len(table) for c in jobs.ABALONE_COLUMNS)
    back = jobs.abalone_unpack_columns(spark, sf01).toPandas()

    def as_multiset(frame):
        return sorted(tuple(None if pd.isna(v) else v for v in row)
                      for row in frame[jobs.ABALONE_COLUMNS].itertuples(index=False))
    assert as_multiset(back) == as_multiset(table)
