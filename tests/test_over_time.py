"""The model kept current by a stream, and the monthly replay, against fits on whole tables."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from tablefit.operators.linear import coefficient_table, fit_linear
from tablefit.plans import patient, patient_over_time
from tests.helpers import assert_same_rows


def _whole_fit(spark, stays):
    table = coefficient_table(fit_linear(stays, patient.GLM_DESIGN), extra=["n_rows"])
    return table.select("term", "n_rows", "estimate", "std_error").toPandas()


def test_stream_fit_equals_fit_at_once_across_restart(spark, sf001, scratch):
    stays = pd.read_parquet(os.path.join(sf001, "patient_history.parquet"))
    # the level that sorts first arrives last
    stays = stays.sort_values("race", ascending=False, na_position="first", ignore_index=True)
    feed, store = os.path.join(scratch, "feed"), os.path.join(scratch, "store")
    os.makedirs(feed)
    parts = np.array_split(np.arange(len(stays)), 5)
    for arrived in ([0, 1], [2, 3, 4]):
        for i in arrived:
            stays.iloc[parts[i]].to_parquet(os.path.join(feed, f"patient_history-{i}.parquet"))
        got = patient_over_time.infection_cost_stream_fit(spark, feed, store=store, files_per_batch=1).toPandas()
        so_far = spark.read.parquet(feed).where("infection_cost > 0")
        assert_same_rows(got, _whole_fit(spark, so_far), ["term"], rtol=1e-7, atol=1e-7)
    # nothing new: the same model again
    again = patient_over_time.infection_cost_stream_fit(spark, feed, store=store).toPandas()
    assert_same_rows(again, got, ["term"])


def _design(rows, levels):
    columns = [np.ones(len(rows))]
    for kind, c in patient.GLM_DESIGN.terms:
        columns += [rows[c].to_numpy(float)] if kind == "num" else \
            [(rows[c] == v).to_numpy(float) for v in levels[c][1:]]
    return np.column_stack(columns)


def _rmse(train, test):
    levels = {c: sorted(train[c].unique()) for c in patient.FACTORS}
    beta = np.linalg.lstsq(_design(train, levels), train.infection_cost, rcond=None)[0]
    return np.sqrt(np.mean((test.infection_cost - _design(test, levels) @ beta) ** 2))


def test_backtest_equals_refits(spark, sf01, scratch):
    stays = pd.read_parquet(os.path.join(sf01, "patient_history.parquet"))
    late = stays.index[stays.admit_ts >= "2017-03-01"][:40]
    stays.loc[late, "race"] = "first seen late"
    stays.to_parquet(os.path.join(scratch, "patient_history.parquet"))
    start = datetime.date(2017, 1, 1)
    got = patient_over_time.infection_cost_monthly_backtest(spark, scratch, start).toPandas()
    used = stays[stays.infection_cost > 0].dropna(subset=patient.GLM_DESIGN.columns)
    month = used.admit_ts.dt.to_period("M").dt.to_timestamp().dt.date
    before = used[month < start]
    assert sorted(got.month) == sorted(m for m in month.unique() if m >= start)
    for r in got.itertuples():
        test, train = used[month == r.month], used[month < r.month]
        scored = test[test.race.isin(before.race)]
        assert (r.n_train, r.n_test, r.n_scored) == (len(train), len(test), len(scored))
        assert r.rmse_refitted == pytest.approx(_rmse(train, scored), rel=1e-7)
        assert r.rmse_first == pytest.approx(_rmse(before, scored), rel=1e-7)
    assert (got.n_scored < got.n_test).any()
    first = got[got.month == start].iloc[0]
    assert first.rmse_refitted == first.rmse_first


def test_backtest_without_history(spark, sf001):
    got = patient_over_time.infection_cost_monthly_backtest(spark, sf001, datetime.date(1990, 5, 9)).toPandas()
    assert got.n_train.min() == 0 and (got.n_scored == 0).all()
    assert got.rmse_refitted.isna().all() and got.rmse_first.isna().all()
    assert patient_over_time.infection_cost_monthly_backtest(
        spark, sf001, datetime.date(2990, 1, 1)).count() == 0
