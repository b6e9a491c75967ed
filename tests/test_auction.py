"""Auction jobs: cleaning and merging by refid, aggregates, packing, logistic fits."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from tablefit.plans import auction as jobs
from tablefit.sources.auction import CLEAN_COLUMNS
from tests.helpers import assert_same_rows, duck


def test_reference_sql_matches(spark, sf01):
    cases = [
        (jobs.auction_state_list, jobs.STATE_LIST_SQL, ["vnst"]),
        (jobs.badbuy_class_balance_by_state, jobs.CLASS_BALANCE_SQL, ["vnst", "isbadbuy"]),
        (jobs.badbuy_rate_by_vehicle_age, jobs.RATE_BY_VEHICLE_AGE_SQL, ["vehicleage"]),
        (jobs.buyer_all_online, jobs.BUYER_ALL_ONLINE_SQL, ["byrno"]),
        (jobs.states_with_enough_rows, jobs.STATES_WITH_ENOUGH_ROWS_SQL, ["vnst"]),
        (jobs.badbuy_class_weights, jobs.CLASS_WEIGHTS_SQL, ["refid"]),
    ]
    for job, sql, keys in cases:
        assert_same_rows(job(spark, sf01).toPandas(), duck(sql, sf01, ["auction_buys"]), keys)


def test_clean_load_is_idempotent_and_partitions_refids(spark, sf01, scratch):
    first = jobs.auction_clean_load(spark, sf01, store=scratch).toPandas()
    assert list(first.columns) == CLEAN_COLUMNS
    want = duck(jobs.CLEAN_PURCHASES_SQL, sf01, ["auction_buys"])
    assert_same_rows(first, want, ["refid"])
    again = jobs.auction_clean_load(spark, sf01, store=scratch).toPandas()
    assert len(again) == len(first) and again.refid.is_unique
    quarantined = jobs.auction_quarantine(spark, sf01, store=scratch).toPandas()
    assert quarantined.refid.is_unique
    raw = pd.read_parquet(os.path.join(sf01, "auction_buys.parquet"))
    prices = [c for c in raw.columns if c.startswith("mmr")]
    dropped = raw[(raw[prices] == "NULL").any(axis=1) | raw.transmission.isna()].refid
    assert not set(quarantined.refid) & set(first.refid)
    assert not set(dropped) & (set(first.refid) | set(quarantined.refid))
    assert set(first.refid) | set(quarantined.refid) | set(dropped) == set(raw.refid)


def test_packed_matrices_unpack_to_rows(spark, sf01):
    packed = jobs.badbuy_packed_features_by_state(spark, sf01).toPandas()
    assert (packed.features_matrix.map(len) == 15 * packed.n_rows).all()
    rows = jobs.badbuy_unpack_features(spark, sf01).toPandas()
    for vnst, grp in rows.groupby("vnst"):
        grp = grp.sort_values("row_no")
        assert grp.row_no.tolist() == list(range(1, len(grp) + 1))
        flat = [v for f in grp.features for v in f]
        assert flat == list(packed[packed.vnst == vnst].features_matrix.iloc[0])


def test_skew_report_laws(spark, sf01):
    got = jobs.partition_row_counts(spark, sf01, n_partitions=8).toPandas()
    raw = pd.read_parquet(os.path.join(sf01, "auction_buys.parquet"))
    assert got.n_rows.sum() == len(raw)
    assert got.n_rows.max() >= raw.vnst.value_counts().max()
    assert np.isclose(got.max_to_mean.iloc[0], got.n_rows.max() / got.n_rows.mean())


def test_logistic_by_state_matches_newton(spark, sf01):
    got = jobs.badbuy_logistic_by_state(spark, sf01).toPandas()
    clean = duck(jobs.CLEAN_PURCHASES_SQL, sf01, ["auction_buys"])
    counts = clean.groupby("vnst").size()
    states = sorted(counts[counts > jobs.MIN_ROWS].index)
    assert sorted(got.vnst.unique()) == states
    for vnst in states:
        rows = clean[clean.vnst == vnst].copy()
        rows["vehbcost"] = np.round(rows.vehbcost)  # numpy rounds half to even
        rows = rows.dropna(subset=jobs.MODEL_VALUES)
        x = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy(float) for c in jobs.FEATURES])
        y = rows.isbadbuy.to_numpy(float)
        mu0, sd = x[:, 1:].mean(0), x[:, 1:].std(0)
        z = np.column_stack([np.ones(len(rows)), (x[:, 1:] - mu0) / sd])
        b = np.zeros(z.shape[1])
        for _ in range(60):
            mu = 1 / (1 + np.exp(-(z @ b)))
            b = b + np.linalg.solve(z.T @ (z * (mu * (1 - mu))[:, None]), z.T @ (y - mu))
        est = np.concatenate([[b[0] - (b[1:] * mu0 / sd).sum()], b[1:] / sd])
        mine = got[got.vnst == vnst]
        assert mine.term.tolist() == ["(Intercept)"] + jobs.FEATURES
        assert mine.converged.all()
        assert np.allclose(mine.estimate, est, rtol=1e-5, atol=1e-8)


def test_prices_of_every_kind(spark):
    from tablefit.sources.auction import clean_purchases
    from tablefit.sources.tables import AUCTION_PRICE_COLUMNS, AUCTION_SCHEMA

    # made-up purchases that differ in one price
    prices = {1: "100", 2: None, 3: "NULL", 4: "", 5: "-7", 6: "12.5", 7: "123\n", 8: "99999999999"}
    rows = [tuple(refid if f.name == "refid" else price if f.name == AUCTION_PRICE_COLUMNS[2]
                  else "5" if f.name in AUCTION_PRICE_COLUMNS
                  else "AUTO" if f.name == "transmission" else None for f in AUCTION_SCHEMA.fields)
            for refid, price in prices.items()]
    clean, quarantined = clean_purchases(spark.createDataFrame(rows, AUCTION_SCHEMA))
    assert {r["refid"]: r[AUCTION_PRICE_COLUMNS[2]] for r in clean.collect()} == {1: 100, 2: None, 5: -7}
    assert {r["refid"]: r["bad_value"] for r in quarantined.collect()} == \
        {i: prices[i] for i in (4, 6, 7, 8)}


def test_logistic_tells_distance_from_separation(spark):
    from tablefit.operators.logistic import fit_logistic

    draws = np.random.default_rng(3)
    x = draws.normal(size=2000)
    y = (draws.random(2000) < 1 / (1 + np.exp(-x))).astype(int)
    far = [("far", float(a), int(b)) for a, b in zip([*x, 200.0], [*y, 1])]
    # a 0/1 feature whose ones all lie in one class has no finite coefficient
    apart = [("apart", 1.0, 1)] * 30 + [("apart", 0.0, i % 2) for i in range(970)]
    fits = {r["g"]: r for r in fit_logistic(spark.createDataFrame(far + apart, "g string, x double, y int"),
                                            "y", ["x"], ["g"]).collect()}
    assert fits["far"]["converged"] and 0.8 < fits["far"]["coefficients"][1]["estimate"] < 1.2
    assert not fits["apart"]["converged"] and fits["apart"]["coefficients"][1]["estimate"] is None
