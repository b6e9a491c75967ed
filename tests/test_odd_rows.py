"""The jobs on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tablefit.plans import auction, patient
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


SQL_CASES = [
    (auction.auction_state_list, auction.STATE_LIST_SQL, ["vnst"], ["auction_buys"]),
    (auction.badbuy_class_balance_by_state, auction.CLASS_BALANCE_SQL, ["vnst", "isbadbuy"],
     ["auction_buys"]),
    (auction.badbuy_rate_by_vehicle_age, auction.RATE_BY_VEHICLE_AGE_SQL, ["vehicleage"],
     ["auction_buys"]),
    (auction.buyer_all_online, auction.BUYER_ALL_ONLINE_SQL, ["byrno"], ["auction_buys"]),
    (auction.states_with_enough_rows, auction.STATES_WITH_ENOUGH_ROWS_SQL, ["vnst"],
     ["auction_buys"]),
    (auction.badbuy_class_weights, auction.CLASS_WEIGHTS_SQL, ["refid"], ["auction_buys"]),
    (patient.patient_cost_summary, patient.COST_SUMMARY_SQL, ["gender"], ["patient_history"]),
]


@pytest.mark.parametrize("job,sql,keys,tables", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_reference_sql_on_odd_rows(spark, odd, job, sql, keys, tables):
    assert_same_rows(job(spark, odd).toPandas(), duck(sql, odd, tables), keys)


def test_clean_load_on_odd_rows(spark, odd):
    got = auction.auction_clean_load(spark, odd).toPandas()
    assert got.refid.is_unique
    assert_same_rows(got, duck(auction.CLEAN_PURCHASES_SQL, odd, ["auction_buys"]), ["refid"])


MORE_SQL_CASES = [
    ("auction", "badbuy_packed_features_by_state", "PACKED_FEATURES_BY_STATE_SQL", ["vnst"],
     ["auction_buys"]),
    ("auction", "badbuy_unpack_features", "UNPACK_FEATURES_SQL", ["vnst", "row_no"],
     ["auction_buys"]),
    ("patient", "patient_design_matrix", "DESIGN_MATRIX_SQL", ["patientid", "term"],
     ["patient_history"]),
]


@pytest.mark.parametrize("module,job,sql,keys,tables", MORE_SQL_CASES,
                         ids=[c[1] for c in MORE_SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_more_reference_sql(spark, data_root, which, module, job, sql, keys, tables):
    import importlib

    from tablefit.plans import auction as auction_module

    data = os.path.join(data_root, which)
    mod = importlib.import_module(f"tablefit.plans.{module}")
    sql_text = getattr(mod, sql, None) or getattr(auction_module, sql)
    got = getattr(mod, job)(spark, data).toPandas()
    want = duck(sql_text, data, tables)
    if "month" in got.columns:
        got["month"] = pd.to_datetime(got["month"])
        want["month"] = pd.to_datetime(want["month"])
    assert_same_rows(got, want, keys)
