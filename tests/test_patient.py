"""Patient jobs: stored split, registered linear model, scoring, registry."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from tablefit.functions.draws import uniform_draw_py
from tablefit.operators.registry import stored_prediction
from tablefit.plans import patient as jobs
from tests.helpers import assert_same_rows, duck


def _history(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "patient_history.parquet"))


def _design(frame, levels):
    cols, names = [np.ones(len(frame))], ["(Intercept)"]
    for kind, c in jobs.GLM_DESIGN.terms:
        if kind == "num":
            cols.append(frame[c].to_numpy(float))
            names.append(c)
        else:
            for lv in levels[c][1:]:
                cols.append((frame[c] == lv).to_numpy(float))
                names.append(f"{c}{lv}")
    return np.column_stack(cols), names


def test_split_laws(spark, sf01, scratch):
    got = jobs.patient_bernoulli_split(spark, sf01, store=scratch).toPandas()
    hist = _history(sf01)
    kept = hist[hist.infection_cost > 0]
    assert sorted(got.patientid) == sorted(kept.patientid)
    assert ((got.u < 0.2) == (got.split == "train")).all()
    assert all(math.isclose(u, uniform_draw_py(jobs.SPLIT_SEED, pid), rel_tol=0, abs_tol=0)
               for pid, u in zip(got.patientid[:50], got.u[:50]))
    share = (got.split == "train").mean()
    assert abs(share - 0.2) <= 4 * math.sqrt(0.2 * 0.8 / len(got))


def test_glm_fit_registry_and_scoring(spark, sf01, scratch):
    fit = jobs.infection_cost_glm_fit(spark, sf01, store=scratch).toPandas()
    split = pd.read_parquet(os.path.join(scratch, "patient_split"))
    hist = _history(sf01).merge(split[["patientid", "split"]], on="patientid")
    train = hist[hist.split == "train"].dropna(subset=[jobs.LABEL] + jobs.GLM_DESIGN.columns)
    levels = {c: sorted(train[c].unique()) for c in jobs.GLM_DESIGN.factors}
    x, names = _design(train, levels)
    beta, *_ = np.linalg.lstsq(x, train[jobs.LABEL].to_numpy(float), rcond=None)
    assert (fit.model_id == 1).all()
    assert fit.term.tolist() == names
    assert np.allclose(fit.estimate, beta, rtol=1e-7, atol=1e-6)

    # a second run appends model 2 and leaves model 1 unchanged
    again = jobs.model_registry_coefficients(spark, sf01, n_models=2).toPandas()
    assert sorted(again.model_id.unique()) == [1, 2]
    m1 = again[again.model_id == 1].reset_index(drop=True)
    assert np.allclose(m1.estimate, fit.estimate, rtol=1e-12)

    test = hist[hist.split == "test"]
    preds = jobs.infection_cost_predictions(spark, sf01).toPandas().set_index("patientid")
    assert len(preds) == len(test)
    full = test.dropna(subset=jobs.GLM_DESIGN.columns)
    seen = np.ones(len(full), bool)
    for c in jobs.GLM_DESIGN.factors:
        seen &= full[c].isin(levels[c]).to_numpy()
    full = full[seen]
    xt, _ = _design(full, levels)
    assert np.allclose(preds.loc[full.patientid, "predicted"], xt @ beta, rtol=1e-7)
    unscored = set(test.patientid) - set(full.patientid)
    assert preds.loc[list(unscored), "predicted"].isna().all()

    r2 = jobs.infection_cost_glm_test_r2(spark, sf01).toPandas().iloc[0]
    y = full[jobs.LABEL].to_numpy()
    ybar = test[jobs.LABEL].mean()
    assert r2.n_test == len(test) and r2.n_scored == len(full)
    assert math.isclose(r2.r2, 1 - ((y - xt @ beta) ** 2).sum() / ((y - ybar) ** 2).sum(),
                        rel_tol=1e-7)


def test_residuals_match_numpy(spark, sf01, scratch):
    got = jobs.infection_cost_glm_residuals(spark, sf01, store=scratch).toPandas() \
        .set_index("patientid")
    split = pd.read_parquet(os.path.join(scratch, "patient_split"))
    hist = _history(sf01).merge(split[["patientid", "split"]], on="patientid")
    assert sorted(got.index) == sorted(hist[hist.split == "test"].patientid)
    complete = hist.dropna(subset=[jobs.LABEL] + jobs.GLM_DESIGN.columns)
    train = complete[complete.split == "train"]
    levels = {c: sorted(train[c].unique()) for c in jobs.GLM_DESIGN.factors}
    x, _ = _design(train, levels)
    y = train[jobs.LABEL].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    sigma2 = ((y - x @ beta) ** 2).sum() / (len(y) - np.linalg.matrix_rank(x))
    scored = got.dropna(subset=["predicted"])
    assert scored.std_residual.notna().all()
    assert got.drop(scored.index)[["residual", "std_residual"]].isna().all(axis=None)
    test = complete.set_index("patientid").loc[scored.index]
    xt, _ = _design(test, levels)
    residual = test[jobs.LABEL].to_numpy(float) - xt @ beta
    leverage = ((xt @ np.linalg.pinv(x.T @ x)) * xt).sum(axis=1)
    assert np.allclose(scored.residual, residual, rtol=1e-6, atol=1e-5)
    assert np.allclose(scored.std_residual, residual / np.sqrt(sigma2 * (1 + leverage)), rtol=1e-6,
                       atol=1e-7)


def test_every_model_scoring_and_appends(spark, sf01):
    every = jobs.score_with_every_model(spark, sf01, n_models=3).toPandas()
    single = jobs.infection_cost_predictions(spark, sf01, model_id=1).toPandas()
    assert len(every) == 3 * len(single)
    one = every[every.model_id == 1].set_index("patientid").predicted
    assert np.allclose(one.loc[single.patientid].fillna(-1), single.predicted.fillna(-1))
    reg = jobs.model_registry_append(spark, sf01, n_models=3).toPandas()
    assert sorted(reg.model_id) == [1, 2, 3]
    assert set(reg.kind) == {"linear"} and set(reg.label) == {jobs.LABEL}
    sizes = jobs.model_registry_sizes(spark, sf01).toPandas()
    assert (sizes.size_bytes > 0).all()


def test_design_matrix_dummy_coding(spark, sf01):
    got = jobs.patient_design_matrix(spark, sf01).toPandas()
    wide = got.pivot(index="patientid", columns="term", values="value")
    for f in jobs.GLM_DESIGN.factors:
        cols = [c for c in wide.columns if c.startswith(f) and c not in jobs.NUMERIC]
        assert (wide[cols].sum(axis=1) <= 1).all()
    assert (wide["(Intercept)"] == 1.0).all()


def test_by_race_equals_separate_fits(spark, sf01):
    got = jobs.infection_cost_lm_by_race(spark, sf01).toPandas()
    hist = _history(sf01)
    hist = hist[hist.infection_cost > 0].dropna(subset=[jobs.LABEL] + jobs.BY_RACE_DESIGN.columns)
    for race, grp in hist.groupby("race", dropna=False):
        levels = {c: sorted(grp[c].unique()) for c in jobs.BY_RACE_DESIGN.factors}
        cols = [np.ones(len(grp))]
        for kind, c in jobs.BY_RACE_DESIGN.terms:
            cols += ([grp[c].to_numpy(float)] if kind == "num"
                     else [(grp[c] == lv).to_numpy(float) for lv in levels[c][1:]])
        x = np.column_stack(cols)
        beta, *_ = np.linalg.lstsq(x, grp[jobs.LABEL].to_numpy(float), rcond=None)
        mine = got[got.race.isna()] if pd.isna(race) else got[got.race == race]
        if np.linalg.matrix_rank(x) == x.shape[1]:
            assert np.allclose(mine.estimate, beta, rtol=1e-6, atol=1e-5), race
        assert (mine.n_rows == len(grp)).all()


def test_cost_summary_sql(spark, sf01):
    got = jobs.patient_cost_summary(spark, sf01).toPandas()
    assert_same_rows(got, duck(jobs.COST_SUMMARY_SQL, sf01, ["patient_history"]), ["gender"])


def test_registry_holds_several_kinds(spark, sf01, scratch):
    from pyspark.sql import functions as F

    from tablefit.operators.logistic import fit_logistic
    from tablefit.operators.registry import (append_model, coefficient_rows, load_registry,
                                             model_sizes, registry_rows_from_logistic,
                                             registry_rows_from_tree)
    from tablefit.operators.tree import fit_weighted_trees

    registry = os.path.join(scratch, "registry")
    stays = jobs.costed_stays(spark, sf01).withColumn("high", (F.col("infection_cost") > 8000)
                                                     .cast("int"))
    linear_id = jobs.fit_and_register(spark, stays, registry)
    logit = fit_logistic(stays, "high", ["age", "bmi"])
    logit_id = append_model(spark, registry, registry_rows_from_logistic(logit, ["age", "bmi"]))
    tree = fit_weighted_trees(stays.dropna(subset=["age", "bmi"]), [], "high", ["age", "bmi"])
    tree_id = append_model(spark, registry, registry_rows_from_tree(tree))
    assert (linear_id, logit_id, tree_id) == (1, 2, 3)
    models = load_registry(spark, registry)
    kinds = {r.model_id: r.kind for r in models.collect()}
    assert kinds == {1: "linear", 2: "logistic", 3: "tree"}
    terms = coefficient_rows(models.filter("model_id = 2")).toPandas()
    assert terms.term.tolist() == ["(Intercept)", "age", "bmi"]
    assert (model_sizes(models).toPandas().size_bytes > 0).all()
    assert models.filter("model_id = 3").first().nodes


def test_bernoulli_split_matches_reference_sql(spark, sf01):
    got = jobs.patient_bernoulli_split(spark, sf01).toPandas()
    assert_same_rows(got, duck(jobs.BERNOULLI_SPLIT_SQL, sf01, ["patient_history"]),
                     ["patientid"], rtol=0, atol=0)


def test_registry_scores_every_kind(spark, sf001, scratch):
    import math

    from tablefit.operators.registry import append_model, load_registry

    got = jobs.registry_score_any_kind(spark, sf001, store=scratch).toPandas()
    test = pd.read_parquet(os.path.join(scratch, "patient_test")).set_index("patientid")
    registry = os.path.join(scratch, "model_registry")
    models = {r["kind"]: r for r in load_registry(spark, registry).collect()}
    assert sorted(models) == ["forest", "linear", "logistic", "ridge", "tree"]
    assert len(got) == 5 * len(test) and got.groupby("kind").model_id.nunique().eq(1).all()
    levels = {f["var"]: f["levels"] for f in models["tree"]["factor_levels"]}
    for row in got.itertuples():
        stay, model = test.loc[row.patientid], models[row.kind]
        known = stay[jobs.NUMERIC + jobs.FACTORS].notna().all() and \
            all(stay[c] in levels[c] for c in jobs.FACTORS)
        if not known or (model["coefficients"] and model["coefficients"][0]["estimate"] is None):
            assert math.isnan(row.predicted)
            continue
        if row.kind in ("linear", "ridge", "logistic"):
            want = sum((c["estimate"] or 0.0) * (1.0 if c["var"] is None else float(stay[c["var"]]) if c["level"] is None
                                                 else float(stay[c["var"]] == c["level"])) for c in model["coefficients"])
            want = 1 / (1 + math.exp(-want)) if row.kind == "logistic" else want
            assert math.isclose(row.predicted, want, rel_tol=1e-9, abs_tol=1e-9)
            continue
        x = [float(stay[c]) for c in jobs.NUMERIC] + [float(stay[c] == v) for c in jobs.FACTORS for v in levels[c][1:]]
        if row.kind == "tree":
            nodes, at = {n["node"]: n for n in model["nodes"]}, 1
            while not nodes[at]["is_leaf"]:
                at = 2 * at + (x[nodes[at]["feature"]] > nodes[at]["threshold"])
            assert row.predicted == nodes[at]["pred"]
        else:
            votes = []
            for tree in model["trees"]:
                at = 0
                while tree["feature"][at] >= 0:
                    at = tree["right" if x[tree["feature"][at]] > tree["threshold"][at] else "left"][at]
                votes.append(tree["leaf_class"][at])
            assert row.predicted == (1 if votes.count(1) > votes.count(0) else 0)
    # a writer that died midway leaves a hidden folder, which blocks nobody
    os.makedirs(os.path.join(registry, "_new-dead"))
    stored = load_registry(spark, registry)
    assert append_model(spark, registry, stored.where("kind = 'ridge'").drop("model_id")) == 6
    assert load_registry(spark, registry).count() == 6


def test_writers_at_the_same_time_get_different_ids(spark, sf001, scratch):
    from concurrent.futures import ThreadPoolExecutor

    from tablefit.operators.registry import append_model, load_registry, registry_row

    registry = os.path.join(scratch, "registry")
    row = registry_row(spark.range(1))
    with ThreadPoolExecutor(4) as pool:
        ids = list(pool.map(lambda _: append_model(spark, registry, row), range(8)))
    assert sorted(ids) == list(range(1, 9)) and load_registry(spark, registry).count() == 8


def test_predictors_are_encoded_once_per_model(spark):
    """Not anew for every step in every tree: once for a tree, once for a whole forest."""
    assert str(stored_prediction(["age"], ["gender"])).count("flatten(") == 2
