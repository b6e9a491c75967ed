"""Class-weighted trees: the level-wise Spark learner against a direct recursive one."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tablefit.operators.tree import TreeControls, fit_weighted_trees, score_trees


def _mass(a, b):
    t = a + b
    return sum(-x * math.log(x / t) for x in (a, b) if x > 0) if t > 0 else 0.0


def _grow(x, y, w0, w1, root_risk, node, depth, ctl, out):
    n0, n1 = int((y == 0).sum()), int((y == 1).sum())
    W0, W1 = n0 * w0, n1 * w1
    rec = dict(node=node, pred=1 if W1 > W0 else 0, feature=None, threshold=None)
    mark = len(out)
    out.append(rec)
    risk = min(W0, W1)
    as_leaf = risk + ctl.cp * root_risk
    if depth >= ctl.max_depth or len(y) < ctl.min_split or risk <= 0:
        return as_leaf
    best = None
    for f in range(x.shape[1]):
        vals = np.unique(x[:, f])
        for v in vals[:-1]:
            left = x[:, f] <= v
            l0, l1 = int((y[left] == 0).sum()), int((y[left] == 1).sum())
            if l0 + l1 < ctl.min_bucket or len(y) - l0 - l1 < ctl.min_bucket:
                continue
            gain = _mass(W0, W1) - _mass(l0 * w0, l1 * w1) - _mass((n0 - l0) * w0, (n1 - l1) * w1)
            if gain <= 1e-12 * (W0 + W1):
                continue
            key = (gain, -f, -v)
            if best is None or key > best[0]:
                nxt = vals[vals > v].min()
                best = (key, f, (v + nxt) / 2)
    if best is None:
        return as_leaf
    _, f, thr = best
    rec.update(feature=f, threshold=thr)
    left = x[:, f] <= thr
    below = _grow(x[left], y[left], w0, w1, root_risk, 2 * node, depth + 1, ctl, out) \
        + _grow(x[~left], y[~left], w0, w1, root_risk, 2 * node + 1, depth + 1, ctl, out)
    if below < as_leaf - 1e-12:
        return below
    # the splits below don't pay for their leaves
    del out[mark + 1:]
    rec.update(feature=None, threshold=None)
    return as_leaf


def _reference_tree(frame, feats, ctl):
    y = frame.y.to_numpy()
    n0, n1 = (y == 0).sum(), (y == 1).sum()
    w0 = ctl.class_total / n0 if n0 else 0.0
    w1 = ctl.class_total / n1 if n1 else 0.0
    out = []
    _grow(frame[feats].to_numpy(float), y, w0, w1, min(n0 * w0, n1 * w1), 1, 0, ctl, out)
    return sorted(out, key=lambda r: r["node"])


def _planted(seed=5):
    rng = np.random.default_rng(seed)
    parts = []
    for g, n in [("A", 600), ("B", 300), ("C", 90), ("D", 40)]:
        a = rng.integers(0, 50, n)
        b = rng.integers(0, 5, n)
        c = rng.integers(0, 1000, n)
        noise = rng.random(n) < 0.1
        y = (((a > 30) & (b >= 2)) | (c < 100)) ^ noise
        parts.append(pd.DataFrame({"g": g, "a": a, "b": b, "c": c, "y": y.astype(int)}))
    one_class = pd.DataFrame({"g": "E", "a": np.arange(30), "b": 1, "c": 5, "y": 1})
    return pd.concat(parts + [one_class], ignore_index=True)


def test_level_wise_tree_equals_recursive(spark):
    frame = _planted()
    feats = ["a", "b", "c"]
    ctl = TreeControls()
    models = fit_weighted_trees(spark.createDataFrame(frame).repartition(5), ["g"], "y", feats,
                                ctl).toPandas()
    for _, m in models.iterrows():
        got = [dict(node=n["node"], pred=n["pred"], feature=n["feature"],
                    threshold=n["threshold"]) for n in m.nodes]
        want = _reference_tree(frame[frame.g == m.g], feats, ctl)
        assert got == want, m.g


def test_tree_scoring_and_one_class_group(spark):
    frame = _planted()
    feats = ["a", "b", "c"]
    df = spark.createDataFrame(frame)
    models = fit_weighted_trees(df, ["g"], "y", feats)
    scored = score_trees(df, models, ["g"], feats).toPandas()
    assert len(scored) == len(frame)
    assert set(scored[scored.g == "E"].pred_label) == {1}
    big = scored[scored.g == "A"]
    assert (big.pred_label == big.y).mean() > 0.8
    # the same tree and row always give the same class
    again = score_trees(df.repartition(3), models, ["g"], feats).toPandas()
    merged = scored.merge(again, on=["g", "a", "b", "c", "y"], suffixes=("", "_2"))
    assert (merged.pred_label == merged.pred_label_2).all()


def test_compiled_and_walked_scoring_agree(spark, monkeypatch):
    import tablefit.operators.tree as tree_module

    frame = _planted(seed=11)
    feats = ["a", "b", "c"]
    df = spark.createDataFrame(frame)
    models = fit_weighted_trees(df, ["g"], "y", feats).cache()
    compiled = {tuple(r[:4]): r.pred_label for r in
                score_trees(df, models, ["g"], feats).select("g", "a", "b", "c", "pred_label")
                .collect()}
    monkeypatch.setattr(tree_module, "MAX_COMPILED_NODES", 0)
    walked = {tuple(r[:4]): r.pred_label for r in
              score_trees(df, models, ["g"], feats).select("g", "a", "b", "c", "pred_label")
              .collect()}
    assert compiled == walked
