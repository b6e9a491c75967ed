"""Class-weighted binary decision trees, one per group.

All trees grow in the same job (see :mod:`tablefit.operators.growing`): a group is split
down to its leaves in one task once its rows fit there, and by whole-table jobs before that.

The split of a node is the one with the largest weighted information gain
(ties: lowest feature index, then lowest threshold); thresholds lie midway between
consecutive observed values.  A node splits only
when it has at least ``min_split`` rows, both children keep ``min_bucket``
rows and its depth is below ``max_depth``.  The grown tree is then cut back to
the smallest subtree of least cost, where every leaf costs ``cp`` times the
root's weighted misclassification risk besides its own risk; so a weak split
stays if those below it pay for it.  A node whose risk is below that price can't
pay for any split and isn't grown further.  A leaf predicts the class with more
weight, 0 on ties.  Class weights are constant
within a (group, class), so all sums are integer counts scaled at the end:
results do not depend on partitioning or row order.

Trees are rows holding node arrays.  :func:`score_trees` turns a
small set of stored trees into one compiled CASE expression on the group key
(no join, no Python); larger sets are joined to the rows and walked with a
JVM-side fold (:func:`tree_prediction`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.apply import apply_to_models_with_rows
from tablefit.operators.growing import ROWS_AT_ONCE, GrowthRule, grow
from tablefit.operators.ranking import join_on_keys

NODE_TYPE = T.StructType([
    T.StructField("node", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n0", T.LongType()),
    T.StructField("n1", T.LongType()),
    T.StructField("weight0", T.DoubleType()),
    T.StructField("weight1", T.DoubleType()),
    T.StructField("pred", T.IntegerType()),
    T.StructField("is_leaf", T.BooleanType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

TREE_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_nodes", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("nodes", T.ArrayType(NODE_TYPE)),
]

@dataclass(frozen=True)
class TreeControls:
    """Stopping rules; the defaults are the classic recursive-partitioning ones."""

    min_split: int = 20
    min_bucket: int = 7
    max_depth: int = 30
    cp: float = 0.01
    class_total: float = 0.5


def _growth_rows(rows: DataFrame, by: list[str], label: str, features: Sequence[str],
                 controls: TreeControls) -> DataFrame:
    """Rows as :func:`tablefit.operators.growing.grow` takes them, weighted by class."""
    y = F.col(label).cast("int")
    data = rows.select(*by, y.alias("_y"), F.lit(1).cast("long").alias("_n"),
                       F.array(*[F.col(c).cast("double") for c in features]).alias("_x"))
    class_rows = [F.count(F.when(F.col("_y") == k, 1)) for k in (0, 1)]
    totals = data.groupBy(*by).agg(*[n.alias(f"_n{k}") for k, n in enumerate(class_rows)])
    weights = [F.when(F.col(f"_n{k}") > 0, F.lit(controls.class_total) / F.col(f"_n{k}")).otherwise(0.0)
               for k in (0, 1)]
    root_risk = F.least(*[w * F.col(f"_n{k}") for k, w in enumerate(weights)])
    totals = totals.select(*by, F.array(*weights).alias("_w"),
                           (F.lit(controls.cp) * root_risk).alias("_price"))
    return join_on_keys(data, totals, by)


def full_trees(rows: DataFrame, by: Sequence[str], label: str, features: Sequence[str],
               controls: TreeControls = TreeControls()) -> DataFrame:
    """One class-weighted entropy tree per ``by`` group of labelled rows, before it is cut back.

    ``label`` holds 0 or 1; each row weighs ``class_total`` divided by the
    rows of its group and class.  Rows must be complete.  Returns ``by`` and the fields of
    :data:`TREE_FIELDS`.
    """
    by, feats = list(by), list(features)
    rule = GrowthRule(2, "entropy", controls.min_split, controls.min_bucket, controls.max_depth)
    pieces = grow(_growth_rows(rows, by, label, feats, controls), by, rule)
    schema = T.StructType([rows.schema[b] for b in by] + TREE_FIELDS)

    def assemble(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        nodes = _joined_pieces(found.to_dict("records"), feats, controls.class_total)
        tree = ["tree", label, feats, nodes[0]["n_rows"], len(nodes), max(n["depth"] for n in nodes), nodes]
        return pd.DataFrame([[*key, *tree]], columns=schema.names)

    return pieces.groupBy(*by).applyInPandas(assemble, schema)


def _joined_pieces(pieces: list[dict], features: list[str], class_total: float) -> list[dict]:
    """All nodes of a tree by number: the root is 1, the children of ``i`` are ``2i`` and ``2i + 1``."""
    counts: dict[int, np.ndarray] = {}
    splits: dict[int, tuple[int, float]] = {}
    for piece in pieces:
        held = np.asarray(piece["counts"]).reshape(-1, 2)
        root = 1
        for step in piece["path"]:
            splits[root] = step["feature"], step["threshold"]
            counts[root] = counts.get(root, 0) + held[0]
            root = 2 * root + step["right"]
        numbers = {0: root}
        for i, (feature, threshold) in enumerate(zip(piece["feature"], piece["threshold"], strict=True)):
            at = numbers[i]
            counts[at] = held[i]
            if feature >= 0:
                splits[at] = feature, threshold
                numbers[piece["left"][i]], numbers[piece["right"][i]] = 2 * at, 2 * at + 1
    weight = np.divide(class_total, counts[1], out=np.zeros(2), where=counts[1] > 0)
    nodes = []
    for at in sorted(counts):
        (n0, n1), (w0, w1) = counts[at].tolist(), (counts[at] * weight).tolist()
        feature, threshold = splits.get(at, (None, None))
        nodes.append(dict(
            node=at, depth=at.bit_length() - 1, n_rows=n0 + n1, n0=n0, n1=n1, weight0=w0, weight1=w1,
            pred=int(w1 > w0), is_leaf=feature is None, feature=None if feature is None else int(feature),
            feature_name=None if feature is None else features[int(feature)],
            threshold=None if threshold is None else float(threshold)))
    return nodes


def fit_weighted_trees(rows: DataFrame, by: Sequence[str], label: str, features: Sequence[str],
                       controls: TreeControls = TreeControls()) -> DataFrame:
    """The trees of :func:`full_trees`, each cut back to the subtree of least cost."""
    by = list(by)
    schema = T.StructType([rows.schema[b] for b in by] + TREE_FIELDS)

    def pruned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for trees in batches:
            kept = []
            for nodes in trees["nodes"]:
                nodes = [dict(n) if isinstance(n, dict) else n.asDict() for n in nodes]
                kept.append(cut_back(nodes, controls.cp * min(nodes[0]["weight0"], nodes[0]["weight1"])))
            yield trees.assign(nodes=kept, n_nodes=list(map(len, kept)),
                               depth=[max(n["depth"] for n in nodes) for nodes in kept])

    return full_trees(rows, by, label, features, controls).mapInPandas(pruned, schema)


def cut_back(nodes: list[dict], price: float) -> list[dict]:
    """The smallest subtree that minimises its leaves' risk plus ``price`` for each leaf.

    Children have twice their parent's number, or one more, so going through the numbers
    from the highest down settles every subtree before its parent.
    """
    by_id, cost = {n["node"]: n for n in nodes}, {}
    for i in sorted(by_id, reverse=True):
        node = by_id[i]
        cost[i] = min(node["weight0"], node["weight1"]) + price
        if not node["is_leaf"]:
            below = cost[2 * i] + cost[2 * i + 1]
            if below < cost[i] - 1e-12:
                cost[i] = below
            else:
                node.update(is_leaf=True, feature=None, feature_name=None, threshold=None)
    kept: dict[int, dict] = {}
    for i in sorted(by_id):
        if i == 1 or (i // 2 in kept and not kept[i // 2]["is_leaf"]):
            kept[i] = by_id[i]
    return list(kept.values())


#: Trees are compiled into one expression when all of them hold at most this many nodes.
MAX_COMPILED_NODES = 4000


#: What a leaf can tell about a row: its class, its number, or its weighted share of class 1.
LEAF_VALUES = {
    "pred": lambda leaf: leaf["pred"],
    "node": lambda leaf: leaf["node"],
    "share": lambda leaf: leaf["weight1"] / (leaf["weight0"] + leaf["weight1"]),
}


def _complete(features: Sequence[str]) -> Column:
    known = F.lit(True)
    for c in features:
        known = known & F.col(c).isNotNull()
    return known


def walk_tree(x: Column, nodes: Column, depth: Column) -> Column:
    """The leaf that the features ``x`` (an array) reach, as one JVM expression.

    Nodes are stored sorted by node id (children of ``i`` are ``2i`` and
    ``2i + 1``); a fold over ``depth`` steps walks from the root (left when
    value <= threshold), looking each node up by its id in the node list.
    """
    ids = F.transform(nodes, lambda n: n["node"])

    def step(node, _):
        t = F.element_at(nodes, F.array_position(ids, node).cast("int"))
        right = F.element_at(x, t["feature"] + 1) > t["threshold"]
        return F.when(t["is_leaf"], node).otherwise(node * 2 + right.cast("long"))

    leaf = F.aggregate(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), F.lit(1).cast("long"),
                       step)
    return F.element_at(nodes, F.array_position(ids, leaf).cast("int"))


def tree_prediction(features: Sequence[str], nodes: Column, depth: Column, value: str = "pred") -> Column:
    """What the leaf of each row says under its joined tree; null if any feature is null."""
    x = F.array(*[F.col(c).cast("double") for c in features])
    return F.when(_complete(features), LEAF_VALUES[value](walk_tree(x, nodes, depth)))


def _subtree_expression(nodes: dict, node_id: int, features: Sequence[str], value: str) -> Column:
    n = nodes[node_id]
    if n["is_leaf"]:
        return F.lit(LEAF_VALUES[value](n))
    x = F.col(features[int(n["feature"])]).cast("double")
    return F.when(x <= F.lit(float(n["threshold"])),
                  _subtree_expression(nodes, 2 * node_id, features, value)) \
        .otherwise(_subtree_expression(nodes, 2 * node_id + 1, features, value))


def compiled_prediction(trees: list, by: Sequence[str], features: Sequence[str],
                        value: str = "pred") -> Column:
    """All groups' trees as one nested CASE expression on the group key.

    Rows of a group without a tree get null, and so do rows with a null feature.  The expression
    is compiled into the scan's generated code, so scoring needs no join and no Python.
    """
    out = None
    for row in trees:
        match = F.lit(True)
        for b in by:
            match = match & F.col(b).eqNullSafe(F.lit(row[b]))
        nodes = {int(n["node"]): n for n in row["nodes"]}
        expr = _subtree_expression(nodes, 1, features, value)
        out = F.when(match, expr) if out is None else out.when(match, expr)
    return F.when(_complete(features), out) if out is not None else F.lit(None).cast("int")


def score_trees(rows: DataFrame, models: DataFrame, by: Sequence[str], features: Sequence[str],
                name: str = "pred_label", value: str = "pred") -> DataFrame:
    """Score each row with its own group's tree; rows of groups without a tree drop out.

    ``value`` is what to return of each row's leaf (see :data:`LEAF_VALUES`); it is null for a row
    with a null feature.  Small model sets (at most :data:`MAX_COMPILED_NODES` nodes in all) are
    compiled into one expression; larger ones are joined to the rows and walked node by node.
    """
    by = list(by)
    kind = {"pred": "int", "node": "long", "share": "double"}[value]
    total = models.agg(F.sum("n_nodes")).first()[0] or 0
    if total <= MAX_COMPILED_NODES:
        trees = models.select(*by, "nodes").collect()
        keys = F.broadcast(models.select(*by))
        kept = join_on_keys(rows, keys, by, "left_semi") if by else rows
        return kept.withColumn(name, compiled_prediction(trees, by, features, value).cast(kind))
    trees = models.select(*by, "nodes", F.col("depth").alias("_depth"))
    joined = join_on_keys(rows, trees, by)
    return joined.withColumn(name, tree_prediction(features, F.col("nodes"), F.col("_depth"), value).cast(kind)) \
        .drop("nodes", "_depth")


def leaf_counts(rows: DataFrame, trees: DataFrame, by: Sequence[str], label: str,
                features: Sequence[str]) -> DataFrame:
    """``by``, ``leaf``, ``n0``, ``n1``: the rows of each class that reach each leaf of their group's tree.

    For many large trees: blocks of a group's rows go down its tree together.
    """
    by, feats = list(by), list(features)
    of = lambda name: F.transform("nodes", lambda n: F.coalesce(n[name], F.lit(0)))
    routes = trees.select(*by, of("node").alias("_ids"), of("feature").alias("_f"), of("threshold").alias("_t"),
                          F.transform("nodes", lambda n: ~n["is_leaf"]).alias("_inner"))
    schema = T.StructType([rows.schema[b] for b in by] + [T.StructField(c, T.LongType()) for c in ("leaf", "n0", "n1")])

    def count(tree: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if tree.empty or some.empty:
            return pd.DataFrame(columns=schema.names)
        ids, feature, threshold, inner = (np.asarray(tree[c].iloc[0]) for c in ("_ids", "_f", "_t", "_inner"))
        # nodes are sorted by number, so the children of inner nodes follow in the order of their parents
        left = 2 * np.cumsum(inner) - 1
        x = some[feats].to_numpy(float)
        at, moving = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while len(moving := moving[inner[at[moving]]]):
            node = at[moving]
            at[moving] = left[node] + (x[moving, feature[node]] > threshold[node])
        found = np.stack([np.bincount(at[some[label].to_numpy() == k], minlength=len(ids)) for k in (0, 1)])
        reached = np.flatnonzero(found.sum(axis=0))
        return pd.DataFrame({**{b: [some[b].iloc[0]] * len(reached) for b in by}, "leaf": ids[reached],
                             "n0": found[0, reached], "n1": found[1, reached]})

    parts = apply_to_models_with_rows(routes, rows, by, count, schema, rows_at_once=ROWS_AT_ONCE)
    return parts.groupBy(*by, "leaf").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
