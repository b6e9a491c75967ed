"""Growing trees in one task and by whole-table jobs; draws with replacement."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tablefit.operators import forest, growing
from tablefit.operators.tree import fit_weighted_trees
from tests.test_tree import _planted


def _nodes(models):
    return {r["g"]: [tuple(n) for n in r["nodes"]] for r in models.collect()}


@pytest.mark.parametrize("rows_at_once", [250, 60])
def test_large_nodes_split_alike(spark, monkeypatch, rows_at_once):
    frame, features = _planted(), ["a", "b", "c"]
    df = spark.createDataFrame(frame).repartition(5)
    whole = _nodes(fit_weighted_trees(df, ["g"], "y", features))
    monkeypatch.setattr(growing, "ROWS_AT_ONCE", rows_at_once)
    assert _nodes(fit_weighted_trees(df, ["g"], "y", features)) == whole


def test_nodes_of_a_level_split_together(monkeypatch):
    """A level takes one search, however many nodes it has, and finds each node's own best split."""
    draws = np.random.default_rng(4)
    x, y = draws.integers(0, 50, (3000, 4)), draws.integers(0, 3, 3000)
    rule = growing.GrowthRule(3, "gini", 2, 1, least_gain=None)
    searches = []
    search = growing.best_splits
    monkeypatch.setattr(growing, "best_splits", lambda *args: searches.append(1) or search(*args))
    grow = lambda: growing.grow_piece(x, y, np.ones(3000, dtype=int), np.ones(3), 0.0, 0, rule, draws)
    tree = grow()
    assert len(searches) < 60 < len(tree["feature"]) / 10
    monkeypatch.setattr(growing, "VALUES_AT_ONCE", 1)
    assert all((a == b)[~np.isnan(a)].all() for a, b in zip(tree.values(), grow().values(), strict=True))
    inner = np.flatnonzero(tree["feature"] >= 0)
    children = tree["counts"][tree["left"][inner]] + tree["counts"][tree["right"][inner]]
    assert (children == tree["counts"][inner]).all() and (tree["counts"][tree["left"][inner]].sum(axis=1) > 0).all()
    goes_right = x[:, tree["feature"][0]] > tree["threshold"][0]
    assert tree["counts"][tree["right"][0]].tolist() == np.bincount(y[goes_right], minlength=3).tolist()


def test_rows_of_leaves_are_left_behind():
    """Packed class counts stay exact, and rarer values are looked for only in rows that can still split."""
    draws = np.random.default_rng(6)
    x = np.column_stack([draws.integers(0, 900, 4000), draws.random((4000, 3)) < 0.3]).astype(int)
    y = np.where(x[:, 0] < 800, 0, draws.integers(0, 7, 4000))
    held = growing.PieceRows(x, y, 7)
    times = draws.integers(0, 4, 4000)
    growing.grow_from(held, times, np.ones(7), 0.0, 0, growing.GrowthRule(7, "gini", 2, 1), draws)
    assert len(held.near_row) < len(held.rare_row) / 4
    held.draw(times)
    counts = draws.integers(0, times.sum() // 50, (50, 7))
    running = [packed.cumsum() for packed in held.pack(counts)]
    assert (held.unpack([total[40:] - total[:10] for total in running])
            == counts.cumsum(axis=0)[40:] - counts.cumsum(axis=0)[:10]).all()


def test_each_pair_of_blocks_has_its_own_task(spark, monkeypatch):
    """No task gets two pairs of blocks while another has none."""
    monkeypatch.setattr(forest, "ROWS_AT_ONCE", 100)
    monkeypatch.setattr(forest, "NODES_AT_ONCE", 10)
    rows = spark.range(500)
    leaf = {"path": [], "feature": [-1], "threshold": [None], "left": [-1], "right": [-1], "leaf_class": [1], "gain": [0.0]}
    trees = spark.createDataFrame([{"tree_id": i, "n_nodes": 1, **leaf} for i in range(60)], forest.FOREST_SCHEMA)

    def judge(held, pieces):
        return pa.table({"n_rows": [held.num_rows], "n_trees": [len(pieces)], "task": [TaskContext.get().partitionId()]})

    schema = T.StructType([T.StructField(name, T.LongType()) for name in ("n_rows", "n_trees", "task")])
    met = forest.meet(rows, trees, judge, schema).collect()
    assert sum(r["n_rows"] * r["n_trees"] for r in met) == 500 * 60
    assert len({r["task"] for r in met}) == len(met) == 30


def test_shuffled_values_turn_votes_alike():
    """Following only the rows that a shuffled value turns aside gives the votes of all rows walked anew."""
    draws = np.random.default_rng(8)
    x, y = draws.integers(0, 30, (800, 4)), draws.integers(0, 3, 800)
    tree = growing.grow_piece(x, y, np.ones(800, dtype=int), np.ones(3), 0.0, 0, growing.GrowthRule(3, "gini", 2, 1), draws)
    piece = {"path": [], **tree, "leaf_class": tree["counts"].argmax(axis=1)}
    z, rows = draws.permuted(x, axis=0), np.arange(0, 800, 2)
    row, shuffled, classes = forest._votes_gone_astray(piece, x, z, rows)
    before = forest._piece_votes(piece, x)[1]
    for j in range(4):
        changed = x.copy()
        changed[:, j] = z[:, j]
        found = before.copy()
        found[row[shuffled == j]] = classes[shuffled == j]
        assert (found[rows] == forest._piece_votes(piece, changed)[1][rows]).all()
    assert len(row) < 4 * len(rows)
    assert all(len(part) == 0 for part in forest._votes_gone_astray(piece, x, z, rows[:0]))


def test_votes_of_trees_in_pieces(spark, monkeypatch):
    """Trees cut into pieces, and blocks of rows and trees, give each row one vote per tree."""
    draws = np.random.default_rng(2)
    x = draws.integers(0, 30, (400, 3)).astype(float)
    rows = [(i, int(1 + (a > b) + (c > 20)), [a, b, c]) for i, (a, b, c) in enumerate(x.tolist())]
    df = spark.createDataFrame(rows, "id long, y int, x array<double>")
    drawn = forest.draw_rows(df, "id", 6, seed=3).checkpoint()
    for name, value in (("ROWS_AT_ONCE", 150), ("NODES_AT_ONCE", 60)):
        monkeypatch.setattr(forest, name, value)
    monkeypatch.setattr(growing, "ROWS_AT_ONCE", 80)
    trees = forest.fit_forest(drawn, "y", "x", 3, seed=3, features_per_node=2).checkpoint()
    assert trees.count() > 12
    votes = {r["id"]: r["votes"] for r in forest.count_votes(drawn, "id", "x", trees, [2, 6], 3).collect()}
    unseen = {r["id"]: r["votes"] for r in
              forest.count_votes(drawn, "id", "x", trees, [2, 6], 3, unseen=True).collect()}
    for r in drawn.collect():
        all_votes, free = votes[r["id"]], unseen[r["id"]]
        assert sum(all_votes[:3]) == 2 and sum(all_votes[3:]) == 6
        assert sum(free[3:]) == 6 - len(r["in_trees"])
        # a tree knows the rows that it drew
        seen = [a - f for a, f in zip(all_votes[3:], free[3:], strict=True)]
        assert seen[r["y"] - 1] == len(r["in_trees"])
    shares = forest.impurity_importance(trees, ["a", "b", "c"]).collect()
    assert sum(r["importance"] for r in shares) == pytest.approx(1)


def test_trees_of_one_table_grow_together(spark, monkeypatch, scratch):
    """Trees that share a task equal those that get rows of their own; stored files stay small."""
    draws = np.random.default_rng(5)
    x = np.column_stack([draws.integers(0, 40, (500, 2)), draws.random((500, 3)) < [0.1, 0.5, 0.9]])
    rows = [(i, int(1 + (a + 9 * c > 20) + (b > 30)), [int(v) for v in (a, b, c, d, e)])
            for i, (a, b, c, d, e) in enumerate(x.tolist())]
    drawn = forest.draw_rows(spark.createDataFrame(rows, "id long, y int, x array<int>"), "id", 7, seed=3).checkpoint()
    trees = lambda: sorted(forest.fit_forest(drawn, "y", "x", 3, seed=3, features_per_node=2).collect())
    together = trees()
    assert [t["tree_id"] for t in together] == list(range(7))
    each = drawn.select((F.col("y") - 1).alias("_y"), F.col("x").alias("_x"), F.explode(F.arrays_zip("in_trees", "times"))
                        .alias("d")).select("_y", "_x", F.col("d.in_trees").alias("tree_id"), F.col("d.times").alias("_n"),
                                            F.expr("array(1d, 1d, 1d)").alias("_w"), F.lit(0.0).alias("_price"))
    rule = growing.GrowthRule(3, "gini", 2, 1, None, 2, None, 3)
    alone = {r["tree_id"]: r for r in growing.grow(each, ["tree_id"], rule).collect()}
    for tree in together:
        for name in ("feature", "threshold", "left", "right", "gain"):
            assert tree[name] == alone[tree["tree_id"]][name]
    monkeypatch.setattr(forest, "NODES_PER_FILE", 1)
    forest.write_trees(spark.createDataFrame(together, forest.FOREST_SCHEMA).coalesce(1), f"{scratch}/trees")
    assert len(list(Path(scratch, "trees").glob("part-*.parquet"))) == 7


def test_many_tasks_search_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(growing, "ROWS_AT_ONCE", 400)
    search, most = growing._search, []

    def watched(work, *rest):
        most.append(max(r["count"] for r in work.groupBy(F.spark_partition_id()).count().collect()))
        return search(work, *rest)

    monkeypatch.setattr(growing, "_search", watched)
    rows = spark.range(2000).select(
        F.lit("all").alias("g"), F.array(F.col("id").cast("double")).alias("_x"),
        (F.col("id") % 1000 < 500).cast("int").alias("_y"),
        F.lit(1).cast("long").alias("_n"), F.array(F.lit(1.0), F.lit(1.0)).alias("_w"), F.lit(0.0).alias("_price"))
    pieces = growing.grow(rows.repartition(4, "g"), ["g"], growing.GrowthRule()).collect()
    assert len(pieces) > 1 and most and max(most) < 1000
