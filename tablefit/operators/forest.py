"""Random forests: own draws of rows per tree, unpruned trees, votes summed by Spark.

Every tree learns from its own draw of the training rows with replacement, and how often
each tree drew each row is stored beside the row.  So a stored forest can also be judged
on the rows that its trees never saw.  Trees have no limit of depth, and thresholds lie
between any two observed values.

Forests are rows, one per *piece* of a tree (see :mod:`tablefit.operators.growing`).  To score
a table, bounded blocks of rows meet bounded blocks of trees in Spark tasks, and the votes
of all blocks are added up.  Neither the forest nor the table has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.deploy import ship_package
from tablefit.functions.resampling import BLOCK_ROWS, draws_in_block
from tablefit.operators import growing
from tablefit.operators.growing import PATH_TYPE, GrowthRule, grow, grow_from_draws
from tablefit.operators.ranking import random_numbering, row_number_within

#: Rows and tree nodes that one scoring task holds at a time.
ROWS_AT_ONCE = 100_000
NODES_AT_ONCE = 2_000_000

#: Tree nodes in a stored file: a reader may hold all arrays of a file at a time.
NODES_PER_FILE = 1_000_000

FOREST_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("n_nodes", T.IntegerType()),
    T.StructField("path", PATH_TYPE),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("leaf_class", T.ArrayType(T.IntegerType())),
    T.StructField("gain", T.ArrayType(T.DoubleType())),
])

#: What a row needs of a tree to find its leaf.
SPLIT_FIELDS = ("feature", "threshold", "left", "right", "leaf_class")


def draw_rows(train: DataFrame, key: str, n_trees: int, seed: int, subsample: float = 0.63) -> DataFrame:
    """``train`` with ``in_trees`` and ``times``: the trees that drew each row, and how often.

    Each tree draws ``subsample`` times as many rows as there are, with replacement.  ``key`` must
    be unique; with the seed it fixes the draws, however the rows are partitioned.
    """
    ship_package(train.sparkSession)
    numbered = row_number_within(train.select(key), [], [key], "_number")
    n_rows = numbered.count()
    n_draws = round(subsample * n_rows)
    blocks = numbered.withColumn("_block", F.floor((F.col("_number") - 1) / BLOCK_ROWS))
    schema = T.StructType([train.schema[key], T.StructField("in_trees", T.ArrayType(T.IntegerType())),
                           T.StructField("times", T.ArrayType(T.LongType()))])

    def draw(group: tuple, rows: pa.Table) -> pa.Table:
        block = group[0].as_py()
        counts = draws_in_block(seed, n_trees, block, n_rows, n_draws)
        counts = counts[:, rows["_number"].to_numpy() - 1 - block * BLOCK_ROWS].T
        row, tree = np.nonzero(counts)
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(counts)))]).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
        return pa.table({key: rows[key], "in_trees": lists(tree.astype(np.int32)),
                         "times": lists(counts[row, tree])})

    # an explicit number of tasks: adaptive execution would merge these small rows, whose draws take long
    spread = blocks.repartition(2 * train.sparkSession.sparkContext.defaultParallelism, "_block")
    drawn = spread.groupBy("_block").applyInArrow(draw, schema)
    return train.join(drawn, key)


def fit_forest(drawn: DataFrame, label: str, features: str, n_labels: int, seed: int,
               features_per_node: int = 7, offset: int = 1, max_depth: int | None = None) -> DataFrame:
    """The pieces of every tree that drew rows of ``drawn`` (see :func:`draw_rows`).

    ``features`` is an array column, ``label`` an integer from ``offset`` on.  A node looks at
    ``features_per_node`` features drawn at random and takes the split of least Gini impurity.
    """
    rows = drawn.select((F.col(label) - offset).cast("int").alias("_y"), F.col(features).alias("_x"),
                        "in_trees", "times")
    rule = GrowthRule(n_labels, "gini", 2, 1, max_depth, features_per_node, None, seed)
    held = lambda node: F.slice("counts", node * n_labels + 1, F.lit(n_labels))
    majority = F.transform("feature", lambda _, node: (
        F.array_position(held(node), F.array_max(held(node))) - 1 + offset).cast("int"))
    sizes = drawn.select(F.explode("in_trees").alias("tree_id")).groupBy("tree_id").count()
    last, most = sizes.agg(F.max("tree_id"), F.max("count")).first()
    if (most or 0) <= growing.ROWS_AT_ONCE:
        pieces = grow_from_draws(rows, (last or 0) + 1, rule)
    else:
        each = rows.select("_y", "_x", F.explode(F.arrays_zip("in_trees", "times")).alias("_draw"))
        pieces = grow(each.select(F.col("_draw.in_trees").alias("tree_id"), "_y", F.col("_draw.times").alias("_n"), "_x",
                                  F.array(*[F.lit(1.0)] * n_labels).alias("_w"), F.lit(0.0).alias("_price")),
                      ["tree_id"], rule)
    return pieces.withColumn("leaf_class", majority) \
        .withColumn("n_nodes", F.size("feature")).select(*FOREST_SCHEMA.names)


def write_trees(trees: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``trees``, in files of at most :data:`NODES_PER_FILE` nodes or one piece."""
    largest = trees.agg(F.max("n_nodes")).first()[0] or 1
    trees.write.mode("overwrite").option("maxRecordsPerFile", max(1, NODES_PER_FILE // largest)).parquet(path)


def _piece_votes(piece: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``x`` that belong to a piece, and the class of the leaf each reaches."""
    rows = np.arange(len(x))
    for step in piece["path"]:
        right = x[rows, step["feature"]] > step["threshold"]
        rows = rows[right == step["right"]]
    node = np.zeros(len(rows), dtype=np.int64)
    moving = np.arange(len(rows))
    while len(moving):
        at = node[moving]
        feature = piece["feature"][at]
        moving, at, feature = moving[feature >= 0], at[feature >= 0], feature[feature >= 0]
        right = x[rows[moving], feature] > piece["threshold"][at]
        node[moving] = np.where(right, piece["right"][at], piece["left"][at])
    return rows, piece["leaf_class"][node]


def _votes_gone_astray(piece: dict, x: np.ndarray, z: np.ndarray,
                       rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``rows`` of the piece reach when one feature's value comes from ``z`` instead of ``x``.

    Returns row, feature and class wherever that value sends the row another way at some node; with
    all other features, the row reaches the same leaf as before.
    """
    node, moving = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    astray = np.zeros((len(rows), x.shape[1]), dtype=bool)
    found = [(rows[:0], rows[:0], rows[:0])]
    while len(moving):
        at = node[moving]
        feature = piece["feature"][at]
        inner = feature >= 0
        moving, at, feature = moving[inner], at[inner], feature[inner]
        row, threshold = rows[moving], piece["threshold"][at]
        right = x[row, feature] > threshold
        turned = np.flatnonzero(((z[row, feature] > threshold) != right) & ~astray[moving, feature])
        astray[moving[turned], feature[turned]] = True
        left_child, right_child = piece["left"][at], piece["right"][at]
        found.append((row[turned], feature[turned], np.where(right, left_child, right_child)[turned]))
        node[moving] = np.where(right, right_child, left_child)
    row, shuffled, node = (np.concatenate(parts).astype(np.int64) for parts in zip(*found, strict=True))
    moving = np.arange(len(row))
    while len(moving):
        at = node[moving]
        feature = piece["feature"][at]
        inner = feature >= 0
        moving, at, feature = moving[inner], at[inner], feature[inner]
        value = x[row[moving], feature]
        own = np.flatnonzero(feature == shuffled[moving])
        value[own] = z[row[moving[own]], feature[own]]
        node[moving] = np.where(value > piece["threshold"][at], piece["right"][at], piece["left"][at])
    return row, shuffled, piece["leaf_class"][node]


def _pieces(table: pa.Table) -> list[dict]:
    """The pieces of an Arrow table as dicts of arrays."""
    lists = {name: table[name] for name in SPLIT_FIELDS}
    return [{"tree_id": tree.as_py(), "path": path.as_py(),
             **{name: column[i].values.to_numpy(zero_copy_only=False) for name, column in lists.items()}}
            for i, (tree, path) in enumerate(zip(table["tree_id"], table["path"], strict=True))]


def _matrix(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _drew(rows: pa.Table) -> np.ndarray:
    """``tree * n + row`` of every draw in order, to look up whether a tree drew a row."""
    trees = rows["in_trees"].combine_chunks()
    row = np.repeat(np.arange(rows.num_rows), trees.value_lengths().fill_null(0).to_numpy())
    return np.sort(trees.flatten().to_numpy().astype(np.int64) * rows.num_rows + row)


def unseen_by(tree: int, rows: np.ndarray, n_rows: int, drew: np.ndarray) -> np.ndarray:
    """Which of ``rows`` the tree didn't draw."""
    codes = tree * n_rows + rows
    at = np.minimum(np.searchsorted(drew, codes), max(0, len(drew) - 1))
    return drew[at] != codes if len(drew) else np.ones(len(rows), dtype=bool)


def meet(rows: DataFrame, trees: DataFrame, judge, schema: T.StructType) -> DataFrame:
    """``judge(rows, pieces)`` for every block of rows with every block of trees.

    ``judge`` gets an Arrow table and a list of pieces, and returns an Arrow table.
    """
    ship_package(rows.sparkSession)
    n_rows = rows.count()
    n_nodes = trees.agg(F.sum("n_nodes")).first()[0] or 0
    row_blocks, tree_blocks = max(1, -(-n_rows // ROWS_AT_ONCE)), max(1, -(-n_nodes // NODES_AT_ONCE))
    of_row = F.pmod(F.xxhash64(*rows.columns), F.lit(row_blocks)).cast("int")
    of_tree = F.pmod(F.xxhash64("tree_id", "path"), F.lit(tree_blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    task = lambda of_row, of_tree: (of_row * tree_blocks + of_tree).cast("int").alias("_task")
    row, tree = F.struct(*rows.columns), F.struct("tree_id", "path", *SPLIT_FIELDS)
    sides = rows.select(row.alias("_row"), of_row.alias("_rows"), every(tree_blocks).alias("_trees")) \
        .select("_row", task(F.col("_rows"), F.col("_trees"))) \
        .unionByName(trees.select(tree.alias("_tree"), of_tree.alias("_trees"), every(row_blocks).alias("_rows"))
                     .select("_tree", task(F.col("_rows"), F.col("_trees"))), allowMissingColumns=True)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pieces = [], []
        for batch in batches:
            for side, column in ((held, batch["_row"]), (pieces, batch["_tree"])):
                if column.null_count < len(column):
                    side.append(pa.Table.from_struct_array(column.filter(column.is_valid())))
        if held:
            yield from judge(pa.concat_tables(held).combine_chunks(),
                             _pieces(pa.concat_tables(pieces)) if pieces else []).to_batches()

    # blocks differ little in size, so each pair gets a task of its own
    return sides.repartitionById(row_blocks * tree_blocks, F.col("_task")).mapInArrow(both, schema)


def count_votes(rows: DataFrame, key: str, features: str, trees: DataFrame, sizes: Sequence[int],
                n_labels: int, offset: int = 1, unseen: bool = False) -> DataFrame:
    """``key`` and ``votes``: for each forest size, the number of its trees for each class.

    The forest of ``s`` trees is the first ``s`` of them.  With ``unseen``, a tree has no vote on the
    rows that it drew, which ``in_trees`` lists.
    """
    sizes = list(sizes)
    schema = T.StructType([rows.schema[key], T.StructField("votes", T.ArrayType(T.LongType()))])

    def judge(held: pa.Table, pieces: list[dict]) -> pa.Table:
        x, n = _matrix(held, "_x"), held.num_rows
        votes = np.zeros((n, len(sizes), n_labels), dtype=np.int64)
        drew = _drew(held) if unseen else None
        for piece in pieces:
            found, classes = _piece_votes(piece, x)
            if unseen:
                free = unseen_by(piece["tree_id"], found, n, drew)
                found, classes = found[free], classes[free]
            for i, size in enumerate(sizes):
                if piece["tree_id"] < size:
                    votes[found, i, classes - offset] += 1
        width = len(sizes) * n_labels
        return pa.table({key: held[key], "votes": pa.ListArray.from_arrays(
            pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(votes.ravel()))})

    columns = [key, F.col(features).alias("_x"), *(["in_trees"] if unseen else [])]
    partial = meet(rows.select(*columns), trees.where(F.col("tree_id") < max(sizes)), judge, schema)
    sums = [F.sum(F.get("votes", F.lit(i))) for i in range(len(sizes) * n_labels)]
    return partial.groupBy(key).agg(F.array(*sums).alias("votes"))


def winner(votes: Column, offset: int = 1) -> Column:
    """The class with most votes, ties to the lowest; null without any vote."""
    most = F.array_max(votes)
    return F.when(most > 0, F.array_position(votes, most) - 1 + offset).cast("int")


def vote_by_forest_size(rows: DataFrame, key: str, features: str, trees: DataFrame, sizes: Sequence[int],
                        n_labels: int, offset: int = 1, unseen: bool = False) -> DataFrame:
    """``key``, ``n_trees`` and ``pred_label``, the majority vote of each forest size."""
    votes = count_votes(rows, key, features, trees, sizes, n_labels, offset, unseen)
    per_size = F.explode(F.array(*[F.struct(
        F.lit(size).alias("n_trees"),
        winner(F.slice("votes", i * n_labels + 1, n_labels), offset).alias("pred_label"))
        for i, size in enumerate(sizes)]))
    return votes.select(key, per_size.alias("_size")).select(key, "_size.*")


def shuffled_partners(rows: DataFrame, key: str, features: str, n_features: int, seed: int) -> DataFrame:
    """``rows`` with ``_z``: for each feature, its value in another row chosen at random.

    All rows stand in one random order, fixed by ``seed`` and ``key``; feature ``j`` comes from the row
    a random distance further on, the first following the last.  So each feature's values are
    shuffled over the whole table, alike on any partitioning.
    """
    placed = random_numbering(rows, key, seed, "_place").checkpoint(eager=True)
    n = placed.count()
    shifts = np.random.default_rng(seed).integers(1, max(2, n), n_features).tolist()
    values = placed.select("_place", F.posexplode(features).alias("_j", "_v"))
    shift = F.get(F.array(*[F.lit(s) for s in shifts]), F.col("_j"))
    target = F.pmod(F.col("_place") - 1 + shift, F.lit(max(n, 1))) + 1
    partners = values.groupBy(target.alias("_place")) \
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("_j", "_v"))), lambda p: p["_v"]).alias("_z"))
    return placed.join(partners, "_place").drop("_place")


def permutation_importance(rows: DataFrame, key: str, features: str, label: str, trees: DataFrame,
                           n_features: int, seed: int = 0) -> DataFrame:
    """What each tree's votes on unseen rows lose when one feature's values are shuffled.

    ``rows`` has ``in_trees``; a tree votes on the rows that it didn't draw, each vote by itself.
    Returns, for each value of ``label`` and each ``feature_index`` from 1, ``n_votes``, ``n_right`` and
    ``n_right_shuffled``.  Labels are integers.
    """
    partnered = shuffled_partners(rows, key, features, n_features, seed)
    schema = T.StructType([T.StructField(name, T.LongType()) for name in
                           ("label", "feature_index", "n_votes", "n_right", "n_right_shuffled")])

    def judge(held: pa.Table, pieces: list[dict]) -> pa.Table:
        x, z, y, n = _matrix(held, "_x"), _matrix(held, "_z"), held["_label"].to_numpy(), held.num_rows
        labels, of_label = np.unique(y, return_inverse=True)
        drew = _drew(held)
        votes, right = np.zeros(len(labels), dtype=np.int64), np.zeros(len(labels), dtype=np.int64)
        lost = np.zeros((len(labels), n_features), dtype=np.int64)

        def right_among(piece: dict, values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found, classes = _piece_votes(piece, values)
            found = among[found]
            return found, found[classes == y[found]]

        everyone = np.arange(n)
        for piece in pieces:
            free = everyone[unseen_by(piece["tree_id"], everyone, n, drew)]
            found, hit = right_among(piece, x[free], free)
            votes += np.bincount(of_label[found], minlength=len(labels))
            right += np.bincount(of_label[hit], minlength=len(labels))
            was_right = np.zeros(n, dtype=bool)
            was_right[hit] = True
            used = sorted({step["feature"] for step in piece["path"]})
            row, shuffled, classes = _votes_gone_astray(piece, x, z, found)
            change = was_right[row].astype(np.int64) - (classes == y[row])
            change[np.isin(shuffled, used)] = 0
            lost += np.bincount(of_label[row] * n_features + shuffled, change, lost.size) \
                .astype(np.int64).reshape(lost.shape)
            # rows may leave or enter a piece only through a feature on its path
            for j in used:
                # a row that gets its own value again keeps its vote
                among = free[x[free, j] != z[free, j]]
                changed = x[among]
                changed[:, j] = z[among, j]
                _, still = right_among(piece, changed, among)
                lost[:, j] += np.bincount(of_label[among[was_right[among]]], minlength=len(labels)) \
                    - np.bincount(of_label[still], minlength=len(labels))
        cells = [(int(label), j + 1, int(votes[i]), int(right[i]), int(right[i] - lost[i, j]))
                 for i, label in enumerate(labels) for j in range(n_features)]
        return pa.table({name: pa.array(column, type=pa.int64())
                         for name, column in zip(schema.names, zip(*cells, strict=True), strict=True)})

    ready = partnered.select(key, F.col(features).alias("_x"), "_z", "in_trees",
                             F.col(label).cast("long").alias("_label"))
    return meet(ready, trees, judge, schema).groupBy("label", "feature_index") \
        .agg(*[F.sum(name).alias(name) for name in ("n_votes", "n_right", "n_right_shuffled")])


def impurity_importance(trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """The share of all impurity taken away by each feature's splits."""
    inner = trees.select(F.explode(F.arrays_zip("feature", "gain")).alias("_s")) \
        .where("_s.feature >= 0").select("_s.feature", "_s.gain")
    # a split above the pieces belongs to the piece that lies leftmost below it
    steps = F.filter("path", lambda step, i: ~F.exists(F.slice("path", i + 1, F.size("path")), lambda s: s["right"]))
    above = trees.select(F.explode(steps).alias("_s")).select("_s.feature", "_s.gain")
    sums = inner.unionAll(above).groupBy("feature").agg(F.sum("gain").alias("_gain"))
    total = sums.agg(F.sum("_gain").alias("_all"))
    names = trees.sparkSession.createDataFrame(list(enumerate(features)), "_i int, feature string")
    shares = sums.crossJoin(F.broadcast(total)).select(F.col("feature").alias("_f"),
                                                       (F.col("_gain") / F.col("_all")).alias("_share"))
    return names.join(shares, F.col("_i") == F.col("_f"), "left").select(
        (F.col("_i") + 1).alias("feature_index"), "feature", F.coalesce("_share", F.lit(0.0)).alias("importance"))
