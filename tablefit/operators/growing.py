"""Grow classification trees over tables of any size, one tree per group.

A node with at most :data:`ROWS_AT_ONCE` rows is finished in one task, which holds its
rows in memory and splits them down to the leaves.  Larger nodes are split by whole-table
jobs first: class counts per distinct value of each feature, running totals over the
sorted values, and the threshold of most gain, all in Spark.  So most trees take a single
shuffle, and one on a third of a huge table takes a few levels of jobs before that.
Both ways use the same rule and find the same splits.

Trees come as *pieces*: a subtree with the path of conditions that leads to it from the
root.  A row belongs to exactly one piece of each tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.deploy import ship_package
from tablefit.operators.ranking import join_on_keys, running_total_within
from tablefit.sources.storage import new_store, table_path

#: A node with more rows than this is split by whole-table jobs.
ROWS_AT_ONCE = 400_000

#: Trees that grow in one task, if they drew their rows from one table.
TREES_AT_ONCE = 3

#: Values that the search for splits sorts at a time, unless one feature of a piece has more.
VALUES_AT_ONCE = 500_000

PATH_TYPE = T.ArrayType(T.StructType([
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("right", T.BooleanType()), T.StructField("gain", T.DoubleType())]))

#: Arrays over the nodes of a piece, root first; ``feature`` is -1 at leaves, ``counts`` holds
#: ``n_classes`` numbers per node, ``gain`` the impurity that each split takes away.
PIECE_FIELDS = [
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
    T.StructField("gain", T.ArrayType(T.DoubleType())),
]


@dataclass(frozen=True)
class GrowthRule:
    """When and how nodes split.

    ``impurity`` is ``entropy`` or ``gini``.  With ``features_per_node``, each node looks at so many
    features drawn at random, and at all of them if none of those can split it.  Without
    ``max_depth`` a tree is as deep as it needs.  ``least_gain`` is a share of the node's weight.
    """

    n_classes: int = 2
    impurity: str = "entropy"
    min_split: int = 20
    min_bucket: int = 7
    max_depth: int | None = None
    features_per_node: int | None = None
    least_gain: float | None = 1e-12
    seed: int = 0


def impurity_mass(weights: np.ndarray, kind: str) -> np.ndarray:
    """Total weight times impurity, for class weights along the last axis."""
    # numpy adds up many short lines much faster this way than by sum(axis=-1)
    total = np.einsum("...k->...", weights)
    with np.errstate(divide="ignore", invalid="ignore"):
        if kind == "gini":
            return np.where(total > 0, total - np.einsum("...k,...k->...", weights, weights) / total, 0.0)
        share = np.where(weights > 0, weights / total[..., None], 1.0)
        return -(weights * np.log(share)).sum(axis=-1)


def _mass_column(weights: Sequence[Column], kind: str) -> Column:
    total = sum(weights[1:], weights[0])
    if kind == "gini":
        squares = sum((w * w for w in weights[1:]), weights[0] * weights[0])
        return F.when(total > 0, total - squares / total).otherwise(0.0)
    parts = [F.when(w > 0, -w * F.log(w / total)).otherwise(0.0) for w in weights]
    return sum(parts[1:], parts[0])


def may_split(counts: np.ndarray, weights: np.ndarray, price: float, depth: int, rule: GrowthRule) -> np.ndarray:
    """Which nodes, one per line of ``counts``, are worth a search.

    One whose risk is below ``price`` can't pay for a split.
    """
    held = counts * weights
    risk = held.sum(axis=-1) - held.max(axis=-1)
    return ((rule.max_depth is None or depth < rule.max_depth) & (counts.sum(axis=-1) >= rule.min_split)
            & (risk > 0) & (risk >= price * (1 - 1e-12)))


class PieceRows:
    """Rows ``x`` of classes ``y``, with each feature's values numbered in their order.

    Pieces can be grown from them one after another, after :meth:`draw` told how often each row counts.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, n_classes: int):
        values = [np.unique(column) for column in x.T]
        self.codes = np.empty((x.shape[1], len(x)), dtype=np.int32)
        for column, distinct, codes in zip(x.T, values, self.codes, strict=True):
            codes[:] = np.searchsorted(distinct, column)
        self.starts = np.cumsum([0, *map(len, values)])
        self.values = np.concatenate(values).astype(float)
        self.y, self.n_classes = y, n_classes
        self._list_rarer_values()

    def draw(self, times: np.ndarray) -> np.ndarray:
        """Let each row count ``times`` from now on; returns the rows that count at all."""
        self.times = times
        self.bits = max(1, int(times.sum()).bit_length())
        # rows of one class that count alike are of one kind
        kinds, self.kind = np.unique(times.astype(np.int64) * self.n_classes + self.y, return_inverse=True)
        amounts = np.zeros((len(kinds), self.n_classes), dtype=np.int64)
        amounts[np.arange(len(kinds)), kinds % self.n_classes] = kinds // self.n_classes
        self.amounts = self.pack(amounts)
        self.near_row, self.near_feature = self.rare_row, self.rare_feature
        rows = np.flatnonzero(times)
        self.narrow(rows)
        return rows

    def narrow(self, rows: np.ndarray) -> None:
        """Look for rarer values only among ``rows`` until the next draw."""
        self.n_near = len(rows)
        near = np.zeros(len(self.y), dtype=bool)
        near[rows] = True
        kept = near[self.near_row]
        self.near_row, self.near_feature = self.near_row[kept], self.near_feature[kept]

    def pack(self, counts: np.ndarray) -> list[np.ndarray]:
        """Lines of class counts as a few arrays that hold several classes in each number.

        No count exceeds the draw, so each class has its own bits.  Packed counts can be added up and
        subtracted like plain ones: what overflows on the way is gone from the difference.
        """
        each = 64 // self.bits
        counts = counts.astype(np.uint64)
        return [sum(counts[:, k] << np.uint64(self.bits * (k - first))
                    for k in range(first, min(first + each, self.n_classes)))
                for first in range(0, self.n_classes, each)]

    def unpack(self, packed: list[np.ndarray]) -> np.ndarray:
        """The lines of class counts that :meth:`pack` took."""
        each, mask = 64 // self.bits, np.uint64((1 << self.bits) - 1)
        counts = np.empty((len(packed[0]), self.n_classes), dtype=np.int64)
        for k in range(self.n_classes):
            counts[:, k] = (packed[k // each] >> np.uint64(self.bits * (k % each))) & mask
        return counts

    def _list_rarer_values(self) -> None:
        """For each feature of two values, list the rows that hold the rarer one: ``rare_row`` and ``rare_feature``.

        ``two`` marks these features, and ``rare_is_low`` those whose lower value is the rarer.
        """
        self.two = np.diff(self.starts) == 2
        self.rare_is_low = np.zeros(len(self.two), dtype=bool)
        rows = []
        for j in np.flatnonzero(self.two):
            upper = self.codes[j] == 1
            self.rare_is_low[j] = 2 * np.count_nonzero(upper) > len(upper)
            rows.append(np.flatnonzero(upper != self.rare_is_low[j]).astype(np.int32))
        self.rare_feature = np.repeat(np.flatnonzero(self.two).astype(np.int32), [len(r) for r in rows])
        self.rare_row = np.concatenate([np.empty(0, dtype=np.int32), *rows])

    def value(self, feature: np.ndarray, code: np.ndarray) -> np.ndarray:
        return self.values[self.starts[feature] + code]

    def count(self, rows: np.ndarray, node: np.ndarray, n_nodes: int) -> np.ndarray:
        """How much each of ``n_nodes`` nodes (line) holds of each class (column)."""
        return np.bincount(node * self.n_classes + self.y[rows], self.times[rows], n_nodes * self.n_classes) \
            .astype(np.int64).reshape(n_nodes, self.n_classes)


def best_splits(held: PieceRows, rows: np.ndarray, node: np.ndarray, total: np.ndarray, features: np.ndarray,
                weights: np.ndarray, rule: GrowthRule) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node the split of most gain: feature (-1 if none), last value left, first right, gain.

    ``node`` numbers the node of each of ``rows``; ``total`` has each node's class counts and
    ``features`` the features that it looks at, in ascending order.  Ties go to the first feature,
    then to the lowest value.  Values are given by number.
    """
    n, n_classes = total.shape
    best, feature = np.full(n, -np.inf), np.full(n, -1)
    low, high = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    whole, size = impurity_mass(total * weights, rule.impurity), total.sum(axis=1)
    least = max(1, rule.min_bucket)

    def judge(at: np.ndarray, of: np.ndarray, left: np.ndarray, codes) -> None:
        """Keep the best of some splits, ordered by node ``at``, feature ``of`` and value."""
        n_left = np.einsum("ik->i", left)
        able = np.flatnonzero((n_left >= least) & (size[at] - n_left >= least))
        if not len(able):
            return
        at, left = at[able], left[able]
        gain = whole[at] - impurity_mass(left * weights, rule.impurity) \
            - impurity_mass((total[at] - left) * weights, rule.impurity)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        most = np.maximum.reduceat(gain, starts)
        hits = np.flatnonzero(gain == np.repeat(most, np.diff(np.append(starts, len(at)))))
        hits = hits[np.append(True, at[hits[1:]] != at[hits[:-1]])]
        found, by = at[hits], of[able[hits]]
        better = (gain[hits] > best[found]) | ((gain[hits] == best[found]) & (by < feature[found]))
        hits, found = hits[better], found[better]
        best[found], feature[found] = gain[hits], by[better]
        low[found], high[found] = codes(able[hits])

    rare_at, rare_column, rare_row = _rare_values(held, rows, node, features)
    kind_bits = len(held.amounts[0]).bit_length()
    code_bits = int(np.diff(held.starts).max()).bit_length()
    mask = (1 << code_bits) - 1
    at_once = max(1, VALUES_AT_ONCE // max(1, len(rows)))
    for first in range(0, features.shape[1], at_once):
        columns = features[:, first:first + at_once]
        width = columns.shape[1]
        two = held.two[columns]
        # two values allow one split, and the rarer value's rows tell both sides
        here = (rare_column >= first) & (rare_column < first + width)
        place = rare_at[here] * width + rare_column[here] - first
        row = rare_row[here]
        rare = np.bincount(place * n_classes + held.y[row], held.times[row], n * width * n_classes) \
            .astype(np.int64).reshape(n, width, n_classes)[two]
        at, column = np.nonzero(two)
        of = columns[at, column]
        judge(at, of, np.where(held.rare_is_low[of][:, None], rare, total[at] - rare), lambda _: (0, 1))

        # the other features' values are sorted by node, feature and value; each carries its row's kind along
        at, column = np.nonzero(~two)
        if not len(at):
            continue
        of = columns[at, column]
        n_lists = np.bincount(at, minlength=n)
        times = n_lists[node]
        index = np.repeat(np.arange(len(rows)), times)
        lists = np.arange(len(index)) + np.repeat((n_lists.cumsum() - n_lists)[node] - times.cumsum() + times, times)
        keys = (lists << code_bits) | held.codes[of[lists], rows[index]]
        keys = (keys << kind_bits) | held.kind[rows][index]
        keys.sort()
        place = keys >> kind_bits
        kinds = keys & ((1 << kind_bits) - 1)
        last = np.flatnonzero(place[1:] != place[:-1])
        part = place[last] >> code_bits
        inside = part == place[last + 1] >> code_bits
        last, part = last[inside], part[inside]
        left = held.unpack([amount[kinds].cumsum()[last] - (listed.cumsum() - listed)[part]
                            for amount, listed in zip(held.amounts, held.pack(total[at]), strict=True)])
        judge(at[part], of[part], left, lambda i: (place[last[i]] & mask, place[last[i] + 1] & mask))
    if rule.least_gain is not None:
        feature[~(best > rule.least_gain * (total * weights).sum(axis=1))] = -1
    return feature, low, high, best


def _rare_values(held: PieceRows, rows: np.ndarray, node: np.ndarray,
                 features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node, column of ``features`` and row of each rarer value that a node looks at."""
    node_of = np.full(len(held.y), -1, dtype=np.int32)
    node_of[rows] = node
    at = node_of[held.near_row]
    kept = np.flatnonzero(at >= 0)
    column_of = np.full((len(features), len(held.two)), -1, dtype=np.int16)
    np.put_along_axis(column_of, features, np.arange(features.shape[1], dtype=np.int16)[None, :], axis=1)
    at = at[kept]
    column = column_of[at, held.near_feature[kept]]
    looked = np.flatnonzero(column >= 0)
    return at[looked].astype(np.int64), column[looked].astype(np.int64), held.near_row[kept[looked]]


def grow_piece(x: np.ndarray, y: np.ndarray, times: np.ndarray, weights: np.ndarray, price: float,
               depth: int, rule: GrowthRule, draws: np.random.Generator) -> dict[str, np.ndarray]:
    """Split rows ``x`` of classes ``y``, each counting ``times``, down to the leaves.

    All nodes of a level are split together.  Returns :data:`PIECE_FIELDS` as arrays, level by level.
    """
    return grow_from(PieceRows(x, y, rule.n_classes), times, weights, price, depth, rule, draws)


def grow_from(held: PieceRows, times: np.ndarray, weights: np.ndarray, price: float, depth: int, rule: GrowthRule,
              draws: np.random.Generator) -> dict[str, np.ndarray]:
    """:func:`grow_piece` for rows whose values are numbered already."""
    n_features = len(held.codes)
    everything = np.arange(n_features)
    rows = held.draw(times)
    node = np.zeros(len(rows), dtype=np.int64)
    counts = held.count(rows, node, 1)
    levels, made = [], 1
    while len(counts):
        n = len(counts)
        level = {"feature": np.full(n, -1), "threshold": np.full(n, np.nan), "left": np.full(n, -1),
                 "right": np.full(n, -1), "counts": counts, "gain": np.zeros(n)}
        levels.append(level)
        tried = np.flatnonzero(may_split(counts, weights, price, depth, rule))
        rows, node = _rows_of(tried, rows, node, n)
        if 5 * len(rows) < 4 * held.n_near:
            held.narrow(rows)
        total = counts[tried]
        some = np.broadcast_to(everything, (len(tried), n_features))
        if rule.features_per_node is not None and rule.features_per_node < n_features:
            some = np.sort(draws.random(some.shape).argpartition(rule.features_per_node, axis=1)
                           [:, :rule.features_per_node], axis=1)
        feature, low, high, gain = best_splits(held, rows, node, total, some, weights, rule)
        stuck = np.flatnonzero(feature < 0)
        if len(stuck) and some.shape[1] < n_features:
            again = best_splits(held, *_rows_of(stuck, rows, node, len(tried)), total[stuck],
                                np.broadcast_to(everything, (len(stuck), n_features)), weights, rule)
            for old, new in zip((feature, low, high, gain), again, strict=True):
                old[stuck] = new
        split = np.flatnonzero(feature >= 0)
        rows, node = _rows_of(split, rows, node, len(tried))
        feature, low, high, parents = feature[split], low[split], high[split], tried[split]
        lower, upper = held.value(feature, low), held.value(feature, high)
        middle = (lower + upper) / 2
        level["feature"][parents], level["gain"][parents] = feature, gain[split]
        # between neighbouring floats there is no middle
        level["threshold"][parents] = np.where(middle < upper, middle, lower)
        level["left"][parents] = made + 2 * np.arange(len(split))
        level["right"][parents] = level["left"][parents] + 1
        node = 2 * node + (held.codes[feature[node], rows] > low[node])
        counts = held.count(rows, node, 2 * len(split))
        made += len(counts)
        depth += 1
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}


def _rows_of(nodes: np.ndarray, rows: np.ndarray, node: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that lie in ``nodes`` of ``n``, and the place in ``nodes`` of each one's node."""
    number = np.full(n, -1)
    number[nodes] = np.arange(len(nodes))
    number = number[node]
    kept = number >= 0
    return rows[kept], number[kept]


def _seed_of(rule: GrowthRule, key: Sequence, node: int) -> list[int]:
    return [rule.seed, zlib.crc32(repr(tuple(key)).encode()), node]


def grow(rows: DataFrame, by: Sequence[str], rule: GrowthRule) -> DataFrame:
    """The pieces of one tree per ``by`` group.

    ``rows`` has, besides ``by``, ``_x`` (array of numbers without nulls), ``_y`` (class from 0), ``_n``
    (how often the row counts), ``_w`` (array<double>, the weight of each class in the group) and
    ``_price`` (see :func:`may_split`).  Returns ``by``, ``path`` and :data:`PIECE_FIELDS`.
    """
    spark = rows.sparkSession
    ship_package(spark)
    by = list(by)
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    # at most one group for every ROWS_AT_ONCE rows of the table
    large = sizes.where(F.col("_rows") > ROWS_AT_ONCE).select(*by).collect()
    start = rows.withColumn("_node", F.lit(0).cast("long")).withColumn("_depth", F.lit(0))
    if not large:
        return _finish(start, by, rule).withColumn("path", F.array().cast(PATH_TYPE)).drop("_node")
    large_groups = F.broadcast(spark.createDataFrame(large, rows.select(*by).schema))
    store = new_store(spark)
    nodes = _split_large_nodes(join_on_keys(start, large_groups, by, "left_semi"), by, rule, store)
    small = join_on_keys(start, large_groups, by, "left_anti")
    handed_on = spark.read.schema(start.schema).parquet(table_path(store, "*"))
    grown = _finish(small.unionByName(handed_on), by, rule)
    schema = T.StructType([*rows.select(*by).schema.fields, T.StructField("_node", T.LongType()),
                           T.StructField("path", PATH_TYPE)])
    paths = F.broadcast(spark.createDataFrame(nodes, schema))
    return join_on_keys(grown, paths, [*by, "_node"], "left") \
        .withColumn("path", F.coalesce("path", F.array().cast(PATH_TYPE))).drop("_node")


def _piece_table(piece: dict[str, np.ndarray]) -> pa.Table:
    """A grown piece as one row of :data:`PIECE_FIELDS`."""
    kinds = {"integer": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    # a leaf has no threshold
    lists = [pa.array(piece[f.name].ravel(), type=kinds[f.dataType.elementType.typeName()],
                      mask=piece["feature"] < 0 if f.name == "threshold" else None) for f in PIECE_FIELDS]
    return pa.table({f.name: pa.ListArray.from_arrays(pa.array([0, len(values)], type=pa.int32()), values)
                     for f, values in zip(PIECE_FIELDS, lists, strict=True)})


def grow_from_draws(drawn: DataFrame, n_trees: int, rule: GrowthRule) -> DataFrame:
    """What :func:`grow` returns for trees that drew their rows from one table, by ``tree_id``.

    ``drawn`` has ``_x``, ``_y``, ``in_trees`` and ``times``: the trees that drew a row, and how often.  No
    tree may have more than :data:`ROWS_AT_ONCE` rows.  A few trees grow in one task, which gets
    each of their rows once, in blocks.
    """
    ship_package(drawn.sparkSession)
    kind = drawn.schema["_x"].dataType
    block = T.StructType([T.StructField("_task", T.IntegerType()), T.StructField("x", kind)] + [
        T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("y", "row", "tree", "times")])
    schema = T.StructType([T.StructField("tree_id", T.IntegerType()), *PIECE_FIELDS])
    number = {"integer": pa.int32(), "double": pa.float64()}.get(kind.elementType.typeName())
    listed = lambda values, of=pa.int32(): pa.ListArray.from_arrays(
        pa.array([0, len(values)], type=pa.int32()), pa.array(values, type=of))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["_x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            y, trees = batch["_y"].to_numpy(), batch["in_trees"].flatten().to_numpy()
            times = batch["times"].flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), batch["in_trees"].value_lengths().to_numpy())
            order = np.argsort(trees // TREES_AT_ONCE, kind="stable")
            tasks, starts = np.unique(trees[order] // TREES_AT_ONCE, return_index=True)
            for task, some in zip(tasks.tolist(), np.split(order, starts[1:]), strict=True):
                used, at = np.unique(row[some], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task], type=pa.int32()), listed(x[used].T.ravel(), number), listed(y[used]), listed(at),
                     listed(trees[some]), listed(times[some])], names=block.names)

    def grow_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = {}
        for batch in batches:
            for i, task in enumerate(batch["_task"].to_pylist()):
                held.setdefault(task, []).append({c: batch[c][i].values.to_numpy() for c in block.names[1:]})
        for blocks in held.values():
            y, tree, times = (np.concatenate([b[c] for b in blocks]) for c in ("y", "tree", "times"))
            before = np.cumsum([0, *[len(b["y"]) for b in blocks]])
            row = np.concatenate([b["row"] + n for b, n in zip(blocks, before, strict=False)])
            x = np.concatenate([b["x"].reshape(-1, len(b["y"])) for b in blocks], axis=1)
            rows = PieceRows(x.T, y, rule.n_classes)
            for k in np.unique(tree).tolist():
                drew = np.zeros(len(y), dtype=np.int64)
                drew[row[tree == k]] = times[tree == k]
                piece = grow_from(rows, drew, np.ones(rule.n_classes), 0.0, 0, rule,
                                  np.random.default_rng(_seed_of(rule, [k], 0)))
                grown = _piece_table(piece).add_column(0, "tree_id", pa.array([k], type=pa.int32()))
                yield from grown.to_batches()

    # stored draws may lie in a few large files
    spread = drawn.select("_x", "_y", "in_trees", "times") \
        .repartition(drawn.sparkSession.sparkContext.defaultParallelism)
    blocks = spread.mapInArrow(deal, block)
    return blocks.repartitionById(-(-n_trees // TREES_AT_ONCE), F.col("_task")).mapInArrow(grow_some, schema) \
        .withColumn("path", F.array().cast(PATH_TYPE))


def _finish(rows: DataFrame, by: list[str], rule: GrowthRule) -> DataFrame:
    """Grow every node of ``rows`` to its leaves, each in one task."""
    keys = [*by, "_node"]
    schema = T.StructType([rows.schema[k] for k in keys] + PIECE_FIELDS)

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        column = lambda name: table[name].combine_chunks()
        n = table.num_rows
        piece = grow_piece(column("_x").flatten().to_numpy().reshape(n, -1), column("_y").to_numpy(),
                           column("_n").to_numpy(), np.array(table["_w"][0].as_py()), table["_price"][0].as_py(),
                           table["_depth"][0].as_py(), rule,
                           np.random.default_rng(_seed_of(rule, [k.as_py() for k in key[:-1]], key[-1].as_py())))
        grown = _piece_table(piece)
        for i, name in enumerate(keys):
            grown = grown.add_column(i, name, pa.array([key[i].as_py()], type=table.schema.field(name).type))
        return grown

    # an explicit number of tasks: adaptive execution would merge small groups that take long
    return rows.repartition(_n_tasks(rows.sparkSession), *keys).groupBy(*keys).applyInArrow(finish, schema)


def _n_tasks(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _split_large_nodes(work: DataFrame, by: list[str], rule: GrowthRule, store: str) -> list[list]:
    """Split nodes until all are small; write the rows of small ones to ``store``.

    Returns group, number and path of the nodes written.
    """
    spark = work.sparkSession
    width = len(by)
    classes = range(rule.n_classes)
    counted = [F.sum(F.when(F.col("_y") == k, F.col("_n")).otherwise(0)).alias(f"_c{k}") for k in classes]
    blank = [0.0 if isinstance(work.schema["_x"].dataType.elementType, T.FractionalType) else 0]
    paths: dict[tuple, list] = {}
    written, numbers, depth, previous = [], 0, 0, None
    # rows may come placed by group, and then one task would go through all of a group's at every level
    work = work.repartition(_n_tasks(spark)).persist(StorageLevel.MEMORY_AND_DISK)
    while True:
        stats = work.groupBy(*by, "_node").agg(F.count(F.lit(1)).alias("_rows"), F.first("_w").alias("_w"),
                                               F.first("_price").alias("_price"), *counted).collect()
        if previous is not None:
            previous.unpersist()
        large = {}
        for r in stats:
            counts = np.array([r[f"_c{k}"] for k in classes])
            if r["_rows"] > ROWS_AT_ONCE and may_split(counts, np.array(r["_w"]), r["_price"], depth, rule):
                large[tuple(r[:width + 1])] = (counts.tolist(), r["_w"])
        splits = _best_splits(work, by, large, rule) if large else {}
        key_fields = work.select(*by, "_node").schema.fields
        rows_of = {tuple(r[:width + 1]): r["_rows"] for r in stats}
        rest = {key for key in rows_of if key not in splits}
        small = [key for key in rest if rows_of[key] <= ROWS_AT_ONCE]
        if small:
            handed_on = F.broadcast(spark.createDataFrame(small, T.StructType(key_fields)))
            join_on_keys(work, handed_on, [*by, "_node"], "left_semi").select(*work.columns) \
                .write.parquet(table_path(store, f"level-{depth}"))
        # a large node that stays a leaf goes on as one row per class
        leaves = [{**dict(zip([*by, "_node"], r[:width + 1], strict=True)), "_x": blank, "_y": k, "_n": r[f"_c{k}"],
                   "_w": r["_w"], "_price": r["_price"], "_depth": depth}
                  for r in stats if tuple(r[:width + 1]) in rest and r["_rows"] > ROWS_AT_ONCE for k in classes]
        if leaves:
            spark.createDataFrame([[leaf[c] for c in work.columns] for leaf in leaves], work.schema) \
                .write.parquet(table_path(store, f"leaves-{depth}"))
        written += [[*key, paths.get(key, [])] for key in rest]
        if not splits:
            work.unpersist()
            return written
        children = []
        for key, (feature, threshold, gain) in splits.items():
            children.append([*key, feature, threshold, numbers + 1])
            for right in (False, True):
                numbers += 1
                paths[(*key[:width], numbers)] = [*paths.get(key, []), (feature, threshold, right, gain)]
        schema = T.StructType([*key_fields, T.StructField("_f", T.IntegerType()),
                               T.StructField("_t", T.DoubleType()), T.StructField("_child", T.LongType())])
        routed = join_on_keys(work, F.broadcast(spark.createDataFrame(children, schema)), [*by, "_node"])
        right = (F.get("_x", "_f") > F.col("_t")).cast("long")
        depth += 1
        moved = routed.withColumn("_node", F.col("_child") + right).withColumn("_depth", F.lit(depth)) \
            .select(*work.columns)
        previous, work = work, moved.checkpoint(eager=True) if depth % 4 == 0 \
            else moved.persist(StorageLevel.MEMORY_AND_DISK)


def _best_splits(work: DataFrame, by: list[str], nodes: dict, rule: GrowthRule) -> dict:
    """``(feature, threshold, gain)`` of the nodes that can be split, each over all of its rows."""
    n_features = len(work.select("_x").first()[0])
    drawn = {}
    for key in nodes:
        draws = np.random.default_rng([*_seed_of(rule, key[:-1], key[-1]), 1])
        drawn[key] = sorted(draws.permutation(n_features)[:rule.features_per_node].tolist())
    found = _search(work, by, nodes, drawn, rule)
    left = {key: nodes[key] for key in nodes if key not in found and len(drawn[key]) < n_features}
    if left:
        found |= _search(work, by, left, dict.fromkeys(left, list(range(n_features))), rule)
    return found


def _search(work: DataFrame, by: list[str], nodes: dict, features: dict, rule: GrowthRule) -> dict:
    spark = work.sparkSession
    classes = range(rule.n_classes)
    keys = [*by, "_node"]
    schema = T.StructType([*work.select(*keys).schema.fields,
                           T.StructField("_features", T.ArrayType(T.IntegerType())),
                           T.StructField("_all", T.ArrayType(T.LongType())),
                           T.StructField("_cw", T.ArrayType(T.DoubleType()))])
    table = F.broadcast(spark.createDataFrame([[*key, features[key], *nodes[key]] for key in nodes], schema))
    active = join_on_keys(work.select(*keys, "_y", "_n", "_x"), table.select(*keys, "_features"), keys)
    values = active.select(*keys, "_y", "_n", F.explode(F.transform(
        "_features", lambda f: F.struct(f.alias("f"), F.get("_x", f).cast("double").alias("v")))).alias("_at"))
    seen = values.groupBy(*keys, F.col("_at.f").alias("_f"), F.col("_at.v").alias("_v")).agg(
        *[F.sum(F.when(F.col("_y") == k, F.col("_n")).otherwise(0)).alias(f"_c{k}") for k in classes])
    left = [f"_l{k}" for k in classes]
    running = running_total_within(seen, [*keys, "_f"], ["_v"], [f"_c{k}" for k in classes], left).checkpoint()
    weighed = join_on_keys(running, table.drop("_features"), keys)
    weight = [F.get("_cw", F.lit(k)) for k in classes]
    whole = [F.get("_all", F.lit(k)) for k in classes]
    n_left = sum((F.col(c) for c in left[1:]), F.col(left[0]))
    n_all = sum(whole[1:], whole[0])
    mass = lambda counts: _mass_column([c * w for c, w in zip(counts, weight, strict=True)], rule.impurity)
    gain = mass(whole) - mass([F.col(c) for c in left]) \
        - mass([a - F.col(c) for a, c in zip(whole, left, strict=True)])
    able = (n_left >= max(1, rule.min_bucket)) & (n_all - n_left >= max(1, rule.min_bucket))
    judged = weighed.where(able).withColumn("_gain", gain)
    if rule.least_gain is not None:
        total = sum((a * w for a, w in zip(whole[1:], weight[1:], strict=True)), whole[0] * weight[0])
        judged = judged.where(F.col("_gain") > rule.least_gain * total)
    best = judged.groupBy(*keys).agg(F.max(F.struct("_gain", -F.col("_f"), -F.col("_v"))).alias("_b")) \
        .select(*keys, F.col("_b._gain").alias("_gain"), (-F.col("_b.col2")).alias("_bf"),
                (-F.col("_b.col3")).alias("_bv")).collect()
    if not best:
        return {}
    schema = T.StructType([*work.select(*keys).schema.fields, T.StructField("_gain", T.DoubleType()),
                           T.StructField("_bf", T.IntegerType()), T.StructField("_bv", T.DoubleType())])
    chosen = F.broadcast(spark.createDataFrame(best, schema))
    following = join_on_keys(running.select(*keys, "_f", "_v"), chosen, keys) \
        .where((F.col("_f") == F.col("_bf")) & (F.col("_v") > F.col("_bv"))) \
        .groupBy(*keys).agg(F.first("_gain"), F.first("_bf"), F.first("_bv"), F.min("_v")).collect()
    n = len(keys)
    return {tuple(r[:n]): (r[n + 1], (r[n + 2] + r[n + 3]) / 2, r[n]) for r in following}
