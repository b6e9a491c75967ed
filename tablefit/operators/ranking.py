"""Dense row numbering, random orders and exact splits, without one-task windows.

``row_number() OVER (ORDER BY ...)`` with no partition moves the whole table
into one task, and ``PARTITION BY class`` does the same for a class holding a
third of the rows.  Here rows are range-partitioned on (group, order key),
sorted within each Spark partition, and numbered by position; a small table
of per-partition counts supplies each group's offset.  Every step is a
distributed shuffle or a small aggregate.  The numbered rows are frozen
with a reliable checkpoint before they are used twice, and a total order
(the caller includes a unique key) makes reruns give the same numbering.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.functions.draws import uniform_draw

#: Files numbered in one pass are broadcast when there are at most this many.
MAX_BROADCAST_FILES = 100_000


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other; the keys appear once.

    The right side's keys are renamed first, so joining a table to an
    aggregate of itself is unambiguous.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & left[k].eqNullSafe(renamed[f"_rk{i}"])
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def number_in_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = 1..n following input order: files by name, rows by position.

    ``df`` must be a direct file scan (it reads ``_metadata``).  Only one row
    per file crosses the network; the offsets table is broadcast after
    checking the number of input files.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
    counts = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                            .alias("_offset"))
    if len(df.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    numbered = meta.join(offsets, "_file")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("long")) \
        .drop("_file", "_row", "_offset")


def row_number_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                      name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``partition_by`` group.

    ``order_by`` must give a total order (end it with a unique key).  The
    result is the same as ``row_number()`` over that window, but no group is
    ever sorted in a single task.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_cols = list(partition_by)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keyed = df.select("*", *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    sort_keys = [F.col(c).asc_nulls_first() for c in part_cols] + \
                [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order_cols))]
    ranged = keyed.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    # positions are frozen in a reliable checkpoint: both uses below, and any
    # recomputation after a lost executor, must see the same numbering
    tagged = ranged.withColumn("_pos", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright(F.col("_pos"), 33)).checkpoint(eager=True)
    stats = tagged.groupBy("_part", *part_cols).agg(F.min("_pos").alias("_first"),
                                                     F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*part_cols).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    joined = join_on_keys(tagged, stats, ["_part", *part_cols])
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long").alias(name))


def random_numbering(df: DataFrame, key: str, seed: int, name: str = "instance_num") -> DataFrame:
    """Number all rows 1..n in a random order fixed by ``seed`` and ``key``."""
    return row_number_within(df, [], [uniform_draw(seed, key), F.col(key)], name)


def stratified_split(df: DataFrame, key: str, strata: str, seed: int,
                     train_fraction: float = 0.8) -> DataFrame:
    """Exact stratified train/test split.

    Within each stratum rows are ranked 1..class_size in a random order fixed
    by ``seed`` and ``key``; a row is train when class_rank / class_size is at
    most ``train_fraction``, compared exactly in integers, so each stratum has
    exactly floor(fraction * size) train rows and a one-row stratum is test.
    """
    frac = Fraction(str(train_fraction)).limit_denominator(10**9)
    ranked = row_number_within(df, [strata], [uniform_draw(seed, key), F.col(key)], "class_rank")
    sizes = df.groupBy(strata).agg(F.count(F.lit(1)).alias("class_size"))
    joined = join_on_keys(ranked, sizes, [strata])
    is_train = F.col("class_rank") * F.lit(frac.denominator) <= \
        F.col("class_size") * F.lit(frac.numerator)
    return joined.select(*ranked.columns, "class_size") \
        .withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


def bernoulli_split(df: DataFrame, key: str, seed: int, fraction: float = 0.2,
                    draw: str = "u") -> DataFrame:
    """One stored uniform draw per row; train when the draw is below ``fraction``."""
    return (df.withColumn(draw, uniform_draw(seed, key))
            .withColumn("split", F.when(F.col(draw) < F.lit(fraction), F.lit("train"))
                        .otherwise(F.lit("test"))))


def class_weights(df: DataFrame, group: Sequence[str], label: str,
                  class_total: float = 0.5) -> DataFrame:
    """Add ``weight`` = class_total / rows of the row's (group, label).

    With two classes and ``class_total`` 0.5 both classes of a group weigh the
    same in total.  Counts come from one aggregate joined back on the keys.
    """
    keys = [*group, label]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_class_rows"))
    joined = join_on_keys(df, counts, keys)
    return joined.select(*df.columns,
                         (F.lit(class_total) / F.col("_class_rows")).alias("weight"))


def running_total_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                         weight: str | Sequence[str], name: str | Sequence[str],
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over rows up to and including this one,
    within its ``partition_by`` group in ``order_by`` order (a total order).

    Several weights may be summed at once (pass lists).  Rows are
    range-partitioned on the keys, summed locally per Spark partition, and
    shifted by the totals of earlier partitions, so a group that spans many
    partitions is never handled by a single task.
    """
    weights = [weight] if isinstance(weight, str) else list(weight)
    names = [name] if isinstance(name, str) else list(name)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_by, *order_by]
    tagged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys]) \
        .withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part", *partition_by).orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*partition_by).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    for i, w in enumerate(weights):
        tagged = tagged.withColumn(f"_local{i}", F.sum(w).over(local))
    # frozen once, so the local sums and the partition totals agree
    tagged = tagged.checkpoint(eager=True)
    totals = tagged.groupBy("_part", *partition_by).agg(
        *[F.sum(w).alias(f"_total{i}") for i, w in enumerate(weights)])
    for i in range(len(weights)):
        totals = totals.withColumn(f"_before{i}",
                                   F.coalesce(F.sum(f"_total{i}").over(earlier), F.lit(0)))
    joined = join_on_keys(tagged, totals, ["_part", *partition_by])
    return joined.select(*df.columns, *[(F.col(f"_before{i}") + F.col(f"_local{i}")).alias(nm)
                                        for i, nm in enumerate(names)])
