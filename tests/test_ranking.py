"""Row numbering, random orders and exact splits under any partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablefit.operators.ranking import (class_weights, random_numbering, row_number_within,
                                        running_total_within, stratified_split)


def _split_table(spark, rows, parts):
    df = spark.createDataFrame(rows, "id long, c int").repartition(parts)
    return {r.id: (r.class_rank, r.class_size, r.split)
            for r in stratified_split(df, "id", "c", seed=3).collect()}


def test_stratified_split_is_exact_and_partition_free(spark):
    # classes of 1, 4, 5 and 6 rows, plus a large one and a null class
    sizes = {1: 1, 2: 4, 3: 5, 4: 6, 5: 997, None: 3}
    rows, i = [], 0
    for c, n in sizes.items():
        for _ in range(n):
            rows.append((i, c))
            i += 1
    a = _split_table(spark, rows, 1)
    b = _split_table(spark, rows, 7)
    assert a == b
    for c, n in sizes.items():
        ids = [r[0] for r in rows if r[1] == c]
        ranks = sorted(a[k][0] for k in ids)
        assert ranks == list(range(1, n + 1))
        train = sum(1 for k in ids if a[k][2] == "train")
        assert train == (4 * n) // 5
    assert a[0][2] == "test"


def test_random_numbering_is_a_permutation_and_written_copy_agrees(spark, scratch):
    df = spark.range(0, 3000).withColumnRenamed("id", "k").repartition(6)
    numbered = random_numbering(df, "k", seed=9)
    path = os.path.join(scratch, "numbered")
    numbered.write.parquet(path)
    got = spark.read.parquet(path)
    assert sorted(r.instance_num for r in got.collect()) == list(range(1, 3001))
    again = {r.k: r.instance_num for r in random_numbering(df.repartition(2), "k", 9).collect()}
    assert again == {r.k: r.instance_num for r in got.collect()}


def test_row_number_and_running_total_match_windows(spark):
    df = spark.createDataFrame([(g, v, w) for g in ("x", "y", None) for v, w in
                                [(3, 1), (1, 2), (2, 5), (9, 1)]], "g string, v int, w long")
    rn = {(r.g, r.v): r.rn for r in row_number_within(df, ["g"], ["v"], "rn").collect()}
    assert rn[("x", 1)] == 1 and rn[("x", 9)] == 4 and rn[(None, 2)] == 2
    rt = {(r.g, r.v): r.cum for r in running_total_within(df, ["g"], ["v"], "w", "cum").collect()}
    assert rt[("y", 1)] == 2 and rt[("y", 2)] == 7 and rt[("y", 3)] == 8 and rt[(None, 9)] == 9


def test_class_weights_balance_each_group(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "a", 0), (3, "a", 1), (4, "b", 1)],
                               "id int, g string, y int")
    out = class_weights(df, ["g"], "y").groupBy("g", "y").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 0.5) < 1e-12 for r in out)
