"""Delimited loads, catalog helpers and the all-terms design."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.linear import all_terms
from tablefit.sources.delimited import read_named, read_typed, write_delimited
from tablefit.sources.storage import integer_series, list_tables, save_as_table


def test_typed_load_with_null_token_and_failfast(spark, scratch):
    src = spark.createDataFrame([(1, 2.5, "a"), (None, None, "b")], "i int, x double, s string")
    path = os.path.join(scratch, "rows")
    write_delimited(src, path, null_token="?")
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("x", T.DoubleType()),
                           T.StructField("s", T.StringType())])
    back = sorted(read_typed(spark, path, schema, null_token="?").collect(), key=lambda r: r.s)
    assert [tuple(r) for r in back] == [(1, 2.5, "a"), (None, None, "b")]
    bad = os.path.join(scratch, "bad")
    # made-up malformed row for the test
    spark.createDataFrame([("x1", "2.0", "c")], "i string, x string, s string") \
        .write.option("header", False).csv(bad)
    with pytest.raises(Exception):
        read_typed(spark, bad, schema, null_token="?").collect()


def test_headerless_names_and_series(spark, scratch):
    src = spark.createDataFrame([(1, "M", 0.5)], "a int, b string, c double")
    path = os.path.join(scratch, "named")
    write_delimited(src, path)
    df = read_named(spark, path, ["rings", "sex", "length"])
    assert df.columns == ["rings", "sex", "length"] and df.first().sex == "M"
    assert [r.id for r in integer_series(spark, 0, 3).collect()] == [0, 1, 2, 3]


def test_catalog_table_round_trip(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tablefit_tests LOCATION '{scratch}/db'")
    name = "tablefit_tests.bucketed"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df = spark.range(10).withColumn("k", F.col("id") % 3)
    save_as_table(df, name, placed_by="k", buckets=4)
    assert "bucketed" in list_tables(spark, "tablefit_tests")
    assert spark.table(name).count() == 10
    with pytest.raises(Exception):
        save_as_table(df, name)
    spark.sql(f"DROP TABLE {name}")


def test_all_terms_design(spark):
    df = spark.createDataFrame([(1.0, 2, "x", 3)], "y double, a int, s string, id int")
    d = all_terms(df, "y", exclude=["id"])
    assert d.terms == (("num", "a"), ("factor", "s"))


def test_placed_write_splits_a_hot_key(spark, scratch):
    from tablefit.sources.storage import write_placed_by

    rows = [(i, "hot" if i % 3 else "cold") for i in range(3000)] + [(5000, None), (5001, "")]
    df = spark.createDataFrame(rows, "id long, k string")
    path = os.path.join(scratch, "placed")
    write_placed_by(df, path, "k", rows_per_task=500, salt_of=F.col("id"))
    hot_files = [f for f in os.listdir(os.path.join(path, "place=hot")) if f.endswith(".parquet")]
    cold_files = [f for f in os.listdir(os.path.join(path, "place=cold")) if f.endswith(".parquet")]
    assert len(hot_files) > len(cold_files) >= 1
    back = spark.read.parquet(path)
    assert back.count() == len(rows) and back.select("id").distinct().count() == len(rows)
    assert back.filter(F.col("k").isNull()).count() == back.filter("k = ''").count() == 1


def test_copies_are_dropped_where_rows_are_placed(spark):
    from tablefit.sources.storage import salted_placement

    rows = [(i % 900, "a" if i % 900 < 800 else None) for i in range(1000)]
    placed = salted_placement(spark.createDataFrame(rows, "id int, k string"), "k", 200, F.col("id"), drop_copies=True)
    # one shuffle counts the rows of each key, the other moves the rows
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, placed.collect())) == sorted(set(rows))


def test_clean_load_stages_no_purchases(spark, sf001, scratch, monkeypatch):
    from tablefit.plans.auction import auction_clean_load

    def no_staging(*args, **kwargs):
        raise AssertionError("whole purchases were written besides the tables")

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", no_staging)
    assert auction_clean_load(spark, sf001, store=scratch).count() > 0
