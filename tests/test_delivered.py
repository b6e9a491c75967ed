"""Text loads: nulls and empty texts, quoted line breaks, bad records, and inferred types."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tablefit.sources.delivered import load_typed, load_untyped, read_latest

SCHEMA = T.StructType().add("id", T.IntegerType()).add("name", T.StringType()).add("price", T.DoubleType()) \
    .add("day", T.TimestampNTZType())
HEADER = "id,name,price,day\n"


def deliver(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_texts_stay_as_delivered(spark, scratch):
    folder = deliver(os.path.join(scratch, "in"), empty=HEADER, a=HEADER + '1,"say ""hi"", now\nor never",2.5,2010-01-02 '
                     '00:00:00.000000\n2,,,\n', b=HEADER + '3,"",1.0,\n4, NULL ,-3,\n4, NULL ,-3,\n5,back\\slash,7,\n')
    table = os.path.join(scratch, "out")
    rows = load_typed(spark, folder, SCHEMA, table, "id").collect()
    assert sorted((r["id"], r["name"], r["price"]) for r in rows) == [
        (1, 'say "hi", now\nor never', 2.5), (2, None, None), (3, "", 1.0), (4, " NULL ", -3.0), (4, " NULL ", -3.0),
        (5, "back\\slash", 7.0)]
    # made-up malformed records
    for at, bad in enumerate(("x,a,1,\n", "1,a\n", "1,a,1,,9\n", "99999999999,a,1,\n", "1,a,one,\n")):
        folder = deliver(os.path.join(scratch, f"bad{at}"), good=HEADER + "9,z,1,\n", bad=HEADER + bad)
        with pytest.raises(Exception):
            load_typed(spark, folder, SCHEMA, table, "id")
        assert read_latest(spark, table).count() == 6
    folder = deliver(os.path.join(scratch, "names"), a="id,nom,price,day\n1,a,1,\n")
    with pytest.raises(Exception):
        load_typed(spark, folder, SCHEMA, table, "id")
    folder = deliver(os.path.join(scratch, "next"), a=HEADER + "7,new,1,\n")
    assert [r["id"] for r in load_typed(spark, folder, SCHEMA, table, "id").collect()] == [7]


def test_types_come_from_all_values(spark, scratch):
    folder = deliver(os.path.join(scratch, "raw"), a='1,2.5,?,a,9223372036854775807,?\n-2,3,?,"",1,1\n',
                     b="?,-0.5,?, ?,9223372036854775808,x\n")
    table = os.path.join(scratch, "typed")
    found = load_untyped(spark, folder, list("abcdef"), table).collect()
    assert [(r["column_name"], r["position"], r["inferred_type"], r["n_rows"], r["n_missing"]) for r in found] == [
        ("a", 1, "BIGINT", 3, 1), ("b", 2, "DOUBLE", 3, 0), ("c", 3, "STRING", 3, 3), ("d", 4, "STRING", 3, 0),
        ("e", 5, "DOUBLE", 3, 0), ("f", 6, "STRING", 3, 1)]
    assert {r["a"] for r in read_latest(spark, table).collect()} == {1, -2, None}
