"""Delimited text files: typed loads with a null token, with or without a header.

Typed loads run in ``FAILFAST`` mode, so one malformed value fails the
whole load instead of silently becoming null; only the declared null token
becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_typed(spark: SparkSession, path: str, schema: T.StructType, *, header: bool = False,
               null_token: str | None = None, sep: str = ",") -> DataFrame:
    """A delimited file read with a declared schema; malformed rows fail the load."""
    reader = spark.read.schema(schema).option("header", header).option("sep", sep) \
        .option("mode", "FAILFAST")
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    return reader.csv(path)


def read_named(spark: SparkSession, path: str, names: Sequence[str], *,
               null_token: str | None = None, sep: str = ",") -> DataFrame:
    """A headerless file with inferred types, its columns named in file order."""
    reader = spark.read.option("header", False).option("inferSchema", True).option("sep", sep)
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    df = reader.csv(path)
    if len(df.columns) != len(names):
        raise ValueError(f"{path} has {len(df.columns)} columns, {len(names)} names given")
    return df.toDF(*names)


def write_delimited(df: DataFrame, path: str, *, header: bool = False,
                    null_token: str | None = None, sep: str = ",") -> None:
    """Write ``df`` as delimited text, nulls as ``null_token``."""
    writer = df.write.mode("overwrite").option("header", header).option("sep", sep)
    if null_token is not None:
        writer = writer.option("nullValue", null_token)
    writer.csv(path)
