"""Partitioning helpers for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A scan of a single large file can arrive as one partition, which would
    run an iterative fit or a fan-out in one task.  Tables that fill a partition
    per core by the planner's estimate of their size are returned unchanged;
    no job runs to find out.
    """
    spark = df.sparkSession
    n = min_partitions or spark.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    full = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return df.repartition(n) if size < n * full else df
