"""Descriptive statistics for every column of a table.

The table is unpivoted to ``(column_name, value)`` pairs, so one grouped
aggregation with map-side merging computes counts, missing values, mean,
sample variance and extremes for all columns at once.  The exact profile
then counts rows per distinct value and finds quartiles from running counts
(linear interpolation at 1-based position ``1 + (n-1)p``), which never sorts
a column in a single task.  The approximate profile swaps both for
mergeable sketches: HyperLogLog++ distinct counts and Greenwald-Khanna
quantiles, whose state does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.operators.ranking import running_total_within

QUARTILES = (0.25, 0.5, 0.75)

PROFILE_COLUMNS = ["column_name", "n_rows", "n_missing", "n_distinct", "mean", "variance",
                   "min", "q1", "median", "q3", "max"]


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` pairs with every value as a double; nulls kept."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")


def _basic_stats(long: DataFrame) -> DataFrame:
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count(v)).alias("n_missing"),
        F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.var_samp(v)).alias("variance"),
        F.min(v).alias("min"),
        F.max(v).alias("max"))


def exact_quartiles(long: DataFrame, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """Per column: distinct non-null values and the interpolated quantiles."""
    values = long.filter(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_total_within(values, ["column_name"], ["value"], "c", "upto")
    sizes = values.groupBy("column_name").agg(F.sum("c").alias("n"),
                                              F.count(F.lit(1)).alias("n_distinct"))
    rows = ranked.join(sizes, "column_name")
    aggs = []
    names = []
    for i, p in enumerate(probabilities):
        h = F.lit(1.0) + (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        first = F.col("upto") - F.col("c") + 1
        at_lo = (first <= lo) & (lo <= F.col("upto"))
        at_hi = (first <= hi) & (hi <= F.col("upto"))
        rows = rows.withColumn(f"_lo{i}", F.when(at_lo, F.col("value"))) \
            .withColumn(f"_hi{i}", F.when(at_hi, F.col("value"))) \
            .withColumn(f"_w{i}", h - lo)
        aggs += [F.max(f"_lo{i}").alias(f"_lo{i}"), F.max(f"_hi{i}").alias(f"_hi{i}"),
                 F.max(f"_w{i}").alias(f"_w{i}")]
        names.append(i)
    found = rows.groupBy("column_name").agg(F.first("n_distinct").alias("n_distinct"), *aggs)
    out = [F.col("column_name"), F.col("n_distinct")]
    for i in names:
        out.append((F.col(f"_lo{i}") + F.col(f"_w{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
                   .alias(f"_q{i}"))
    return found.select(*out)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact profile: one row per column, see :data:`PROFILE_COLUMNS`."""
    columns = list(columns or df.columns)
    long = unpivot_values(df, columns)
    basic = _basic_stats(long)
    quart = exact_quartiles(long)
    joined = basic.join(quart, "column_name", "left")
    return joined.select(
        "column_name", "n_rows", "n_missing",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        "mean", "variance", "min", F.col("_q0").alias("q1"), F.col("_q1").alias("median"),
        F.col("_q2").alias("q3"), "max")


def approx_column_profile(df: DataFrame, columns: Sequence[str] | None = None,
                          distinct_rsd: float = 0.01, quantile_accuracy: int = 10_000) -> DataFrame:
    """Bounded-memory profile: approximate distinct counts and quartiles.

    The distinct count has relative standard deviation ``distinct_rsd``; each
    quartile is a value whose rank is within ``n / quantile_accuracy`` of the
    target rank.  Everything else is exact.
    """
    columns = list(columns or df.columns)
    long = unpivot_values(df, columns)
    v = F.col("value")
    qs = F.percentile_approx(v, list(QUARTILES), quantile_accuracy)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count(v)).alias("n_missing"),
        F.approx_count_distinct(v, distinct_rsd).cast("long").alias("n_distinct"),
        F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.var_samp(v)).alias("variance"),
        F.min(v).alias("min"), qs.alias("_qs"), F.max(v).alias("max"))
    return stats.select(
        "column_name", "n_rows", "n_missing", "n_distinct", "mean", "variance", "min",
        F.col("_qs")[0].alias("q1"), F.col("_qs")[1].alias("median"),
        F.col("_qs")[2].alias("q3"), "max")