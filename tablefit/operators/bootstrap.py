"""Refit a regression on many resamples of its rows in one job.

Every resample draws as many rows as there are, with replacement.  No resample is ever
built: each block of rows adds its sums of products, weighted by how often each resample
drew each row, and Spark adds up the blocks.  One resample then costs one small solve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.deploy import ship_package
from tablefit.functions.resampling import BLOCK_ROWS, draws_in_block
from tablefit.operators.linear import Design, complete_cases, fit_linear, solve_least_squares
from tablefit.operators.ranking import row_number_within


def bootstrap_linear(df: DataFrame, design: Design, n_resamples: int = 1000, seed: int = 0) -> DataFrame:
    """Spread of every coefficient of ``design`` over ``n_resamples`` resamples.

    One row per term: ``estimate`` on all complete rows; ``n_fits``, the resamples in which the term
    has a coefficient; ``boot_std_error`` and the 2.5 % and 97.5 % quantiles ``ci_low`` and ``ci_high`` of
    these coefficients, null without an estimate or with fewer than two fits.  Rows are numbered by
    their values, so the seed fixes the result on any partitioning.
    """
    spark = df.sparkSession
    ship_package(spark)
    columns = [*design.columns, design.label]
    used = complete_cases(df.select(*columns), columns)
    model = fit_linear(used, design).first()
    schema = "term string, estimate double, n_fits long, boot_std_error double, ci_low double, ci_high double"
    if model is None:
        return spark.createDataFrame([], schema)
    terms = [(t["term"], t["var"], t["level"], t["estimate"]) for t in model["coefficients"]]
    values = [F.col(var).cast("double") if level is None else (F.col(var).cast("string") == level).cast("double")
              for _, var, level, _ in terms[1:]] + [F.col(design.label).cast("double")]
    numbered = row_number_within(used, [], columns, "_number").select(
        "_number", F.array(*values).alias("_x")).checkpoint(eager=True)
    width = len(values)
    n_rows, *means = numbered.agg(F.count(F.lit(1)), *[F.avg(F.get("_x", F.lit(i))) for i in range(width)]).first()
    means = np.array(means)
    first, second = np.triu_indices(width)
    n_sums = 1 + width + len(first)

    def weighted_sums(key: tuple, rows: pa.Table) -> pa.Table:
        block = key[0].as_py()
        x = rows["_x"].combine_chunks().flatten().to_numpy().reshape(-1, width) - means
        times = draws_in_block(seed, n_resamples, block, n_rows, n_rows)
        times = times[:, rows["_number"].to_numpy() - 1 - block * BLOCK_ROWS].astype(float)
        sums = times @ np.column_stack([np.ones(len(x)), x, x[:, first] * x[:, second]])
        ends = pa.array(np.arange(n_resamples + 1, dtype=np.int32) * n_sums)
        return pa.table({"resample": pa.array(np.arange(n_resamples, dtype=np.int32)),
                         "sums": pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))})

    block = F.floor((F.col("_number") - 1) / BLOCK_ROWS).alias("_block")
    partial = numbered.groupBy(block).applyInArrow(weighted_sums, "resample int, sums array<double>")
    added = partial.groupBy("resample").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(n_sums)])
                                            .alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for sums in batch["sums"]:
                total, mean = sums[0], sums[1:width + 1] / sums[0]
                pooled = np.zeros((width, width))
                pooled[first, second] = sums[width + 1:]
                pooled = pooled + np.triu(pooled, 1).T - total * np.outer(mean, mean)
                fit = solve_least_squares(total, mean, pooled)
                slopes = fit["beta"]
                intercept = fit["intercept"] + means[-1] - np.nansum(slopes * means[:-1])
                found += list(enumerate([intercept, *slopes]))
            yield pd.DataFrame(found, columns=["at", "estimate"])

    fits = added.mapInPandas(solve, "at int, estimate double") \
        .withColumn("estimate", F.when(~F.isnan("estimate"), F.col("estimate")))
    spread = fits.groupBy("at").agg(
        F.count("estimate").alias("n_fits"), F.stddev_samp("estimate").alias("_sd"),
        F.percentile("estimate", F.array(F.lit(0.025), F.lit(0.975))).alias("_ci"))
    base = spark.createDataFrame([(i, term, estimate) for i, (term, _, _, estimate) in enumerate(terms)],
                                 "_i int, term string, estimate double")
    told = F.col("estimate").isNotNull() & (F.col("n_fits") >= 2)
    return base.join(spread, F.col("_i") == F.col("at")).select(
        "term", "estimate", "n_fits", F.when(told, F.col("_sd")).alias("boot_std_error"),
        F.when(told, F.get("_ci", F.lit(0))).alias("ci_low"), F.when(told, F.get("_ci", F.lit(1))).alias("ci_high"))
