"""Abalone jobs: least squares of rings with inference, the 64-copy
throughput workload, and column packing with its inverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.arrays import pack_columns, unpack_columns
from tablefit.operators.bootstrap import bootstrap_linear
from tablefit.operators.linear import Design, coefficient_table, fit_linear
from tablefit.operators.parallel import spread
from tablefit.sources.tables import read_table

#: The abalone columns in table order; rings is the label and sex a factor.
ABALONE_COLUMNS = ["sex", "length", "diameter", "height", "whole_weight", "shucked_weight",
                   "viscera_weight", "shell_weight", "rings"]

RINGS_DESIGN = Design("rings", (("factor", "sex"),) + tuple(
    ("num", c) for c in ABALONE_COLUMNS[1:-1]))


def abalone_rings_lm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of rings on sex and seven measurements, one row per term."""
    models = fit_linear(read_table(spark, data_dir, "abalone"), RINGS_DESIGN)
    return coefficient_table(models, extra=["n_rows"]).select(
        "term", "n_rows", "estimate", "std_error", "t_value", "p_value")


def abalone_rings_bootstrap(spark: SparkSession, data_dir: str, n_resamples: int = 1000,
                            seed: int = 17) -> DataFrame:
    """Standard errors and intervals of the rings regression that assume nothing about its errors."""
    return bootstrap_linear(read_table(spark, data_dir, "abalone"), RINGS_DESIGN, n_resamples, seed)


def replicate(df: DataFrame, copies: int, name: str = "copy_id") -> DataFrame:
    """Every row of ``df`` once per copy numbered 1..copies.

    The copy numbers are a broadcast table of ``copies`` rows, so the
    expansion happens inside each scan task and feeds partial aggregation.
    """
    numbers = df.sparkSession.range(1, copies + 1).select(F.col("id").cast("int").alias(name))
    return spread(df).crossJoin(F.broadcast(numbers))


def abalone_rings_lm_copies(spark: SparkSession, data_dir: str, copies: int = 64) -> DataFrame:
    """The same least-squares model fitted independently on each of ``copies``
    copies of the table in one job: one model per copy_id."""
    fanned = replicate(read_table(spark, data_dir, "abalone"), copies)
    models = fit_linear(fanned, RINGS_DESIGN, by=["copy_id"])
    return coefficient_table(models, keys=["copy_id"]).select(
        "copy_id", "term", "estimate", "std_error")


def abalone_packed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table as one row of nine aligned column arrays."""
    return pack_columns(read_table(spark, data_dir, "abalone"), ABALONE_COLUMNS)


def abalone_unpack_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed row turned back into one row per array position."""
    return unpack_columns(abalone_packed_columns(spark, data_dir), ABALONE_COLUMNS)


#: Reference SQL: the abalone table itself, which unpacking must give back.
ABALONE_ROWS_SQL = "SELECT " + ", ".join(ABALONE_COLUMNS) + " FROM abalone"
