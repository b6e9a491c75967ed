"""Infection-cost models over time: kept current while stays arrive, and replayed month by month."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.backtest import monthly_backtest
from tablefit.operators.linear import coefficient_table
from tablefit.plans.patient import FACTORS, GLM_DESIGN, LABEL, costed_stays
from tablefit.sources.storage import resolve_store, table_path
from tablefit.streaming.feeds import table_stream
from tablefit.streaming.regression import latest_model, run_regression

#: What the model reads of an arriving stay.
STAY_SCHEMA = T.StructType([
    T.StructField(c, T.StringType() if c in FACTORS else
                  T.DoubleType() if c in ("bmi", LABEL) else T.IntegerType())
    for c in [*GLM_DESIGN.columns, LABEL]])


def infection_cost_stream_fit(spark: SparkSession, data_dir: str, store: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Coefficients of the infection-cost model after all stays that have arrived.

    The model is refreshed and stored after every batch.  With a lasting ``store``, a later
    run goes on where the last one stopped and reads only new files.
    """
    kept = table_path(resolve_store(spark, store), "infection_cost_stream")
    stays = table_stream(spark, data_dir, "patient_history", STAY_SCHEMA, files_per_batch=files_per_batch)
    run_regression(stays.where(F.col(LABEL) > 0), GLM_DESIGN, kept).awaitTermination()
    return coefficient_table(latest_model(spark, kept), extra=["n_rows"]).select(
        "term", "n_rows", "estimate", "std_error")


def infection_cost_monthly_backtest(spark: SparkSession, data_dir: str,
                                    start: datetime.date = datetime.date(2016, 1, 1)) -> DataFrame:
    """Error of the infection-cost model per month of admission, refitted monthly or fitted once.

    If the refitted model isn't clearly better, the model needs no monthly refit.
    """
    return monthly_backtest(costed_stays(spark, data_dir), GLM_DESIGN, F.col("admit_ts"), start)
