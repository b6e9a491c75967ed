"""Replay history: how well would a linear model have predicted each month from earlier ones?

One aggregation reduces the rows to moments per month and combination of text levels
(:mod:`tablefit.operators.moments`).  Both a model's coefficients and its squared error on
other rows follow from such moments, so no month is scanned again for each model.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.deploy import ship_package
from tablefit.operators.linear import Design, complete_cases, fit_cells
from tablefit.operators.moments import COMOMENT_COL, MEAN_COL, N_COL, cell_moments, unpack_triangle

RESULT = ("month date, n_train long, n_test long, n_scored long, "
          "rmse_refitted double, rmse_first double")


def squared_error(cells: pd.DataFrame, design: Design, model: dict) -> float:
    """Sum of squared errors of ``model`` over the rows behind ``cells``."""
    slopes = dict.fromkeys(design.numeric, 0.0)
    steps = {}
    for term in model["coefficients"]:
        value = term["estimate"] or 0.0
        if term["level"] is None and term["var"] is not None:
            slopes[term["var"]] = value
        else:
            steps[term["var"], term["level"]] = value
    weights = np.array([*(-slopes[c] for c in design.numeric), 1.0])
    total = 0.0
    for cell in cells.to_dict("records"):
        constant = steps[None, None] + sum(steps.get((f, cell[f]), 0.0) for f in design.factors)
        spread = weights @ unpack_triangle(cell[COMOMENT_COL], len(weights)) @ weights
        total += spread + cell[N_COL] * (weights @ np.asarray(cell[MEAN_COL]) - constant) ** 2
    return max(total, 0.0)


def monthly_backtest(df: DataFrame, design: Design, time: Column, start: datetime.date) -> DataFrame:
    """Errors per month from ``start`` on of a model refitted every month and of one fitted before ``start``.

    Only complete rows count, and the design's factors must be text.  Errors are root mean
    squares over the month's rows whose levels all occur before ``start``; they are null
    if there are none.  ``start`` is taken as the first day of its month.
    """
    start = start.replace(day=1)
    ship_package(df.sparkSession)
    month = F.trunc(time.cast("date"), "month")
    # all earlier months are one: null
    rows = complete_cases(df.where(time.isNotNull()), [design.label, *design.columns]).select(
        F.when(month >= F.lit(start), month).alias("_month"), design.label, *design.columns)
    cells = cell_moments(rows, ["_month"], [*design.numeric, design.label], design.factors).checkpoint()
    # one row per calendar month, so it is always small
    months = F.broadcast(cells.where("_month IS NOT NULL").select(F.col("_month").alias("month")).distinct())
    known = cells.join(months, F.col("_month").isNull() | (F.col("_month") <= F.col("month")))

    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_month", *design.factors], ignore_index=True)
        now = pdf["_month"] == pdf["month"]
        before, earlier, test = pdf[pdf["_month"].isna()], pdf[~now], pdf[now]
        seen = pd.Series(len(before) > 0, index=test.index)
        for f in design.factors:
            seen &= test[f].isin(before[f])
        scored = test[seen]
        n = int(scored[N_COL].sum())
        errors = [float(np.sqrt(squared_error(scored, design, fit_cells(train, design, [])) / n)) if n else None
                  for train in (earlier, before)]
        row = [pdf["month"].iloc[0], int(earlier[N_COL].sum()), int(test[N_COL].sum()), n, *errors]
        return pd.DataFrame([row], columns=[f.split()[0] for f in RESULT.split(", ")])

    return known.groupBy("month").applyInPandas(judge, RESULT)
