"""A least-squares model that stays current while rows arrive.

Each batch is reduced to its moments (:mod:`tablefit.operators.moments`), which are
merged with those of all earlier batches; the model follows from the merged moments, so
no earlier row is read again, and a text level that first arrives late gets its term then.

Moments lie in two folders by turns.  A batch reads what the batch before it left and
writes the other folder, so a batch that was stopped halfway can be run again without
counting a row twice.  The model of every batch is kept: one small row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefit.operators.linear import Design, complete_cases, fit_moments
from tablefit.operators.moments import cell_moments, pool_cells
from tablefit.sources.storage import overwrite, table_path


def run_regression(stream: DataFrame, design: Design, store: str, once: bool = True) -> StreamingQuery:
    """Refit ``design`` on all complete rows so far after each batch of ``stream``.

    Models, moments and the stream's progress are kept in ``store``.
    """
    def moments(batch_id: int) -> str:
        return table_path(store, f"moments_{batch_id % 2}")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        used = complete_cases(batch.select(design.label, *design.columns), [design.label, *design.columns])
        cells = cell_moments(used, [], [*design.numeric, design.label], design.factors)
        if batch_id > 0:
            earlier = batch.sparkSession.read.schema(cells.schema).parquet(moments(batch_id - 1))
            cells = pool_cells(cells.unionByName(earlier), design.factors)
        overwrite(cells, moments(batch_id))
        merged = batch.sparkSession.read.schema(cells.schema).parquet(moments(batch_id))
        overwrite(fit_moments(merged, design), table_path(store, f"models/batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(refresh) \
        .option("checkpointLocation", table_path(store, "_progress"))
    return (writer.trigger(availableNow=True) if once else writer).start()


def latest_model(spark: SparkSession, store: str) -> DataFrame:
    """The model of all rows that :func:`run_regression` has counted: one row, or none yet."""
    models = spark.read.parquet(table_path(store, "models"))
    return models.where(F.col("batch") == models.agg(F.max("batch")).first()[0]).drop("batch")
