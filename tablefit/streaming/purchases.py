"""Streaming jobs over the purchase feed.

The feed is a folder where Parquet files of purchases arrive; each job reads
it with the declared schema, counts a refid delivered twice only once
(stateful de-duplication on refid, kept in the checkpointed state store),
and applies the same row rules as the batch cleaning.  Sinks are
exactly-once: the scoring and quarantine streams append to Parquet file
sinks whose commit log skips batches already written, and the rate stream
rewrites its small result table from the complete aggregate state in each
batch, so a replayed batch writes the same table again.  Every query keeps
its progress and state under a checkpoint folder, so a stopped query
resumes where it stopped with nothing lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablefit.operators.tree import score_trees
from tablefit.sources.auction import classify, quarantine_rows
from tablefit.sources.storage import table_exists
from tablefit.sources.tables import AUCTION_SCHEMA
from tablefit.streaming.feeds import table_stream

#: Files of the purchase feed inside its folder.
FEED_GLOB = "auction_buys*.parquet"

#: Keeps the state of a stream on local disk with its changes in the checkpoint folder, not
#: in the executors' memory, where all refids seen so far would have to fit.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def purchase_stream(spark: SparkSession, feed_dir: str, file_glob: str = FEED_GLOB,
                    files_per_batch: int | None = None) -> DataFrame:
    """The purchases arriving in ``feed_dir`` as a stream, one row per refid.

    The feed is the files that match ``file_glob``, or the Parquet files inside
    ``auction_buys.parquet`` if that is a folder.
    """
    return table_stream(spark, feed_dir, "auction_buys", AUCTION_SCHEMA, file_glob,
                        files_per_batch).dropDuplicates(["refid"])


def _start(writer: DataStreamWriter, once: bool, spark: SparkSession) -> StreamingQuery:
    """Start a query with :data:`STATE_STORE`, which it keeps from then on."""
    name, provider = STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        return (writer.trigger(availableNow=True) if once else writer).start()
    finally:
        spark.conf.set(name, before)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written to ``path``: nothing yet if no batch has run."""
    empty = spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*empty.columns) if table_exists(spark, path) else empty


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_scoring(stream: DataFrame, trees: DataFrame, out_path: str, checkpoint: str,
                group: str, label: str, values: list[str], features: list[str],
                once: bool = True) -> StreamingQuery:
    """Score clean, complete purchases of states with a stored tree; append to ``out_path``."""
    tagged = classify(stream)
    clean = tagged.filter(F.col("_status") == "clean").select(
        "refid", group, *[(F.bround(F.col(c), 0) if c == "vehbcost" else F.col(c))
                          .cast("int").alias(c) for c in values])
    complete = clean.dropna(subset=values)
    scored = score_trees(complete, trees, [group], features).select(
        "refid", group, F.col(label).alias("actual_label"), "pred_label")
    writer = scored.writeStream.format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, once, stream.sparkSession)


def run_quarantine(stream: DataFrame, out_path: str, checkpoint: str,
                   once: bool = True) -> StreamingQuery:
    """Append quarantined purchases (first malformed price column and its text)."""
    bad = quarantine_rows(classify(stream)).select("refid", "bad_column", "bad_value")
    writer = bad.writeStream.format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, once, stream.sparkSession)


def run_rates(stream: DataFrame, out_path: str, checkpoint: str,
              once: bool = True) -> StreamingQuery:
    """Running bad-buy counts per state and purchase month, rewritten each batch."""
    counts = stream.groupBy("vnst", F.trunc(F.col("purchdate").cast("date"), "month")
                            .alias("month")).agg(
        F.count(F.lit(1)).alias("n_buys"),
        F.count(F.when(F.col("isbadbuy") == 1, 1)).alias("n_bad"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a coalesce would bring the state of all partitions into the task that writes
        (batch.withColumn("frac_bad", F.col("n_bad") / F.col("n_buys"))
         .repartition(1).write.mode("overwrite").parquet(out_path))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    return _start(writer, once, stream.sparkSession)


def wait(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has drained its input."""
    _run(query)
