"""Where written tables live, and the write patterns the jobs use.

Every table a job writes goes under a *store*: a folder on shared storage.
By default the store is a fresh folder inside the cluster's checkpoint
directory (``spark.checkpoint.dir``), so each job run is self-contained;
pass an explicit store to keep models and stream progress between runs.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.ranking import join_on_keys

#: Row counts of at most this many key values are broadcast to the rows.
MAX_BROADCAST_KEYS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    on a local master does it set one, in a new temporary folder; a cluster
    without a shared checkpoint folder is an error, since executor-local
    folders do not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablefit-checkpoint-"))
    return sc.getCheckpointDir()


def new_store(spark: SparkSession) -> str:
    """A fresh, empty store folder inside the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/tablefit-store-{uuid.uuid4().hex}"


def resolve_store(spark: SparkSession, store: str | None) -> str:
    return store if store else new_store(spark)


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def input_signature(df: DataFrame) -> str:
    """A digest of the files behind a file-scan DataFrame: paths, sizes, modification times.

    It changes whenever an input file is added, removed or rewritten, and
    costs one listing instead of a scan.
    """
    spark = df.sparkSession
    parts = []
    for name in sorted(df.inputFiles()):
        fs, hpath = fs_path(spark, name)
        status = fs.getFileStatus(hpath)
        parts.append(f"{name}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table."""
    fs, hpath = fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    if fs.exists(success):
        return True
    # appended tables keep the marker of their first write; any parquet file counts
    return any(
        st.getPath().getName().endswith(".parquet") or st.isDirectory()
        for st in fs.listStatus(hpath)
        if not st.getPath().getName().startswith(("_", "."))
    )


def salted_placement(df: DataFrame, key: str, rows_per_task: int, salt_of: Column,
                     drop_copies: bool = False) -> DataFrame:
    """Place rows by ``key``, giving each key value writers in proportion to its rows.

    One small count per key value decides how many tasks (and files) the key
    gets: ``ceil(rows / rows_per_task)``.  Rows go to those tasks by a hash of
    ``salt_of``, so a key holding a third of the table is split over many
    writers while small keys stay in one file, and a retried task places
    rows the same way.  Equal rows go to the same task, where ``drop_copies``
    keeps one of them without another shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
    spread = F.greatest(F.lit(1), F.ceil(F.col("_key_rows") / F.lit(rows_per_task)))
    n_keys, writers = counts.agg(F.count(F.lit(1)), F.sum(spread)).first()
    if n_keys <= MAX_BROADCAST_KEYS:
        counts = F.broadcast(counts)
    sized = join_on_keys(df, counts, [key])
    salted = sized.withColumn("_salt", F.pmod(F.xxhash64(salt_of), spread.cast("long"))).drop("_key_rows")
    # an explicit count: adaptive execution must not merge a hot key's writers again
    placed = salted.repartition(int(writers or 1), F.col(key), F.col("_salt"))
    return (placed.distinct() if drop_copies else placed).drop("_salt")


def write_placed_by(df: DataFrame, path: str, key: str, *, mode: str = "overwrite",
                    rows_per_task: int = 1_000_000, salt_of: Column | None = None,
                    drop_copies: bool = False) -> None:
    """Write ``df`` as Parquet, one folder ``place=...`` per value of ``key``.

    Readers filtering on ``place`` prune whole folders; hot keys are written by
    several tasks (see :func:`salted_placement`).  The key itself stays in the files,
    since a folder's name can't tell an empty text from null.
    """
    # the salt is a function of the row, so a retried task places rows the same way
    salt_col = salt_of if salt_of is not None else F.struct(*[F.col(c) for c in df.columns])
    (salted_placement(df, key, rows_per_task, salt_col, drop_copies).withColumn("place", F.col(key))
     .write.mode(mode).partitionBy("place").parquet(path))


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path``, creating it when absent."""
    df.write.mode("append").parquet(path)


def integer_series(spark: SparkSession, low: int, high: int, name: str = "id") -> DataFrame:
    """The integers ``low..high``, both ends included."""
    return spark.range(low, high + 1).withColumnRenamed("id", name)


def save_as_table(df: DataFrame, name: str, *, placed_by: str | None = None,
                  buckets: int = 64) -> None:
    """Save ``df`` in the catalog as a new table (an existing one is an error).

    With ``placed_by`` the table is bucketed on that key, so later joins and
    aggregations on it need no shuffle.
    """
    writer = df.write.mode("error")
    if placed_by:
        writer = writer.bucketBy(buckets, placed_by).sortBy(placed_by)
    writer.saveAsTable(name)


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the tables in ``database`` (the current one by default)."""
    return [t.name for t in spark.catalog.listTables(database)]
