"""Drop lines that many documents share, keeping each in one document only.

Lines are compared by the hashes of their keys.  The hashes are range-partitioned and
sorted by document and position, so one pass over each partition meets the documents of a
line in order: the first one keeps it, the others lose it.  What comes back is no text but
one keep bitmap per document, written as its runs of dropped lines; only
:func:`drop_repeated_lines` joins it to the texts.

A line that a large share of all documents holds would fill a partition, so it is dealt to
several by document, and their sums are put together afterwards.  Such lines are found in
a sample of the documents, which decides where rows go and never what is dropped.

Everything is an expression or a window of Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.text import read_table
from tablefit.operators.ranking import join_on_keys
from tablefit.sources.storage import new_store, table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Share of the documents in which very frequent lines are looked for.
SAMPLED = 0.01

_LINE = ["_h1", "_h2"]


def lines_of(text: Column) -> Column:
    """The lines of a text in order; one empty line for a null or empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(docs: DataFrame, least_length: int) -> DataFrame:
    """``_doc``, ``_copy``, ``_at`` and the two hashes of every line with a key of that length or more."""
    body = F.coalesce(docs["text"], F.lit(""))
    # only A to Z change case; texts of plain letters take the faster function
    lowered = F.when(F.length(body) == F.octet_length(body), F.lower(body)) \
        .otherwise(F.translate(body, UPPER, LOWER))
    lines = docs.select(docs["doc_id"].alias("_doc"), F.xxhash64("text").alias("_copy"),
                        F.posexplode(F.split(lowered, "\n")).alias("_at", "_line"))
    return lines.withColumn("_line", F.btrim("_line", F.lit(WHITE_SPACE))) \
        .where(F.length("_line") >= least_length) \
        .select("_doc", "_copy", "_at", F.xxhash64("_line").alias("_h1"),
                F.xxhash64(F.lit(1), "_line").alias("_h2"))


def _frequent(docs: DataFrame, least_length: int, partitions: int) -> DataFrame:
    """Lines that would fill a quarter of a partition, with the number of ``_parts`` each is dealt to.

    Their shares add up to at most 1, so there are never more than four per partition.
    """
    seen = _keys(docs.sample(SAMPLED, seed=1), least_length).groupBy(*_LINE) \
        .agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    total = seen.agg(F.sum("_n")).first()[0] or 0
    parts = F.ceil(F.col("_n") * F.lit(4 * partitions) / F.lit(max(total, 1)))
    return seen.select(*_LINE, parts.cast("int").alias("_parts")).where("_parts > 1")


def keep_bitmaps(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """The lines that each document loses, as a run-length bitmap.

    ``docs`` has ``doc_id`` and ``text``.  A line's key is the line without white space at its
    ends, in lower case (A to Z only).  A key of ``least_length`` characters or more that
    ``least_documents`` documents or more hold keeps its lines in the document of the greatest
    ``doc_id`` and loses all others.  Returns ``doc_id``, ``copy`` (a hash of the text, which tells
    rows of one id apart) and ``dropped``, an array of ``first`` and ``last`` line numbers from 0,
    for the documents that lose a line.

    Rows that share a ``doc_id`` count as one document, and so do all rows without one, which
    comes before all others.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frequent = _frequent(docs, least_length, partitions)
    placed = join_on_keys(_keys(docs, least_length), F.broadcast(frequent), _LINE, "left")
    part = F.coalesce(F.pmod(F.xxhash64("_doc"), F.col("_parts")), F.lit(0))
    placed = placed.withColumn("_part", part).withColumn("_split", F.col("_parts").isNotNull()).drop("_parts")

    group = [*_LINE, "_part"]
    by_document = Window.partitionBy(*group).orderBy(F.col("_doc").desc_nulls_last())
    ranked = placed.repartitionByRange(partitions, *group) \
        .sortWithinPartitions(*group, F.col("_doc").desc_nulls_last(), "_at") \
        .withColumn("_turn", F.dense_rank().over(by_document)) \
        .withColumn("_keeper", F.first("_doc").over(by_document)) \
        .withColumn("_holders", F.max("_turn").over(Window.partitionBy(*group)))
    path = table_path(new_store(spark), "repeated-lines")
    ranked.where((F.col("_holders") >= least_documents) | F.col("_split")).drop("_turn").write.parquet(path)
    repeated = spark.read.parquet(path)

    # one row for each part of a frequent line
    sums = repeated.where("_split").groupBy(*group) \
        .agg(F.max("_holders").alias("_holders"), F.max("_keeper").alias("_keeper")) \
        .groupBy(*_LINE).agg(F.sum("_holders").alias("_all_holders"), F.max("_keeper").alias("_last"))
    judged = join_on_keys(repeated, F.broadcast(sums), _LINE, "left")
    keeper = F.when(F.col("_split"), F.col("_last")).otherwise(F.col("_keeper"))
    lost = judged.where(F.coalesce("_all_holders", "_holders") >= least_documents) \
        .where(~F.col("_doc").eqNullSafe(keeper))
    numbers = lost.groupBy(F.col("_doc").alias("doc_id"), F.col("_copy").alias("copy")) \
        .agg(F.sort_array(F.collect_set("_at")).alias("_at"))
    far = F.lit(-2)
    firsts = F.filter("_at", lambda at, i: F.coalesce(F.get("_at", i - 1), far) != at - 1)
    lasts = F.filter("_at", lambda at, i: F.coalesce(F.get("_at", i + 1), far) != at + 1)
    return numbers.select("doc_id", "copy",
                          F.arrays_zip(firsts.alias("first"), lasts.alias("last")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """``docs`` without the lines that :func:`keep_bitmaps` drops.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; columns with these names are replaced.
    The other lines stay as they are, joined by line feeds.  A null text becomes an empty one.
    """
    kept = [docs[c] for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(docs, least_length, least_documents).toDF("_doc", "_copy", "_dropped")
    rows = docs.select(F.struct(*kept).alias("_row"), docs["doc_id"].alias("_doc"),
                       F.xxhash64(docs["text"]).alias("_copy"))
    joined = join_on_keys(rows, bitmaps, ["_doc", "_copy"], "left")
    text, lines = F.coalesce(F.col("_row.text"), F.lit("")), lines_of(F.col("_row.text"))
    # the stretches of lines before, between and after the dropped ones
    n = F.size("_dropped")
    start = lambda i: F.coalesce(F.get("_dropped", i - 1)["last"] + 1, F.lit(0))
    stretch = lambda i: F.slice(lines, start(i) + 1,
                                F.coalesce(F.get("_dropped", i)["first"], F.size(lines)) - start(i))
    left = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), n), stretch)), "\n")
    lost = F.aggregate("_dropped", F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    return joined.select(
        F.col("_row").withField("text", F.when(F.col("_dropped").isNull(), text).otherwise(left)).alias("_row"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped")).select("_row.*", "n_lines", "n_dropped")


def lines_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of the text left, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("text", 256).alias("kept_sha256"))
