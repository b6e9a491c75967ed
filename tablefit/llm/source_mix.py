"""Mix sources to target weights by systematic sampling.

Every source gets a number of words to contribute.  Its documents are lined up
by size and each adds the source's expected copies to a running sum that starts
at a random offset; a document is taken once for every whole number the sum
crosses at it.  So each document is taken ``floor`` or ``ceil`` of its expected
copies, and because neighbours have like sizes, the words taken stay within
about one document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.functions.draws import uniform_draw
from tablefit.llm.text import read_table, word_count
from tablefit.operators.ranking import join_on_keys, row_number_within

#: Weights dealt to the sources in code point order (a null source last), repeating.
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """Words wanted of each source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``.  The targets share ``share`` times all
    words by weight.  None exceeds ``most_copies`` times its source's words: what
    a full source can't take goes to the others by weight.  Sources are filled in
    the order in which they would overflow, over one row per source.
    """
    if not 0 <= share <= most_copies:
        raise ValueError("share must lie between 0 and most_copies")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    per_source = per_source.withColumn(
        "_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)) \
        .withColumn("_most", F.col("source_size") * F.lit(float(most_copies)))
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) \
        - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    level = left / F.sum("_weight").over(onwards)
    # once one source stays below its limit, all later ones do, at the same level
    levels = per_source.withColumn("_level", level) \
        .withColumn("_open", F.col("_level") * F.col("_weight") < F.col("_most"))
    settled = F.min(F.when(F.col("_open"), F.struct(F.col("_most") / F.col("_weight"),
                                                    F.col("_level").alias("level")))) \
        .over(Window.partitionBy())
    return levels.withColumn("_settled", settled["level"]).select(
        "source", "source_size",
        F.least(F.col("_most"), F.coalesce(F.col("_settled") * F.col("_weight"), F.col("_most")))
        .alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
        most_copies: float = 2.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``source``, ``size`` (words; 0 for a null text), ``source_size``, ``target``
    and ``copies``.  The offset of a source depends on ``seed`` and its name alone and
    ties are broken by id, so reruns agree.  An empty table gives an empty result.
    """
    # only ids and sizes are sorted; they are kept, so texts are read once
    sizes = docs.select("doc_id", "source", word_count(docs["text"]).alias("size")) \
        .checkpoint(eager=True)
    targets = source_targets(sizes, weights, share, most_copies)
    ranked = row_number_within(sizes, ["source"], ["size", "doc_id"], "_rank")
    joined = join_on_keys(ranked, targets, ["source"])
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = uniform_draw(seed, F.coalesce("source", F.lit("")))
    crossed = F.floor(expected * F.col("_rank") + offset) \
        - F.floor(expected * (F.col("_rank") - 1) + offset)
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         crossed.cast("int").alias("copies"))


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    mixed = mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each document as many times as the mix takes it.

    Takes the settings of :func:`mix`.  Rows that share a ``doc_id`` are mixed as
    one document: all are repeated alike.
    """
    copies = mix(docs, **settings).groupBy("doc_id").agg(F.max("copies").alias("_copies")) \
        .where("_copies > 0").withColumnRenamed("doc_id", "_doc")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_doc"))
    return join_on_keys(rows, copies, ["_doc"]) \
        .select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
