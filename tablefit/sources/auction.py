"""Validation, cleaning and idempotent loading of raw auction purchases.

Rules, in order:

1. Rows sharing a ``refid`` are copies of one purchase; one is kept.
2. A purchase is dropped when any of the eight market prices is exactly the
   text ``NULL`` or ``transmission`` is SQL null.
3. Of the rest, a purchase whose price text is not an optional minus sign
   followed by digits (or does not fit an INT) goes to quarantine with the
   first offending column and its text; the others are clean, prices as INT.
   A price that is SQL null has no text and stays null.

Loading is an insert-if-absent merge on ``refid``: only refids not already
stored are appended, so reruns and repeated deliveries add no rows, and a
run stopped before its commit leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.sources.storage import table_exists, write_placed_by
from tablefit.sources.tables import AUCTION_PRICE_COLUMNS, AUCTION_SCHEMA

#: The text that marks a missing price in the feed.
NULL_TEXT = "NULL"

#: A well-formed price: an optional minus sign followed by digits.
PRICE_PATTERN = r"\A-?[0-9]+\z"

#: A task removes copies among about this many purchases, in memory, and writes them to one file.
ROWS_PER_FILE = 150_000

CLEAN_SCHEMA = T.StructType([
    T.StructField(f.name, T.IntegerType() if f.name in AUCTION_PRICE_COLUMNS else f.dataType)
    for f in AUCTION_SCHEMA.fields
])
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("refid", T.LongType()),
    T.StructField("vnst", T.StringType()),
    T.StructField("bad_column", T.StringType()),
    T.StructField("bad_value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def one_per_refid(raw: DataFrame) -> DataFrame:
    """One row per refid.

    Rows sharing a refid are exact copies of one purchase, so a hash
    de-duplication of whole rows keeps exactly one per refid; unlike a
    de-duplication on the key alone it needs no sort and merges map-side.
    """
    return raw.distinct()


def _is_dropped() -> Column:
    null_text = F.lit(False)
    for c in AUCTION_PRICE_COLUMNS:
        null_text = null_text | F.coalesce(F.col(c) == F.lit(NULL_TEXT), F.lit(False))
    return null_text | F.col("transmission").isNull()


def _price_ok(c: str) -> Column:
    text = F.col(c)
    return text.isNull() | (text.rlike(PRICE_PATTERN) & text.try_cast("int").isNotNull())


def _first_bad_price() -> Column:
    return F.coalesce(*[F.when(~_price_ok(c), F.lit(c)) for c in AUCTION_PRICE_COLUMNS])


def classify(raw: DataFrame) -> DataFrame:
    """Tag each row with ``_status`` (clean, dropped, quarantined) and ``_bad_column``."""
    bad = _first_bad_price()
    return raw.withColumn("_bad_column", F.when(~_is_dropped(), bad)) \
        .withColumn("_status", F.when(_is_dropped(), F.lit("dropped"))
                    .when(F.col("_bad_column").isNotNull(), F.lit("quarantined"))
                    .otherwise(F.lit("clean")))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Clean rows with the eight prices as INT, columns in feed order."""
    return tagged.filter(F.col("_status") == "clean").select(*[
        F.col(c).cast("int").alias(c) if c in AUCTION_PRICE_COLUMNS else F.col(c)
        for c in CLEAN_COLUMNS if c in tagged.columns])


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """Quarantined rows: refid, state, first malformed price column and its text."""
    bad_value = F.coalesce(*[F.when(F.col("_bad_column") == F.lit(c), F.col(c))
                             for c in AUCTION_PRICE_COLUMNS])
    return tagged.filter(F.col("_status") == "quarantined").select(
        "refid", "vnst", F.col("_bad_column").alias("bad_column"),
        bad_value.alias("bad_value"),
        F.when(bad_value.rlike(PRICE_PATTERN), F.lit("price out of INT range"))
        .otherwise(F.lit("price is not an integer")).alias("reason"))


def clean_purchases(raw: DataFrame, columns: list[str] | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """(clean purchases, quarantined purchases) of raw purchase rows.

    With ``columns``, only those columns (plus the ones the rules read) are
    scanned and de-duplicated, and the clean rows hold just ``columns``.
    """
    if columns is not None:
        needed = set(columns) | {"refid", "vnst", "transmission", *AUCTION_PRICE_COLUMNS}
        raw = raw.select(*[c for c in raw.columns if c in needed])
    tagged = classify(one_per_refid(raw))
    clean = clean_rows(tagged)
    if columns is not None:
        clean = clean.select(*columns)
    return clean, quarantine_rows(tagged)


def merge_new_refids(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType,
                     placed_by: str | None = None) -> None:
    """Append the rows whose refid is not stored at ``path`` yet, one of each refid.

    Only the stored ``refid`` column is read for the anti-join.
    """
    if table_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path).select("refid")
        rows = rows.join(stored, "refid", "left_anti")
    if placed_by:
        write_placed_by(rows, path, placed_by, mode="append", rows_per_task=ROWS_PER_FILE,
                        salt_of=F.col("refid"), drop_copies=True)
    else:
        one_per_refid(rows).write.mode("append").parquet(path)


def load_clean_purchases(spark: SparkSession, raw: DataFrame, clean_path: str,
                         quarantine_path: str) -> None:
    """Clean ``raw`` and merge it into the clean and quarantine tables by refid.

    The rules look at one row at a time, so copies of a purchase fare alike and are removed
    where they are written: whole rows are shuffled once, on their way to their state's files.
    """
    tagged = classify(raw)
    merge_new_refids(spark, clean_rows(tagged), clean_path, CLEAN_SCHEMA, placed_by="vnst")
    merge_new_refids(spark, quarantine_rows(tagged), quarantine_path, QUARANTINE_SCHEMA)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)
