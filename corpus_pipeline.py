"""From raw documents to packed training sequences, in five stages.

``run`` writes what each stage returns to the shared folder of the session and
hands the written table to the next one, so a lost executor never repeats
earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablefit.llm.near_duplicates import one_of_each
from tablefit.llm.packing import pack
from tablefit.llm.quality_rules import keep_good
from tablefit.llm.secret_scan import redact
from tablefit.llm.source_mix import take_mix
from tablefit.llm.text import read_table
from tablefit.sources.storage import new_store, table_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secret values masked."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of text as token ids, with its place in a training sequence."""
    return pack(docs, keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs, store = read_table(spark, sf_dir, "documents"), new_store(spark)
    for at, (_, stage) in enumerate(STAGES):
        path = table_path(store, f"stage-{at}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
