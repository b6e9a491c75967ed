"""Load delivered text files into typed tables that are replaced only when complete.

A table is a folder of versions.  A load writes a new version, which counts from the moment
it is complete; until then, and after a load that fails, readers get the version before it.
Old versions stay until whoever owns the folder clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.sources.storage import fs_path

#: Stands for an empty field without quotes while reading; no text holds it.
_ABSENT = "\x00absent\x00"

#: Quotes inside quoted text are doubled, text keeps its spaces, and line breaks may stand in quotes.
FORMAT = {"sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def read_with_header(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Records of comma-separated files that each start with a line of column names.

    An empty field is null without quotes and empty text with them; all other text stays as it is.
    A header with other names, a record with more or fewer fields, and a value outside its column's
    type fail the job that reads them.  A file is read by one task, since line breaks may
    stand inside its text.
    """
    return spark.read.schema(schema).options(**FORMAT, header="true", enforceSchema="false", multiLine="true",
                                             mode="FAILFAST", nullValue=_ABSENT, emptyValue="").csv(folder)


def write_version(rows: DataFrame, table: str) -> None:
    """Write ``rows`` as the next version of ``table``."""
    number = len(_versions(rows.sparkSession, table, complete=False)) + 1
    rows.write.parquet(f"{table.rstrip('/')}/version-{number:08d}-{uuid.uuid4().hex}")


def _versions(spark: SparkSession, table: str, complete: bool = True) -> list[str]:
    fs, folder = fs_path(spark, table)
    found = [st.getPath() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(p.toString() for p in found if p.getName().startswith("version-")
                  and (not complete or fs.exists(path(p, "_SUCCESS"))))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The last complete version of ``table``."""
    versions = _versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"{table} has no complete version")
    return spark.read.parquet(versions[-1])


def load_typed(spark: SparkSession, folder: str, schema: T.StructType, table: str, placed_by: str) -> DataFrame:
    """Load the files in ``folder`` as the next version of ``table``, sorted into ranges of ``placed_by``.

    Any malformed record fails the whole load and leaves the table as it was.
    """
    rows = read_with_header(spark, folder, schema)
    # records are parsed once: ranges are laid over what the first pass has stored
    write_version(rows.checkpoint(eager=True).repartitionByRange(F.col(placed_by)), table)
    return read_latest(spark, table)


#: Types from the narrowest on, with the form that all values of a column must have.
NUMBER_FORMS = (("BIGINT", r"^-?[0-9]+$"), ("DOUBLE", r"^-?[0-9]+(\.[0-9]+)?$"))


def load_untyped(spark: SparkSession, folder: str, names: Sequence[str], table: str,
                 missing: str = "?") -> DataFrame:
    """Load files without a header line, inferring types, as the next version of ``table``.

    A value that is exactly ``missing`` becomes null.  A column is BIGINT if all others are whole
    numbers that fit, DOUBLE if all are plain decimals, and else STRING, as is one without any
    value.  Returns one row per column: ``column_name``, ``position`` from 1, ``inferred_type``,
    ``n_rows`` and ``n_missing``.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    text = spark.read.schema(schema).options(**FORMAT, multiLine="true", mode="FAILFAST", nullValue=_ABSENT,
                                             emptyValue="").csv(folder).checkpoint(eager=True)
    known = text.select(*[F.when(F.col(c) != missing, F.col(c)).alias(c) for c in names])
    (_, whole), (_, plain) = NUMBER_FORMS
    fits = lambda c: F.when(F.col(c).isNotNull(), F.col(c).rlike(whole) & F.col(c).try_cast("bigint").isNotNull())
    facts = known.agg(F.count(F.lit(1)), *[f for c in names for f in (
        F.count(c), F.coalesce(F.bool_and(fits(c)), F.lit(False)),
        F.coalesce(F.bool_and(F.col(c).rlike(plain)), F.lit(False)))]).first()
    report = []
    for i, name in enumerate(names):
        n_known, is_whole, is_plain = facts[1 + 3 * i:4 + 3 * i]
        kind = "BIGINT" if is_whole else "DOUBLE" if is_plain else "STRING"
        report.append((name, i + 1, kind, facts[0], facts[0] - n_known))
    write_version(known.select(*[F.col(name).cast(kind.lower()) for name, _, kind, _, _ in report]), table)
    return spark.createDataFrame(report, "column_name string, position int, inferred_type string, n_rows long, "
                                         "n_missing long")
