"""Named input tables: one Parquet file or folder per table under a data folder.

Reading goes through :func:`read_table`, which leaves column pruning and
filter pushdown to the Parquet scan: callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The modelling tables and what each one holds.
MODEL_TABLES = (
    "auction_buys",     # used-car auction purchases; label isbadbuy, group vnst
    "cover_plots",      # forest cover survey cells; label cover_type 1..7
    "autos",            # automobile specifications, raw text with ? for missing
    "abalone",          # shellfish measurements; label rings
    "patient_history",  # hospital stays; label infection_cost
    "census_work",      # household survey, first half
    "census_home",      # household survey, second half
)


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_location(data_dir, name))


#: Declared schema of the raw purchase feed, in feed order.  The eight market
#: prices arrive as text; the ``mmracquisiton`` spelling is the feed's own.
AUCTION_PRICE_COLUMNS = (
    "mmracquisitionauctionaverageprice",
    "mmracquisitionauctioncleanprice",
    "mmracquisitionretailaverageprice",
    "mmracquisitonretailcleanprice",
    "mmrcurrentauctionaverageprice",
    "mmrcurrentauctioncleanprice",
    "mmrcurrentretailaverageprice",
    "mmrcurrentretailcleanprice",
)

AUCTION_SCHEMA = T.StructType(
    [T.StructField("refid", T.LongType()),
     T.StructField("isbadbuy", T.IntegerType()),
     T.StructField("purchdate", T.TimestampNTZType()),
     T.StructField("auction", T.StringType()),
     T.StructField("vehyear", T.IntegerType()),
     T.StructField("vehicleage", T.IntegerType()),
     T.StructField("make", T.StringType()),
     T.StructField("model", T.StringType()),
     T.StructField("trim", T.StringType()),
     T.StructField("submodel", T.StringType()),
     T.StructField("color", T.StringType()),
     T.StructField("transmission", T.StringType()),
     T.StructField("wheeltypeid", T.StringType()),
     T.StructField("wheeltype", T.StringType()),
     T.StructField("vehodo", T.IntegerType()),
     T.StructField("nationality", T.StringType()),
     T.StructField("size", T.StringType()),
     T.StructField("topthreeamericanname", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in AUCTION_PRICE_COLUMNS]
    + [T.StructField("primeunit", T.StringType()),
       T.StructField("aucguart", T.StringType()),
       T.StructField("byrno", T.IntegerType()),
       T.StructField("vnzip1", T.IntegerType()),
       T.StructField("vnst", T.StringType()),
       T.StructField("vehbcost", T.DoubleType()),
       T.StructField("isonlinesale", T.IntegerType()),
       T.StructField("warrantycost", T.IntegerType())]
)


def read_auction_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases with their declared schema (no inference)."""
    return spark.read.schema(AUCTION_SCHEMA).parquet(table_location(data_dir, "auction_buys"))
