"""Auction jobs: clean loading, class balance and rates, qualifying states,
class weights, packed feature matrices, the skew report, and per-state
logistic regressions of bad buys.  Tree jobs live in :mod:`tablefit.plans.badbuy_tree`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.arrays import pack_matrix, unpack_matrix
from tablefit.operators.effects import level_effects
from tablefit.operators.logistic import fit_logistic
from tablefit.operators.ranking import class_weights
from tablefit.sources.auction import (CLEAN_COLUMNS, CLEAN_SCHEMA, QUARANTINE_SCHEMA, clean_purchases,
                                      load_clean_purchases, one_per_refid, read_clean)
from tablefit.sources.storage import resolve_store, table_path
from tablefit.sources.tables import AUCTION_PRICE_COLUMNS, read_auction_buys

GROUP = "vnst"
LABEL = "isbadbuy"

#: The fifteen model values of a purchase, label first, in packing order.
MODEL_VALUES = ["isbadbuy", "vehyear", "vehicleage", "vehodo", *AUCTION_PRICE_COLUMNS,
                "vehbcost", "isonlinesale", "warrantycost"]
FEATURES = MODEL_VALUES[1:]

#: A state needs strictly more clean purchases than this to get a model.
MIN_ROWS = 1000


def model_value(name: str) -> Column:
    """A model value as an integer; the price paid is rounded half to even."""
    if name == "vehbcost":
        return F.bround(F.col("vehbcost"), 0).cast("int").alias(name)
    return F.col(name).cast("int").alias(name)


def clean(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean purchases of the raw feed (one per refid), optionally only ``columns``."""
    return clean_purchases(read_auction_buys(spark, data_dir), columns)[0]


#: What the model jobs read of a clean purchase.
MODEL_COLUMNS = ["refid", "vnst", *MODEL_VALUES]


def state_counts(clean_rows: DataFrame) -> DataFrame:
    return clean_rows.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n_rows"))


def qualifying_states(clean_rows: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """States with strictly more than ``min_rows`` clean purchases (never null)."""
    return state_counts(clean_rows).filter(F.col(GROUP).isNotNull() & (F.col("n_rows") > min_rows))


def model_rows(clean_rows: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Clean purchases of qualifying states with all fifteen values present.

    The qualifying-state list is one row per state, so the semi-join is a
    broadcast of a table bounded by the number of states.
    """
    states = F.broadcast(qualifying_states(clean_rows, min_rows).select(GROUP))
    rows = clean_rows.join(states, GROUP, "left_semi") \
        .select("refid", GROUP, *[model_value(c) for c in MODEL_VALUES])
    return rows.dropna(subset=MODEL_VALUES)


def auction_clean_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Clean the raw purchases and merge them into the clean table by refid.

    Malformed price rows go to a quarantine table with the reason; reruns
    and repeated deliveries add nothing.  Returns the clean table.
    """
    store = resolve_store(spark, store)
    clean_path = table_path(store, "auction_clean")
    load_clean_purchases(spark, read_auction_buys(spark, data_dir), clean_path,
                         table_path(store, "auction_quarantine"))
    return read_clean(spark, clean_path)


def auction_quarantine(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The quarantine table after a clean load."""
    store = resolve_store(spark, store)
    auction_clean_load(spark, data_dir, store)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(table_path(store, "auction_quarantine"))


def auction_state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicle states in the raw purchases (exact text; null once)."""
    return read_auction_buys(spark, data_dir).select(GROUP).distinct()


def badbuy_class_balance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases per state and class."""
    return clean(spark, data_dir, ["refid", GROUP, LABEL]).groupBy(GROUP, LABEL) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def badbuy_rate_by_vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad buys and the bad-buy rate per vehicle age (copies counted once)."""
    buys = one_per_refid(read_auction_buys(spark, data_dir).select("refid", "vehicleage", LABEL))
    n = F.count(F.lit(1))
    bad = F.count(F.when(F.col(LABEL) == 1, 1))
    return buys.groupBy("vehicleage").agg(
        n.alias("n_buys"), F.count(F.when(F.col(LABEL) == 0, 1)).alias("n_good"),
        bad.alias("n_bad"), (bad / n).alias("frac_bad"))


def buyer_all_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: distinct purchases and whether every known one was online."""
    buys = one_per_refid(read_auction_buys(spark, data_dir).select("refid", "byrno",
                                                                   "isonlinesale"))
    return buys.groupBy("byrno").agg(F.count(F.lit(1)).alias("n_buys"),
                                     F.bool_and(F.col("isonlinesale") == 1).alias("all_online"))


def states_with_enough_rows(spark: SparkSession, data_dir: str,
                            min_rows: int = MIN_ROWS) -> DataFrame:
    """States whose clean purchase count exceeds ``min_rows``."""
    return qualifying_states(clean(spark, data_dir, ["refid", GROUP]), min_rows)


def badbuy_class_weights(spark: SparkSession, data_dir: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per purchase in a qualifying state: weight 0.5 / rows of its state and class."""
    rows = clean(spark, data_dir, ["refid", GROUP, LABEL])
    states = F.broadcast(qualifying_states(rows, min_rows).select(GROUP))
    kept = rows.join(states, GROUP, "left_semi").select("refid", GROUP, LABEL)
    return class_weights(kept, [GROUP], LABEL).select("refid", GROUP, LABEL, "weight")


def badbuy_packed_features_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: the fifteen values of each complete clean purchase, in
    ascending refid, as one row-major integer matrix with its width."""
    rows = clean(spark, data_dir, MODEL_COLUMNS) \
        .select("refid", GROUP, *[model_value(c) for c in MODEL_VALUES])
    rows = rows.dropna(subset=MODEL_VALUES)
    return pack_matrix(rows, [GROUP], "refid", [F.col(c) for c in MODEL_VALUES],
                       element_type="int").select(GROUP, "features_matrix", "num_features",
                                                  "n_rows")


def badbuy_unpack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed matrices back as one row per packed row."""
    packed = badbuy_packed_features_by_state(spark, data_dir)
    return unpack_matrix(packed, [GROUP])


def partition_row_counts(spark: SparkSession, data_dir: str, n_partitions: int = 16) -> DataFrame:
    """Skew report: rows per partition after hash-placing purchases by state."""
    placed = read_auction_buys(spark, data_dir).select(GROUP).repartition(n_partitions, GROUP)
    counts = placed.groupBy(F.spark_partition_id().alias("partition_id")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    ratio = counts.agg((F.max("n_rows") / F.avg("n_rows")).alias("max_to_mean"))
    return counts.crossJoin(ratio).select(F.col("partition_id").cast("int"), "n_rows",
                                          "max_to_mean")


def badbuy_logistic_by_state(spark: SparkSession, data_dir: str,
                             min_rows: int = MIN_ROWS) -> DataFrame:
    """Unpenalized logistic regression of bad buys per qualifying state."""
    rows = model_rows(clean(spark, data_dir, MODEL_COLUMNS), min_rows)
    models = fit_logistic(rows, LABEL, FEATURES, by=[GROUP])
    return models.select(GROUP, "converged", F.inline("coefficients")).select(
        GROUP, "term", "estimate", "std_error", "z_value", "p_value", "converged")


#: What describes a purchase in words: its buyer's number and every text column.
ATTRIBUTES = ["byrno", *[f.name for f in CLEAN_SCHEMA.fields if f.dataType.typeName() == "string"]]


def badbuy_logistic_all_attributes(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Which makes, models, auctions, buyers and states go with bad buys, all else being equal.

    One penalized logistic model over all complete clean purchases; a level's estimate is
    its shift of the log-odds of a bad buy.
    """
    rows = clean(spark, data_dir, ["refid", *ATTRIBUTES, *MODEL_VALUES]).select(
        *ATTRIBUTES, *[model_value(c) for c in MODEL_VALUES])
    return level_effects(rows.dropna(subset=FEATURES), LABEL, FEATURES, ATTRIBUTES, penalty)


def _price_ok_sql(c: str) -> str:
    return (f"({c} IS NULL OR regexp_full_match({c}, '-?[0-9]+') "
            f"AND TRY_CAST({c} AS INTEGER) IS NOT NULL)")


def _clean_sql() -> str:
    dropped = " OR ".join(f"{c} = 'NULL'" for c in AUCTION_PRICE_COLUMNS) + \
        " OR transmission IS NULL"
    ok = " AND ".join(_price_ok_sql(c) for c in AUCTION_PRICE_COLUMNS)
    cols = ", ".join(f"CAST({c} AS INTEGER) AS {c}" if c in AUCTION_PRICE_COLUMNS else c
                     for c in CLEAN_COLUMNS)
    return (f"SELECT {cols} FROM (SELECT DISTINCT ON (refid) * FROM auction_buys) "
            f"WHERE NOT coalesce({dropped}, false) AND {ok}")


#: Reference SQL: clean purchases (one per refid, dropped and malformed rows removed).
CLEAN_PURCHASES_SQL = _clean_sql()

#: Reference SQL: distinct vehicle states.
STATE_LIST_SQL = "SELECT DISTINCT vnst FROM auction_buys"

#: Reference SQL: clean purchases per state and class.
CLASS_BALANCE_SQL = f"""
SELECT vnst, isbadbuy, count(*)::BIGINT AS n_rows FROM ({CLEAN_PURCHASES_SQL})
GROUP BY vnst, isbadbuy
"""

#: Reference SQL: bad-buy counts and rate per vehicle age.
RATE_BY_VEHICLE_AGE_SQL = """
SELECT vehicleage, count(*)::BIGINT AS n_buys,
       count(*) FILTER (WHERE isbadbuy = 0)::BIGINT AS n_good,
       count(*) FILTER (WHERE isbadbuy = 1)::BIGINT AS n_bad,
       (count(*) FILTER (WHERE isbadbuy = 1))::DOUBLE / count(*) AS frac_bad
FROM (SELECT DISTINCT ON (refid) * FROM auction_buys) GROUP BY vehicleage
"""

#: Reference SQL: distinct purchases per buyer and whether all were online.
BUYER_ALL_ONLINE_SQL = """
SELECT byrno, count(*)::BIGINT AS n_buys, bool_and(isonlinesale = 1) AS all_online
FROM (SELECT DISTINCT ON (refid) * FROM auction_buys) GROUP BY byrno
"""

#: Reference SQL: states with more than 1000 clean purchases.
STATES_WITH_ENOUGH_ROWS_SQL = f"""
SELECT vnst, count(*)::BIGINT AS n_rows FROM ({CLEAN_PURCHASES_SQL})
WHERE vnst IS NOT NULL GROUP BY vnst HAVING count(*) > {MIN_ROWS}
"""

#: Reference SQL: class-balancing weights in qualifying states.
CLASS_WEIGHTS_SQL = f"""
WITH c AS ({CLEAN_PURCHASES_SQL}),
q AS (SELECT vnst FROM c WHERE vnst IS NOT NULL GROUP BY vnst HAVING count(*) > {MIN_ROWS})
SELECT refid, vnst, isbadbuy,
       0.5 / count(*) OVER (PARTITION BY vnst, isbadbuy) AS weight
FROM c WHERE vnst IN (SELECT vnst FROM q)
"""

#: Reference SQL: each state's complete clean purchases packed row-major in refid order.
PACKED_FEATURES_BY_STATE_SQL = f"""
WITH c AS ({CLEAN_PURCHASES_SQL}),
v AS (SELECT refid, vnst, [isbadbuy, vehyear, vehicleage, vehodo,
             {", ".join(AUCTION_PRICE_COLUMNS)},
             CAST(round_even(vehbcost, 0) AS INTEGER), isonlinesale, warrantycost] AS vals
      FROM c)
SELECT vnst, flatten(list(vals ORDER BY refid)) AS features_matrix, 15 AS num_features,
       count(*)::BIGINT AS n_rows
FROM v WHERE list_count(vals) = 15
GROUP BY vnst
"""

#: Reference SQL: purchases per state and purchase month (copies once), with the bad-buy rate.
RATE_BY_STATE_MONTH_SQL = """
SELECT vnst, CAST(date_trunc('month', purchdate) AS DATE) AS month,
       count(*)::BIGINT AS n_buys, count(*) FILTER (WHERE isbadbuy = 1)::BIGINT AS n_bad,
       (count(*) FILTER (WHERE isbadbuy = 1))::DOUBLE / count(*) AS frac_bad
FROM (SELECT DISTINCT ON (refid) * FROM auction_buys) GROUP BY 1, 2
"""


def _quarantine_sql() -> str:
    dropped = " OR ".join(f"{c} = 'NULL'" for c in AUCTION_PRICE_COLUMNS) + \
        " OR transmission IS NULL"
    first_bad = " ".join(
        f"WHEN NOT {_price_ok_sql(c)} THEN '{c}'" for c in AUCTION_PRICE_COLUMNS)
    bad_value = " ".join(f"WHEN bad_column = '{c}' THEN {c}" for c in AUCTION_PRICE_COLUMNS)
    return (f"SELECT refid, bad_column, CASE {bad_value} END AS bad_value FROM ("
            f"SELECT *, CASE {first_bad} END AS bad_column "
            f"FROM (SELECT DISTINCT ON (refid) * FROM auction_buys) "
            f"WHERE NOT coalesce({dropped}, false)) WHERE bad_column IS NOT NULL")


#: Reference SQL: quarantined purchases with the first malformed price column and its text.
QUARANTINE_SQL = _quarantine_sql()

#: Reference SQL: the packed state matrices unpacked to one row per packed row.
UNPACK_FEATURES_SQL = f"""
WITH packed AS ({PACKED_FEATURES_BY_STATE_SQL})
SELECT vnst, CAST(r AS INTEGER) AS row_no,
       list_slice(features_matrix, (r - 1) * 15 + 1, r * 15) AS features
FROM packed, generate_series(1, len(features_matrix) // 15) AS g(r)
"""
