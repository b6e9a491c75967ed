"""A model registry: fitted models stored as ordinary rows of a Parquet table.

Each stored model is one row: ``model_id``, ``kind`` (``linear``, ``ridge``, ``logistic``,
``tree`` or ``forest``), ``label``, ``n_train``, the predictors, the text levels seen in
training, and the parameters: coefficient structs, a tree's node array or a forest's trees.
It never holds training rows.  For logistic models the coefficient statistic is a z value.

Trees and forests split on the *encoded* predictors: the numeric ones, then one indicator
per text level but the first of each factor (see :func:`encoded`).

The table is only ever appended to.  A new model is written aside and then moved into the
table under the largest stored id + 1, in one step that fails if another writer was
faster, which then takes the next id.  So there is no lock, and a writer that crashes leaves
nothing but a hidden folder.  Loading filters the table, and scoring joins rows to
model rows, so each row is scored by its own model.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.forest import FOREST_SCHEMA, winner
from tablefit.operators.linear import (COEFFICIENT_TYPE, INTERCEPT, LEVELS_TYPE, leverage_column,
                                       values_by_name)
from tablefit.operators.tree import NODE_TYPE, walk_tree
from tablefit.sources.storage import fs_path, table_exists

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("numeric", T.ArrayType(T.StringType())),
    T.StructField("factors", T.ArrayType(T.StringType())),
    T.StructField("coefficients", T.ArrayType(COEFFICIENT_TYPE)),
    T.StructField("factor_levels", T.ArrayType(LEVELS_TYPE)),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()),
    T.StructField("nodes", T.ArrayType(NODE_TYPE)),
    T.StructField("leverage_root", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("trees", T.ArrayType(FOREST_SCHEMA)),
    T.StructField("depth", T.IntegerType()),
])

#: Models are broadcast to the rows they score when there are at most this many.
MAX_BROADCAST_MODELS = 10_000

#: Local file systems check for an existing file before they move one, not in one step.
_MOVING = threading.Lock()


def load_registry(spark: SparkSession, registry: str) -> DataFrame:
    """All stored models (an empty table when nothing is stored yet)."""
    if not table_exists(spark, registry):
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(registry)


def registry_row(models: DataFrame, **fields: Column | None) -> DataFrame:
    """``models`` in registry layout without an id; what isn't in ``fields`` is null or empty."""
    empty = {"factors": F.array(), "factor_levels": F.array()}
    return models.select(*[fields.get(f.name, empty.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                           for f in REGISTRY_SCHEMA if f.name != "model_id"])


def _names(columns: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in columns])


def registry_rows_from_linear(models: DataFrame, numeric: Sequence[str],
                              factors: Sequence[str]) -> DataFrame:
    """Registry rows (without an id) for single-group linear models."""
    same = ("kind", "label", "coefficients", "factor_levels", "sigma2", "r_squared", "leverage_root")
    return registry_row(models, n_train=F.col("n_rows"), numeric=_names(numeric), factors=_names(factors),
                        **{c: F.col(c) for c in same})


def registry_rows_from_logistic(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Registry rows (without an id) for single-group logistic models."""
    coefficients = F.transform("coefficients", lambda c: F.struct(
        c["term"].alias("term"),
        F.when(c["term"] != INTERCEPT, c["term"]).alias("var"),
        F.lit(None).cast("string").alias("level"), c["estimate"].alias("estimate"),
        c["std_error"].alias("std_error"), c["z_value"].alias("t_value"),
        c["p_value"].alias("p_value")))
    return registry_row(models, kind=F.col("kind"), label=F.col("label"), n_train=F.col("n_rows"),
                        numeric=_names(features), coefficients=coefficients)


def registry_rows_from_ridge(models: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Registry rows (without an id) for single-group ridge models."""
    coefficient = lambda term, var, estimate: F.struct(
        term.alias("term"), var.cast("string").alias("var"), F.lit(None).cast("string").alias("level"),
        estimate.alias("estimate"), *[F.lit(None).cast("double").alias(c) for c in ("std_error", "t_value", "p_value")])
    slopes = F.transform(_names(features), lambda name, i: coefficient(name, name, F.get("coef", i)))
    return registry_row(models, kind=F.lit("ridge"), label=F.lit(label), n_train=F.col("n_rows"),
                        numeric=_names(features), coefficients=F.concat(
                            F.array(coefficient(F.lit(INTERCEPT), F.lit(None), F.col("intercept"))), slopes))


def registry_rows_from_tree(trees: DataFrame) -> DataFrame:
    """Registry rows (without an id) for single-group trees."""
    return registry_row(trees, kind=F.col("kind"), label=F.col("label"), n_train=F.col("n_train"),
                        numeric=F.col("features"), nodes=F.col("nodes"), depth=F.col("depth"))


def registry_rows_from_forest(trees: DataFrame, label: str, features: Sequence[str], n_train: int,
                              max_depth: int) -> DataFrame:
    """A registry row (without an id) for a forest whose trees have at most ``max_depth`` levels.

    The forest becomes one row, so its depth must be limited.
    """
    forest = trees.agg(F.collect_list(F.struct(*FOREST_SCHEMA.names)).alias("_trees"))
    return registry_row(forest, kind=F.lit("forest"), label=F.lit(label), n_train=F.lit(n_train),
                        numeric=_names(features), trees=F.col("_trees"), depth=F.lit(max_depth))


def with_levels(model_rows: DataFrame, numeric: Sequence[str], levels: dict[str, list[str]]) -> DataFrame:
    """A model fitted on encoded predictors, described by the columns that they come from.

    ``levels`` lists the text levels of every factor in the order of :func:`encoded_names`.
    """
    origin = {f"{var}{level}": (var, level) for var, held in levels.items() for level in held[1:]}
    found = F.create_map(*[x for name, parts in origin.items()
                           for x in (F.lit(name), F.struct(*[F.lit(p) for p in parts]))]) if origin else None
    row = model_rows
    if origin:
        row = row.withColumn("coefficients", F.transform("coefficients", lambda c: c.withField(
            "level", found[c["var"]]["col2"]).withField("var", F.coalesce(found[c["var"]]["col1"], c["var"]))))
    kept = F.array(*[F.struct(F.lit(var).alias("var"), _names(held).alias("levels")) for var, held in levels.items()])
    return row.withColumn("numeric", _names(numeric).cast("array<string>")) \
        .withColumn("factors", _names(list(levels)).cast("array<string>")) \
        .withColumn("factor_levels", kept.cast(T.ArrayType(LEVELS_TYPE)))


def encoded_names(numeric: Sequence[str], levels: dict[str, list[str]]) -> list[str]:
    """Names of the encoded predictors in order."""
    return [*numeric, *[f"{var}{level}" for var, held in levels.items() for level in held[1:]]]


def encoded(numeric: Column, levels: Column, numbers: Column, texts: Column) -> Column:
    """A row's predictors as one array: numbers, then an indicator per text level but the first."""
    indicators = F.flatten(F.transform(levels, lambda f: F.transform(
        F.slice(f["levels"], 2, F.greatest(F.size(f["levels"]), F.lit(1))),
        lambda level: (F.element_at(texts, f["var"]) == level).cast("double"))))
    return F.concat(F.transform(numeric, lambda name: F.element_at(numbers, name)), indicators)


def append_model(spark: SparkSession, registry: str, model_rows: DataFrame) -> int:
    """Append one model under the next free id and return that id.

    ``model_rows`` must hold exactly one row in registry layout (without
    ``model_id``).  Earlier rows are never rewritten.
    """
    root = registry.rstrip("/")
    aside = f"{root}/_new-{uuid.uuid4().hex}"
    fs, folder = fs_path(spark, aside)
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        folder.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs.Options, "Rename"), 0)
    row = model_rows.select(*[c for c in REGISTRY_SCHEMA.names if c != "model_id"]).checkpoint(eager=True)
    try:
        while True:
            new_id = _largest_id(spark, root) + 1
            row.withColumn("model_id", F.lit(new_id).cast("long")).select(*REGISTRY_SCHEMA.names) \
                .coalesce(1).write.mode("overwrite").parquet(aside)
            part = next(st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().endswith(".parquet"))
            target = jvm.org.apache.hadoop.fs.Path(f"{root}/model-{new_id:012d}.parquet")
            try:
                with _MOVING:
                    context.rename(part, target, never_replace)
                return new_id
            except Py4JJavaError as error:
                if not fs.exists(target):
                    raise error
    finally:
        fs.delete(folder, True)


def _largest_id(spark: SparkSession, registry: str) -> int:
    """The largest stored id, by the names of the models' files; 0 for an empty registry."""
    fs, folder = fs_path(spark, registry)
    names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    named = [int(m[1]) for m in (re.fullmatch(r"model-(\d+)\.parquet", n) for n in names) if m]
    return max(named, default=0)


def coefficient_rows(models: DataFrame) -> DataFrame:
    """One row per stored model and term."""
    return models.select("model_id", F.inline("coefficients")) \
        .select("model_id", "term", "estimate", "std_error", "t_value", "p_value")


def model_sizes(models: DataFrame) -> DataFrame:
    """Each stored model's serialized size in bytes (its parameters as JSON)."""
    payload = F.to_json(F.struct(*[c for c in REGISTRY_SCHEMA.fieldNames() if c != "model_id"]))
    return models.select("model_id", "kind", "label", F.octet_length(payload).cast("long")
                         .alias("size_bytes"))


def stored_prediction(numeric: Sequence[str], factors: Sequence[str]) -> Column:
    """What the joined registry row says about each row, for a model of any kind.

    The value of ``label`` for linear and ridge models, the probability of 1 for logistic ones, the
    class for trees and forests.  Null when one of the model's own predictors is null, when a text
    level wasn't seen in training, and when the model has no estimates.
    """
    numbers, texts = values_by_name(numeric, factors)
    known = F.forall("numeric", lambda c: F.element_at(numbers, c).isNotNull()) & F.forall(
        "factor_levels", lambda f: F.coalesce(F.array_contains(f["levels"], F.element_at(texts, f["var"])), F.lit(False)))
    value = lambda t: (F.when(t["var"].isNull(), F.lit(1.0)).when(t["level"].isNull(), F.element_at(numbers, t["var"]))
                       .otherwise((F.element_at(texts, t["var"]) == t["level"]).cast("double")))
    total = F.aggregate("coefficients", F.lit(0.0),
                        lambda acc, t: acc + F.coalesce(t["estimate"], F.lit(0.0)) * value(t))
    fitted = F.when(F.get("coefficients", F.lit(0))["estimate"].isNotNull(), total)
    # a value that functions over arrays use is worked out anew for each element, unless it is bound
    bound = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    predictors = encoded(F.col("numeric"), F.col("factor_levels"), numbers, texts)

    def leaf_class(x: Column, tree: Column) -> Column:
        def step(node: Column, _: Column) -> Column:
            feature = F.get(tree["feature"], node)
            right = F.get(x, feature) > F.get(tree["threshold"], node)
            return F.when(feature < 0, node).when(right, F.get(tree["right"], node)).otherwise(F.get(tree["left"], node))
        return F.get(tree["leaf_class"], F.aggregate(F.sequence(F.lit(1), "depth"), F.lit(0), step))

    def votes(x: Column) -> Column:
        here = lambda tree: F.forall(tree["path"], lambda s: (F.get(x, s["feature"]) > s["threshold"]) == s["right"])
        return F.transform(F.filter("trees", here), lambda tree: leaf_class(x, tree))

    counts = lambda votes: F.transform(F.sequence(F.lit(0), F.array_max(votes)),
                                       lambda k: F.size(F.filter(votes, lambda v: v == k)))
    majority = bound(bound(bound(predictors, votes), counts), lambda n: winner(n, 0))
    node = bound(predictors, lambda x: walk_tree(x, F.col("nodes"), F.col("depth")))
    kind = F.col("kind")
    return F.when(known, F.when(kind.isin("linear", "ridge"), fitted)
                  .when(kind == "logistic", 1 / (1 + F.exp(-fitted)))
                  .when(kind == "tree", node["pred"].cast("double"))
                  .when(kind == "forest", majority.cast("double")))


def score_with_models(rows: DataFrame, models: DataFrame, numeric: Sequence[str],
                      factors: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Score every row with every model in ``models``, of whatever kind: one output row per pair.

    The model rows are broadcast when their count is within
    :data:`MAX_BROADCAST_MODELS`; each prediction uses only its own model's
    parameters.  ``error_sd`` is the standard deviation that a linear model expects of
    the actual value less the predicted one, null for other kinds.
    """
    held = models.drop("label", "n_train", "r_squared")
    if models.count() <= MAX_BROADCAST_MODELS:
        held = F.broadcast(held)
    leverage = leverage_column(F.col("coefficients"), F.col("leverage_root"), numeric, factors)
    return rows.select(*dict.fromkeys([*keep, *numeric, *factors])).crossJoin(held).select(
        *keep, "model_id", "kind", stored_prediction(numeric, factors).alias("predicted"),
        F.sqrt(F.col("sigma2") * (1 + leverage)).alias("error_sd"))
