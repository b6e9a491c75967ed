"""Patient jobs: a stored random split of costed stays, a Gaussian linear
model of infection cost registered in the model registry, scoring and
held-out R², the design matrix, cost aggregates and one model per race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.linear import (Design, coefficient_table, complete_cases, fit_linear,
                                       values_by_name)
from tablefit.operators.forest import draw_rows, fit_forest
from tablefit.operators.logistic import fit_logistic
from tablefit.operators.ranking import bernoulli_split
from tablefit.operators.registry import (append_model, coefficient_rows, encoded, encoded_names,
                                         load_registry, model_sizes, registry_rows_from_forest,
                                         registry_rows_from_linear, registry_rows_from_logistic,
                                         registry_rows_from_ridge, registry_rows_from_tree,
                                         score_with_models, with_levels)
from tablefit.operators.ridge import fit_ridge_path, ridge_models
from tablefit.operators.tree import fit_weighted_trees
from tablefit.sources.storage import overwrite, resolve_store, table_path
from tablefit.sources.tables import read_table

LABEL = "infection_cost"
MED_CONDITIONS = [f"med_cond{i}" for i in range(1, 8)]
NUMERIC = ["age", "bmi", *MED_CONDITIONS]
FACTORS = ["gender", "race", "marital_status"]

#: Terms in table order: age, the three text attributes, bmi, the seven conditions.
GLM_DESIGN = Design(LABEL, (("num", "age"), ("factor", "gender"), ("factor", "race"),
                            ("factor", "marital_status"), ("num", "bmi"))
                    + tuple(("num", c) for c in MED_CONDITIONS))

#: The same model without race, fitted within each race.
BY_RACE_DESIGN = Design(LABEL, tuple(t for t in GLM_DESIGN.terms if t[1] != "race"))

SPLIT_SEED = 20_240_611


def costed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with a positive infection cost (null and zero are left out)."""
    return read_table(spark, data_dir, "patient_history").filter(F.col(LABEL) > 0)


def split_stays(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                seed: int = SPLIT_SEED) -> DataFrame:
    """Costed stays with their stored draw ``u`` and ``split``."""
    return bernoulli_split(costed_stays(spark, data_dir), "patientid", seed, fraction)


def write_split(spark: SparkSession, data_dir: str, store: str, fraction: float = 0.2,
                seed: int = SPLIT_SEED) -> dict[str, str]:
    """Write the kept rows with their draw, then the train and test tables."""
    kept = table_path(store, "patient_split")
    overwrite(split_stays(spark, data_dir, fraction, seed), kept)
    stored = spark.read.parquet(kept)
    paths = {"kept": kept}
    for side in ("train", "test"):
        paths[side] = table_path(store, f"patient_{side}")
        overwrite(stored.filter(F.col("split") == side), paths[side])
    return paths


def patient_bernoulli_split(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                            store: str | None = None) -> DataFrame:
    """Costed stays split at random into a train side (u < fraction) and a test side."""
    store = resolve_store(spark, store)
    paths = write_split(spark, data_dir, store, fraction)
    return spark.read.parquet(paths["kept"]).select("patientid", "u", "split")


def fit_and_register(spark: SparkSession, train: DataFrame, registry: str) -> int:
    """Fit the infection-cost model on ``train`` and append it to the registry."""
    models = fit_linear(train, GLM_DESIGN)
    return append_model(spark, registry,
                        registry_rows_from_linear(models, GLM_DESIGN.numeric,
                                                  GLM_DESIGN.factors))


def infection_cost_glm_fit(spark: SparkSession, data_dir: str,
                           store: str | None = None) -> DataFrame:
    """Fit infection cost on twelve attributes, register it under the next id
    and return its coefficient table as stored."""
    store = resolve_store(spark, store)
    paths = write_split(spark, data_dir, store)
    registry = table_path(store, "model_registry")
    model_id = fit_and_register(spark, spark.read.parquet(paths["train"]), registry)
    return coefficient_rows(load_registry(spark, registry).filter(F.col("model_id") == model_id))


def registry_with_models(spark: SparkSession, data_dir: str, store: str,
                          n_models: int) -> tuple[dict[str, str], str]:
    paths = write_split(spark, data_dir, store)
    registry = table_path(store, "model_registry")
    train = spark.read.parquet(paths["train"])
    for _ in range(n_models):
        fit_and_register(spark, train, registry)
    return paths, registry


def chosen_model(spark: SparkSession, registry: str, model_id: int | None) -> DataFrame:
    models = load_registry(spark, registry)
    if model_id is None:
        model_id = models.agg(F.max("model_id")).first()[0]
    return models.filter(F.col("model_id") == model_id)


def _predictions(spark: SparkSession, test: DataFrame, model: DataFrame) -> DataFrame:
    return score_with_models(test, model, GLM_DESIGN.numeric, GLM_DESIGN.factors,
                             keep=["patientid", LABEL])


def infection_cost_predictions(spark: SparkSession, data_dir: str, model_id: int | None = None,
                               store: str | None = None) -> DataFrame:
    """Actual and predicted infection cost for every test stay, from one stored model."""
    store = resolve_store(spark, store)
    paths, registry = registry_with_models(spark, data_dir, store, 1)
    test = spark.read.parquet(paths["test"])
    scored = _predictions(spark, test, chosen_model(spark, registry, model_id))
    return scored.select("patientid", "model_id", F.col(LABEL).alias("actual"), "predicted")


def infection_cost_glm_residuals(spark: SparkSession, data_dir: str, model_id: int | None = None,
                                 store: str | None = None) -> DataFrame:
    """Residual of every test stay under one stored model, plain and standardized.

    A standardized residual is divided by the error expected for that stay, which
    grows with its distance from the training rows.  Both are null for stays that
    the model can't score; the standardized one also when the fit left no error.
    """
    store = resolve_store(spark, store)
    paths, registry = registry_with_models(spark, data_dir, store, 1)
    test = spark.read.parquet(paths["test"])
    residual = F.col(LABEL) - F.col("predicted")
    return _predictions(spark, test, chosen_model(spark, registry, model_id)).select(
        "patientid", "model_id", F.col(LABEL).cast("double").alias("actual"), "predicted",
        residual.cast("double").alias("residual"),
        F.when(F.col("error_sd") > 0, residual / F.col("error_sd")).alias("std_residual"))


def infection_cost_glm_test_r2(spark: SparkSession, data_dir: str, model_id: int | None = None,
                               store: str | None = None) -> DataFrame:
    """Held-out R² of a stored model: 1 - SSE/SST over scored test rows, with
    the mean taken over all test rows."""
    store = resolve_store(spark, store)
    paths, registry = registry_with_models(spark, data_dir, store, 1)
    test = spark.read.parquet(paths["test"])
    model = chosen_model(spark, registry, model_id)
    scored = _predictions(spark, test, model)
    ybar = test.agg(F.avg(LABEL).alias("_ybar"), F.count(F.lit(1)).alias("n_test"))
    y, yhat = F.col(LABEL), F.col("predicted")
    ok = yhat.isNotNull()
    sums = scored.crossJoin(F.broadcast(ybar)).groupBy("model_id").agg(
        F.first("n_test").alias("n_test"),
        F.count(F.when(ok, 1)).alias("n_scored"),
        F.sum(F.when(ok, (y - yhat) * (y - yhat))).alias("_sse"),
        F.sum(F.when(ok, (y - F.col("_ybar")) * (y - F.col("_ybar")))).alias("_sst"))
    return sums.select("model_id", "n_test", "n_scored",
                       F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
                       .alias("r2"))


def score_with_every_model(spark: SparkSession, data_dir: str, n_models: int = 2,
                           store: str | None = None) -> DataFrame:
    """Every test stay scored by every registered model, each with its own parameters."""
    store = resolve_store(spark, store)
    paths, registry = registry_with_models(spark, data_dir, store, n_models)
    test = spark.read.parquet(paths["test"])
    scored = _predictions(spark, test, load_registry(spark, registry))
    return scored.select("patientid", "model_id", "predicted")


#: Shape of the registered forest: a depth limit keeps it to one row.
FOREST_TREES, FOREST_DEPTH, FOREST_SEED = 25, 10, 11


def register_every_kind(spark: SparkSession, train: DataFrame, registry: str) -> None:
    """Fit a model of each kind on the complete stays of ``train`` and append them to the registry.

    Linear and ridge models tell the infection cost; the others whether the patient comes back.
    """
    returned = "readmitted"
    known = complete_cases(train, [*NUMERIC, *FACTORS])
    fit_and_register(spark, known, registry)
    levels = {c: sorted(r[0] for r in known.select(c).distinct().collect()) for c in FACTORS}
    names = encoded_names(NUMERIC, levels)
    numbers, texts = values_by_name(NUMERIC, FACTORS)
    kept = F.array(*[F.struct(F.lit(c).alias("var"), F.array(*[F.lit(v) for v in held]).alias("levels"))
                     for c, held in levels.items()])
    x = encoded(F.array(*[F.lit(c) for c in NUMERIC]), kept, numbers, texts)
    # written once: four models learn from it
    rows = known.select("patientid", LABEL, F.col(returned).cast("int").alias(returned), x.alias("_x")).checkpoint()
    wide = rows.select("patientid", LABEL, returned, *[F.get("_x", F.lit(i)).alias(c) for i, c in enumerate(names)])
    labelled = wide.where(F.col(returned).isNotNull())
    ridge = ridge_models(fit_ridge_path(wide, LABEL, names), [])
    drawn = draw_rows(rows.where(F.col(returned).isNotNull()), "patientid", FOREST_TREES, FOREST_SEED)
    trees = fit_forest(drawn, returned, "_x", 2, FOREST_SEED, features_per_node=4, offset=0, max_depth=FOREST_DEPTH)
    for model in (registry_rows_from_ridge(ridge, LABEL, names),
                  registry_rows_from_logistic(fit_logistic(labelled, returned, names), names),
                  registry_rows_from_tree(fit_weighted_trees(labelled, [], returned, names)),
                  registry_rows_from_forest(trees, returned, names, labelled.count(), FOREST_DEPTH)):
        append_model(spark, registry, with_levels(model, NUMERIC, levels))


def registry_score_any_kind(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every test stay scored by a stored model of every kind, each from its registry row alone."""
    store = resolve_store(spark, store)
    paths = write_split(spark, data_dir, store)
    registry = table_path(store, "model_registry")
    register_every_kind(spark, spark.read.parquet(paths["train"]), registry)
    test = spark.read.parquet(paths["test"])
    scored = score_with_models(test, load_registry(spark, registry), NUMERIC, FACTORS, keep=["patientid"])
    return scored.select("patientid", "model_id", "kind", "predicted")


def model_registry_coefficients(spark: SparkSession, data_dir: str, n_models: int = 2,
                                store: str | None = None) -> DataFrame:
    """Coefficient rows of every stored model, read back from the registry."""
    store = resolve_store(spark, store)
    _, registry = registry_with_models(spark, data_dir, store, n_models)
    return coefficient_rows(load_registry(spark, registry))


def model_registry_append(spark: SparkSession, data_dir: str, n_models: int = 1,
                          store: str | None = None) -> DataFrame:
    """The registry after appending fitted models: id, kind, label and size of training set."""
    store = resolve_store(spark, store)
    _, registry = registry_with_models(spark, data_dir, store, n_models)
    return load_registry(spark, registry).select("model_id", "kind", "label", "n_train")


def model_registry_sizes(spark: SparkSession, data_dir: str, n_models: int = 2,
                         store: str | None = None) -> DataFrame:
    """Stored size in bytes of each registered model's parameters."""
    store = resolve_store(spark, store)
    _, registry = registry_with_models(spark, data_dir, store, n_models)
    return model_sizes(load_registry(spark, registry))


def patient_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric design columns of the twelve predictors, one row per stay and term.

    Text attributes are dummy coded against their first level (binary order)
    among the rows used; only the level lists reach the driver.
    """
    stays = complete_cases(costed_stays(spark, data_dir), GLM_DESIGN.columns)
    levels = {}
    for f in GLM_DESIGN.factors:
        levels[f] = sorted(r[0] for r in stays.select(f).distinct().collect())
    terms = [F.struct(F.lit("(Intercept)").alias("term"), F.lit(1.0).alias("value"))]
    for kind, c in GLM_DESIGN.terms:
        if kind == "num":
            terms.append(F.struct(F.lit(c).alias("term"), F.col(c).cast("double").alias("value")))
        else:
            for lv in levels[c][1:]:
                terms.append(F.struct(F.lit(f"{c}{lv}").alias("term"),
                                      (F.col(c) == F.lit(lv)).cast("double").alias("value")))
    return stays.select("patientid", F.inline(F.array(*terms)))


def patient_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays, costed stays, and total, mean and largest infection cost per gender."""
    stays = read_table(spark, data_dir, "patient_history").select("gender", LABEL)
    costed = F.col(LABEL) > 0
    cost = F.when(costed, F.col(LABEL))
    return stays.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count(F.when(costed, 1)).alias("n_costed"),
        F.sum(cost).alias("total_cost"),
        F.avg(cost).alias("mean_cost"),
        F.max(cost).alias("max_cost"))


def infection_cost_lm_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent least-squares models of infection cost, one per race, in one job."""
    stays = costed_stays(spark, data_dir)
    models = fit_linear(stays, BY_RACE_DESIGN, by=["race"])
    return coefficient_table(models, keys=["race"], extra=["n_rows"]) \
        .select("race", "term", "n_rows", "estimate", "std_error")


#: Reference SQL: cost aggregates per gender.
COST_SUMMARY_SQL = """
SELECT gender, count(*)::BIGINT AS n_stays,
       count(*) FILTER (WHERE infection_cost > 0)::BIGINT AS n_costed,
       sum(infection_cost) FILTER (WHERE infection_cost > 0) AS total_cost,
       avg(infection_cost) FILTER (WHERE infection_cost > 0) AS mean_cost,
       max(infection_cost) FILTER (WHERE infection_cost > 0) AS max_cost
FROM patient_history GROUP BY gender
"""

#: Reference SQL: costed stays with their stored draw and side of the split.
BERNOULLI_SPLIT_SQL = f"""
SELECT patientid, u, CASE WHEN u < 0.2 THEN 'train' ELSE 'test' END AS split
FROM (SELECT patientid,
             (('0x' || substr(md5('{SPLIT_SEED}:' || CAST(patientid AS VARCHAR)), 1, 13))::BIGINT::DOUBLE
              / 4503599627370496::DOUBLE) AS u
      FROM patient_history WHERE infection_cost > 0)
"""


def _design_matrix_sql() -> str:
    kept = ("SELECT * FROM patient_history WHERE infection_cost > 0 AND "
            + " AND ".join(f"{c} IS NOT NULL" for c in GLM_DESIGN.columns))
    parts = ["SELECT patientid, '(Intercept)' AS term, 1.0::DOUBLE AS value FROM kept"]
    for kind, c in GLM_DESIGN.terms:
        if kind == "num":
            parts.append(f"SELECT patientid, '{c}' AS term, CAST({c} AS DOUBLE) AS value FROM kept")
        else:
            parts.append(
                f"SELECT k.patientid, '{c}' || l.level AS term, "
                f"CASE WHEN k.{c} = l.level THEN 1.0 ELSE 0.0 END::DOUBLE AS value "
                f"FROM kept k, (SELECT DISTINCT {c} AS level FROM kept "
                f"WHERE {c} > (SELECT min({c}) FROM kept)) l")
    return f"WITH kept AS ({kept}) " + " UNION ALL ".join(parts)


#: Reference SQL: the dummy-coded design matrix in long form.
DESIGN_MATRIX_SQL = _design_matrix_sql()
