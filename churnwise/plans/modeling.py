"""Composite model jobs: train and store, score and export, publish, end to end.

Training reads the training table back from storage (so the fits start
from a short lineage), persists it for the fold fits, and stores the pruned
model under a path on shared storage. Scoring only needs that path and a
feature table, so it can run alone, in a later session, as often as the
scoring table is refreshed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.functions import churn as C
from churnwise.operators import model as M
from churnwise.plans import jobs
from churnwise.sources import catalog
from churnwise.sources import predictions as P
from churnwise.sources import versions


def train_and_store(
    spark: SparkSession,
    training_rows: DataFrame,
    model_path: str,
    settings: M.TreeSettings | None = None,
) -> M.TrainingResult:
    """Fits, cross-validates and prunes the tree; stores model and factor decisions.

    The factor decisions are also written as a small Parquet table beside
    the model (``<model_path>/factor_decisions``).
    """
    result = M.train_churn_tree(spark, training_rows, f"{model_path}/work", settings)
    result.model.save(spark, model_path)
    M.factor_decisions(training_rows).write.mode("overwrite").parquet(f"{model_path}/factor_decisions")
    return result


def score(model: M.ChurnModel, features: DataFrame) -> DataFrame:
    """Scoring rows with ``pred`` first, without gender and user type."""
    return model.transform(features).select(*schemas.PREDICTION_COLUMNS)


def score_and_export(
    spark: SparkSession,
    model_path: str,
    features: DataFrame,
    out_path: str,
    rows_per_file: int = P.ROWS_PER_FILE,
) -> DataFrame:
    """Loads the stored model, scores ``features`` and replaces the prediction files.

    Where ``model_path`` keeps several models, the one in use scores. Earlier
    files stay readable until the new ones are complete. Returns the files
    read back by header name.
    """
    scored = score(M.ChurnModel.load(spark, versions.in_use(spark, model_path)), features)
    versions.replace(spark, out_path, lambda path: P.export_predictions(scored, path, rows_per_file))
    return P.read_predictions(spark, out_path)


def run_end_to_end(
    spark: SparkSession,
    raw_lines: DataFrame,
    profiles: DataFrame,
    root: str,
    database: str = "churn",
    period: int = C.DEFAULT_PERIOD_DAYS,
    threshold: int = C.DEFAULT_THRESHOLD,
    fraction: float = 0.7,
    seed: int = 123,
    settings: M.TreeSettings | None = None,
    code_lists: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Raw lines and profiles to the published reporting table, in one call.

    1. ingest lines and profiles into partitioned tables, declared in the
       catalog as ``<database>.activities`` and ``<database>.users``, and
       store the ``code_lists`` as tables under their names;
    2. write the training (sampled) and scoring tables from those tables and
       declare them as ``training_features`` and ``scoring_features``;
    3. train, prune and store the model;
    4. score every customer with the stored model and write prediction
       files of at most 20,000 rows;
    5. publish the reporting table ``<database>.churn_predictions``.

    Scoring (step 4 onward) only needs the model path and can run alone.
    """
    acts = jobs.ingest_activities(spark, raw_lines, f"{root}/activities", f"{database}.activities")
    users = jobs.ingest_users(spark, profiles, acts, f"{root}/users", f"{database}.users")
    for name, codes in (code_lists or {}).items():
        codes.write.mode("overwrite").parquet(f"{root}/{name}")
        catalog.declare_table(spark, f"{database}.{name}", f"{root}/{name}", codes.schema)
    profile_cols = users.select("user_id", "age", "address", "gender", "user_type")
    train, scoring = jobs.build_feature_tables(
        spark, acts, profile_cols, root, period, threshold, fraction, seed, database
    )
    train_and_store(spark, train, f"{root}/model", settings)
    predictions = score_and_export(spark, f"{root}/model", scoring, f"{root}/predictions")
    return P.publish_predictions(
        spark, predictions, f"{database}.churn_predictions", f"{root}/reporting"
    )


def refresh_predictions(
    spark: SparkSession,
    activities: DataFrame,
    profiles: DataFrame,
    model_path: str,
    root: str,
    database: str = "churn",
    period: int = C.DEFAULT_PERIOD_DAYS,
    threshold: int = C.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Brings all published predictions up to date with the activity table, without retraining.

    Rebuilds the scoring table, scores it with the stored model, and replaces
    the prediction files and the reporting table, which is returned. Can run
    as often as purchases arrive.
    """
    scoring = jobs.build_feature_table(spark, activities, profiles, f"{root}/scoring", period, threshold)
    predictions = score_and_export(spark, model_path, scoring, f"{root}/predictions")
    return P.publish_predictions(spark, predictions, f"{database}.churn_predictions", f"{root}/reporting")


def retrain(spark: SparkSession, train: DataFrame, holdout: DataFrame, models: str, settings: M.TreeSettings | None = None) -> DataFrame:
    """Trains a model and puts it into use only if it classifies the held-out rows better than the stored one.

    ``models`` keeps the models in versions, one of them in use. The new model
    stays stored either way, for inspection. Returns one row for the stored
    and one for the new model: model, rows, accuracy (null without held-out
    rows) and in_use.
    """
    stored, new = versions.in_use(spark, models), versions.new_version(models)
    train_and_store(spark, train, new, settings)
    judged = holdout
    for name, path in (("stored", stored), ("new", new)):
        scored = M.ChurnModel.load(spark, path).transform(judged)
        judged = scored.withColumn(f"_{name}_right", F.col("pred") == F.col("churn")).drop("pred", "risk", "pruned_leaf")
    n, *right = judged.agg(F.count(F.lit(1)), F.count_if("_stored_right"), F.count_if("_new_right")).first()
    better = right[1] > right[0]
    if better:
        versions.use(spark, models, new)
    rows = [(name, n, count / n if n else None, used) for name, count, used in zip(("stored", "new"), right, (not better, better), strict=True)]
    return spark.createDataFrame(rows, "model string, rows bigint, accuracy double, in_use boolean")


def leaf_report(model: M.ChurnModel, rows: DataFrame) -> DataFrame:
    """Per pruned leaf: its class, rows and observed churners."""
    return (
        model.transform(rows)
        .groupBy(F.col("pruned_leaf").alias("leaf"), "pred")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("churn").cast("long").alias("churners"))
    )
