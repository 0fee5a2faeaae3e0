"""Model jobs over a folder of input tables: ``f(spark, tables) -> DataFrame``.

Each job builds the training table (70% of customers, seed 123, period 21,
threshold 0) under a fresh folder of the session's checkpoint root, reads
it back, and works from there. Scoring jobs use the full feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import schemas
from churnwise.operators import features as feat
from churnwise.operators import levels as L
from churnwise.operators import model as M
from churnwise.operators import reporting
from churnwise.plans import forecasting, jobs, modeling
from churnwise.plans.runs import FRACTION, PERIOD, SEED, THRESHOLD, _features, _lines
from churnwise.session import new_run_folder
from churnwise.sources.raw import ChurnTables
from churnwise.sources.text_tables import read_features, write_features


def _training_rows(spark: SparkSession, tables: str, root: str) -> DataFrame:
    t = ChurnTables(spark, tables)
    return jobs.build_feature_table(
        spark, _lines(spark, tables), t.user_profiles(), f"{root}/training", PERIOD, THRESHOLD, FRACTION, SEED
    )


def _trained(spark: SparkSession, tables: str, root: str) -> M.TrainingResult:
    return modeling.train_and_store(spark, _training_rows(spark, tables, root), f"{root}/model")


def _trained_beside_features(spark: SparkSession, tables: str, root: str) -> tuple[M.TrainingResult, DataFrame]:
    """The trained model and the feature table of all customers, from one feature aggregation."""
    _features(spark, tables, period=PERIOD, threshold=THRESHOLD).write.parquet(f"{root}/features")
    feats = spark.read.parquet(f"{root}/features")
    write_features(feat.training_sample(feats, FRACTION, SEED), f"{root}/training")
    return modeling.train_and_store(spark, read_features(spark, f"{root}/training"), f"{root}/model"), feats


def _both_tables(spark: SparkSession, tables: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Training and scoring tables from one feature aggregation."""
    t = ChurnTables(spark, tables)
    return jobs.build_feature_tables(
        spark, _lines(spark, tables), t.user_profiles(), root, PERIOD, THRESHOLD, FRACTION, SEED
    )


def factor_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Levels of each categorical column of the training table, with row counts."""
    root = new_run_folder(spark, "factor-levels")
    return M.factor_levels(_training_rows(spark, tables, root))


def drop_constant_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Which categorical predictors training keeps, as stored with the model."""
    root = new_run_folder(spark, "factor-decisions")
    _trained(spark, tables, root)
    return spark.read.parquet(f"{root}/model/factor_decisions")


def encode_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring rows' factor codes under the training table's levels."""
    root = new_run_folder(spark, "encode-factors")
    cols = schemas.CATEGORICAL_COLUMNS
    factors = L.store_levels(_training_rows(spark, tables, root), f"{root}/levels", cols, M.LABEL, F.lit(0), 0)
    feats = _features(spark, tables, period=PERIOD, threshold=THRESHOLD)
    coded = L.encode_factors(feats, L.read_levels(feats, f"{root}/levels"), factors, cols)
    return coded.select("user_id", *[f"{c}_code" for c in cols])


def model_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Learner input: filled numeric predictors, missing flags, and factors' churn rates and codes."""
    root = new_run_folder(spark, "model-frame")
    train = _training_rows(spark, tables, root)
    return M.model_frame(train, M.frame_spec(train, f"{root}/levels"))


def _grown(spark: SparkSession, train: DataFrame, root: str) -> M.GrownTree:
    settings = M.TreeSettings()
    spec = M.frame_spec(train, f"{root}/levels", folds=settings.folds)
    return M.grow_tree(spark, M.fitting_frame(train, spec, settings.folds), spec, settings, f"{root}/tree")


def approx_feature_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median of each numeric predictor over the training rows.

    ``overall_rows`` is left out: it is never missing, so it is never filled.
    """
    root = new_run_folder(spark, "medians")
    cols = tuple(c for c in schemas.NUMERIC_PREDICTORS if c != "overall_rows")
    return M.median_table(_training_rows(spark, tables, root), cols)


def fit_tree(spark: SparkSession, tables: str) -> DataFrame:
    """The unpruned tree's leaf and class for every training row."""
    root = new_run_folder(spark, "fit-tree")
    train = _training_rows(spark, tables, root)
    return _grown(spark, train, root).leaves(train).select(
        "user_id",
        "churn",
        F.col("_m_leaf").cast("int").alias("leaf"),
        F.col("_m_prediction").cast("int").alias("pred"),
    )


def cost_complexity_path(spark: SparkSession, tables: str) -> DataFrame:
    """The weakest-link subtrees of the grown tree: leaves, training errors, cp."""
    root = new_run_folder(spark, "ccp")
    grown = _grown(spark, _training_rows(spark, tables, root), root)
    return spark.createDataFrame(M.path_table(grown.path), "leaves int, training_errors bigint, cp double")


def select_complexity(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validated error of every cp of the path; the one-SE choice marked."""
    root = new_run_folder(spark, "select-cp")
    result = _trained(spark, tables, root)
    schema = T.StructType(
        [
            T.StructField("cp", T.DoubleType()),
            T.StructField("leaves", T.IntegerType()),
            T.StructField("cv_error", T.DoubleType()),
            T.StructField("cv_se", T.DoubleType()),
            T.StructField("chosen", T.BooleanType()),
        ]
    )
    rows = [(r["cp"], r["leaves"], r["cv_error"], r["cv_se"], r["chosen"]) for r in result.cv_table]
    return spark.createDataFrame(rows, schema)


def train_churn_model(spark: SparkSession, tables: str) -> DataFrame:
    """Trains, prunes and stores the model; reports its leaves on the training rows."""
    root = new_run_folder(spark, "train")
    train = _training_rows(spark, tables, root)
    modeling.train_and_store(spark, train, f"{root}/model")
    return modeling.leaf_report(M.ChurnModel.load(spark, f"{root}/model"), train)


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """What drives churn: each predictor's share of the tree's impurity decrease."""
    root = new_run_folder(spark, "importance")
    result = _trained(spark, tables, root)
    return spark.createDataFrame(
        M.feature_importance(result.model), "predictor string, importance double"
    )


def prune_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer's pruned leaf and class."""
    root = new_run_folder(spark, "prune")
    result, feats = _trained_beside_features(spark, tables, root)
    scored = result.model.transform(feats)
    return scored.select("user_id", F.col("pruned_leaf").alias("leaf"), "pred")


def register_feature_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Writes both feature tables, declares them in the database ``churn`` and counts their rows by name."""
    t = ChurnTables(spark, tables)
    root = new_run_folder(spark, "feature-tables")
    jobs.build_feature_tables(spark, _lines(spark, tables), t.user_profiles(), root, PERIOD, THRESHOLD, FRACTION, SEED, "churn")
    training, scoring = [
        spark.table(f"churn.{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("churn"), F.lit(0)).cast("long").alias("churners"), F.count_if(F.col("history_rows") == 0).alias("without_history"),
        )
        for name in ("training_features", "scoring_features")
    ]
    return training.unionAll(scoring)


def score_users(spark: SparkSession, tables: str) -> DataFrame:
    """The feature table with a predicted class for every row."""
    root = new_run_folder(spark, "score-users")
    result, feats = _trained_beside_features(spark, tables, root)
    return result.model.transform(feats).select(*schemas.FEATURE_COLUMNS, "pred")


def save_and_load_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions of the stored model, reloaded in a new session, beside those of the saved copy."""
    root = new_run_folder(spark, "save-load")
    result, feats = _trained_beside_features(spark, tables, root)
    fresh = spark.newSession()
    loaded = M.ChurnModel.load(fresh, f"{root}/model")
    before = result.model.transform(feats).drop("pruned_leaf", "risk").withColumnRenamed("pred", "pred_before")
    return loaded.transform(before).select("user_id", "pred", "pred_before")


def score_churn_model(spark: SparkSession, tables: str) -> DataFrame:
    """Stored model applied to the scoring table; prediction files read back."""
    root = new_run_folder(spark, "score")
    train, scoring = _both_tables(spark, tables, root)
    modeling.train_and_store(spark, train, f"{root}/model")
    return modeling.score_and_export(spark, f"{root}/model", scoring, f"{root}/predictions")


def rerun_scoring_alone(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring run twice from the stored model, each in a new session; the second read back."""
    root = new_run_folder(spark, "rescore")
    train, _ = _both_tables(spark, tables, root)
    modeling.train_and_store(spark, train, f"{root}/model")
    scoring_path = f"{root}/scoring"
    for _ in range(2):
        session = spark.newSession()
        out = modeling.score_and_export(
            session, f"{root}/model", read_features(session, scoring_path), f"{root}/predictions"
        )
    return out


def holdout_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """The stored model's accuracy, precision and recall on customers outside the sample."""
    root = new_run_folder(spark, "holdout")
    train, scoring = _both_tables(spark, tables, root)
    modeling.train_and_store(spark, train, f"{root}/model")
    scored = modeling.score_and_export(spark, f"{root}/model", scoring, f"{root}/predictions")
    return reporting.holdout_evaluation(feat.holdout_rows(scored, FRACTION, SEED))


def churn_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Raw tables to the published reporting table in one call."""
    t = ChurnTables(spark, tables)
    root = new_run_folder(spark, "end-to-end")
    codes = {"age_bands": t.age_bands(), "region_codes": t.region_codes()}
    return modeling.run_end_to_end(spark, t.activity_lines(), t.user_profiles(), root, code_lists=codes)


def _forecasts(spark: SparkSession, tables: str, root: str) -> DataFrame:
    return forecasting.forecast_churn(spark, _lines(spark, tables), ChurnTables(spark, tables).user_profiles(), root, PERIOD)


def forecast_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Who is expected to stop buying in the 21 days after the latest purchase."""
    found = _forecasts(spark, tables, new_run_folder(spark, "forecast"))
    return found.select("user_id", "as_of", "recency", "history_rows", "total_quantity", "total_value", "pred")


def backtest_churn_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """How well forecasts made at six earlier dates, 21 days apart, matched what customers then did."""
    root = new_run_folder(spark, "backtest")
    return forecasting.backtest(spark, _lines(spark, tables), ChurnTables(spark, tables).user_profiles(), root, period=PERIOD)


def plan_retention_campaign(spark: SparkSession, tables: str) -> DataFrame:
    """Customers to contact first, by churn risk times purchase value."""
    root = new_run_folder(spark, "campaign")
    planned = forecasting.plan_campaign(_forecasts(spark, tables, root), f"{root}/ranked")
    return planned.select("user_id", "as_of", "risk", "total_value", "expected_loss", "rank")
