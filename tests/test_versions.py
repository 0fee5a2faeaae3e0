"""Outputs kept in versions: a stopped write changes nothing, and earlier runs can be put back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.plans import modeling
from churnwise.sources import versions


def _predictions(spark, pred, n=3):
    """Made-up predictions with one class for all."""
    known = {"pred": F.lit(pred), "user_id": F.col("id").cast("string")}
    return spark.range(n).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.REPORT.fields])


def _classes(df):
    return sorted(r["pred"] for r in df.collect())


def _customers(spark, turned, n=200):
    """Made-up feature rows: those with a recency over 30 days churn, or the others if ``turned``."""
    recency = F.col("id") % 60
    known = {"user_id": F.col("id").cast("string"), "recency": recency, "churn": (recency > 30) != F.lit(turned)}
    return spark.range(n).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FEATURES])


def test_a_new_model_is_used_only_if_it_is_better(spark, tmp_path):
    models = str(tmp_path / "models")
    versions.replace(spark, models, lambda path: modeling.train_and_store(spark, _customers(spark, True), path))
    first = versions.in_use(spark, models)
    better = modeling.retrain(spark, _customers(spark, False), _customers(spark, False), models)
    assert {(r.model, r.rows, r.accuracy, r.in_use) for r in better.collect()} == {("stored", 200, 0.0, False), ("new", 200, 1.0, True)}
    second = versions.in_use(spark, models)
    assert second != first
    equal = modeling.retrain(spark, _customers(spark, False), _customers(spark, False), models)
    assert {(r.model, r.in_use) for r in equal.collect()} == {("stored", True), ("new", False)}
    assert versions.in_use(spark, models) == second
