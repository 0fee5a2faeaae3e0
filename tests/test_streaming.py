"""Streaming jobs on the hand-worked lines, delivered as files in two rounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import features as feat
from churnwise.operators import ingest
from churnwise.streaming import jobs as S
from compare import assert_same_rows
from test_golden import LINES, PROFILES


def _deliver(spark, landing, rows, part):
    spark.createDataFrame(rows, schemas.ACTIVITY_LINES).coalesce(1).write.parquet(f"{landing}/file-{part}")


def _run_twice(spark, tmp_path, start):
    """First the later half of the lines arrives, then (after a stop) the earlier half."""
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    late_first = sorted(LINES, key=lambda r: -r[0])
    for part, rows in enumerate((late_first[:8], late_first[8:])):
        _deliver(spark, landing, rows, part)
        start(S.read_line_stream(spark, landing), checkpoint).awaitTermination()


def test_streamed_features_equal_batch_features(spark, tmp_path):
    partials = str(tmp_path / "partials")
    _run_twice(spark, tmp_path, lambda stream, ck: S.stream_feature_partials(stream, partials, ck))
    profiles = spark.createDataFrame(PROFILES, schemas.USER_PROFILES)
    streamed = S.features_from_partials(spark, partials, profiles)
    lines = ingest.with_parsed_time(spark.createDataFrame(LINES, schemas.ACTIVITY_LINES))
    batch = feat.churn_features(lines, profiles)
    assert streamed.columns == batch.columns
    assert_same_rows(streamed.collect(), batch.collect(), rel=1e-9)


def test_first_days_of_values_are_grouped_one_column_at_a_time(spark):
    # Made-up lines: a repeated one, one without a time and one without any value.
    rows = [
        (1, 7, "1/2/2024 9:00", "u1", 5, 1, 1.0, "S1", "c"),
        (1, 7, "1/2/2024 9:00", "u1", 5, 1, 1.0, "S1", "c"),
        (2, 8, "1/1/2024 9:00", "u1", None, 1, 1.0, "S1", None),
        (3, 9, "no time", "u1", 6, 1, 1.0, "S2", "d"),
        (4, None, "1/3/2024 9:00", "u2", None, 1, 1.0, None, None),
    ]
    lines = ingest.with_parsed_time(spark.createDataFrame(rows, schemas.ACTIVITY_LINES))
    partials = S._value_partials(lines)
    assert sorted((r.user_id, r.kind, r.val, r.first_day.day) for r in partials.collect()) == [
        ("u1", "unique_categories", "c", 2),
        ("u1", "unique_items", "5", 2),
        ("u1", "unique_locations", "S1", 1),
        ("u1", "unique_transactions", "7", 2),
        ("u1", "unique_transactions", "8", 1),
    ]
    # No task groups the values of all columns together.
    plan = partials._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and plan.count("Aggregate") == 4


def test_streamed_registrations_take_late_lines(spark, tmp_path):
    log = str(tmp_path / "log")
    _run_twice(spark, tmp_path, lambda stream, ck: S.stream_first_activity(stream, log, ck))
    got = S.registrations(spark, log)
    lines = ingest.with_parsed_time(spark.createDataFrame(LINES, schemas.ACTIVITY_LINES))
    assert_same_rows(got.collect(), ingest.first_activity(lines).collect())
    u1 = got.where(F.col("user_id") == "u1").first()
    assert str(u1["registration_date"]) == "2020-02-29"


def test_streamed_ingest_writes_each_line_once(spark, tmp_path):
    table = str(tmp_path / "acts")
    _run_twice(spark, tmp_path, lambda stream, ck: S.stream_ingest_activities(stream, table, ck))
    got = spark.read.schema(schemas.ACTIVITIES).parquet(table)
    assert got.count() == len(LINES)
    assert got.where(F.col("year").isNull()).count() == 1
