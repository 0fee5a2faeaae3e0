"""Round trips of the writers, partition overwrite rules, and plan shape checks."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.functions.time import parse_transaction_time
from churnwise.operators import features as feat
from churnwise.operators import ingest
from churnwise.operators.snapshots import feature_snapshots
from churnwise.plans import jobs, runs
from churnwise.sources import partitioned as part
from churnwise.sources.raw import ChurnTables
from churnwise.sources.text_tables import read_features, write_features
from compare import assert_same_rows

# Made-up awkward text values: separators, quotes, line breaks, blanks, empty, non-ASCII.
ODD_TEXT = ["a,b", 'say "hi"', "two\nlines", " lead", "trail ", "", "Café/Grains", None, "M"]


def _odd_features(spark):
    base = [None] * len(schemas.FEATURE_COLUMNS)
    rows = []
    for i, text in enumerate(ODD_TEXT):
        r = list(base)
        r[0] = f"u{i}"
        r[1] = i
        r[2] = 1.0 / (i + 1)
        r[6] = i if i % 2 else None
        r[19] = text
        r[21] = text
        r[23] = i % 2
        rows.append(tuple(r))
    return spark.createDataFrame(rows, schemas.FEATURES)


def test_feature_text_round_trip_keeps_every_value(spark, tmp_path):
    df = _odd_features(spark)
    write_features(df, str(tmp_path / "t"))
    back = read_features(spark, str(tmp_path / "t"))
    assert back.columns == list(schemas.FEATURE_COLUMNS)
    assert_same_rows(back.collect(), df.collect())


def test_dynamic_overwrite_keeps_other_days(spark, tmp_path):
    raw = spark.createDataFrame(
        [
            (1, 1, "1/1/2024 9:00", "u1", 1, 1, 1.0, "S1", "c"),
            (2, 2, "1/2/2024 9:00", "u1", 1, 1, 1.0, "S1", "c"),
            (3, 3, "bad", "u1", 1, 1, 1.0, "S1", "c"),
        ],
        schemas.ACTIVITY_LINES,
    )
    path = str(tmp_path / "acts")
    jobs.ingest_activities(spark, raw, path)
    fix = raw.where(F.col("row_num") == 2).withColumn("quantity", F.lit(5).cast("long"))
    out = jobs.ingest_activities(spark, fix, path)
    got = sorted((r["day"] or "", r["quantity"]) for r in out.collect())
    assert got == [("", 1), ("1", 1), ("2", 5)]
    assert out.schema["year"].dataType.simpleString() == "string"


def test_stopped_ingest_leaves_table_unchanged_and_rerun_is_exact(spark, tmp_path):
    raw = spark.range(200).select(
        F.col("id").alias("row_num"),
        F.col("id").alias("transaction_id"),
        F.format_string("%d/%d/2024 9:00", (F.col("id") % 12) + 1, (F.col("id") % 28) + 1).alias(
            "transaction_time"
        ),
        F.lit("u").alias("user_id"),
        F.col("id").alias("item_id"),
        F.col("id").alias("quantity"),
        F.lit(1.0).alias("value"),
        F.lit("S").alias("location"),
        F.lit("c").alias("product_category"),
    )
    path = str(tmp_path / "acts")
    failing = raw.withColumn(
        "quantity", F.when(F.col("row_num") == 150, F.raise_error(F.lit("stop"))).otherwise(F.col("quantity"))
    )
    with pytest.raises(Exception):
        jobs.ingest_activities(spark, failing, path)
    out = jobs.ingest_activities(spark, raw, path)
    assert out.count() == 200
    assert out.agg(F.sum("quantity")).first()[0] == sum(range(200))


def test_approx_counts_within_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = runs.unique_counts(spark, tables)
    approx = runs.approx_unique_counts(spark, tables).toDF(
        "user_id", *[f"a_{c}" for c in feat.UNIQUE_SOURCES]
    )
    joined = exact.join(approx, "user_id").collect()
    for c in feat.UNIQUE_SOURCES:
        ok = 0
        for r in joined:
            e, a = r[c], r[f"a_{c}"]
            assert a >= 0 and (e != 0 or a == 0)
            ok += abs(a - e) <= -(-5 * e // 100)
        assert ok >= 0.95 * len(joined), c


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_or_cartesian_and_prunes_columns(spark, tables):
    plan = _plan(runs.churn_features(spark, tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "row_num" not in plan.split("ReadSchema")[1].split("\n")[0]


def _value_aggregates(df, key: str) -> list[str]:
    """The plan's aggregations with one group for each distinct value of a user."""
    found = [line for line in _plan(df).splitlines() if "Aggregate(keys=[" in line and f"{key}#" in line.split("functions=")[0]]
    assert found
    return found


def test_distinct_numbers_and_texts_are_counted_apart(spark, tables):
    for line in _value_aggregates(runs.churn_features(spark, tables), "gid"):
        assert not ("transaction_id" in line and "location" in line)


def test_stored_lines_give_the_same_features_without_parsing_again(spark, tables, tmp_path):
    t = ChurnTables(spark, tables)
    lines = jobs.store_lines(spark, t.activity_lines(), str(tmp_path / "lines"))
    found = feat.churn_features(lines, t.user_profiles())
    assert "regexp" not in _plan(found).lower()
    assert_same_rows(found.collect(), runs.churn_features(spark, tables).collect())


def test_lines_are_brought_together_by_customer_once(spark, tables):
    together = [line for line in _plan(runs.churn_features(spark, tables)).splitlines() if "REPARTITION_BY_COL" in line]
    assert len(together) == 1 and "user_id" in together[0]


@pytest.mark.parametrize("counts", ["exact", "sentinel"])
def test_busy_customers_get_the_same_features(spark, counts):
    # Made-up lines: one customer with most of them, nulls, and lines after the cutoff or without a time.
    rows = [(i, i // 3, f"{1 + i % 3}/{1 + i % 28}/2024 9:00", "busy" if i % 4 else f"u{i % 20}", i % 7 or None, i % 5, i / 4, "S" if i % 3 else None, f"c{i % 6}") for i in range(400)]
    rows += [(400, None, "never", "busy", 1, None, None, "S", "c"), (401, 1, "1/1/2024 9:00", None, 1, 1, 1.0, "S", "c"), (402, 1, "never", "untimed", 1, 1, 1.0, "S", "c")]
    lines = ingest.with_parsed_time(spark.createDataFrame(rows, schemas.ACTIVITY_LINES))
    assert [r.user_id for r in feat.busy_users(lines, 100).collect()] == ["busy"]
    alone, some, every = [feat.user_aggregates(lines, counts=counts, busy=busy).collect() for busy in (1000, 100, 1)]
    assert len(alone) == 7
    assert_same_rows(some, alone)
    assert_same_rows(every, alone)


def test_rows_of_distinct_values_carry_no_other_aggregates(spark, tables):
    for line in _value_aggregates(runs.churn_features(spark, tables), "gid"):
        assert "functions=[]" in line
    t = ChurnTables(spark, tables)
    for line in _value_aggregates(feature_snapshots(ingest.with_parsed_time(t.activity_lines()), t.user_profiles(), last=2), "item"):
        assert "max(slot" in line and "quantity" not in line


def test_time_parse_cuts_each_field_once():
    # Month and day together, date, year and clock.
    assert str(parse_transaction_time("t")).count("substring_index") <= 5


def test_quarantine_writes_lanes_without_sorting_lines(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("a partitioned write sorts lines in memory")

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.partitionBy", refuse)
    rows = [(1, 1, "1/1/2024 9:00", "a", 1, 1, 1.0, "S", "c"), (2, 1, "never", "a", 1, 1, 1.0, "S", "c"), (3, 1, "1/1/2024 9:00", None, 1, 1, 1.0, "S", "c")]
    raw = spark.createDataFrame(rows, schemas.ACTIVITY_LINES)
    for lines, good, bad in ((raw, [1], {2: "bad_time", 3: "missing_user_id"}), (raw.where("row_num = 1"), [1], {})):
        usable, quarantined = jobs.split_quarantine(spark, lines, str(tmp_path / "lanes"))
        assert [r.row_num for r in usable.collect()] == good
        assert {r.row_num: r.reason for r in quarantined.collect()} == bad


def test_month_scan_prunes_partitions(spark, tables, tmp_path):
    path = str(tmp_path / "acts")
    jobs.ingest_activities(spark, runs.read_activity_lines(spark, tables), path)
    month = part.scan_month(part.read_activities(spark, path), "2025", "5")
    plan = _plan(month)
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "(year" in filters and "= 2025)" in filters and "(month" in filters and "= 5)" in filters
    assert "PushedFilters: []" in plan  # nothing left to filter row by row


def test_gap_days_window_sees_distinct_minutes_only(spark):
    # Made-up hot account: 500 lines in the same minute.
    rows = [(i, i, "1/1/2024 9:00", "hot", 1, 1, 1.0, "S", "c") for i in range(500)]
    rows.append((999, 999, "1/3/2024 9:00", "hot", 1, 1, 1.0, "S", "c"))
    raw = spark.createDataFrame(rows, schemas.ACTIVITY_LINES)
    gaps = [r["gap_days"] for r in feat.gap_days(ingest.with_parsed_time(raw)).collect()]
    assert len(gaps) == 501
    assert sorted(g for g in gaps if g is not None) == [0] * 499 + [2]
    assert gaps.count(None) == 1
