"""Feature snapshots, forecasts and retention reports against plain Python and the plain feature table."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import features as feat
from churnwise.operators import retention
from churnwise.operators.model import TreeSettings
from churnwise.operators.snapshots import feature_snapshots
from churnwise.plans import forecasting, runs
from churnwise.sources.raw import ChurnTables

SMALL = TreeSettings(folds=2, max_depth=3)


@pytest.fixture(scope="module")
def lines(spark, tables):
    kept = runs._lines(spark, tables).cache()
    yield kept
    kept.unpersist()  # other tests' plans would read it instead of the files


@pytest.fixture(scope="module")
def anchor(lines):
    return lines.agg(F.max("transaction_time")).first()[0].date()


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6))


def rows_by_text(df):
    return sorted((tuple(r) for r in df.select(*schemas.FEATURE_COLUMNS).collect()), key=lambda r: (r[0], str(r[19:23])))


def test_snapshots_equal_the_feature_table_of_their_date(spark, tables, lines, anchor):
    profiles = ChurnTables(spark, tables).user_profiles()
    snapshots = feature_snapshots(lines, profiles, last=3).cache()
    for back in (1, 3):
        known = lines.where(F.col("transaction_time").isNull() | (F.to_date("transaction_time") <= F.lit(anchor - dt.timedelta(21 * (back - 1)))))
        # The last date of a window may have no line, so the cutoff is given through the anchor.
        end = F.lit(dt.datetime.combine(anchor - dt.timedelta(21 * (back - 1)), dt.time(12))).cast("timestamp_ntz")
        expected = feat.user_features(known, anchor=end).join(profiles, "user_id")
        got, want = rows_by_text(snapshots.where(F.col("periods_back") == back)), rows_by_text(expected)
        assert len(got) == len(want) > 0
        for a, b in zip(got, want, strict=True):
            assert all(same(x, y) for x, y in zip(a, b, strict=True)), (a, b)
    today = {r.user_id: (r.recency, r.history_rows, r.unique_items) for r in snapshots.where("periods_back = 0 AND history_rows > 0").collect()}
    plain = {r.user_id: (r.recency, r.history_rows, r.unique_items) for r in feat.churn_features(lines, profiles, 0).where("history_rows > 0").collect()}
    assert today == plain


def test_snapshots_gather_lines_once_and_spread_busy_customers(spark, tables, lines):
    profiles = ChurnTables(spark, tables).user_profiles()
    alone, some, every = [feature_snapshots(lines, profiles, last=3, first=1, busy=busy) for busy in (10**9, 200, 1)]
    assert alone._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    assert 0 < feat.busy_users(lines, 200).count() < feat.busy_users(lines, 1).count()
    expected = sorted(map(tuple, alone.collect()), key=str)
    for other in (some, every):
        found = sorted(map(tuple, other.collect()), key=str)
        assert len(found) == len(expected) > 0
        by_key = [{(r[0], r[-1], *map(str, r[19:23])): r for r in rows} for rows in (found, expected)]
        assert by_key[0].keys() == by_key[1].keys()
        assert all(same(x, y) for key, row in by_key[0].items() for x, y in zip(row, by_key[1][key], strict=True))


def test_forecast_ignores_what_came_later(spark, tables, lines, anchor, tmp_path):
    profiles = ChurnTables(spark, tables).user_profiles()
    early = lines.where(F.col("transaction_time").isNull() | (F.to_date("transaction_time") <= F.lit(anchor - dt.timedelta(21))))
    marker = early.limit(1).withColumn("transaction_time", F.lit(dt.datetime.combine(anchor - dt.timedelta(21), dt.time(12))).cast("timestamp_ntz")).withColumn("user_id", F.lit(None).cast("string"))
    then = forecasting.forecast_churn(spark, early.unionAll(marker), profiles, str(tmp_path / "then"), settings=SMALL)
    assert {r.as_of for r in then.select("as_of").distinct().collect()} == {anchor - dt.timedelta(21)}
    assert then.where("pred IS NULL OR risk IS NULL").count() == 0
    report = {r.as_of: r for r in forecasting.backtest(spark, lines, profiles, str(tmp_path / "back"), dates=2, settings=SMALL).collect()}
    assert sorted(report) == [anchor - dt.timedelta(42), anchor - dt.timedelta(21)]
    churned = {r.user_id: r.churn for r in feat.user_features(lines).collect()}
    pairs = [(r.pred, churned[r.user_id]) for r in then.collect()]
    row = report[anchor - dt.timedelta(21)]
    assert (row.customers, row.churners) == (len(pairs), sum(c for _, c in pairs))
    assert row.accuracy == pytest.approx(sum(p == c for p, c in pairs) / len(pairs))
    planned = forecasting.plan_campaign(then, str(tmp_path / "ranked")).collect()
    losses = [r.expected_loss for r in planned if r.expected_loss is not None]
    assert all(r["rank"] == 1 + sum(x > r.expected_loss for x in losses) for r in planned if r.expected_loss is not None)
    assert len(planned) == len({r.user_id for r in planned}) == len({u for u in (r.user_id for r in then.collect())})


def test_a_forecast_without_a_past_expects_no_churn(spark, tmp_path):
    none = spark.createDataFrame([], schemas.ACTIVITY_LINES).withColumn("transaction_time", F.lit(None).cast("timestamp_ntz"))
    people = spark.createDataFrame([("u1", "A", "A", "F", "retail")], schemas.USER_PROFILES)
    assert forecasting.forecast_churn(spark, none, people, str(tmp_path)).count() == 0
    assert [r.customers for r in forecasting.backtest(spark, none, people, str(tmp_path), dates=2).collect()] == [0, 0]


def purchase_days(lines):
    days = defaultdict(set)
    for r in lines.where("user_id IS NOT NULL AND transaction_time IS NOT NULL").collect():
        days[r.user_id].add(r.transaction_time.date())
    return days


def made_up_lines(spark):
    """Made-up days of four customers: gaps, single periods, repeats, and a null time."""
    days = {"a": [0, 1, 1, 30, 70], "b": [0], "c": [22, 23, 100, 101], "d": [130, None], None: [5]}
    rows = [(u, None if d is None else dt.datetime(2024, 6, 30, 9) - dt.timedelta(d)) for u, ds in days.items() for d in ds]
    return spark.createDataFrame(rows, "user_id string, transaction_time timestamp_ntz")


@pytest.mark.parametrize("made_up", [True, False])
def test_retention(spark, lines, made_up):
    lines = made_up_lines(spark) if made_up else lines
    days = purchase_days(lines)
    end = lines.agg(F.max("transaction_time")).first()[0].date()
    active = {u: {(end - d).days // 21 for d in ds} for u, ds in days.items()}
    want = {}
    for slot in set().union(*active.values()):
        now, before = {u for u in active if slot in active[u]}, {u for u in active if slot + 1 in active[u]}
        new = {u for u in now if max(active[u]) == slot}
        want[end - dt.timedelta(21 * slot)] = (len(now), len(new), len(now & before), len(now - before - new), len(before - now))
    assert {r[0]: tuple(r)[1:] for r in retention.retention_by_period(lines).collect()} == want


@pytest.mark.parametrize("made_up", [True, False])
def test_return_after_silence(spark, lines, made_up):
    lines = made_up_lines(spark) if made_up else lines
    end = lines.agg(F.max("transaction_time")).first()[0].date()
    closed, opened = [], []
    for ds in purchase_days(lines).values():
        ds = sorted(ds)
        closed += [(b - a).days for a, b in zip(ds, ds[1:])]
        opened.append((end - ds[-1]).days)
    still, want = 1.0, {}
    for length in sorted(set(closed)):
        risk, back = sum(x >= length for x in closed + opened), closed.count(length)
        still *= 1 - back / risk
        want[length] = (risk, back, pytest.approx(still))
    assert {r[0]: tuple(r)[1:] for r in retention.return_after_silence(lines).collect()} == want
