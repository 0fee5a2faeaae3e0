"""Hand-worked feature rows for a small set of customers (period 21, threshold 0).

The anchor is 2020-03-31 08:00, so the cutoff day is 2020-03-10. The lines
and profiles are made up for this test; each customer pins one rule.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import features as feat
from churnwise.operators import ingest
from churnwise.operators.reporting import home_locations

LINES = [
    (1, 100, "03/01/2020 09:00", "u1", 1, 2, 10.0, "L1", "C1"),
    (2, 100, "03/01/2020 09:00", "u1", 2, 4, 20.0, "L1", "C2"),
    (3, 101, "03/07/2020 18:30", "u1", 1, 6, 30.0, "L2", "C1"),
    (4, 102, "03/31/2020 08:00", "u1", 3, 9, 99.0, "L3", "C3"),
    (5, 200, "03/10/2020 23:59", "u2", 1, 1, 5.0, "L1", "C1"),
    (6, 300, "03/11/2020 00:00", "u3", 2, 3, 7.5, "L1", "C2"),
    (7, 400, "1/1/2020 0:05", "u4", 4, 2, 8.0, None, "C1"),
    (8, 401, "1/11/2020 7:00", "u4", 4, 2, 8.0, None, "C1"),
    (9, 500, "02/01/2020 12:00", "u5", 5, 1, 4.0, "L2", "C2"),
    (10, 501, "not a date", "u5", 5, 1, 4.0, "L2", "C2"),
    (11, 600, "03/05/2020 10:00", "u6", -1, 5, 50.0, "L1", "C1"),
    (12, 601, "03/20/2020 10:00", "u6", 6, 1, 1.0, "L1", "C1"),
    (13, 601, "03/20/2020 10:00", "u6", 7, 1, 1.0, "L1", "C1"),
    (14, None, "03/02/2020 10:00", "u7", 1, 1, 2.0, "L1", "C1"),
    (15, 700, "03/25/2020 10:00", "u7", 1, 1, 2.0, "L1", "C1"),
    (16, 900, "03/03/2020 10:00", "u9", 1, 1, 1.0, "L1", "C1"),
]

PROFILES = [
    ("u1", "A", "A", "F", "retail"),
    ("u2", "B", "B", "M", "retail"),
    ("u3", "C", "C", "F", "retail"),
    ("u4", "K", "H", "M", "retail"),
    ("u5", "D", "Z", "F", "retail"),
    ("u6", "E", "E", "M", "retail"),
    ("u7", "F", "F", "F", "retail"),
    ("u8", "G", "G", "M", "retail"),
]

N = None
# user: history_rows, overall_rows, total_quantity, total_value, stddev_quantity,
# stddev_value, avg_gap_days, recency, 4 unique counts, churn, registration date
EXPECTED = {
    "u1": (3, 4, 12, 60.0, 2.0, 10.0, 3.0, 3, 2, 2, 2, 2, 0, dt.date(2020, 2, 29)),
    "u2": (1, 1, 1, 5.0, N, N, N, 0, 1, 1, 1, 1, 1, dt.date(2020, 3, 9)),
    "u3": (0, 1, 0, 0.0, N, N, N, N, 0, 0, 0, 0, 0, dt.date(2020, 3, 10)),
    "u4": (2, 2, 4, 16.0, 0.0, 0.0, 10.0, 59, 2, 1, 0, 1, 1, dt.date(2019, 12, 31)),
    "u5": (1, 2, 1, 4.0, N, N, N, 38, 1, 1, 1, 1, 0, dt.date(2020, 1, 31)),
    "u6": (1, 3, 5, 50.0, N, N, N, 5, 1, 1, 1, 1, 0, dt.date(2020, 3, 4)),
    "u7": (1, 1, 1, 2.0, N, N, N, 8, 0, 1, 1, 1, 1, dt.date(2020, 3, 1)),
}


@pytest.fixture(scope="module")
def lines(spark):
    raw = spark.createDataFrame(LINES, schemas.ACTIVITY_LINES)
    return ingest.with_parsed_time(raw)


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.createDataFrame(PROFILES, schemas.USER_PROFILES)


def test_features_match_hand_worked_rows(lines, profiles):
    feats = feat.churn_features(lines, profiles, 21, 0, extra=("first_time",))
    got = {}
    for r in feats.collect():
        got[r["user_id"]] = (
            r["history_rows"], r["overall_rows"], r["total_quantity"], r["total_value"],
            r["stddev_quantity"], r["stddev_value"], r["avg_gap_days"], r["recency"],
            r["unique_transactions"], r["unique_items"], r["unique_locations"], r["unique_categories"],
            r["churn"], r["first_time"].date() - dt.timedelta(days=1),
        )
    assert set(got) == set(EXPECTED)  # u8 has no lines, u9 no profile
    for user, row in EXPECTED.items():
        assert got[user] == pytest.approx(row), user


def test_ratios_divide_by_count_plus_one(lines, profiles):
    u1 = feat.churn_features(lines, profiles).where(F.col("user_id") == "u1").first()
    for noun in ("transaction", "item", "location", "category"):
        assert u1[f"quantity_per_{noun}"] == 4.0
        assert u1[f"value_per_{noun}"] == 20.0


def test_sentinel_counts_reproduce_off_by_one(lines, profiles):
    rows = {r["user_id"]: r for r in feat.churn_features(lines, profiles, counts="sentinel").collect()}
    assert rows["u4"]["unique_locations"] == -1
    assert rows["u4"]["quantity_per_location"] is None
    assert rows["u4"]["value_per_location"] is None
    assert rows["u6"]["unique_items"] == 0


def test_threshold_one(lines, profiles):
    churn = {r["user_id"]: r["churn"] for r in feat.churn_features(lines, profiles, 21, 1).collect()}
    assert churn["u1"] == 1 and churn["u5"] == 1 and churn["u6"] == 0


def test_churn_never_falls_as_threshold_rises(lines, profiles):
    prev = None
    for k in range(0, 4):
        churn = {r["user_id"]: r["churn"] for r in feat.churn_features(lines, profiles, 21, k).collect()}
        if prev:
            assert all(churn[u] >= prev[u] for u in churn)
        prev = churn


def test_shifting_all_times_by_whole_days_changes_no_feature(spark, lines, profiles):
    shifted = lines.withColumn("transaction_time", F.col("transaction_time") + F.expr("INTERVAL 40 DAYS"))
    cols = [c for c in schemas.FEATURE_COLUMNS]
    a = sorted(tuple(r) for r in feat.churn_features(lines, profiles).select(*cols).collect())
    b = sorted(tuple(r) for r in feat.churn_features(shifted, profiles).select(*cols).collect())
    assert a == b


def test_gap_days_ties_take_zero(lines):
    gaps = sorted(
        (r["gap_days"] if r["gap_days"] is not None else -1)
        for r in feat.gap_days(lines).where(F.col("user_id") == "u1").collect()
    )
    assert gaps == [-1, 0, 6, 24]


def test_home_location_ties_go_to_the_smallest_code(spark):
    # Made-up lines: u1 uses S2 and S1 twice each, u2 only has unlocated lines.
    rows = [
        (1, 1, "1/1/2024 9:00", "u1", 1, 1, 1.0, "S2", "c"),
        (2, 2, "1/2/2024 9:00", "u1", 1, 1, 1.0, "S2", "c"),
        (3, 3, "1/3/2024 9:00", "u1", 1, 1, 1.0, "S1", "c"),
        (4, 4, "1/4/2024 9:00", "u1", 1, 1, 1.0, "S1", "c"),
        (5, 5, "1/5/2024 9:00", "u1", 1, 1, 1.0, "WEB", "c"),
        (6, 6, "1/5/2024 9:00", "u2", 1, 1, 1.0, None, "c"),
    ]
    raw = spark.createDataFrame(rows, schemas.ACTIVITY_LINES)
    homes = {r["user_id"]: r["home_location"] for r in home_locations(raw).collect()}
    assert homes == {"u1": "S1"}
