"""Table jobs compared with their expected-result SQL, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from churnwise.plans import expected_sql, runs
from compare import assert_matches_sql, duck

EXACT_JOBS = [
    "read_activity_lines",
    "read_user_profiles",
    "read_age_bands",
    "read_region_codes",
    "parse_transaction_time",
    "normalize_activities",
    "calendar_partition_keys",
    "first_activity",
    "anchor_time",
    "flag_history",
    "gap_days",
    "user_history_aggregates",
    "unique_counts",
    "unique_counts_sentinel",
    "recency_days",
    "quantity_ratios",
    "value_ratios",
    "churn_label",
    "churn_features",
    "churn_features_sentinel_counts",
    "training_sample",
    "ingest_activities",
    "ingest_users",
    "scan_activity_month",
    "daily_partition_counts",
    "register_churn_tables",
    "build_training_features",
    "build_scoring_features",
    "write_read_features",
    "activity_quality_report",
    "quarantine_bad_activity_lines",
    "repeated_profiles",
    "churn_by_period_sweep",
    "churn_by_threshold_sweep",
    "churn_by_registration_month",
    "churn_by_home_location",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql(spark, folder, name):
    df = getattr(runs, name)(spark, folder)
    sql = getattr(expected_sql, name.upper() + "_SQL")
    assert_matches_sql(df, duck(folder), sql)
