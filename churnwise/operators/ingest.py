"""Shaping raw purchase lines and profiles into the activity and user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.time import calendar_keys, parse_transaction_time, registration_date

ACTIVITY_COLUMNS = (
    "transaction_id",
    "transaction_time",
    "user_id",
    "item_id",
    "quantity",
    "value",
    "location",
    "product_category",
)


def with_parsed_time(raw: DataFrame, text_col: str = "transaction_time") -> DataFrame:
    """Replaces the time text of raw lines by the parsed ``timestamp_ntz``."""
    return raw.withColumn(text_col, parse_transaction_time(F.col(text_col)))


def normalize_activities(raw: DataFrame) -> DataFrame:
    """The eight-column activity form: row number dropped, time parsed, text untouched."""
    return with_parsed_time(raw).select(*ACTIVITY_COLUMNS)


def with_calendar_keys(df: DataFrame, ts_col: str = "transaction_time") -> DataFrame:
    """Adds string ``year``, ``month`` and ``day`` keys; NULL when the time is NULL."""
    return df.withColumns(calendar_keys(F.col(ts_col)))


def first_activity(activities: DataFrame) -> DataFrame:
    """Each user's first purchase time and registration date (the day before).

    Users are non-null ids compared exactly. The minimum is a partial
    aggregate, so a user holding a large share of all lines costs no more
    than any other.
    """
    return (
        activities.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("transaction_time").alias("first_time"))
        .withColumn("registration_date", registration_date(F.col("first_time")))
    )


def registered_users(profiles: DataFrame, activities: DataFrame) -> DataFrame:
    """Profile rows of users who bought at least once, with their registration date.

    Repeated profile rows all stay; profiles without lines and lines without a
    profile give no row. The partition keys are the calendar parts of the
    registration date.
    """
    first = first_activity(activities).select("user_id", "registration_date")
    users = profiles.join(first, "user_id", "inner")
    return users.select(
        "user_id",
        "age",
        "address",
        "gender",
        "user_type",
        "registration_date",
        *[c.alias(k) for k, c in calendar_keys(F.col("registration_date")).items()],
    )
