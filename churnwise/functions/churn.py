"""Column expressions of the churn definition.

The anchor is the latest purchase time of the whole activity table; the
cutoff is the anchor's date minus the churn period. Lines dated on or before
the cutoff are history, all others (null times included) are outcome lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PERIOD_DAYS = 21
DEFAULT_THRESHOLD = 0


def cutoff_date(anchor: Column, period: int) -> Column:
    """Date of the anchor minus ``period`` days; that day is still history."""
    return F.date_sub(F.to_date(anchor), int(period))


def is_history(ts: Column, anchor: Column, period: int) -> Column:
    """True for a line dated on or before the cutoff; false for null times."""
    return F.coalesce(F.to_date(ts) <= cutoff_date(anchor, period), F.lit(False))


def recency(last_history_time: Column, anchor: Column, period: int) -> Column:
    """Days from the last history line to the cutoff; NULL without history."""
    return (F.datediff(F.to_date(anchor), F.to_date(last_history_time)) - F.lit(int(period))).cast(
        "int"
    )


def per_unique(total: Column, unique_count: Column) -> Column:
    """``total / (count + 1)`` as a double; NULL when the divisor is 0."""
    return F.try_divide(total.cast("double"), (unique_count + F.lit(1)).cast("double"))


def churn_label(history_rows: Column, overall_rows: Column, threshold: int) -> Column:
    """1 when there is history and at most ``threshold`` lines came after it."""
    return (
        (history_rows > 0) & ((overall_rows - history_rows) <= F.lit(int(threshold)))
    ).cast("int")
