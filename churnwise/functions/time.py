"""Column expressions for transaction times and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text form of a transaction time: month/day/year hour:minute, with
# one or two digits for month, day and hour, four for the year and two for
# the minute, and nothing else around it.
TIME_TEXT_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_transaction_time(text) -> Column:
    """Month-first ``M/d/yyyy H:mm`` text to ``timestamp_ntz``.

    Text that does not have exactly that form, or that names no real calendar
    minute (30 February, hour 24), gives NULL. The fields are put in the order
    that Spark's own cast reads, which checks the calendar; the result never
    depends on the session time zone and never raises under ANSI mode.
    """
    text = _col(text)
    # One regex checks the shape and puts the fields in order. Text of another
    # shape stays as it is; with a slash that early, the cast reads none of it.
    ordered = F.regexp_replace(text, TIME_TEXT_PATTERN, "$3-$1-$2 $4:$5:00")
    return F.when(F.substring(text, 1, 3).contains("/"), ordered.try_cast("timestamp_ntz"))


def calendar_keys(ts) -> dict[str, Column]:
    """Year, month and day of a time as unpadded decimal text ('2024', '1', '7')."""
    ts = _col(ts)
    return {
        "year": F.year(ts).cast("string"),
        "month": F.month(ts).cast("string"),
        "day": F.dayofmonth(ts).cast("string"),
    }


def registration_date(first_time) -> Column:
    """The registration date: the day before the first purchase."""
    return F.date_sub(F.to_date(_col(first_time)), 1)
