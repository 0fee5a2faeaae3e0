"""Checks on raw deliveries before features are built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.time import parse_transaction_time
from churnwise.schemas import ACTIVITY_LINES

RAW_COLUMNS = tuple(f.name for f in ACTIVITY_LINES.fields)

# Validation checks of raw purchase lines, in report order.
QUALITY_CHECKS = (
    "missing_transaction_id",
    "missing_time",
    "bad_time",
    "missing_user_id",
    "unknown_user",
    "missing_item_id",
    "missing_quantity",
    "missing_value",
    "missing_location",
    "missing_category",
    "repeated_row",
)


def _row_checks() -> dict[str, F.Column]:
    t = F.col("transaction_time")
    return {
        "missing_transaction_id": F.col("transaction_id").isNull(),
        "missing_time": t.isNull(),
        "bad_time": t.isNotNull() & parse_transaction_time(t).isNull(),
        "missing_user_id": F.col("user_id").isNull(),
        "missing_item_id": F.col("item_id").isNull(),
        "missing_quantity": F.col("quantity").isNull(),
        "missing_value": F.col("value").isNull(),
        "missing_location": F.col("location").isNull(),
        "missing_category": F.col("product_category").isNull(),
    }


def activity_quality_report(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Eleven rows ``(check, rows)``: how many raw lines fail each check.

    One scan. Identical lines are first collapsed with their multiplicity
    (this both counts repeats and shrinks the data), per-check counts are
    then summed per user id, and only the per-user rows meet the distinct
    profile ids to find unknown users. A user holding a large share of all
    lines therefore never concentrates in one task.
    """
    groups = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    per_user = groups.groupBy("user_id").agg(
        F.sum(n).alias("lines"),
        F.sum(n - 1).alias("repeated_row"),
        *[F.sum(F.when(cond, n).otherwise(F.lit(0))).alias(name) for name, cond in _row_checks().items()],
    )
    known = (
        profiles.where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("has_profile", F.lit(True))
    )
    flagged = per_user.join(known, "user_id", "left")
    unknown = F.when(
        F.col("user_id").isNotNull() & F.col("has_profile").isNull(), F.col("lines")
    ).otherwise(F.lit(0))
    totals = flagged.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_CHECKS if c != "unknown_user"],
        F.coalesce(F.sum(unknown), F.lit(0)).cast("long").alias("unknown_user"),
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return totals.select(F.expr(f"stack({len(QUALITY_CHECKS)}, {pairs}) AS (`check`, rows)"))


def tag_quarantine(raw: DataFrame) -> DataFrame:
    """Adds ``reason``: 'missing_user_id', 'bad_time' (time absent or malformed) or NULL."""
    t = parse_transaction_time(F.col("transaction_time"))
    reason = F.when(F.col("user_id").isNull(), F.lit("missing_user_id")).when(
        t.isNull(), F.lit("bad_time")
    )
    return raw.withColumn("reason", reason)


def repeated_profiles(profiles: DataFrame) -> DataFrame:
    """Users with more than one profile row: row count and distinct versions.

    A version is a combination of the four attributes; NULL counts as a
    value (struct equality treats NULL fields as equal).
    """
    attrs = F.struct("age", "address", "gender", "user_type")
    return (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(attrs).alias("versions"))
        .where(F.col("rows") > 1)
    )
