"""Reports over features and predictions: sweeps, cohorts, segments, greetings.

All reports are aggregations that Spark computes partially on each task
before a small final merge. Spark chooses how to join the two code lists by
their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions import churn as C
from churnwise.functions.time import registration_date
from churnwise.operators.features import anchor_of

# Replies of the login page, by stored prediction.
REPLY_INVALID = "Please enter a valid user ID."
REPLY_WELCOME_BACK = "Welcome back to our store!"
REPLY_LOYAL = "Thank you for being our loyal customer!"

DEFAULT_PERIODS = (7, 14, 21, 30, 60, 90)
DEFAULT_THRESHOLDS = (0, 1, 2, 3, 5, 10)


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _stack(df: DataFrame, key: str, keys, measures: tuple[str, ...]) -> DataFrame:
    """Turns columns ``<measure>_<k>`` of a one-row frame into one row per key."""
    parts = []
    for k in keys:
        parts.append(f"CAST({int(k)} AS INT)")
        parts += [f"`{m}_{k}`" for m in measures]
    names = ", ".join([f"`{key}`"] + [f"`{m}`" for m in measures])
    return df.select(F.expr(f"stack({len(keys)}, {', '.join(parts)}) AS ({names})"))


def _per_user_counts(lines: DataFrame, periods) -> DataFrame:
    """Per user: lines with a transaction id, and history lines for each period."""
    t = F.col("transaction_time")
    # One projected anchor column: the anchor subquery runs once for all periods.
    lines = lines.withColumn("_anchor", anchor_of(lines))
    aggs = [F.count("transaction_id").alias("overall_rows")]
    aggs += [F.count_if(C.is_history(t, F.col("_anchor"), p)).alias(f"history_{p}") for p in periods]
    return lines.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs)


def churn_by_period_sweep(
    lines: DataFrame,
    profiles: DataFrame,
    periods=DEFAULT_PERIODS,
    threshold: int = C.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Customers, churners and customers without history for each churn period.

    All periods come from one aggregation over the lines (one history count
    per period), not from one feature build per period.
    """
    rows = _per_user_counts(lines, periods).join(profiles.select("user_id"), "user_id")
    overall = F.col("overall_rows")
    aggs = []
    for p in periods:
        h = F.col(f"history_{p}")
        aggs += [
            F.count(F.lit(1)).alias(f"customers_{p}"),
            F.coalesce(F.sum(C.churn_label(h, overall, threshold)), F.lit(0)).cast("long").alias(f"churners_{p}"),
            F.count_if(h == 0).alias(f"no_history_{p}"),
        ]
    out = _stack(rows.agg(*aggs), "period_days", periods, ("customers", "churners", "no_history"))
    return out.withColumn("churn_rate", _rate(F.col("churners"), F.col("customers")))


def churn_by_threshold_sweep(
    lines: DataFrame,
    profiles: DataFrame,
    thresholds=DEFAULT_THRESHOLDS,
    period: int = C.DEFAULT_PERIOD_DAYS,
) -> DataFrame:
    """Customers and churners for each churn threshold, from one aggregation."""
    rows = _per_user_counts(lines, (period,)).join(profiles.select("user_id"), "user_id")
    h, overall = F.col(f"history_{period}"), F.col("overall_rows")
    aggs = []
    for k in thresholds:
        aggs += [
            F.count(F.lit(1)).alias(f"customers_{k}"),
            F.coalesce(F.sum(C.churn_label(h, overall, k)), F.lit(0)).cast("long").alias(f"churners_{k}"),
        ]
    out = _stack(rows.agg(*aggs), "threshold", thresholds, ("customers", "churners"))
    return out.withColumn("churn_rate", _rate(F.col("churners"), F.col("customers")))


def churn_by_registration_month(features_with_first_time: DataFrame) -> DataFrame:
    """Customers, churners, churn rate and mean spend by registration month.

    The input carries ``first_time``; the registration date is the day
    before it, and a missing date forms its own group.
    """
    month = F.date_format(registration_date(F.col("first_time")), "yyyy-MM")
    return (
        features_with_first_time.groupBy(month.alias("registration_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("churn"), F.lit(0)).cast("long").alias("churners"),
            F.avg("total_value").alias("avg_total_value"),
        )
        .select(
            "registration_month",
            "customers",
            "churners",
            _rate(F.col("churners"), F.col("customers")).alias("churn_rate"),
            "avg_total_value",
        )
    )


def home_locations(lines: DataFrame) -> DataFrame:
    """Each user's most used location (ties: the smallest code), over all lines.

    Lines are counted per ``(user, location)`` with partial aggregation, then
    the winner per user is a ``min`` over ``(-count, location)``: no window,
    so a hot account costs one small aggregate per task.
    """
    counts = (
        lines.where(F.col("user_id").isNotNull() & F.col("location").isNotNull())
        .groupBy("user_id", "location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("location").alias("loc")))
    return counts.groupBy("user_id").agg(best["loc"].alias("home_location"))


def churn_by_home_location(features: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers, churners and churn rate by home location (NULL: no located line)."""
    homes = home_locations(lines)
    return (
        features.join(homes, "user_id", "left")
        .groupBy("home_location")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("churn"), F.lit(0)).cast("long").alias("churners"),
        )
        .withColumn("churn_rate", _rate(F.col("churners"), F.col("customers")))
    )


def enrich_predictions(predictions: DataFrame, age_bands: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Decodes age and address codes; unknown or NULL codes give NULLs, rows stay.

    Codes are matched exactly.
    """
    ages = age_bands.select("age", "age_range")
    regions = region_codes.select("address", "region", "latitude", "longitude")
    return (
        predictions.join(ages, "age", "left")
        .join(regions, "address", "left")
        .select("user_id", "pred", "churn", "age", "address", "age_range", "region", "latitude", "longitude")
    )


def compare_predictions(scored: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of ``pred`` against ``churn``."""
    p, y = F.col("pred"), F.col("churn")
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((p == 1) & (y == 1)).alias("true_pos"),
        F.count_if((p == 1) & (y == 0)).alias("false_pos"),
        F.count_if((p == 0) & (y == 0)).alias("true_neg"),
        F.count_if((p == 0) & (y == 1)).alias("false_neg"),
    )
    return agg.select(
        "rows",
        "true_pos",
        "false_pos",
        "true_neg",
        "false_neg",
        _rate(F.col("true_pos") + F.col("true_neg"), F.col("rows")).alias("accuracy"),
        _rate(F.col("true_pos"), F.col("true_pos") + F.col("false_pos")).alias("precision"),
        _rate(F.col("true_pos"), F.col("true_pos") + F.col("false_neg")).alias("recall"),
    )


def holdout_evaluation(scored_holdout: DataFrame) -> DataFrame:
    """Held-out rows, majority-class share, accuracy, precision and recall."""
    m = compare_predictions(scored_holdout)
    positives = F.col("true_pos") + F.col("false_neg")
    majority = F.greatest(positives, F.col("rows") - positives)
    return m.select(
        "rows",
        _rate(majority, F.col("rows")).alias("majority_share"),
        "accuracy",
        "precision",
        "recall",
    )


def segment_report(enriched: DataFrame, by: str = "age_range") -> DataFrame:
    """Customers, observed and predicted churn per segment; NULL is one segment."""
    return (
        enriched.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("churn"), F.lit(0)).cast("long").alias("churners"),
            F.coalesce(F.sum("pred"), F.lit(0)).cast("long").alias("predicted"),
        )
        .select(
            by,
            "customers",
            "churners",
            _rate(F.col("churners"), F.col("customers")).alias("churn_rate"),
            "predicted",
            _rate(F.col("predicted"), F.col("customers")).alias("predicted_rate"),
        )
    )


def region_churn_map(enriched: DataFrame) -> DataFrame:
    """One point per region: coordinates, customers, observed and predicted churn rate."""
    return enriched.groupBy("region").agg(
        F.max("latitude").alias("latitude"),
        F.max("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("churn").cast("double")).alias("churn_rate"),
        F.avg(F.col("pred").cast("double")).alias("predicted_rate"),
    )


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per user id: the largest ``pred`` of its rows."""
    return predictions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("pred").alias("pred"))


def prediction_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers by their predicted class in two scoring runs.

    A customer with several rows in a run counts once, with the largest
    class; one that a run lacks has NULL for it, which is no change.
    """
    runs = latest_predictions(before).withColumnRenamed("pred", "pred_before").join(
        latest_predictions(after).withColumnRenamed("pred", "pred_after"), "user_id", "full"
    )
    changed = F.coalesce(F.col("pred_before") != F.col("pred_after"), F.lit(False))
    return runs.groupBy("pred_before", "pred_after").agg(F.count(F.lit(1)).alias("customers")).withColumn("changed", changed)


def reply_for(pred: Column) -> Column:
    """The greeting text for a stored prediction (NULL: not a known customer)."""
    return (
        F.when(pred == 1, F.lit(REPLY_WELCOME_BACK))
        .when(pred == 0, F.lit(REPLY_LOYAL))
        .otherwise(F.lit(REPLY_INVALID))
    )


def greeting_lookup(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """One reply per request, from the exact id's stored prediction.

    Predictions are first reduced to one row per user, so the join never
    multiplies requests. The join is a shuffle join on the id: repeated
    requests of a hot account (such as the guest checkout) are split by
    adaptive execution's skew handling rather than held in one task.
    """
    per_user = latest_predictions(predictions)
    joined = requests.join(per_user, "user_id", "left")
    return joined.select("request_id", "user_id", reply_for(F.col("pred")).alias("reply"), "requested_at")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def greeting_mix_by_day(replies: DataFrame) -> DataFrame:
    """Requests per UTC day and reply."""
    return replies.groupBy(utc_date(F.col("requested_at")).alias("request_date"), "reply").agg(
        F.count(F.lit(1)).alias("requests")
    )
