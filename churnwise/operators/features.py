"""Per-customer churn features and label.

Everything a customer's features need comes from one ``groupBy`` on
``user_id`` over the purchase lines, which are brought together by customer
first. Customers with very many lines are left out of that: Spark aggregates
theirs partially before the shuffle, and the distinct counts with an ``Expand``
keyed on ``(user, value)``, so a single customer holding a third of all lines
is split across many tasks instead of landing in one.

The anchor (latest time of the whole table) is a scalar subquery: it is
computed once, before the aggregation stage, and inlined as a constant, so
the plan stays lazy and contains no join for it.

The average gap between a customer's history lines needs no window: history
is a prefix of the customer's timeline, so the gaps telescope to
``(last history date - first history date) / (history_rows - 1)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import churn as C
from churnwise.functions.sampling import in_sample
from churnwise.schemas import FEATURE_COLUMNS

UNIQUE_SOURCES = {
    "unique_transactions": "transaction_id",
    "unique_items": "item_id",
    "unique_locations": "location",
    "unique_categories": "product_category",
}
RATIO_NAMES = {
    "unique_transactions": "transaction",
    "unique_items": "item",
    "unique_locations": "location",
    "unique_categories": "category",
}
COUNT_MODES = ("exact", "sentinel", "approx")
LINES_AT_ONCE = 10_000  # lines of one user and minute that one task writes out together
BUSY = 100_000  # lines of one user that are too many for one task
MOST_BUSY = 1000  # users whose lines may be spread; any other has less than a thousandth of all lines


def anchor_of(lines: DataFrame) -> Column:
    """The anchor as a scalar-subquery column: latest parsed time of all lines."""
    return lines.select(F.max("transaction_time")).scalar()


def anchor_time(lines: DataFrame, period: int = C.DEFAULT_PERIOD_DAYS) -> DataFrame:
    """One row: the anchor and the churn cutoff date derived from it."""
    return lines.agg(F.max("transaction_time").alias("anchor")).select(
        "anchor", C.cutoff_date(F.col("anchor"), period).alias("cutoff_date")
    )


def flag_history(
    lines: DataFrame, period: int = C.DEFAULT_PERIOD_DAYS, anchor: Column | None = None
) -> DataFrame:
    """Adds ``history`` (1 on or before the cutoff, else 0; 0 for null times)."""
    anchor = anchor_of(lines) if anchor is None else anchor
    return lines.withColumn(
        "history", C.is_history(F.col("transaction_time"), anchor, period).cast("int")
    )


def busy_users(lines: DataFrame, least: int) -> DataFrame:
    """Users who may have ``least`` lines or more: at most ``MOST_BUSY`` of them, those with the most lines.

    Their counts are estimates from a small sketch, so that finding them shuffles next to nothing.
    """
    top = lines.where(F.col("user_id").isNotNull()).agg(F.expr(f"approx_top_k(user_id, {MOST_BUSY})").alias("top"))
    return top.select(F.explode("top").alias("top")).where(F.col("top.count") >= least).select(F.col("top.item").alias("user_id"))


def _gathered(x: Column) -> Column:
    """The distinct count of a column, for groups whose lines are in one task."""
    return F.size(F.collect_set(x)).cast("long")


def _unique_count(h: Column, source: str, mode: str, rsd: float, distinct=F.count_distinct) -> Column:
    x = F.col(source)
    if mode == "exact":
        return distinct(F.when(h, x))
    if mode == "approx":
        return F.approx_count_distinct(F.when(h, x), rsd)
    if mode == "sentinel":
        # Outcome lines count as the text '-1'; one is subtracted when the
        # customer has any outcome line or any history line lacking the value.
        as_text = F.when(h, x.cast("string")).otherwise(F.lit("-1"))
        correction = F.max(F.when(~h | x.isNull(), F.lit(1)).otherwise(F.lit(0)))
        return distinct(as_text) - correction
    raise ValueError(f"unknown count mode {mode!r}; expected one of {COUNT_MODES}")


def user_aggregates(
    lines: DataFrame,
    period: int = C.DEFAULT_PERIOD_DAYS,
    anchor: Column | None = None,
    counts: str = "exact",
    rsd: float = 0.02,
    busy: int = BUSY,
) -> DataFrame:
    """Per-user history aggregates, distinct counts, recency and first time.

    ``lines`` are purchase lines with a parsed ``transaction_time``. One row per
    non-null ``user_id``. ``counts`` picks the distinct-count flavour: the true
    count, the ``sentinel`` count (outcome lines counted as the text '-1',
    minus one when the customer has an outcome line or a history line
    without the value; it can fall one short of the true count), or an ``approx`` HyperLogLog++ estimate with relative
    standard deviation ``rsd``. Users with about ``busy`` lines or more are
    aggregated by many tasks; the result is the same.
    """
    anchor = anchor_of(lines) if anchor is None else anchor
    t = F.col("transaction_time")

    def flagged(rows: DataFrame) -> DataFrame:
        # The anchor and the flag are projected once, so the anchor subquery
        # appears once in the plan instead of once per aggregate.
        return rows.withColumn("_anchor", anchor).withColumn("_history", C.is_history(t, F.col("_anchor"), period))

    h = F.col("_history")
    aggs = [
        F.count_if(h).alias("history_rows"),
        F.count("transaction_id").alias("overall_rows"),
        F.sum(F.when(h, F.col("quantity")).otherwise(F.lit(0))).alias("total_quantity"),
        F.sum(F.when(h, F.col("value")).otherwise(F.lit(0.0))).alias("total_value"),
        F.stddev_samp(F.when(h, F.col("quantity"))).alias("stddev_quantity"),
        F.stddev_samp(F.when(h, F.col("value"))).alias("stddev_value"),
        F.min(F.when(h, t)).alias("first_history_time"),
        F.max(F.when(h, t)).alias("last_history_time"),
        F.min(t).alias("first_time"),
    ]
    aggs.append(F.max("_anchor").alias("_anchor"))
    known = lines.where(F.col("user_id").isNotNull())

    def uniques(distinct=F.count_distinct) -> list[Column]:
        return [_unique_count(h, src, counts, rsd, distinct).alias(name) for name, src in UNIQUE_SOURCES.items()]

    if counts == "approx":
        agg = flagged(known).groupBy("user_id").agg(*aggs, *uniques())
    else:
        # Distinct counts of many users shuffle a row for each value of a user and
        # hold as many in memory. To bring each user's lines together once is less
        # work, but the lines of a busy user stay spread over all tasks.
        spread = F.broadcast(busy_users(lines, busy))
        few = flagged(known.join(spread, "user_id", "left_anti").repartition("user_id")).groupBy("user_id").agg(*aggs, *uniques(_gathered))
        # On their own, rows of distinct values don't carry room for all the other
        # aggregates; numbers and texts apart, they are half as wide and half as many.
        many, counted = flagged(known.join(spread, "user_id", "left_semi")).groupBy("user_id"), uniques()
        many = many.agg(*aggs).join(many.agg(*counted[:2]), "user_id").join(many.agg(*counted[2:]), "user_id")
        agg = few.unionByName(many)
    gap_span = F.datediff(F.to_date("last_history_time"), F.to_date("first_history_time"))
    return agg.withColumns(
        {
            "avg_gap_days": F.try_divide(gap_span.cast("double"), (F.col("history_rows") - 1).cast("double")),
            "recency": C.recency(F.col("last_history_time"), F.col("_anchor"), period),
        }
    ).drop("_anchor")


def with_ratios(agg: DataFrame) -> DataFrame:
    """Adds the eight ``total / (distinct count + 1)`` ratios."""
    cols = {}
    for count_col, noun in RATIO_NAMES.items():
        cols[f"quantity_per_{noun}"] = C.per_unique(F.col("total_quantity"), F.col(count_col))
    for count_col, noun in RATIO_NAMES.items():
        cols[f"value_per_{noun}"] = C.per_unique(F.col("total_value"), F.col(count_col))
    return agg.withColumns(cols)


def user_features(
    lines: DataFrame,
    period: int = C.DEFAULT_PERIOD_DAYS,
    threshold: int = C.DEFAULT_THRESHOLD,
    counts: str = "exact",
    anchor: Column | None = None,
) -> DataFrame:
    """Behavioural features and label per user, before joining profiles."""
    agg = with_ratios(user_aggregates(lines, period, anchor, counts))
    return agg.withColumn(
        "churn", C.churn_label(F.col("history_rows"), F.col("overall_rows"), threshold)
    )


def churn_features(
    lines: DataFrame,
    profiles: DataFrame,
    period: int = C.DEFAULT_PERIOD_DAYS,
    threshold: int = C.DEFAULT_THRESHOLD,
    counts: str = "exact",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The 26-column feature table for every active customer with a profile.

    Aggregation happens before the join, so the join sees one row per user on
    the aggregated side; it is an inner equi-join on the exact id, so a user
    with two profile rows appears twice and users without a profile drop out.
    The anchor is taken over all lines, with or without a profile. ``extra``
    carries further aggregate columns (such as ``first_time``) through.
    """
    feats = user_features(lines, period, threshold, counts)
    profile_cols = profiles.select("user_id", "age", "address", "gender", "user_type")
    joined = feats.join(profile_cols, "user_id", "inner")
    return joined.select(*FEATURE_COLUMNS, *extra)


def training_sample(features: DataFrame, fraction: float = 0.7, seed: int = 123) -> DataFrame:
    """Rows of the users in the reproducible sample; the choice depends on the id only."""
    return features.where(in_sample(F.col("user_id"), fraction, seed))


def holdout_rows(features: DataFrame, fraction: float = 0.7, seed: int = 123) -> DataFrame:
    """Rows of the users outside the training sample."""
    return features.where(~in_sample(F.col("user_id"), fraction, seed))


def gap_days(lines: DataFrame) -> DataFrame:
    """Calendar days since the same user's previous line, one row per line.

    Only lines with a user and a parsed time take part. Lines are first
    collapsed to distinct ``(user, minute)`` pairs with their multiplicity, so
    the per-user window sorts at most one row per minute of the user's
    history however many lines a hot account holds; the multiplicity is then
    expanded back, in chunks that are dealt to all tasks. Of several lines with the same time, one takes the gap
    from the previous time and the others get 0; the user's first line gets
    NULL.
    """
    times = (
        lines.where(F.col("user_id").isNotNull() & F.col("transaction_time").isNotNull())
        .groupBy("user_id", "transaction_time")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("user_id").orderBy("transaction_time")
    prev = F.lag("transaction_time").over(w)
    gaps = times.withColumn(
        "gap", F.datediff(F.to_date("transaction_time"), F.to_date(prev))
    )
    chunks = gaps.select(
        "user_id", "transaction_time", "gap", "n",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"), F.lit(LINES_AT_ONCE).cast("long"))).alias("first"),
    ).repartition("user_id", "transaction_time", "first")
    last = F.least(F.col("n"), F.col("first") + (LINES_AT_ONCE - 1))
    expanded = chunks.select("user_id", "transaction_time", "gap", F.explode(F.sequence("first", last)).alias("k"))
    return expanded.select(
        "user_id",
        "transaction_time",
        F.when(F.col("k") == 1, F.col("gap")).otherwise(F.lit(0)).cast("int").alias("gap_days"),
    )
