"""Churn features as they were at several past cutoffs, from one pass over the lines.

Cutoffs lie whole churn periods before the anchor's date, which cuts time into
slots: slot 0 is the latest period, slot 1 the one before, and so on. Lines
are aggregated by customer and slot once. Each distinct basket, item, location
or category counts in the slot where it was first seen. The features of any
cutoff then follow from a customer's few slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.functions import churn as C
from churnwise.operators.features import BUSY, UNIQUE_SOURCES, anchor_of, busy_users, with_ratios


def period_slot(ts: Column, anchor: Column, period: int) -> Column:
    """How many whole periods before the anchor's date a time lies; null for null times."""
    return F.floor(F.datediff(F.to_date(anchor), F.to_date(ts)) / int(period)).cast("int")


def moments(x: Column) -> Column:
    """Count, mean and squared deviations of a number, which can be merged later."""
    return F.struct(F.count(x).cast("double").alias("n"), F.avg(x.cast("double")).alias("mean"), (F.var_pop(x) * F.count(x)).alias("m2"))


def merged_deviation(parts: Column) -> Column:
    """Sample standard deviation from an array of ``moments``; null for fewer than two numbers."""

    def add(a: Column, b: Column) -> Column:
        n, step = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(n.alias("n"), (a["mean"] + step * b["n"] / n).alias("mean"), (a["m2"] + b["m2"] + step * step * a["n"] * b["n"] / n).alias("m2"))

    none = F.struct(*[F.lit(0.0).alias(name) for name in ("n", "mean", "m2")])
    return F.aggregate(F.filter(parts, lambda p: p["n"] > 0), none, add, lambda s: F.when(s["n"] >= 2, F.sqrt(s["m2"] / (s["n"] - 1))))


def _slotted(lines: DataFrame, anchor: Column, period: int, last: int) -> DataFrame:
    """The lines with their slot; slots from ``last`` on count as one."""
    slot = F.when(F.col("transaction_time").isNotNull(), F.least(period_slot(F.col("transaction_time"), anchor, period), F.lit(last)))
    return lines.withColumn("slot", slot)


def _measures() -> list[Column]:
    q, v, t = F.col("quantity"), F.col("value"), F.col("transaction_time")
    return [
        F.count(F.lit(1)).alias("n_lines"),
        F.count("transaction_id").alias("n_baskets"),
        F.sum(q).alias("quantity"),
        F.sum(v).alias("value"),
        moments(q).alias("moments_quantity"),
        moments(v).alias("moments_value"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
    ]


def _gathered_slots(dated: DataFrame) -> DataFrame:
    """Partial aggregates for each customer and slot, where each customer's lines are in one task."""
    found = dated.groupBy("user_id", "slot").agg(*_measures(), *[F.collect_set(source).alias(name) for name, source in UNIQUE_SOURCES.items()])
    before = Window.partitionBy("user_id").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumns({f"_seen_{name}": F.flatten(F.collect_list(name).over(before)) for name in UNIQUE_SOURCES})
    new = {name: F.when(F.col("slot").isNotNull(), F.size(F.array_except(name, f"_seen_{name}"))).otherwise(0).cast("long") for name in UNIQUE_SOURCES}
    return found.withColumns(new).drop(*[f"_seen_{name}" for name in UNIQUE_SOURCES])


def _spread_slots(dated: DataFrame) -> DataFrame:
    """The same for customers whose lines are too many for one task."""
    measures = dated.groupBy("user_id", "slot").agg(*_measures())
    # The rows that count distinct values are many, so they carry nothing else.
    copies = [F.struct(F.lit(name).alias("kind"), F.col(source).cast("string").alias("item")) for name, source in UNIQUE_SOURCES.items()]
    copied = dated.select("user_id", "slot", F.explode(F.array(*copies)).alias("copy")).select("user_id", "slot", "copy.*")
    firsts = copied.where("item IS NOT NULL").groupBy("user_id", "kind", "item").agg(F.max("slot").alias("slot")).where("slot IS NOT NULL")
    found = firsts.groupBy("user_id", "slot").agg(*[F.count_if(F.col("kind") == name).alias(name) for name in UNIQUE_SOURCES])
    return measures.join(found, ["user_id", "slot"], "left").fillna(0, list(UNIQUE_SOURCES))


def feature_snapshots(
    lines: DataFrame,
    profiles: DataFrame,
    last: int,
    first: int = 0,
    period: int = C.DEFAULT_PERIOD_DAYS,
    threshold: int = C.DEFAULT_THRESHOLD,
    anchor: Column | None = None,
    busy: int = BUSY,
) -> DataFrame:
    """The churn feature table at each cutoff from ``first`` to ``last`` periods before the anchor's date.

    Returns the 26 feature columns and ``periods_back``, the cutoff's number.
    The rows of one cutoff are what ``churn_features`` gives for the lines
    dated up to one period after it (and those without a time), so ``churn``
    says what customers did in that period. With 0 periods back, all is
    history and no label is known yet: ``churn`` is 1 for every customer
    whose lines all have a time, and means nothing. Customers with about
    ``busy`` lines or more are aggregated by many tasks; the result is the same.
    """
    anchor = anchor_of(lines) if anchor is None else anchor
    h = F.coalesce(F.col("slot") >= F.col("periods_back"), F.lit(False))

    def deviation(name: str) -> Column:
        m = F.col(f"moments_{name}")
        return merged_deviation(F.sort_array(F.collect_list(F.when(h, F.struct("slot", m["n"].alias("n"), m["mean"].alias("mean"), m["m2"].alias("m2"))))))

    def at_cutoffs(slots: DataFrame) -> DataFrame:
        # A condition on slots alone would be checked for every line, which parses its time once more.
        parts = slots.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("periods_back"))
        parts = parts.where(F.coalesce(F.col("periods_back") <= F.col("slot") + 1, F.lit(True)))
        return parts.groupBy("user_id", "periods_back").agg(
            F.coalesce(F.sum(F.when(h, F.col("n_lines"))), F.lit(0)).alias("history_rows"),
            F.sum("n_baskets").alias("overall_rows"),
            F.sum(F.when(h, F.col("quantity")).otherwise(F.lit(0))).alias("total_quantity"),
            F.sum(F.when(h, F.col("value")).otherwise(F.lit(0.0))).alias("total_value"),
            deviation("quantity").alias("stddev_quantity"),
            deviation("value").alias("stddev_value"),
            F.min(F.when(h, F.col("first_time"))).alias("first_history_time"),
            F.max(F.when(h, F.col("last_time"))).alias("last_history_time"),
            *[F.coalesce(F.sum(F.when(h, F.col(name))), F.lit(0)).alias(name) for name in UNIQUE_SOURCES],
        )

    known, spread = lines.where("user_id IS NOT NULL"), F.broadcast(busy_users(lines, busy))
    few = _slotted(known.join(spread, "user_id", "left_anti").repartition("user_id"), anchor, period, last)
    many = _slotted(known.join(spread, "user_id", "left_semi"), anchor, period, last)
    agg = at_cutoffs(_gathered_slots(few)).unionByName(at_cutoffs(_spread_slots(many)))
    agg = agg.withColumn("_anchor", anchor)
    span = F.datediff("last_history_time", "first_history_time")
    agg = agg.withColumns(
        {
            "avg_gap_days": F.try_divide(span.cast("double"), (F.col("history_rows") - 1).cast("double")),
            "recency": (F.datediff("_anchor", "last_history_time") - F.col("periods_back") * int(period)).cast("int"),
            "churn": C.churn_label(F.col("history_rows"), F.col("overall_rows"), threshold),
        }
    )
    people = profiles.select("user_id", "age", "address", "gender", "user_type")
    return with_ratios(agg).join(people, "user_id").select(*schemas.FEATURE_COLUMNS, "periods_back")
