"""Retention reports: who stayed from one period to the next, and who comes back after a silence.

Both reduce the lines to one row per customer and period, or per customer and
day, before any window, so that an account with very many lines sorts no more
rows than the calendar has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import churn as C
from churnwise.operators.features import anchor_of
from churnwise.operators.snapshots import period_slot


def retention_by_period(lines: DataFrame, period: int = C.DEFAULT_PERIOD_DAYS) -> DataFrame:
    """Active, new, retained, returned and lost customers in each churn period.

    Periods count back from the anchor's date. A customer is active in a
    period with a dated line of theirs. One row per period with an active
    customer.
    """
    slot = period_slot(F.col("transaction_time"), F.col("_anchor"), period)
    dated = lines.where("user_id IS NOT NULL AND transaction_time IS NOT NULL").withColumn("_anchor", anchor_of(lines))
    active = dated.select("user_id", slot.alias("slot"), F.to_date("_anchor").alias("_end")).distinct()
    runs = Window.partitionBy("user_id").orderBy(F.desc("slot"))
    before, after = F.lag("slot").over(runs), F.lead("slot").over(runs)
    kind = F.when(before.isNull(), "new_customers").when(before == F.col("slot") + 1, "retained").otherwise("returned")
    left = (F.col("slot") > 0) & (F.coalesce(after, F.lit(-1)) != F.col("slot") - 1)
    told = F.array_compact(F.array(F.struct("slot", kind.alias("kind")), F.when(left, F.struct((F.col("slot") - 1).alias("slot"), F.lit("lost").alias("kind")))))
    told = active.select("_end", told.alias("told"))
    events = told.select("_end", F.explode("told").alias("event")).select(F.date_sub("_end", F.col("event.slot") * int(period)).alias("period_end"), "event.kind")
    counts = [F.count_if(F.col("kind") == name).alias(name) for name in ("new_customers", "retained", "returned", "lost")]
    found = events.groupBy("period_end").agg(F.count_if(F.col("kind") != "lost").alias("active"), *counts)
    return found.where("active > 0")


def return_after_silence(lines: DataFrame) -> DataFrame:
    """How likely silent customers are to buy again, by days of silence (Kaplan-Meier).

    Each purchase date of a customer starts a silence, which ends with the
    next one or is still open on the anchor's date. One row per length at
    which a silence ended.
    """
    dated = lines.where("user_id IS NOT NULL AND transaction_time IS NOT NULL").withColumn("_end", F.to_date(anchor_of(lines)))
    days = dated.select("user_id", F.to_date("transaction_time").alias("day"), "_end").distinct()
    again = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    silences = days.select(F.datediff(F.coalesce(again, "_end"), "day").alias("silent_days"), again.isNotNull().alias("ended"))
    lengths = silences.groupBy("silent_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("returned"))
    # No more rows than the calendar has days from here on.
    at_least = Window.orderBy(F.desc("silent_days"))
    risky = lengths.withColumn("at_risk", F.sum("n").over(at_least)).where("returned > 0")
    still = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("silent_days"))
    return risky.select("silent_days", "at_risk", "returned", still.alias("still_silent"))
