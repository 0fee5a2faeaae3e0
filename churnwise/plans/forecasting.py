"""Churn forecasts: who will stop buying in the coming period, and how well that was foreseen before.

A forecast learns from the latest period whose outcome is known: features at
its start, and what customers did in it. The tree is then applied to features
as of today. Neither uses anything that was unknown at its cutoff.
"""

from __future__ import annotations

from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.functions import churn as C
from churnwise.operators import features as feat
from churnwise.operators import model as M
from churnwise.operators.ranking import with_rank
from churnwise.operators.reporting import compare_predictions
from churnwise.operators.snapshots import feature_snapshots

#: Numbers known at the cutoff: ``overall_rows`` also counts later lines and so tells the outcome.
KNOWN_NUMBERS = tuple(c for c in schemas.NUMERIC_PREDICTORS if c != "overall_rows")


def stored_snapshots(
    spark: SparkSession, lines: DataFrame, profiles: DataFrame, path: str, last: int, first: int = 0, period: int = C.DEFAULT_PERIOD_DAYS
) -> tuple[DataFrame, Column]:
    """Feature snapshots written to ``path``, one folder for each cutoff, and the anchor's date."""
    anchor = F.lit(lines.agg(F.max("transaction_time")).first()[0]).cast("timestamp_ntz")
    snapshots = feature_snapshots(lines, profiles, last, first, period, anchor=anchor)
    snapshots.write.mode("overwrite").partitionBy("periods_back").parquet(path)
    return spark.read.schema(snapshots.schema).parquet(path), F.to_date(anchor)


def forecast_from(
    spark: SparkSession, snapshots: DataFrame, back: int, scratch: str, fraction: float = 0.7, seed: int = 123, settings: M.TreeSettings | None = None
) -> DataFrame:
    """Forecast for every customer with history, ``back`` periods before the anchor's date.

    Learns from the snapshot one period earlier. Adds ``pred`` and ``risk`` to
    the feature rows. Without a row to learn from, no one is expected to churn.
    """
    customers = snapshots.where((F.col("periods_back") == back) & (F.col("history_rows") > 0))
    past = feat.training_sample(snapshots.where(F.col("periods_back") == back + 1), fraction, seed).drop("periods_back")
    if past.isEmpty():
        return customers.withColumns({"pred": F.lit(0), "risk": F.lit(0.0)})
    return M.train_churn_tree(spark, past, scratch, settings, KNOWN_NUMBERS).model.transform(customers).drop("pruned_leaf")


def forecast_churn(spark: SparkSession, lines: DataFrame, profiles: DataFrame, root: str, period: int = C.DEFAULT_PERIOD_DAYS, settings: M.TreeSettings | None = None) -> DataFrame:
    """Who is expected to make no purchase in the ``period`` days after the latest one in the table.

    ``lines`` have parsed times. One row per profile of each customer with a
    dated line: the feature columns, ``as_of`` (the anchor's date), ``pred``
    and ``risk``, the estimated chance of churning.
    """
    snapshots, today = stored_snapshots(spark, lines, profiles, f"{root}/snapshots", last=1, period=period)
    found = forecast_from(spark, snapshots, 0, f"{root}/work", settings=settings)
    return found.withColumn("as_of", today).drop("periods_back", "churn", "overall_rows")


def plan_campaign(forecasts: DataFrame, path: str) -> DataFrame:
    """Customers by the purchase value at stake: churn risk times all they bought, the largest first.

    Of a customer's repeated profiles, the one with the largest risk counts.
    ``path`` keeps the ranked table.
    """
    customers = forecasts.groupBy("user_id", "as_of").agg(F.max("risk").alias("risk"), F.max("total_value").alias("total_value"))
    losses = customers.withColumn("expected_loss", F.col("risk") * F.col("total_value"))
    return with_rank(losses, "expected_loss", path)


def backtest(
    spark: SparkSession,
    lines: DataFrame,
    profiles: DataFrame,
    root: str,
    dates: int = 6,
    period: int = C.DEFAULT_PERIOD_DAYS,
    settings: M.TreeSettings | None = None,
) -> DataFrame:
    """Quality of the forecasts that would have been made at ``dates`` earlier dates, one period apart.

    One row per date: customers, churners, the larger class's share, accuracy,
    precision and recall. All dates share one pass over the lines, and their
    models are trained side by side.
    """
    snapshots, today = stored_snapshots(spark, lines, profiles, f"{root}/snapshots", last=dates + 1, first=1, period=period)

    def judge(back: int) -> DataFrame:
        found = compare_predictions(forecast_from(spark, snapshots, back, f"{root}/work-{back}", settings=settings))
        churners = F.col("true_pos") + F.col("false_neg")
        majority = F.try_divide(F.greatest(churners, F.col("rows") - churners).cast("double"), F.col("rows").cast("double"))
        return found.select(
            F.date_sub(today, back * period).alias("as_of"), F.col("rows").alias("customers"), churners.alias("churners"),
            majority.alias("majority_share"), "accuracy", "precision", "recall",
        )

    with ThreadPool(dates) as pool:
        reports = pool.map(lambda task: task(), [inheritable_thread_target(spark)(partial(judge, back)) for back in range(1, dates + 1)])
    out = reports[0]
    for report in reports[1:]:
        out = out.unionAll(report)
    return out
