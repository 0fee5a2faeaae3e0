"""How far the values of two feature tables lie apart, predictor by predictor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import schemas

PREDICTORS = [c for c in schemas.FEATURE_COLUMNS if c not in ("user_id", "churn")]
SIDES = ("then", "now")


def _counted_values(df: DataFrame, side: str) -> DataFrame:
    """One row per predictor and value: column_name, number or text (both null for a missing value), rows then and now."""

    def pair(c: str) -> Column:
        text = c in schemas.CATEGORICAL_COLUMNS
        number = F.lit(None).cast("double") if text else F.round(F.col(c).cast("double"), 9)
        return F.struct(F.lit(c).alias("column_name"), number.alias("number"), (F.col(c) if text else F.lit(None).cast("string")).alias("text"))

    values = df.select(F.explode(F.array(*[pair(c) for c in PREDICTORS])).alias("value")).select("value.*")
    return values.groupBy("column_name", "number", "text").agg(*[F.count(F.lit(1) if s == side else F.lit(None)).alias(s) for s in SIDES])


def feature_drift(then: DataFrame, now: DataFrame, path: str) -> DataFrame:
    """Compares the rows that a model was trained on with those of today.

    One row per predictor: column_name, missing_then and missing_now (shares
    of nulls) and drift, 0 for equal values to 1 for entirely different ones:
    the largest distance between the cumulative shares of a number
    (Kolmogorov-Smirnov), or half the summed distance between the shares of
    each text. It is null where a side has no values.

    Numbers are cumulated in ranges, which are stored at ``path``, so no
    predictor's values are sorted in one task.
    """
    value = ["column_name", "number", "text"]
    counts = _counted_values(then, "then").unionAll(_counted_values(now, "now")).groupBy(*value).agg(*[F.sum(s).alias(s) for s in SIDES])
    ranged = counts.repartitionByRange(*value).withColumn("_range", F.spark_partition_id())
    ranged.write.mode("overwrite").parquet(path)
    ranged = then.sparkSession.read.schema(ranged.schema).parquet(path)

    missing = F.col("number").isNull() & F.col("text").isNull()
    own = [F.sum(F.when(missing == gone, F.col(s))).alias(f"{name}_{s}") for s in SIDES for gone, name in ((False, "n"), (True, "null"))]
    parts = ranged.groupBy("column_name", "_range").agg(*own).na.fill(0)
    column = Window.partitionBy("column_name")  # one row for each range from here on
    before = column.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "column_name", "_range",
        *[F.coalesce(F.sum(f"n_{s}").over(before), F.lit(0)).alias(f"before_{s}") for s in SIDES],
        *[F.sum(f"{name}_{s}").over(column).alias(f"{name}_{s}") for s in SIDES for name in ("n", "null")],
    )

    upto = Window.partitionBy("column_name", "_range").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = {s: F.col(f"before_{s}") + F.sum(F.when(missing, 0).otherwise(F.col(s))).over(upto) for s in SIDES}

    def distance(a: Column, b: Column) -> Column:
        return F.abs(F.try_divide(a.cast("double"), F.col("n_then")) - F.try_divide(b.cast("double"), F.col("n_now")))

    apart = ranged.join(parts, ["column_name", "_range"]).select(
        "column_name", *[F.try_divide(F.col(f"null_{s}"), F.col(f"null_{s}") + F.col(f"n_{s}")).alias(f"missing_{s}") for s in SIDES],
        distance(reached["then"], reached["now"]).alias("shares"), F.when(~missing, distance(F.col("then"), F.col("now"))).alias("share"),
    )
    drift = F.when(F.col("column_name").isin(*schemas.CATEGORICAL_COLUMNS), F.sum("share") / 2).otherwise(F.max("shares"))
    found = apart.groupBy("column_name").agg(*[F.max(f"missing_{s}").alias(f"missing_{s}") for s in SIDES], drift.alias("drift"))
    names = then.sparkSession.createDataFrame([(c,) for c in PREDICTORS], "column_name string")  # also without rows
    return names.join(found, "column_name", "left")
