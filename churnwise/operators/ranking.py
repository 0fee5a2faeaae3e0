"""Ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, column: str, path: str, name: str = "rank") -> DataFrame:
    """Add 1 plus the number of rows with a larger value in ``column``; null for a null value.

    Rows are dealt into ranges of values and stored at ``path``. Each range
    is ranked on its own, after the rows of all larger ranges.
    """
    ranged = df.repartitionByRange(F.desc_nulls_last(column)).withColumn("_range", F.spark_partition_id())
    ranged.write.mode("overwrite").parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.rank().over(Window.partitionBy("_range").orderBy(F.desc_nulls_last(column)))
    ranked = ranged.withColumn("_place", place).join(starts, "_range")
    return ranked.withColumn(name, F.when(F.col(column).isNotNull(), F.col("_start") + F.col("_place"))).drop("_range", "_place", "_start")
