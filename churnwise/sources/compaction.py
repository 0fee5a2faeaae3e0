"""Merging the small files of the day-partitioned activity table.

Days are chosen by the number and size of their files. Their rows are first
written to a folder beside the table and only then replace the days there, so
a run that stops at any point leaves every row in one of the two places; the
next run puts back what is missing. Run it between streamed batches: a day
that is written at the same time could lose what is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.schemas import PARTITION_KEYS
from churnwise.sources import partitioned as part
from churnwise.sources import versions

TARGET_BYTES = 128 << 20
NONE = "none"  # in the log of merged days: all of them are in the table


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per day partition: its keys, rows, files and bytes. Reads no column of the table."""
    facts = part.read_activities(spark, path).select(*PARTITION_KEYS, "_metadata.file_path", "_metadata.file_size")
    files = facts.groupBy(*PARTITION_KEYS, "file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    return files.groupBy(*PARTITION_KEYS).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def _same_day(other: DataFrame, df: DataFrame):
    matches = [df[k].eqNullSafe(other[k]) for k in PARTITION_KEYS]
    return matches[0] & matches[1] & matches[2]


def _put_back(spark: SparkSession, path: str, merged: str) -> None:
    """Complete a run that stopped while merged days moved into the table; days that are there stay as they are."""
    used = versions.used_versions(spark, merged)
    if used and used[-1] != NONE:
        staged = part.read_activities(spark, f"{merged}/{used[-1]}")
        there = part.read_activities(spark, path).select(*PARTITION_KEYS).distinct()
        part.write_partitioned_activities(staged.join(there, _same_day(there, staged), "left_anti"), path)
        versions.use(spark, merged, NONE)


def compact_activities(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the days of the activity table at ``path`` that have more files than their size needs.

    Merged days are kept under ``<path>-merged`` until the next run. Returns
    one row per day: year, month, day, rows, files_before and files_after. A
    second run rewrites nothing.
    """
    merged = f"{path}-merged"
    _put_back(spark, path, merged)
    report = versions.new_version(f"{merged}-report")
    day_files(spark, path).withColumn("needed", F.ceil(F.col("bytes") / int(target_bytes))).write.parquet(report)
    before = spark.read.parquet(report)
    crowded = before.where("files > needed").select(*PARTITION_KEYS, "needed")
    if not crowded.isEmpty():
        acts = part.read_activities(spark, path)
        columns = [acts[f.name] for f in schemas.ACTIVITIES.fields]
        rows = acts.join(F.broadcast(crowded), _same_day(crowded, acts)).select(*columns, "needed")  # no more days than the calendar has
        share = F.pmod(F.xxhash64(*schemas.ACTIVITIES.names), "needed")
        dealt = rows.withColumn("_share", share).repartition(*PARTITION_KEYS, "_share").select(*schemas.ACTIVITIES.names)
        staged = versions.replace(spark, merged, lambda version: dealt.write.partitionBy(*PARTITION_KEYS).parquet(version))
        # One task for each merged file, so that a day gets as many files as it has there.
        moved = part.read_activities(spark, staged).withColumn("_file", F.col("_metadata.file_path")).repartition(*PARTITION_KEYS, "_file")
        moved.select(*schemas.ACTIVITIES.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_KEYS).parquet(path)
        versions.use(spark, merged, NONE)
    after = day_files(spark, path)
    found = after.join(before, _same_day(before, after))
    return found.select(*[after[k] for k in PARTITION_KEYS], after["rows"], before["files"].alias("files_before"), after["files"].alias("files_after"))
