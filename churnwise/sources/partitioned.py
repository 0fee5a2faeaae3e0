"""Day-partitioned Parquet tables of activities and users.

Partition keys are unpadded strings ``year``, ``month`` and ``day``; a NULL
time or date lands in Spark's default partition and reads back as NULL
keys. Readers always pass the full schema, so the keys stay strings instead
of being inferred as numbers.

Writes use a ``rebalance`` hint on the keys: rows of one day go to the same
tasks, which keeps the file count per day low, while adaptive execution
splits a day that is much larger than the advisory partition size (a sale
day, or the default partition) into several tasks instead of one.

Day partitions are overwritten when the job commits: Spark writes into a
staging folder and then moves finished partitions into place, so a job stopped
while it writes leaves the table as it was, and a rerun with the same input
gives the same table. The users table is replaced as a whole and kept in
versions, so it stays readable wherever a job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.schemas import PARTITION_KEYS
from churnwise.sources import versions


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: tuple[str, ...] = PARTITION_KEYS,
    overwrite: str = "dynamic",
) -> None:
    """Writes ``df`` partitioned by ``keys``.

    ``overwrite="dynamic"`` replaces only the partitions present in ``df`` and
    leaves every other partition untouched; ``"full"`` replaces the whole
    table.
    """
    if overwrite not in ("dynamic", "full"):
        raise ValueError("overwrite must be 'dynamic' or 'full'")
    mode = "dynamic" if overwrite == "dynamic" else "static"
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*keys)
        .parquet(path)
    )


def write_partitioned_activities(activities: DataFrame, path: str) -> None:
    """Overwrites the day partitions present in ``activities``; others survive."""
    cols = [f.name for f in schemas.ACTIVITIES.fields]
    write_partitioned(activities.select(*cols), path, overwrite="dynamic")


def write_partitioned_users(users: DataFrame, path: str) -> None:
    """Replaces the whole users table, partitioned by registration date, in a version of its own.

    A full overwrite, because a backfill can move a user's registration date
    and a partition-wise overwrite would leave the old row behind.
    """
    cols = [f.name for f in schemas.USERS.fields]
    versions.replace(users.sparkSession, path, lambda version: write_partitioned(users.select(*cols), version, overwrite="full"))


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scans a partitioned table, or its version in use, with its string partition keys."""
    path = versions.in_use(spark, path)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_activities(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned activity table."""
    return read_partitioned(spark, path, schemas.ACTIVITIES)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned users table."""
    return read_partitioned(spark, path, schemas.USERS)


def scan_month(activities: DataFrame, year: str, month: str) -> DataFrame:
    """Rows of one month, selected on the partition keys.

    The predicate is on partition columns only, so the scan lists and reads
    the folders of that month and no others (``PartitionFilters`` in the
    plan).
    """
    return activities.where((F.col("year") == F.lit(str(year))) & (F.col("month") == F.lit(str(month))))
