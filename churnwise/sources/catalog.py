"""Declaring the churn tables in the session catalog, over a storage root.

Tables are external: each is declared over a location that already holds
data, so dropping and recreating the database never deletes data, and a
rerun over the same locations gives the same tables. Partitioned tables
have their existing partitions discovered after they are declared.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from churnwise.sources import versions


def quoted_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def recreate_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Drops the database with its table entries and creates it again."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    where = f" LOCATION {quoted_path(location)}" if location else ""
    spark.sql(f"CREATE DATABASE `{database}`{where}")


def declare_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_keys: tuple[str, ...] = (),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """(Re)declares ``name`` over the data at ``path`` (the version in use) and finds its partitions."""
    path = versions.in_use(spark, path)
    database = name.split(".")[0] if "." in name else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_keys)})" if partition_keys else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' {quoted_path(v)}" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt}{opts}{parts} LOCATION {quoted_path(path)}"
    )
    if partition_keys:
        spark.catalog.recoverPartitions(name)
