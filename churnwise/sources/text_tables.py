"""Headerless comma-separated feature tables, read back by position.

The feature tables are exchanged as plain text in a fixed column order with
no header. NULL is written as a configurable token (``\\N`` by default) and
values holding commas, quotes or line breaks are quoted, with quotes
doubled. Reading applies the feature schema by position and maps the token
back to NULL, so a gender code ``M`` stays ``M``. Empty text survives as
empty text; only a value equal to the token itself cannot be told from NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise import schemas
from churnwise.sources import versions

NULL_TOKEN = "\\N"

# Standard quoting (quotes doubled) and text kept exactly, blanks included.
TEXT_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def reading_options(null_token: str = NULL_TOKEN) -> dict:
    """How Spark reads a feature table; also used to declare one in the catalog."""
    return {"header": False, "nullValue": null_token, "multiLine": True, "lineSep": "\n", "mode": "FAILFAST", **TEXT_OPTIONS}


def write_features(
    df: DataFrame,
    path: str,
    null_token: str = NULL_TOKEN,
    single_file: bool = False,
) -> None:
    """Replaces the table at ``path`` with ``df`` as headerless text, in a version of its own.

    Files are written in parallel, one per partition. ``single_file=True``
    funnels everything through one task and is meant for small extracts only.
    """
    out = df.select(*schemas.FEATURE_COLUMNS)
    if single_file:
        out = out.coalesce(1)
    options = {"header": False, "nullValue": null_token, "lineSep": "\n", **TEXT_OPTIONS}
    versions.replace(df.sparkSession, path, lambda version: out.write.options(**options).csv(version))


def read_features(spark: SparkSession, path: str, null_token: str = NULL_TOKEN) -> DataFrame:
    """Reads a feature table by position with the 26 names and types."""
    return spark.read.schema(schemas.FEATURES).options(**reading_options(null_token)).csv(versions.in_use(spark, path))
