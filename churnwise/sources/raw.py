"""Readers of the raw deliveries: purchase lines, profiles and two code lists.

Each reader applies the fixed schema of :mod:`churnwise.schemas` by column
name and keeps every row as delivered: nothing is trimmed, recased,
deduplicated or rejected. Parquet is the default; comma-separated text with
a header line, as the tills export it, is read with ``fmt="csv"``. Large text
files are read by several tasks, unless ``line_breaks=True`` says that quoted
values may hold line breaks; then each file takes one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise import schemas
from churnwise.sources.text_tables import TEXT_OPTIONS


def _read(spark: SparkSession, path: str, schema, fmt: str, null_value: str, line_breaks: bool = False) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # A header line is skipped; bad numbers become NULL and the row stays.
        # The line end is left to Spark, which takes that of any system.
        return reader.options(header=True, nullValue=null_value, mode="PERMISSIVE", multiLine=line_breaks, **TEXT_OPTIONS).csv(path)
    raise ValueError(f"unsupported raw format: {fmt}")


def read_activity_lines(
    spark: SparkSession, path: str, fmt: str = "parquet", null_value: str = "\\N", line_breaks: bool = False
) -> DataFrame:
    """Raw purchase lines in their nine declared columns; the time stays text."""
    return _read(spark, path, schemas.ACTIVITY_LINES, fmt, null_value, line_breaks)


def read_user_profiles(
    spark: SparkSession, path: str, fmt: str = "parquet", null_value: str = "\\N", line_breaks: bool = False
) -> DataFrame:
    """Raw customer profiles: five text columns, repeated rows kept."""
    return _read(spark, path, schemas.USER_PROFILES, fmt, null_value, line_breaks)


def read_age_bands(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The age-band code list (age code to band label)."""
    return _read(spark, path, schemas.AGE_BANDS, fmt, "\\N")


def read_region_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The region code list (address code to region name and coordinates)."""
    return _read(spark, path, schemas.REGION_CODES, fmt, "\\N")


def read_greeting_requests(spark: SparkSession, path: str) -> DataFrame:
    """Greeting look-ups from the shop's login page."""
    return spark.read.schema(schemas.GREETING_REQUESTS).parquet(path)


class ChurnTables:
    """The churn input tables stored as ``<root>/<name><suffix>``.

    A thin convenience over the readers above for jobs that take one folder
    holding all inputs.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def activity_lines(self) -> DataFrame:
        return read_activity_lines(self.spark, self.path("activity_lines"))

    def user_profiles(self) -> DataFrame:
        return read_user_profiles(self.spark, self.path("user_profiles"))

    def age_bands(self) -> DataFrame:
        return read_age_bands(self.spark, self.path("age_bands"))

    def region_codes(self) -> DataFrame:
        return read_region_codes(self.spark, self.path("region_codes"))

    def greeting_requests(self) -> DataFrame:
        return read_greeting_requests(self.spark, self.path("greeting_requests"))
