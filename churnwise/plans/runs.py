"""Churn jobs over a folder of input tables.

Every function here takes ``(spark, tables)``, where ``tables`` is the folder
holding the input tables as ``<name>.parquet``, reads what it needs with the
fixed schemas and returns the job's result as a DataFrame. Jobs that write
(tables, models, exports) do so under a fresh folder of the session's shared
checkpoint root and return what they wrote, read back.

Parameters follow the churn definition's defaults: a 21-day churn period and
threshold 0, training fraction 0.7 with seed 123.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.functions.time import parse_transaction_time as parse
from churnwise.operators import features as feat
from churnwise.operators import ingest, quality, reporting, retention
from churnwise.plans import jobs
from churnwise.session import new_run_folder
from churnwise.sources import catalog
from churnwise.sources import partitioned as part
from churnwise.sources.raw import ChurnTables
from churnwise.sources.text_tables import read_features, write_features

PERIOD = 21
THRESHOLD = 0
FRACTION = 0.7
SEED = 123
DATABASE = "churn"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw purchase lines with the time parsed (row number kept)."""
    return ingest.with_parsed_time(ChurnTables(spark, tables).activity_lines())


def _stored_lines(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """The lines with parsed times, stored under ``root`` (without the row number)."""
    return jobs.store_lines(spark, ChurnTables(spark, tables).activity_lines(), f"{root}/lines")


def _features(spark: SparkSession, tables: str, **kw) -> DataFrame:
    t = ChurnTables(spark, tables)
    return feat.churn_features(_lines(spark, tables), t.user_profiles(), **kw)


# -- reading the raw deliveries ------------------------------------------------


def read_activity_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw purchase lines in the nine declared columns, every row kept."""
    return ChurnTables(spark, tables).activity_lines()


def read_user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Raw customer profiles in five text columns, every row kept."""
    return ChurnTables(spark, tables).user_profiles()


def read_age_bands(spark: SparkSession, tables: str) -> DataFrame:
    """The age-band code list."""
    return ChurnTables(spark, tables).age_bands()


def read_region_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The region code list with coordinates."""
    return ChurnTables(spark, tables).region_codes()


# -- line-level shaping ----------------------------------------------------------


def parse_transaction_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's time text beside its parsed ``timestamp_ntz`` (NULL if malformed)."""
    raw = ChurnTables(spark, tables).activity_lines()
    return raw.select(
        "row_num",
        F.col("transaction_time").alias("time_text"),
        parse(F.col("transaction_time")).alias("transaction_time"),
    )


def normalize_activities(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines in the eight-column activity form."""
    return ingest.normalize_activities(ChurnTables(spark, tables).activity_lines())


def calendar_partition_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's parsed time and its year/month/day partition keys."""
    lines = ingest.with_calendar_keys(_lines(spark, tables))
    return lines.select("row_num", "transaction_time", "year", "month", "day")


def first_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's first purchase time and registration date."""
    return ingest.first_activity(_lines(spark, tables))


def anchor_time(spark: SparkSession, tables: str) -> DataFrame:
    """The anchor (latest purchase time) and the churn cutoff date."""
    return feat.anchor_time(_lines(spark, tables), PERIOD)


def flag_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each line marked as history (1) or outcome (0)."""
    flagged = feat.flag_history(_lines(spark, tables), PERIOD)
    return flagged.select("row_num", "user_id", "transaction_time", "history")


def gap_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days since the same user's previous line, for every dated line."""
    return feat.gap_days(_lines(spark, tables))


# -- per-user features -------------------------------------------------------------


def user_history_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user history counts, totals, spread, average gap and last history time."""
    agg = feat.user_aggregates(_lines(spark, tables), PERIOD)
    return agg.select(
        "user_id",
        "history_rows",
        "overall_rows",
        "total_quantity",
        "total_value",
        "stddev_quantity",
        "stddev_value",
        "avg_gap_days",
        "last_history_time",
    )


_COUNT_COLUMNS = ("user_id", *feat.UNIQUE_SOURCES)


def unique_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user distinct baskets, items, locations and categories in history."""
    return feat.user_aggregates(_lines(spark, tables), PERIOD).select(*_COUNT_COLUMNS)


def unique_counts_sentinel(spark: SparkSession, tables: str) -> DataFrame:
    """The same counts under the sentinel rule: outcome lines count as '-1', minus a correction."""
    agg = feat.user_aggregates(_lines(spark, tables), PERIOD, counts="sentinel")
    return agg.select(*_COUNT_COLUMNS)


def approx_unique_counts(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimates of the four distinct counts (relative sd 2%).

    Sketches merge map-side, so no per-value shuffle is needed: the cheap
    choice for customers with very many distinct baskets or items.
    """
    agg = feat.user_aggregates(_lines(spark, tables), PERIOD, counts="approx")
    return agg.select(*_COUNT_COLUMNS)


def recency_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days from each user's last history line to the cutoff."""
    return feat.user_aggregates(_lines(spark, tables), PERIOD).select("user_id", "recency")


def quantity_ratios(spark: SparkSession, tables: str) -> DataFrame:
    """History quantity per distinct basket, item, location and category (+1)."""
    agg = feat.with_ratios(feat.user_aggregates(_lines(spark, tables), PERIOD))
    return agg.select(
        "user_id",
        "quantity_per_transaction",
        "quantity_per_item",
        "quantity_per_location",
        "quantity_per_category",
    )


def value_ratios(spark: SparkSession, tables: str) -> DataFrame:
    """History value per distinct basket, item, location and category (+1)."""
    agg = feat.with_ratios(feat.user_aggregates(_lines(spark, tables), PERIOD))
    return agg.select(
        "user_id", "value_per_transaction", "value_per_item", "value_per_location", "value_per_category"
    )


def churn_label(spark: SparkSession, tables: str) -> DataFrame:
    """The churn label of every user with lines."""
    return feat.user_features(_lines(spark, tables), PERIOD, THRESHOLD).select("user_id", "churn")


def churn_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 26-column churn feature table (period 21, threshold 0)."""
    return _features(spark, tables, period=PERIOD, threshold=THRESHOLD)


def churn_features_sentinel_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The feature table with sentinel-rule distinct counts and their ratios."""
    return _features(spark, tables, period=PERIOD, threshold=THRESHOLD, counts="sentinel")


def training_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows of the reproducible 70% sample of users (seed 123)."""
    return feat.training_sample(churn_features(spark, tables), FRACTION, SEED)


# -- ingest into partitioned tables -----------------------------------------------


def ingest_activities(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines into the day-partitioned activity table, registered as churn.activities."""
    path = new_run_folder(spark, "activities")
    raw = ChurnTables(spark, tables).activity_lines()
    return jobs.ingest_activities(spark, raw, path, table=f"{DATABASE}.activities")


def ingest_users(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles of buying users into the registration-date-partitioned users table."""
    t = ChurnTables(spark, tables)
    path = new_run_folder(spark, "users")
    return jobs.ingest_users(spark, t.user_profiles(), t.activity_lines(), path, table=f"{DATABASE}.users")


def scan_activity_month(spark: SparkSession, tables: str) -> DataFrame:
    """May 2025 of the ingested activity table, read by its partition keys only."""
    path = new_run_folder(spark, "activities")
    jobs.ingest_activities(spark, ChurnTables(spark, tables).activity_lines(), path)
    return part.scan_month(part.read_activities(spark, path), "2025", "5")


def daily_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in each day partition of the ingested activity table (NULL day included)."""
    path = new_run_folder(spark, "activities")
    acts = jobs.ingest_activities(spark, ChurnTables(spark, tables).activity_lines(), path)
    return acts.groupBy(*schemas.PARTITION_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def register_churn_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Recreates the churn database over a storage root and counts each table by name.

    The four inputs are declared over their own locations, and the
    activities and users tables over freshly ingested partitioned tables,
    with their partitions discovered.
    """
    t = ChurnTables(spark, tables)
    root = new_run_folder(spark, "catalog")
    raw = t.activity_lines()
    jobs.ingest_activities(spark, raw, f"{root}/activities")
    jobs.ingest_users(spark, t.user_profiles(), raw, f"{root}/users")
    catalog.recreate_database(spark, DATABASE, f"{root}/{DATABASE}.db")
    declared = {
        "activity_lines": (t.path("activity_lines"), schemas.ACTIVITY_LINES, ()),
        "user_profiles": (t.path("user_profiles"), schemas.USER_PROFILES, ()),
        "age_bands": (t.path("age_bands"), schemas.AGE_BANDS, ()),
        "region_codes": (t.path("region_codes"), schemas.REGION_CODES, ()),
        "activities": (f"{root}/activities", schemas.ACTIVITIES, schemas.PARTITION_KEYS),
        "users": (f"{root}/users", schemas.USERS, schemas.PARTITION_KEYS),
    }
    counts = None
    for name, (path, schema, keys) in declared.items():
        catalog.declare_table(spark, f"{DATABASE}.{name}", path, schema, keys)
        one = spark.table(f"{DATABASE}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# -- feature tables -----------------------------------------------------------------


def build_training_features(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the training table (70% sample) as headerless text; returns it read back."""
    t = ChurnTables(spark, tables)
    path = new_run_folder(spark, "training-table")
    return jobs.build_feature_table(
        spark, _lines(spark, tables), t.user_profiles(), path, PERIOD, THRESHOLD, FRACTION, SEED
    )


def build_scoring_features(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the scoring table (every active customer); returns it read back."""
    t = ChurnTables(spark, tables)
    path = new_run_folder(spark, "scoring-table")
    return jobs.build_feature_table(spark, _lines(spark, tables), t.user_profiles(), path, PERIOD, THRESHOLD)


def write_read_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature table written as headerless text with a \\N null token, read back by position."""
    path = new_run_folder(spark, "features-text")
    write_features(churn_features(spark, tables), path)
    return read_features(spark, path)


# -- data quality ---------------------------------------------------------------------


def activity_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines failing each of the eleven validation checks."""
    t = ChurnTables(spark, tables)
    return quality.activity_quality_report(t.activity_lines(), t.user_profiles())


def quarantine_bad_activity_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Writes usable and quarantined lines apart; returns the quarantine read back."""
    path = new_run_folder(spark, "quarantine")
    _, quarantined = jobs.split_quarantine(spark, ChurnTables(spark, tables).activity_lines(), path)
    return quarantined


def repeated_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Users with more than one profile row and their number of distinct versions."""
    return quality.repeated_profiles(ChurnTables(spark, tables).user_profiles())


# -- churn definition reports ---------------------------------------------------------------


def churn_by_period_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Churners for churn periods of 7 to 90 days, threshold 0."""
    t = ChurnTables(spark, tables)
    return reporting.churn_by_period_sweep(_lines(spark, tables), t.user_profiles())


def churn_by_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Churners for thresholds of 0 to 10 lines, period 21."""
    t = ChurnTables(spark, tables)
    return reporting.churn_by_threshold_sweep(_lines(spark, tables), t.user_profiles(), period=PERIOD)


def churn_by_home_location(spark: SparkSession, tables: str) -> DataFrame:
    """Churn by each customer's most used store (or web shop), to target retention."""
    lines = _lines(spark, tables)
    feats = feat.churn_features(lines, ChurnTables(spark, tables).user_profiles(), PERIOD, THRESHOLD)
    return reporting.churn_by_home_location(feats, lines)


def churn_by_registration_month(spark: SparkSession, tables: str) -> DataFrame:
    """Churn by month of registration (the day before the first purchase)."""
    feats = _features(spark, tables, period=PERIOD, threshold=THRESHOLD, extra=("first_time",))
    return reporting.churn_by_registration_month(feats)


def customer_retention_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Customers who were new, stayed, came back or were lost in each 21-day period."""
    return retention.retention_by_period(_lines(spark, tables), PERIOD)


def return_after_silence(spark: SparkSession, tables: str) -> DataFrame:
    """How likely silent customers are to buy again, by days of silence."""
    return retention.return_after_silence(_lines(spark, tables))
