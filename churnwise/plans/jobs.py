"""Composite churn jobs: ingest, feature tables, quarantine.

Each job reads DataFrames, writes its table under a path given by the
caller, optionally declares it in the catalog, and returns the table read
back, so that what is returned is what later jobs will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import schemas
from churnwise.functions import churn as C
from churnwise.operators import features as feat
from churnwise.operators import ingest
from churnwise.operators.quality import tag_quarantine
from churnwise.sources import catalog
from churnwise.sources import partitioned as part
from churnwise.sources.text_tables import read_features, reading_options, write_features


def ingest_activities(
    spark: SparkSession,
    raw_lines: DataFrame,
    path: str,
    table: str | None = None,
) -> DataFrame:
    """Loads raw lines into the day-partitioned activity table.

    Only the day partitions present in ``raw_lines`` are replaced; lines
    whose time does not parse stay, in the NULL partition. The write is
    committed as a whole, so a rerun after a stop gives the same table.
    With ``table`` set, the table is (re)declared in the catalog under that
    name. Returns the table read back from ``path``.
    """
    acts = ingest.with_calendar_keys(ingest.normalize_activities(raw_lines))
    part.write_partitioned_activities(acts, path)
    if table:
        catalog.declare_table(spark, table, path, schemas.ACTIVITIES, schemas.PARTITION_KEYS)
    return part.read_activities(spark, path)


def store_lines(spark: SparkSession, raw_lines: DataFrame, path: str) -> DataFrame:
    """Stores raw lines in the activity form, for jobs that pass over them several times.

    Features need the latest time of all lines before they can tell history
    from outcome, and then several aggregations. Parsing the time text takes
    longer than any of these, so it is done once. Returns the lines read back.
    """
    acts = ingest.normalize_activities(raw_lines)
    acts.write.mode("overwrite").parquet(path)
    return spark.read.schema(acts.schema).parquet(path)


def load_delivery(spark: SparkSession, raw_lines: DataFrame, delivery: int, path: str) -> DataFrame:
    """Adds one numbered delivery of raw lines to an activity table that keeps deliveries apart.

    The table is partitioned by delivery, then by day, so lines for old days
    join those of other deliveries there. Loading a delivery again replaces
    all that its earlier load wrote, also in days that it no longer has;
    this holds after a stopped load, too. Returns the whole table.
    """
    acts = ingest.with_calendar_keys(ingest.normalize_activities(raw_lines))
    columns = [f.name for f in schemas.ACTIVITIES.fields]
    part.write_partitioned(acts.select(*columns), f"{path}/delivery={int(delivery)}", overwrite="full")
    schema = T.StructType([T.StructField("delivery", T.IntegerType()), *schemas.ACTIVITIES.fields])
    return part.read_partitioned(spark, path, schema).select("delivery", *columns)


def ingest_users(
    spark: SparkSession,
    profiles: DataFrame,
    raw_lines: DataFrame,
    path: str,
    table: str | None = None,
) -> DataFrame:
    """Loads profiles of buying users, partitioned by registration date.

    The registration date is the day before the user's first parsable
    purchase time, over all of the user's lines: raw ones, or those of the
    activity table, whose times are parsed already. The table is replaced as
    a whole on every run.
    """
    parsed = dict(raw_lines.dtypes)["transaction_time"] != "string"
    users = ingest.registered_users(profiles, raw_lines if parsed else ingest.with_parsed_time(raw_lines))
    part.write_partitioned_users(users, path)
    if table:
        catalog.declare_table(spark, table, path, schemas.USERS, schemas.PARTITION_KEYS)
    return part.read_users(spark, path)


def build_feature_table(
    spark: SparkSession,
    lines: DataFrame,
    profiles: DataFrame,
    path: str,
    period: int = C.DEFAULT_PERIOD_DAYS,
    threshold: int = C.DEFAULT_THRESHOLD,
    fraction: float | None = None,
    seed: int = 123,
) -> DataFrame:
    """Computes features (optionally the training sample) and replaces the text table.

    ``lines`` are purchase lines with a parsed time (raw lines after
    :func:`ingest.with_parsed_time`, or the activity table). With
    ``fraction`` set, only users of the reproducible sample are kept, which
    makes this the training table; without it, it is the scoring table.
    Returns the table read back by position.
    """
    feats = feat.churn_features(lines, profiles, period, threshold)
    if fraction is not None:
        feats = feat.training_sample(feats, fraction, seed)
    write_features(feats, path)
    return read_features(spark, path)


def build_feature_tables(
    spark: SparkSession,
    lines: DataFrame,
    profiles: DataFrame,
    root: str,
    period: int = C.DEFAULT_PERIOD_DAYS,
    threshold: int = C.DEFAULT_THRESHOLD,
    fraction: float = 0.7,
    seed: int = 123,
    database: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Writes the scoring table, then the training table as its sampled copy.

    With ``database`` set, both are (re)declared in the catalog, as
    ``<database>.scoring_features`` and ``<database>.training_features``.

    The features are aggregated once: the training table is filtered from
    the written scoring table instead of being computed again. Returns
    ``(training, scoring)`` read back from ``<root>/training`` and
    ``<root>/scoring``.
    """
    scoring = build_feature_table(spark, lines, profiles, f"{root}/scoring", period, threshold)
    write_features(feat.training_sample(scoring, fraction, seed), f"{root}/training")
    if database:
        options = {k: v if isinstance(v, str) else str(v).lower() for k, v in reading_options().items()}
        for name in ("training", "scoring"):
            catalog.declare_table(spark, f"{database}.{name}_features", f"{root}/{name}", schemas.FEATURES, fmt="csv", options=options)
    return read_features(spark, f"{root}/training"), scoring


QUARANTINE_SCHEMA = T.StructType(
    list(schemas.ACTIVITY_LINES.fields)
    + [T.StructField("reason", T.StringType()), T.StructField("lane", T.StringType())]
)


def split_quarantine(spark: SparkSession, raw_lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes usable lines and quarantined lines apart.

    The output folder has two lanes, ``lane=usable`` and
    ``lane=quarantine``; every input line lands in exactly one. Quarantined
    lines keep their nine raw columns and a ``reason``: 'missing_user_id'
    or 'bad_time'. Returns ``(usable, quarantine)`` read back.

    Each lane has a pass over the lines of its own: lines are written as they
    are read, while one write of both lanes would first sort them by lane in
    the memory of each task.
    """
    tagged = tag_quarantine(raw_lines)
    for lane, belongs in (("usable", F.col("reason").isNull()), ("quarantine", F.col("reason").isNotNull())):
        tagged.where(belongs).write.mode("overwrite").parquet(f"{path}/lane={lane}")
    both = spark.read.schema(QUARANTINE_SCHEMA).option("basePath", path).parquet(path)
    raw_cols = [f.name for f in schemas.ACTIVITY_LINES.fields]
    usable = both.where(F.col("lane") == "usable").select(*raw_cols)
    quarantine = both.where(F.col("lane") == "quarantine").select(*raw_cols, "reason")
    return usable, quarantine
