"""Structured Streaming versions of the ingest, registration, feature and greeting jobs.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarted on the same folder neither loses nor repeats input. Writers of
batches overwrite what an earlier attempt at the same batch wrote.

Per-user state (first purchase times) lives in the state store; for
millions of users, the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``) keeps it off the heap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnwise import schemas
from churnwise.functions import churn as C
from churnwise.functions.time import registration_date
from churnwise.operators import ingest
from churnwise.operators import reporting
from churnwise.operators.features import RATIO_NAMES
from churnwise.sources import partitioned as part


def _batch_writer(path: str, keys: tuple[str, ...] = ()):
    """A foreachBatch function that (re)writes the batch's own partition of ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", *keys)
            .parquet(path)
        )

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _day_writer(table: str, staging: str):
    """A foreachBatch function that merges a batch into the days of the activity table it touches.

    The new content of these days is completed at ``staging`` first and then
    replaces them. A batch that was stopped in between is repeated from there,
    so its lines are never added twice.
    """
    keys = schemas.PARTITION_KEYS
    day = F.concat_ws("-", *keys)  # empty for lines without a time

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = T.StructType([*schemas.ACTIVITIES.fields, T.StructField("batch_id", T.LongType())])
        staged = spark.read.schema(schema).parquet(staging) if _exists(spark, f"{staging}/_SUCCESS") else None
        last = staged.select("batch_id").first() if staged is not None else None
        if last is None or last.batch_id != batch_id:
            days = [r[0] for r in batch.select(day).distinct().collect()]  # no more than the calendar has
            if not days:
                return
            if _exists(spark, table):
                batch = batch.unionByName(part.read_activities(spark, table).where(day.isin(days)))
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(staging)
            staged = spark.read.schema(schema).parquet(staging)
        part.write_partitioned_activities(staged, table)

    return write


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_file_stream(
    spark: SparkSession, landing: str, schema, files_per_batch: int = 1000, recursive: bool = True
) -> DataFrame:
    """Rows arriving as Parquet files anywhere under ``landing``, with a fixed schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .option("recursiveFileLookup", str(recursive).lower())
        .parquet(landing)
    )


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """Raw purchase lines arriving as Parquet files under ``landing``."""
    return read_file_stream(spark, landing, schemas.ACTIVITY_LINES, files_per_batch)


def stream_ingest_activities(
    raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Adds arriving lines to the day-partitioned activity table, exactly once.

    The table stays an ordinary one: the batch ingest can correct days of it
    at any time between batches, and each day keeps few files.
    """
    acts = ingest.with_calendar_keys(ingest.normalize_activities(raw_stream))
    acts = acts.select(*[f.name for f in schemas.ACTIVITIES.fields])
    writer = acts.writeStream.outputMode("append").foreachBatch(_day_writer(table_path, f"{checkpoint}-days"))
    return _start(writer, checkpoint, available_now)


def stream_first_activity(
    raw_stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps each user's earliest purchase time in the state store.

    Every batch emits the users it touched with their current minimum (late
    lines included) into a log partitioned by batch id.
    """
    lines = ingest.with_parsed_time(raw_stream).where(F.col("user_id").isNotNull())
    firsts = lines.groupBy("user_id").agg(F.min("transaction_time").alias("first_time"))
    writer = firsts.writeStream.outputMode("update").foreachBatch(_batch_writer(log_path))
    return _start(writer, checkpoint, available_now)


def registrations(spark: SparkSession, log_path: str) -> DataFrame:
    """Current first time and registration date per user, from the update log.

    A user's minimum only ever falls, so the minimum over the log is the
    latest state.
    """
    log = spark.read.parquet(log_path)
    return (
        log.groupBy("user_id")
        .agg(F.min("first_time").alias("first_time"))
        .withColumn("registration_date", registration_date(F.col("first_time")))
    )


# -- churn features from per-batch partial aggregates -----------------------------------------

_DISTINCT_SOURCES = {
    "unique_transactions": "transaction_id",
    "unique_items": "item_id",
    "unique_locations": "location",
    "unique_categories": "product_category",
}


def _day_partials(lines: DataFrame) -> DataFrame:
    """Per (user, day): counts, sums, second moments and time bounds; means follow from sums and counts."""
    q, v = F.col("quantity"), F.col("value").cast("double")
    return (
        lines.withColumn("day", F.to_date("transaction_time"))
        .groupBy("user_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("transaction_id").alias("n_txn"),
            F.sum(q).alias("sum_q"),
            F.sum(v).alias("sum_v"),
            F.count(q).alias("n_q"),
            F.count(v).alias("n_v"),
            (F.var_pop(q) * F.count(q)).alias("m2_q"),
            (F.var_pop(v) * F.count(v)).alias("m2_v"),
            F.min("transaction_time").alias("min_t"),
            F.max("transaction_time").alias("max_t"),
        )
    )


def _value_partials(lines: DataFrame) -> DataFrame:
    """Per (user, kind, value): the first day the value was seen.

    Each kind is grouped on its own: a task then holds the values of one
    column, as they are, instead of those of all four as labelled text.
    """
    dated = lines.withColumn("day", F.to_date("transaction_time")).where(F.col("day").isNotNull())
    firsts = [
        dated.where(F.col(source).isNotNull())
        .groupBy("user_id", source)
        .agg(F.min("day").alias("first_day"))
        .select("user_id", F.lit(kind).alias("kind"), F.col(source).cast("string").alias("val"), "first_day")
        for kind, source in _DISTINCT_SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, firsts)


def stream_feature_partials(
    raw_stream: DataFrame, partials_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Logs per-batch partial aggregates from which features are rebuilt at any anchor.

    Each batch writes ``<partials_path>/days`` and ``<partials_path>/values``
    for its own batch id. The partials do not depend on the anchor: history
    is chosen at read time by day.
    """
    lines = ingest.with_parsed_time(raw_stream).where(F.col("user_id").isNotNull())
    day_writer = _batch_writer(f"{partials_path}/days")
    value_writer = _batch_writer(f"{partials_path}/values")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            day_writer(_day_partials(batch), batch_id)
            value_writer(_value_partials(batch), batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def features_from_partials(
    spark: SparkSession,
    partials_path: str,
    profiles: DataFrame,
    period: int = C.DEFAULT_PERIOD_DAYS,
    threshold: int = C.DEFAULT_THRESHOLD,
) -> DataFrame:
    """The churn feature table rebuilt from the partial log, at the current anchor.

    Standard deviations combine per-day moments (Chan et al.):
    ``M2 = sum(M2_i) + sum(n_i * (mean_i - mean)^2)``, with the user's mean
    taken over a window of that user's partial rows.
    """
    days = spark.read.parquet(f"{partials_path}/days")
    values = spark.read.parquet(f"{partials_path}/values")
    anchor = days.select(F.max("max_t")).scalar()
    days = days.withColumn("_cutoff", C.cutoff_date(anchor, period))
    h = F.col("day").isNotNull() & (F.col("day") <= F.col("_cutoff"))
    w = Window.partitionBy("user_id")

    def moments(x: str) -> dict[str, F.Column]:
        n_i = F.col(f"n_{x}")
        mean_i = F.try_divide(F.col(f"sum_{x}").cast("double"), n_i.cast("double"))
        hn = F.when(h, n_i)
        mean = F.sum(F.when(h, n_i * mean_i)).over(w) / F.sum(hn).over(w)
        return {f"dev_{x}": F.when(h & (n_i > 0), F.col(f"m2_{x}") + n_i * (mean_i - mean) * (mean_i - mean))}

    days = days.withColumns({**moments("q"), **moments("v")})

    def stddev(x: str) -> F.Column:
        n = F.sum(F.when(h, F.col(f"n_{x}")))
        return F.when(n >= 2, F.sqrt(F.sum(F.col(f"dev_{x}")) / (n - 1)))

    per_user = days.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(h, F.col("n_rows"))), F.lit(0)).alias("history_rows"),
        F.sum("n_txn").alias("overall_rows"),
        F.sum(F.when(h, F.col("sum_q")).otherwise(F.when(F.col("n_rows") > F.lit(0), F.lit(0)))).alias("total_quantity"),
        F.sum(F.when(h, F.col("sum_v")).otherwise(F.lit(0.0))).alias("total_value"),
        stddev("q").alias("stddev_quantity"),
        stddev("v").alias("stddev_value"),
        F.min(F.when(h, F.col("min_t"))).alias("first_history_time"),
        F.max(F.when(h, F.col("max_t"))).alias("last_history_time"),
    )
    # A value counts if it was first seen in the history: only its days there matter.
    seen = values.where(F.col("first_day") <= C.cutoff_date(anchor, period))
    kinds = [
        seen.where(F.col("kind") == kind).select("user_id", "val").distinct().select("user_id", F.lit(kind).alias("kind"))
        for kind in _DISTINCT_SOURCES
    ]
    uniques = reduce(DataFrame.unionByName, kinds).groupBy("user_id").agg(*[F.count_if(F.col("kind") == name).alias(name) for name in _DISTINCT_SOURCES])
    agg = per_user.join(uniques, "user_id", "left").fillna(0, list(_DISTINCT_SOURCES))
    gap_span = F.datediff(F.to_date("last_history_time"), F.to_date("first_history_time"))
    cols = {
        "avg_gap_days": F.try_divide(gap_span.cast("double"), (F.col("history_rows") - 1).cast("double")),
        "recency": C.recency(F.col("last_history_time"), anchor, period),
        "churn": C.churn_label(F.col("history_rows"), F.col("overall_rows"), threshold),
    }
    for count_col, noun in RATIO_NAMES.items():
        cols[f"quantity_per_{noun}"] = C.per_unique(F.col("total_quantity"), F.col(count_col))
        cols[f"value_per_{noun}"] = C.per_unique(F.col("total_value"), F.col(count_col))
    feats = agg.withColumns(cols)
    prof = profiles.select("user_id", "age", "address", "gender", "user_type")
    return feats.join(prof, "user_id", "inner").select(*schemas.FEATURE_COLUMNS)


# -- greeting replies -----------------------------------------------------------------------------


def stream_greeting_replies(
    request_stream: DataFrame,
    predictions: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answers arriving requests from stored predictions, each request once.

    A stream-static left join against the per-user predictions; replies go
    to an exactly-once file sink.
    """
    replies = reporting.greeting_lookup(request_stream, predictions).select("request_id", "user_id", "reply")
    writer = replies.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return _start(writer, checkpoint, available_now)
