"""Fixed schemas of the churn tables.

Every reader applies one of these schemas by name and never infers one, so a
malformed delivery cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTIVITY_LINES = T.StructType(
    [
        T.StructField("row_num", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("user_type", T.StringType()),
    ]
)

AGE_BANDS = T.StructType(
    [
        T.StructField("age", T.StringType()),
        T.StructField("age_range", T.StringType()),
    ]
)

REGION_CODES = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

GREETING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
    ]
)

PARTITION_KEYS = ("year", "month", "day")

# Activities after ingest: raw lines without row_num, time parsed, plus the
# string calendar keys of the day partition.
ACTIVITIES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
    + [T.StructField(k, T.StringType()) for k in PARTITION_KEYS]
)

USERS = T.StructType(
    list(USER_PROFILES.fields)
    + [T.StructField("registration_date", T.DateType())]
    + [T.StructField(k, T.StringType()) for k in PARTITION_KEYS]
)

# The per-customer feature table, in its stored column order.
FEATURES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_value", T.DoubleType()),
        T.StructField("stddev_quantity", T.DoubleType()),
        T.StructField("stddev_value", T.DoubleType()),
        T.StructField("avg_gap_days", T.DoubleType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("unique_transactions", T.LongType()),
        T.StructField("unique_items", T.LongType()),
        T.StructField("unique_locations", T.LongType()),
        T.StructField("unique_categories", T.LongType()),
        T.StructField("quantity_per_transaction", T.DoubleType()),
        T.StructField("quantity_per_item", T.DoubleType()),
        T.StructField("quantity_per_location", T.DoubleType()),
        T.StructField("quantity_per_category", T.DoubleType()),
        T.StructField("value_per_transaction", T.DoubleType()),
        T.StructField("value_per_item", T.DoubleType()),
        T.StructField("value_per_location", T.DoubleType()),
        T.StructField("value_per_category", T.DoubleType()),
        T.StructField("age", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("history_rows", T.LongType()),
        T.StructField("overall_rows", T.LongType()),
    ]
)

FEATURE_COLUMNS = tuple(f.name for f in FEATURES.fields)
CATEGORICAL_COLUMNS = ("age", "address", "gender", "user_type")
NUMERIC_PREDICTORS = tuple(
    c
    for c in FEATURE_COLUMNS
    if c not in ("user_id", "churn") and c not in CATEGORICAL_COLUMNS
)

# Scored rows as the scorer writes them: the prediction first, then the
# features without gender and user type.
PREDICTION_COLUMNS = ("pred",) + tuple(
    c for c in FEATURE_COLUMNS if c not in ("gender", "user_type")
)

# The reporting table's column order, for dashboards.
REPORT_COLUMNS = (
    ("pred", "churn")
    + FEATURE_COLUMNS[1:21]
    + ("history_rows", "overall_rows", "user_id")
)

_FEATURE_TYPES = {f.name: f.dataType for f in FEATURES.fields}


def typed(columns) -> T.StructType:
    """Schema of the given feature/prediction columns, with ``pred`` as int."""
    fields = []
    for c in columns:
        dtype = T.IntegerType() if c == "pred" else _FEATURE_TYPES[c]
        fields.append(T.StructField(c, dtype))
    return T.StructType(fields)


PREDICTIONS = typed(PREDICTION_COLUMNS)
REPORT = typed(REPORT_COLUMNS)
