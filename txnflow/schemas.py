"""Table schemas of every layer, and the conformance checks applied before a write.

Column order follows the declared tables. Spark reads Parquet columns back as
nullable, so the required columns of each layer are listed separately and
enforced by :func:`conform` rather than by the schema itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The six payload fields, in wire order.
PAYLOAD_FIELDS = ("transaction_id", "user_id", "amount", "merchant", "timestamp", "is_fraud_candidate")

BRONZE = _schema(
    ("data", S), ("subscription_name", S), ("message_id", S), ("publish_time", TS), ("attributes", S)
)

# Broker messages not yet landed; attributes is still the structured form.
INBOUND = _schema(
    ("message_id", S),
    ("publish_time", TS),
    ("data", S),
    ("attributes", T.StructType([T.StructField("transaction_id", S), T.StructField("origin", S)])),
)

TYPED_BRONZE = _schema(
    ("transaction_id", S), ("user_id", S), ("amount", D), ("merchant", S), ("timestamp", TS),
    ("is_fraud_candidate", B), ("subscription_name", S), ("message_id", S), ("publish_time", TS),
)

# Output of payload parsing: the typed transaction plus its delivery metadata.
PARSED = _schema(
    ("message_id", S), ("publish_time", TS), ("transaction_id", S), ("user_id", S), ("amount", D),
    ("merchant", S), ("transaction_timestamp", TS), ("is_fraud_candidate", B),
)

SILVER = _schema(
    ("transaction_id", S), ("user_id", S), ("amount", D), ("merchant", S), ("merchant_category", S),
    ("transaction_timestamp", TS), ("is_fraud_candidate", B), ("risk_score", D), ("amount_bucket", S),
    ("hour_of_day", L), ("day_of_week", S), ("ingestion_timestamp", TS),
)

FRAUD_METRICS = _schema(
    ("metric_timestamp", TS), ("total_transactions", L), ("fraud_transactions", L), ("fraud_rate", D),
    ("total_volume", D), ("fraud_volume", D), ("avg_transaction_amount", D), ("avg_fraud_amount", D),
    ("top_merchant", S), ("high_risk_users_count", L),
)

# Running parts of the hourly risk metrics, one row for each merchant or high-risk user of an hour and load.
FRAUD_PARTS = _schema(
    ("metric_timestamp", TS), ("merchant", S), ("risky_user", S), ("gid", L), ("n", L), ("n_flagged", L), ("n_amount", L),
    ("n_flagged_amount", L), ("volume_units", L), ("volume_billions", L), ("volume_float", D), ("volume_residue", D),
    ("flagged_units", L), ("flagged_billions", L), ("flagged_float", D), ("flagged_residue", D),
)

MERCHANT_ANALYTICS = _schema(
    ("merchant", S), ("merchant_category", S), ("metric_timestamp", TS), ("transaction_count", L),
    ("fraud_count", L), ("fraud_rate", D), ("total_volume", D), ("avg_transaction_amount", D),
)

QUARANTINE = T.StructType(BRONZE.fields + [T.StructField("reason", S, True)])

REQUIRED: dict[str, tuple[str, ...]] = {
    "typed_bronze": ("transaction_id",),
    "silver": ("transaction_id", "user_id", "amount", "merchant", "transaction_timestamp", "is_fraud_candidate"),
    "fraud_metrics": (
        "metric_timestamp", "total_transactions", "fraud_transactions", "fraud_rate", "total_volume",
        "fraud_volume",
    ),
    "merchant_analytics": (
        "merchant", "metric_timestamp", "transaction_count", "fraud_count", "fraud_rate", "total_volume",
    ),
    "quarantine": ("reason",),
}

SCHEMAS: dict[str, T.StructType] = {
    "bronze": BRONZE,
    "typed_bronze": TYPED_BRONZE,
    "silver": SILVER,
    "fraud_metrics": FRAUD_METRICS,
    "merchant_analytics": MERCHANT_ANALYTICS,
    "quarantine": QUARANTINE,
    "fraud_parts": FRAUD_PARTS,
}


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def first_null_column(columns: tuple[str, ...] | list[str]) -> Column:
    """Name of the first column in ``columns`` that is null, or null when none is."""
    expr = F.lit(None).cast("string")
    for name in reversed(columns):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def conform(df: DataFrame, layer: str) -> DataFrame:
    """Cast ``df`` to the layer's schema and fail the job if a required column is null.

    The check runs inside the write's own tasks (``raise_error``), so no extra
    pass over the data is needed and a bad row stops the write before commit.
    """
    schema = SCHEMAS[layer]
    required = REQUIRED.get(layer, ())
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in required:
            c = F.when(
                c.isNull(),
                F.raise_error(F.lit(f"{layer}: required column {f.name} is null")).cast(f.dataType),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def required_violations(df: DataFrame, layer: str, id_column: str = "transaction_id") -> DataFrame:
    """Rows breaking the layer's required columns: the row id and the first null column."""
    required = REQUIRED[layer]
    return (
        df.select(F.col(id_column).alias(id_column), first_null_column(required).alias("column"))
        .where(F.col("column").isNotNull())
    )
