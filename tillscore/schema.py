"""Column names and table schemas shared across jobs."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMER_ID_COL = "customer_id"
TRANSACTION_ID_COL = "transaction_id"
TRANSACTION_TIME_COL = "transaction_start_time"
LABEL_COL = "is_high_risk"
PROBABILITY_COL = "probability"

SEED = 42

TRANSACTIONS_SCHEMA = StructType(
    [
        StructField(TRANSACTION_ID_COL, LongType()),
        StructField("batch_id", LongType()),
        StructField("account_id", LongType()),
        StructField("subscription_id", LongType()),
        StructField(CUSTOMER_ID_COL, LongType()),
        StructField("currency_code", StringType()),
        StructField("country_code", LongType()),
        StructField("provider_id", LongType()),
        StructField("product_id", LongType()),
        StructField("product_category", StringType()),
        StructField("channel_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("txn_value", DoubleType()),
        StructField(TRANSACTION_TIME_COL, StringType()),
        StructField("pricing_strategy", LongType()),
        StructField("fraud_result", LongType()),
    ]
)

DELIVERIES_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *TRANSACTIONS_SCHEMA.fields,
    ]
)

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

LOOKUPS_SCHEMA = StructType(
    [
        StructField("lookup_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField(CUSTOMER_ID_COL, LongType()),
    ]
)
