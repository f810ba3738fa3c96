"""Declared schemas of the raw tables and of the stored feature tables."""

from pyspark.sql import types as T

RAW_TRANSACTION = T.StructType([
    T.StructField("tid", T.StringType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])
RAW_TRANSACTION_COLUMNS = RAW_TRANSACTION.fieldNames()

FRAUD_LABEL = T.StructType([
    T.StructField("tid", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("fraud_label", T.LongType()),
    T.StructField("datetime", T.TimestampType()),
])

PROFILE_FIELDS = [
    T.StructField("cc_num", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("mail", T.StringType()),
    T.StructField("birthdate", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_of_residence", T.StringType()),
    T.StructField("cc_provider", T.StringType()),
    T.StructField("cc_type", T.StringType()),
    T.StructField("cc_expiration_date", T.TimestampType()),
]
CARD_PROFILE = T.StructType(PROFILE_FIELDS)

PROFILE_UPDATE = T.StructType(
    [T.StructField("update_id", T.LongType())] + PROFILE_FIELDS
    + [T.StructField("updated_at", T.TimestampType())])

CARD_ISSUE = T.StructType([
    T.StructField("cc_number", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("expires", T.StringType()),
    T.StructField("holder_age", T.LongType()),
])

TXN_MESSAGE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

PRODUCER_MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("producer", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

WITHDRAWAL_BATCH = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("withdrawals", T.ArrayType(T.StructType(
        [f for f in RAW_TRANSACTION.fields if f.name != "cc_num"]))),
])

SCORE_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

CHECK_SPEC = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("suite", T.StringType()),
    T.StructField("expectation", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])

RAW_TABLES = {
    "card_txns": RAW_TRANSACTION,
    "fraud_labels": FRAUD_LABEL,
    "card_profiles": CARD_PROFILE,
    "profile_updates": PROFILE_UPDATE,
    "card_issues": CARD_ISSUE,
    "txn_messages": TXN_MESSAGE,
    "producer_messages": PRODUCER_MESSAGE,
    "withdrawal_batches": WITHDRAWAL_BATCH,
    "score_requests": SCORE_REQUEST,
    "check_specs": CHECK_SPEC,
}

# The 14 columns of the transaction feature table, in stored order.
TRANSACTION_FEATURE_COLUMNS = RAW_TRANSACTION_COLUMNS + [
    "loc_delta_t_minus_1", "time_delta_t_minus_1", "month",
    "age_at_transaction", "days_until_card_expires",
]

PROFILE_FEATURE_COLUMNS = [
    "cc_num", "cc_provider", "cc_type", "cc_expiration_date", "birthdate", "country_of_residence",
]

LABEL_FEATURE_COLUMNS = ["tid", "cc_num", "fraud_label", "datetime", "month"]

NUMERIC_FEATURE_COLUMNS = [
    "amount", "loc_delta_t_minus_1", "time_delta_t_minus_1",
    "age_at_transaction", "days_until_card_expires",
]
