"""Shared pieces of the jobs: table loading and the standard feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.plans.features import transaction_features
from cardsight.session import ensure_utc
from cardsight.sources.feature_store import TableSpec
from cardsight.sources.tables import read_raw

MONTH_OF_EVENT = "date_format(datetime, 'yyyy-M')"

TRANSACTIONS_TABLE = TableSpec(
    name="transactions", version=1, primary_key=("cc_num",), event_time="datetime", partition_key="month",
    partition_expr=MONTH_OF_EVENT,
    description="Card transactions with sequence, distance and profile features.",
    column_descriptions={
        "tid": "Transaction id.",
        "datetime": "Event time (UTC).",
        "cc_num": "Card number.",
        "category": "Purchase category.",
        "amount": "Amount; negative for refunds.",
        "country": "Merchant country; 'US' when unknown.",
        "loc_delta_t_minus_1": "Central angle in radians to the card's previous transaction.",
        "time_delta_t_minus_1": "Days since the card's previous transaction.",
        "month": "UTC year and unpadded month of the event, e.g. 2024-7.",
        "age_at_transaction": "Holder's age in years of 365.2425 days at the event.",
        "days_until_card_expires": "Days from the event to card expiry; negative once expired.",
    })

LABELS_TABLE = TableSpec(
    name="fraud_labels", version=1, primary_key=("cc_num",), event_time="datetime", partition_key="month",
    partition_expr=MONTH_OF_EVENT,
    description="Fraud labels per card and event time.",
    column_descriptions={"fraud_label": "1 for fraud, 0 otherwise."})

PROFILE_TABLE = TableSpec(
    name="profile", version=1, primary_key=("cc_num",), event_time=None, partition_key="cc_provider",
    description="Card profile attributes without personal contact data.",
    column_descriptions={
        "cc_num": "Card number.", "cc_provider": "Card network.", "cc_type": "credit or debit.",
        "cc_expiration_date": "First day of the expiry month (UTC).", "birthdate": "Holder's birth date.",
        "country_of_residence": "Holder's country of residence.",
    })


def raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_raw(spark, base_dir, name)


def features(spark: SparkSession, base_dir: str, profile_cols: tuple[str, ...] = ()) -> DataFrame:
    """The transaction feature table computed from the raw tables in base_dir, with
    `profile_cols` of the card's profile after the 14 feature columns."""
    return transaction_features(raw(spark, base_dir, "card_txns"), raw(spark, base_dir, "card_profiles"),
                                profile_cols=profile_cols)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame once and read it back: several later consumers (branches of
    one plan, passes of a model fit) read the files instead of recomputing it, and
    the lineage is cut."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_features(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """The transaction feature table, computed once and written to a run folder of
    `job`, for jobs that read it more than once."""
    from cardsight.session import run_folder
    return stage(features(spark, base_dir), f"{run_folder(spark, job)}/features")


def dedup_labels(labels: DataFrame, require_label: bool = False) -> DataFrame:
    """Label rows with a card and a time, one per (cc_num, datetime): the lowest tid;
    among rows of that tid, a present label before a missing one, and fraud before
    no fraud, so that the choice never depends on input order. A partial aggregate,
    so repeated copies collapse map-side."""
    keyed = labels.where(F.col("cc_num").isNotNull() & F.col("datetime").isNotNull())
    if require_label:
        keyed = keyed.where(F.col("fraud_label").isNotNull())
    rank = F.struct("tid", F.col("fraud_label").isNull().alias("_missing"), (-F.col("fraud_label")).alias("_neg"),
                    "fraud_label")
    return (keyed.groupBy("cc_num", "datetime").agg(F.min(rank).alias("_r"))
            .select("_r.tid", "cc_num", "_r.fraud_label", "datetime"))
