"""Feature-table jobs: build, validate and store the transaction, label, profile
and rolling-activity tables, and the derived per-transaction feature views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsight.functions.timecols import year_month
from cardsight.operators import asof, enrich, prepare, rolling, sequence, validation
from cardsight.operators.hotkeys import PART, dimension_for_parts, hot_keys, max_rows_per_key
from cardsight.plans.common import (
    LABELS_TABLE, PROFILE_TABLE, TRANSACTIONS_TABLE, dedup_labels, features, raw,
)
from cardsight.schemas import LABEL_FEATURE_COLUMNS, RAW_TRANSACTION_COLUMNS
from cardsight.session import run_folder
from cardsight.sources.feature_store import FeatureStore
from cardsight.sources.quality_store import validated_insert


def batch_transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw transactions and profiles -> the validated 14-column transaction table,
    upserted into the feature store partitioned by month. The batch is validated
    against the 'transactions_suite' checks on every insert and written even when a
    check fails; the report goes to the validation history."""
    store = FeatureStore(spark, run_folder(spark, "batch_transaction_features"))
    checks = validation.load_checks(raw(spark, base_dir, "check_specs"), "transactions_suite")
    validated_insert(store, TRANSACTIONS_TABLE, features(spark, base_dir), checks, policy="always")
    return store.scan(TRANSACTIONS_TABLE.name, TRANSACTIONS_TABLE.version)


def label_features(labels: DataFrame) -> DataFrame:
    """Label table rows: keyed labels, lowest tid per (cc_num, datetime), with month."""
    return dedup_labels(labels).withColumn("month", year_month("datetime")).select(*LABEL_FEATURE_COLUMNS)


def batch_label_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud labels stored as the label feature table, partitioned by month."""
    store = FeatureStore(spark, run_folder(spark, "batch_label_features"))
    store.upsert(LABELS_TABLE, label_features(raw(spark, base_dir, "fraud_labels")))
    return store.scan(LABELS_TABLE.name, LABELS_TABLE.version)


def batch_profile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card profiles reduced to the six profile feature columns and stored
    partitioned by provider (null provider in its own partition), with
    descriptions on the table and its columns."""
    store = FeatureStore(spark, run_folder(spark, "batch_profile_features"))
    store.upsert(PROFILE_TABLE, prepare.select_profile_features(raw(spark, base_dir, "card_profiles")))
    return store.scan(PROFILE_TABLE.name, PROFILE_TABLE.version)


def select_transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction features projected to the ten columns used downstream."""
    return prepare.select_transaction_features(features(spark, base_dir))


def _prepared(spark, base_dir):
    return prepare.prepare_transactions(raw(spark, base_dir, "card_txns"))


def is_merchant_abroad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag transactions whose merchant country differs from the holder's residence.
    The residence country comes from the feature pass's own profile join."""
    rows = features(spark, base_dir, profile_cols=("country_of_residence",))
    out = rows.withColumn("is_merchant_abroad", enrich.merchant_abroad_flag())
    return out.select("tid", "cc_num", "datetime", "country", "country_of_residence", "is_merchant_abroad")


def merchant_abroad_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inverted abroad flag: true when the countries are equal, false otherwise,
    unknown countries included; kept for comparison with systems that flag it so."""
    rows = features(spark, base_dir, profile_cols=("country_of_residence",))
    out = rows.withColumn("is_merchant_abroad", enrich.merchant_abroad_flag(literal=True))
    return out.select("tid", "cc_num", "datetime", "is_merchant_abroad")


def dimension_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile attributes (no event time) added to every feature row by card."""
    f = features(spark, base_dir, profile_cols=("cc_provider", "cc_type", "country_of_residence"))
    return f.select("tid", "cc_num", "datetime", "amount", "cc_provider", "cc_type", "country_of_residence")


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest feature row of every card (online view)."""
    return asof.latest_per_key(features(spark, base_dir))


def head_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """First n feature rows by (datetime, cc_num, tid): a top-k, not a full sort."""
    return features(spark, base_dir).orderBy("datetime", "cc_num", "tid").limit(n)


def time_shift(spark: SparkSession, base_dir: str, shift: int = 1) -> DataFrame:
    """Event time of the card's row `shift` places earlier and later."""
    return sequence.time_shift(_prepared(spark, base_dir), shift).select(
        "tid", "cc_num", "datetime", "prev_datetime", "next_datetime")


def sequence_deltas_next_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deltas measured to the card's next row: a look-ahead variant, kept for
    comparison with systems that compute it so; it must not feed training."""
    return sequence.sequence_deltas(_prepared(spark, base_dir), "next").select(
        "tid", "cc_num", "datetime", "loc_delta_t_minus_1", "time_delta_t_minus_1")


def activity_level(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """Deltas to the row n places earlier on non-deduplicated rows, with epoch ms."""
    rows = prepare.keyed_events(raw(spark, base_dir, "card_txns").select(*RAW_TRANSACTION_COLUMNS))
    max_rows = max_rows_per_key(spark)
    hot = hot_keys(rows, "cc_num", "datetime", max_rows)
    seq = sequence.activity_level(rows, n, max_rows=max_rows, hot=hot, keep_part=True)
    # Profile dates join on (card, piece), reusing the window's partitioning.
    dates = dimension_for_parts(raw(spark, base_dir, "card_profiles").select(
        "cc_num", "birthdate", "cc_expiration_date"), hot, "cc_num", max_rows)
    out = enrich.age_and_expiry(seq.join(dates, ["cc_num", PART], "left").drop(PART))
    return out.select("tid", "datetime_ms", "cc_num", "category", "amount", "country",
                      "age_at_transaction", "days_until_card_expires",
                      f"loc_delta_t_minus_{n}", f"time_delta_t_minus_{n}")


def _rolling(spark, base_dir, hours: int, literal: bool = False) -> DataFrame:
    """Deduplicated sequence with deltas and one trailing window, in one pass."""
    return rolling.sequence_rolling(_prepared(spark, base_dir), {"": hours * 3600}, literal=literal)


ROLLING_TABLE_COLUMNS = ["tid", "cc_num", "datetime", "month", "trans_volume_mavg", "trans_volume_mstd",
                         "trans_freq", "loc_delta_mavg"]


def rolling_activity_table(spark: SparkSession, base_dir: str, hours: int = 24) -> DataFrame:
    """Trailing-window amount mean, stddev and count and mean location delta per
    transaction, stored partitioned by month."""
    from cardsight.sources.feature_store import TableSpec
    out = _rolling(spark, base_dir, hours).withColumn("month", year_month("datetime")).select(*ROLLING_TABLE_COLUMNS)
    spec = TableSpec(name=f"transactions_rolling_{hours}h", version=1, primary_key=("cc_num",),
                     event_time="datetime", partition_key="month", partition_expr="date_format(datetime, 'yyyy-M')",
                     description=f"Trailing {hours}-hour activity per card.")
    store = FeatureStore(spark, run_folder(spark, "rolling_activity_table"))
    store.upsert(spec, out)
    return store.scan(spec.name, spec.version)


def rolling_aggregates_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling features where stddev and frequency both equal the moving mean."""
    return _rolling(spark, base_dir, 24, literal=True).select(
        "cc_num", "datetime", "trans_volume_mavg", "trans_volume_mstd", "trans_freq", "loc_delta_mavg")


def rolling_activity_last_n(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Amount mean, stddev, count and mean location delta over the last n rows."""
    return rolling.rolling_last_n(_prepared(spark, base_dir), n).select(
        "tid", "cc_num", "datetime", "trans_volume_mavg", "trans_volume_mstd", "trans_freq", "loc_delta_mavg")


def prefixed_join(spark: SparkSession, base_dir: str, hours: tuple[int, ...] = (1, 24, 168)) -> DataFrame:
    """Rolling features for several window lengths side by side, each set prefixed
    w<L>h_. Deltas and all sets come from one window pass, so they line up on
    (cc_num, datetime) without a join."""
    out = rolling.sequence_rolling(_prepared(spark, base_dir), {f"w{h}h_": h * 3600 for h in hours})
    return out.select("cc_num", "datetime", *[f"w{h}h_{c}" for h in hours for c in rolling.ROLLING_COLUMNS])


def card_feature_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The online view per card: latest feature row, trailing 24-hour activity at
    that row, and profile attributes; the snapshot table is replaced as a whole.
    Deltas and activity come from one window pass, without the rows that are too old
    to count; the latest row per card is a partial aggregate; the profile join then
    only sees one row per card."""
    recent = rolling.rows_near_latest(_prepared(spark, base_dir), 24 * 3600)
    roll = rolling.sequence_rolling(recent, {"": 24 * 3600}).select(
        "cc_num", "tid", "datetime", "amount", "country", "loc_delta_t_minus_1", "time_delta_t_minus_1",
        "trans_volume_mavg", "trans_volume_mstd", "trans_freq")
    snap = asof.latest_per_key(roll)
    snap = enrich.join_profiles(snap, raw(spark, base_dir, "card_profiles"), ["cc_provider", "cc_type"]).select(
        "cc_num", "tid", "datetime", "amount", "country", "loc_delta_t_minus_1", "time_delta_t_minus_1",
        "trans_volume_mavg", "trans_volume_mstd", "trans_freq", "cc_provider", "cc_type")
    path = f"{run_folder(spark, 'card_feature_snapshot')}/snapshot"
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
