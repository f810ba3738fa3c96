"""Jobs over cards' histories: alerts on suspicious patterns, places where card data was stolen, and
features from the profile in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsight.operators import asof, enrich, prepare, sequence
from cardsight.plans.common import raw, stage
from cardsight.session import run_folder
from cardsight.sources.feature_store import FeatureStore, TableSpec

BURST_GAP_SECONDS = 120
BURST_ROWS = 3
WITHDRAWAL_GAP_HOURS = 5
#: How long before a card's first fraud its data may have been stolen.
EXPOSURE_DAYS = 30

PROFILE_HISTORY_TABLE = TableSpec(
    name="profile_history", version=1, primary_key=("cc_num", "update_id"),
    description="Every version of each card's profile with the period it was in force.",
    column_descriptions={"update_id": "Update that brought the version; null for the first profile.",
                         "valid_from": "Start of the period; null: from the beginning.",
                         "valid_to": "End of the period, not included; null: still in force."})
VERSION_COLUMNS = ["cc_provider", "cc_type", "country_of_residence", "birthdate", "cc_expiration_date"]


def _sequence_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared transactions, one for each card and time."""
    return sequence.keyed_sequence(prepare.prepare_transactions(raw(spark, base_dir, "card_txns")), lambda w: {}, before=0)


def _flagged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared transactions with `is_fraud`, true if a label confirms it."""
    frauds = raw(spark, base_dir, "fraud_labels").where("fraud_label = 1").select("tid", F.lit(True).alias("is_fraud")).distinct()
    return _sequence_rows(spark, base_dir).join(frauds, "tid", "left").fillna(False, ["is_fraud"])


def purchase_bursts(rows: DataFrame) -> DataFrame:
    """Longest runs of a card's rows that follow each other within BURST_GAP_SECONDS. Spark merges
    sessions from partial ones, so a busy card's rows do not come together in one task."""
    # A session ends before its gap is over; the smallest unit of time makes the gap inclusive.
    run = F.session_window("datetime", f"{BURST_GAP_SECONDS} seconds 1 microsecond")
    return (rows.groupBy("cc_num", run.alias("run"))
            .agg(F.min("datetime").alias("start_time"), F.max("datetime").alias("end_time"), F.count(F.lit(1)).alias("txn_count"),
                 F.sum("amount").alias("amount"), F.count_if("is_fraud").alias("fraud_count"))
            .where(F.col("txn_count") >= BURST_ROWS).drop("run"))


def withdrawals_abroad(rows: DataFrame) -> DataFrame:
    """Cash withdrawals outside the US with the card's latest one inside it, if that was at most
    WITHDRAWAL_GAP_HOURS earlier."""
    cash = rows.where(F.col("category") == "cash_withdrawal")
    at_home = F.upper(F.trim("country")) == "US"
    pairs = asof.point_in_time_join(cash.where(~at_home).select("cc_num", "datetime", "amount", "is_fraud"), cash.where(at_home),
                                    ["datetime", "amount", "is_fraud"], prefix="home_")
    near = F.unix_micros("datetime") - F.unix_micros("home_datetime") <= WITHDRAWAL_GAP_HOURS * 3_600_000_000
    both = F.coalesce(F.col("amount") + F.col("home_amount"), "amount", "home_amount")
    return pairs.where(near).select(
        "cc_num", F.col("home_datetime").alias("start_time"), F.col("datetime").alias("end_time"), F.lit(2).cast("long").alias("txn_count"),
        both.alias("amount"), (F.col("is_fraud").cast("long") + F.col("home_is_fraud").cast("long")).alias("fraud_count"))


def fraud_pattern_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """An alert for each rapid burst of purchases on a card and each cash withdrawal abroad soon
    after one at home, with the number of confirmed frauds in it."""
    rows = _flagged_rows(spark, base_dir)
    return (purchase_bursts(rows).select(F.lit("burst").alias("kind"), "*")
            .unionByName(withdrawals_abroad(rows).select(F.lit("withdrawal_abroad").alias("kind"), "*")))


def card_visits(rows: DataFrame, exposure_days: int = EXPOSURE_DAYS) -> DataFrame:
    """Each card's regular purchases by place, one row for a card and a place: when the first and
    the last of them were that came before the card's first fraud by at most `exposure_days`."""
    first_frauds = rows.where("is_fraud").groupBy("cc_num").agg(F.min("datetime").alias("fraud_time"))
    ahead = F.unix_micros("fraud_time") - F.unix_micros("datetime")
    exposed = F.when((ahead > 0) & (ahead <= exposure_days * 86_400_000_000), F.col("datetime"))
    return (rows.where("not is_fraud and city is not null").join(first_frauds, "cc_num", "left")
            .groupBy("city", F.upper(F.trim("country")).alias("country"), "cc_num")
            .agg(F.min(exposed).alias("first_exposure"), F.max(exposed).alias("last_exposure")))


def common_point_of_purchase(spark: SparkSession, base_dir: str, exposure_days: int = EXPOSURE_DAYS) -> DataFrame:
    """Where card data was probably stolen: for every place, the share of its cards that bought
    there shortly before their first fraud, and how that compares with all cards (`lift`)."""
    folder = run_folder(spark, "common_point_of_purchase")
    rows = stage(_flagged_rows(spark, base_dir).select("cc_num", "datetime", "city", "country", "is_fraud"), f"{folder}/rows")
    visits = stage(card_visits(rows, exposure_days), f"{folder}/visits")
    cards, exposed = (visits.groupBy("cc_num").agg(F.max("last_exposure").alias("exposure"))
                      .agg(F.count(F.lit(1)), F.count("exposure")).first())
    places = visits.groupBy("city", "country").agg(
        F.count(F.lit(1)).alias("card_count"), F.count("first_exposure").alias("exposed_card_count"),
        F.min("first_exposure").alias("first_exposure"), F.max("last_exposure").alias("last_exposure"))
    share = F.col("exposed_card_count") / F.col("card_count")
    lift = share / F.lit(exposed / cards) if exposed else F.lit(None).cast("double")
    return places.select("city", "country", "card_count", "exposed_card_count", share.alias("share"), lift.alias("lift"),
                         "first_exposure", "last_exposure")


def profile_history(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Every profile version with the half-open period it was in force. Of updates that came at
    one time the greatest id counts; the others were in force for no time."""
    first = profiles.select("cc_num", F.lit(None).cast("long").alias("update_id"), *VERSION_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"))
    later = (updates.select("cc_num", "update_id", *VERSION_COLUMNS, F.col("updated_at").alias("valid_from"))
             .where("cc_num is not null").dropDuplicates(["update_id"]))
    in_order = Window.partitionBy("cc_num").orderBy(F.col("valid_from").asc_nulls_first(), "update_id")
    return first.unionByName(later).withColumn("valid_to", F.lead("valid_from").over(in_order))


def profile_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile-based features of every transaction from the profile version in force at its
    time, so that later changes never leak back; the versions are stored as a table."""
    store = FeatureStore(spark, run_folder(spark, "profile_history_features"))
    store.upsert(PROFILE_HISTORY_TABLE, profile_history(raw(spark, base_dir, "card_profiles"), raw(spark, base_dir, "profile_updates")))
    versions = store.scan(PROFILE_HISTORY_TABLE.name, PROFILE_HISTORY_TABLE.version)
    # Ids as text of one length sort like numbers.
    updates = versions.where("update_id is not null").withColumn("_order", F.lpad(F.col("update_id").cast("string"), 20, "0"))
    first = versions.where("update_id is null").select("cc_num", *VERSION_COLUMNS)
    found = asof.point_in_time_join(_sequence_rows(spark, base_dir).select("tid", "cc_num", "datetime"), updates, ["update_id", *VERSION_COLUMNS],
                                    feature_time="valid_from", tie_break="_order", prefix="new_", dimension=first)
    in_force = {c: F.when(F.col("new_update_id").isNotNull(), F.col(f"new_{c}")).otherwise(F.col(c)) for c in VERSION_COLUMNS}
    return enrich.age_and_expiry(found.withColumns(in_force)).select(
        "tid", "cc_num", "datetime", F.col("new_update_id").alias("update_id"), "cc_provider", "cc_type", "country_of_residence",
        "age_at_transaction", "days_until_card_expires")
