"""Repair of a stream-built transaction table with the messages that came too late for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.functions.timecols import year_month
from cardsight.operators import enrich
from cardsight.operators.prepare import fill_defaults
from cardsight.operators.sequence import delta_columns, keyed_sequence
from cardsight.plans.common import TRANSACTIONS_TABLE, raw, stage
from cardsight.schemas import RAW_TRANSACTION_COLUMNS, TRANSACTION_FEATURE_COLUMNS
from cardsight.session import run_folder
from cardsight.sources.feature_store import FeatureStore
from cardsight.sources.messages import decode_messages
from cardsight.streaming.jobs import run_transaction_stream
from cardsight.streaming.sequencing import is_late, running_max_before

DELTAS = ["loc_delta_t_minus_1", "time_delta_t_minus_1"]
LATENESS_SECONDS = 24 * 3600


def late_rows(decoded: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """The transactions the stream dropped as late, the first message of each card and time."""
    timed = running_max_before(decoded.where("datetime is not null"), "msg_offset", "datetime", None)
    late = fill_defaults(timed.where(F.col("cc_num").isNotNull() & is_late(lateness_seconds)))
    others = [c for c in RAW_TRANSACTION_COLUMNS if c not in TRANSACTIONS_TABLE.identity]
    return (late.groupBy(*TRANSACTIONS_TABLE.identity).agg(F.min_by(F.struct(*others), "msg_offset").alias("_first"))
            .select(*TRANSACTIONS_TABLE.identity, "_first.*").select(*RAW_TRANSACTION_COLUMNS))


def backfill(store: FeatureStore, late: DataFrame, profiles: DataFrame, folder: str) -> DataFrame:
    """Insert `late` transactions into the table and correct the deltas of the rows after them.

    Rows whose card and time the table already holds are left out, so a second run changes
    nothing. Only the cards of late rows are read, and only touched rows are written. Returns these
    with their `change` and the deltas they had before. The stream must not run at the same time;
    if it goes on afterwards, its next row of a card follows the card's last streamed row."""
    spec = TRANSACTIONS_TABLE
    table = store.scan(spec.name, spec.version)
    late = stage(late.join(table.select(*spec.identity), spec.identity, "left_anti"), f"{folder}/late")
    old = [F.col(c).alias(f"old_{c}") for c in DELTAS]
    none = [F.lit(None).cast("double").alias(f"old_{c}") for c in DELTAS]
    rows = (table.join(late.select("cc_num").distinct(), "cc_num", "left_semi")
            .select(*RAW_TRANSACTION_COLUMNS, *old, F.lit(False).alias("_inserted"))
            .unionByName(late.select("*", *none, F.lit(True).alias("_inserted"))))
    rows = keyed_sequence(rows, lambda w: {**delta_columns(w), "_follows": F.coalesce(F.lag("_inserted").over(w), F.lit(False))},
                          first_per_time=False)
    touched = enrich.add_age_and_expiry(rows.where("_inserted or _follows").withColumn("month", year_month("datetime")), profiles)
    touched = stage(touched.withColumn("change", F.when(F.col("_inserted"), "inserted").otherwise("corrected")), f"{folder}/touched")
    if not touched.isEmpty():
        store.add_changes(spec, touched.select(*TRANSACTION_FEATURE_COLUMNS))
    return touched.select("tid", "cc_num", "datetime", "change", *DELTAS, *[f"old_{c}" for c in DELTAS])


def late_message_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the transaction table from the message stream, then repair it with the late messages."""
    folder = run_folder(spark, "late_message_backfill")
    store = run_transaction_stream(spark, base_dir, folder)
    decoded = stage(decode_messages(raw(spark, base_dir, "txn_messages")), f"{folder}/decoded")
    return backfill(store, late_rows(decoded), raw(spark, base_dir, "card_profiles"), f"{folder}/backfill")
