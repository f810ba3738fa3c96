"""Feature-table maintenance jobs: change feeds, scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.operators import prepare
from cardsight.plans.common import PROFILE_TABLE, raw
from cardsight.schemas import PROFILE_FEATURE_COLUMNS
from cardsight.session import run_folder
from cardsight.sources.feature_store import FeatureStore


def latest_profile_updates(updates: DataFrame) -> DataFrame:
    """Per card, the update with the greatest update_id, as the six profile feature
    columns (nulls included). A partial aggregate: repeated rows and busy cards
    collapse map-side."""
    cols = [c for c in PROFILE_FEATURE_COLUMNS if c != "cc_num"]
    return (updates.where(F.col("cc_num").isNotNull()).groupBy("cc_num")
            .agg(F.max_by(F.struct(*cols), F.col("update_id")).alias("_r"))
            .select("cc_num", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def profile_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the profile change feed to the profile table: the newest update per card
    replaces its row, unknown cards are inserted. Only touched provider partitions
    are rewritten; a card changing provider leaves its old partition, and emptied
    partitions are removed."""
    store = FeatureStore(spark, run_folder(spark, "profile_merge"))
    store.upsert(PROFILE_TABLE, prepare.select_profile_features(raw(spark, base_dir, "card_profiles")))
    store.upsert(PROFILE_TABLE, latest_profile_updates(raw(spark, base_dir, "profile_updates")))
    return store.scan(PROFILE_TABLE.name, PROFILE_TABLE.version)


def feature_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the profile feature table (name 'profile', version 1) and scan it back by
    name and version: its rows once each, under the declared schema, with the
    partition column cc_provider as a regular column (null included)."""
    store = FeatureStore(spark, run_folder(spark, "feature_table_scan"))
    store.upsert(PROFILE_TABLE, prepare.select_profile_features(raw(spark, base_dir, "card_profiles")))
    return store.scan(PROFILE_TABLE.name, PROFILE_TABLE.version)
