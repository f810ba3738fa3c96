"""Validated inserts and the validation history kept beside the feature tables."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsight.operators.validation import Check, validate
from cardsight.session import remove_own_folder, small_frame
from cardsight.sources.feature_store import FeatureStore, TableSpec

HISTORY_TABLE = TableSpec(
    name="validation_history", version=1, primary_key=("table_name", "insert_seq", "check_id"),
    description="One validation report row per check for every insert into a feature table.")

HISTORY_COLUMNS = ["table_name", "table_version", "insert_seq", "insert_label", "validated_at", "check_id",
                   "suite", "expectation", "column_name", "success", "observed_value", "element_count",
                   "unexpected_count", "written"]


def validated_insert(store: FeatureStore, spec: TableSpec, batch: DataFrame, checks: list[Check],
                     policy: str = "always", insert_seq: int | None = None,
                     insert_label: str | None = None) -> DataFrame:
    """Validate a batch against its checks and upsert it into `spec`'s table.

    `policy='always'` writes whatever the outcome; `'strict'` writes only when every
    check succeeds, so a rejected batch writes nothing. The batch is staged once in
    the store, which cuts its lineage: validation and the write read the staged rows
    instead of recomputing the batch. The report (one row per check, with `written`)
    goes to the validation history and is returned; validating again under the same
    `insert_seq`, as a replayed micro-batch does, replaces its report."""
    if policy not in ("always", "strict"):
        raise ValueError("policy must be 'always' or 'strict'")
    spark = batch.sparkSession
    staging = store.staging_path(spec.name)
    batch.write.parquet(staging)
    staged = spark.read.schema(batch.schema).parquet(staging)
    rows = validate(staged, checks).collect()  # one row per check
    ok = all(r["success"] for r in rows)
    written = policy == "always" or ok
    if written:
        store.upsert(spec, staged, staged=True)
    seq = insert_seq if insert_seq is not None else int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1e6)
    label = insert_label if insert_label is not None else uuid.uuid4().hex[:12]
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    report = small_frame(spark, 
        [(spec.name, spec.version, seq, label, now, r["check_id"], r["suite"], r["expectation"], r["column_name"],
          r["success"], r["observed_value"], r["element_count"], r["unexpected_count"], written) for r in rows],
        "table_name string, table_version int, insert_seq long, insert_label string, validated_at timestamp, "
        "check_id long, suite string, expectation string, column_name string, success boolean, "
        "observed_value double, element_count long, unexpected_count long, written boolean")
    store.upsert(HISTORY_TABLE, report, staged=True)
    remove_own_folder(spark, staging)
    return report


def history(store: FeatureStore) -> DataFrame:
    """All stored reports, with each check's observed value at the previous insert
    into the same table (`previous_observed_value`, null for the first)."""
    from pyspark.sql import Window
    h = store.scan(HISTORY_TABLE.name, HISTORY_TABLE.version)
    w = Window.partitionBy("table_name", "table_version", "check_id").orderBy("insert_seq")
    return h.withColumn("previous_observed_value", F.lag("observed_value").over(w))
