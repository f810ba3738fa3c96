"""End-to-end batch jobs: raw feeds to the three feature tables, and feature
tables to a fitted, evaluated model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.operators import metrics, model, prepare, validation
from cardsight.plans.common import LABELS_TABLE, PROFILE_TABLE, TRANSACTIONS_TABLE, features, raw
from cardsight.plans.feature_jobs import label_features
from cardsight.plans.training_jobs import fit_and_save
from cardsight.session import run_folder, small_frame
from cardsight.sources.feature_store import FeatureStore
from cardsight.sources.quality_store import validated_insert


def batch_feature_tables(spark: SparkSession, base_dir: str, store: FeatureStore | None = None,
                           policy: str = "always") -> DataFrame:
    """Raw transactions, labels and profiles into the transaction (validated on
    insert), label and profile feature tables of one store. Returns one row per
    table with its name, version and row count."""
    store = store or FeatureStore(spark, run_folder(spark, "batch_feature_tables"))
    checks = validation.load_checks(raw(spark, base_dir, "check_specs"), "transactions_suite")
    validated_insert(store, TRANSACTIONS_TABLE, features(spark, base_dir), checks, policy=policy)
    store.upsert(LABELS_TABLE, label_features(raw(spark, base_dir, "fraud_labels")))
    store.upsert(PROFILE_TABLE, prepare.select_profile_features(raw(spark, base_dir, "card_profiles")))
    counts = [store.scan(s.name, s.version).select(F.lit(s.name).alias("table_name"),
                                                    F.lit(s.version).alias("version"))
              .groupBy("table_name", "version").agg(F.count(F.lit(1)).alias("row_count"))
              for s in (TRANSACTIONS_TABLE, LABELS_TABLE, PROFILE_TABLE)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def training_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature tables to a fitted model: point-in-time training rows, 80/20 split by
    event time, encoders and boosted trees fitted on train and saved, and the
    test-split confusion matrix and F1 scores. Returns one row of metrics."""
    folder = run_folder(spark, "training_report")
    fitted, rows = fit_and_save(spark, base_dir, folder)
    pred = model.predict(fitted, rows.where(F.col("split") == "test"))
    pred.select("cc_num", "datetime", "fraud_label", "prediction").write.mode("overwrite").parquet(
        f"{folder}/test_predictions")
    staged = spark.read.parquet(f"{folder}/test_predictions")
    cm = metrics.confusion_matrix(staged).collect()  # four cells
    cells = {(r.actual, r.predicted): r.row_count for r in cm}
    f1 = metrics.f1_scores(staged).first()
    return small_frame(spark, [(cells[(0, 0)], cells[(0, 1)], cells[(1, 0)], cells[(1, 1)],
                                f1.f1_class0, f1.f1_class1, f1.macro_f1, f"{folder}/fraud_model")],
                       "tn long, fp long, fn long, tp long, f1_class0 double, f1_class1 double, "
                       "macro_f1 double, model_path string")
