"""Data-quality and profiling jobs over the transaction feature table and raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.operators import profiling, validation
from cardsight.plans.common import TRANSACTIONS_TABLE, features, raw, staged_features
from cardsight.schemas import NUMERIC_FEATURE_COLUMNS
from cardsight.session import run_folder, small_frame
from cardsight.sources.feature_store import FeatureStore
from cardsight.sources.quality_store import validated_insert as _validated_insert

SUITE_TABLES = {"transactions_suite": "features", "profile_suite": "card_profiles"}


def _suite_table(spark, base_dir, suite):
    kind = SUITE_TABLES.get(suite)
    if kind == "features":
        return staged_features(spark, base_dir, "validate_suite")
    if kind is None:
        raise ValueError(f"no table is known for suite {suite!r}")
    return raw(spark, base_dir, kind)


def validate_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check of every named suite against its table, as one report:
    'transactions_suite' on the transaction features, 'profile_suite' on raw profiles."""
    specs = raw(spark, base_dir, "check_specs")
    checks = validation.load_checks(specs)
    reports = []
    for suite in sorted({c.suite for c in checks}):
        reports.append(validation.validate(_suite_table(spark, base_dir, suite),
                                           [c for c in checks if c.suite == suite]))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _single_kind(spark, base_dir, expectation: str) -> DataFrame:
    checks = [c for c in validation.load_checks(raw(spark, base_dir, "check_specs"), "transactions_suite")
              if c.expectation == expectation]
    report = validation.validate(staged_features(spark, base_dir, f"expect_{expectation}"), checks)
    bounds = small_frame(spark, [(c.check_id, c.min_value, c.max_value) for c in checks],
                         "check_id long, min_value double, max_value double")
    # The bounds table has one row per check of the suite.
    return report.join(F.broadcast(bounds), "check_id")


def expect_min_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column minimum (not each value) within inclusive bounds, per such check."""
    return _single_kind(spark, base_dir, "min_between").select(
        "check_id", "column_name", "success", "observed_value", "element_count", "min_value", "max_value")


def expect_mean_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column mean within inclusive bounds, per such check."""
    return _single_kind(spark, base_dir, "mean_between").select(
        "check_id", "column_name", "success", "observed_value", "element_count", "min_value", "max_value")


def expect_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """No nulls in the column, per such check."""
    return _single_kind(spark, base_dir, "values_not_null").select(
        "check_id", "column_name", "success", "element_count", "unexpected_count")


def profile_to_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """A suite of checks that the transaction feature table itself passes."""
    return validation.suggest_checks(staged_features(spark, base_dir, "profile_to_suite"))


def validated_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the transaction feature batch against 'transactions_suite' and insert
    it only if every check passes (strict policy); the report comes back either way."""
    store = FeatureStore(spark, run_folder(spark, "validated_insert"))
    checks = validation.load_checks(raw(spark, base_dir, "check_specs"), "transactions_suite")
    report = _validated_insert(store, TRANSACTIONS_TABLE, features(spark, base_dir), checks, policy="strict")
    return report.select("check_id", "expectation", "column_name", "success", "observed_value",
                         "element_count", "unexpected_count", "written")


def feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, nulls, distinct values, min, max, mean and stddev per numeric feature."""
    return profiling.column_statistics(features(spark, base_dir), NUMERIC_FEATURE_COLUMNS)


def monthly_feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same statistics per month partition, to follow drift over time."""
    return profiling.column_statistics(features(spark, base_dir), NUMERIC_FEATURE_COLUMNS,
                                       group_by=["month"], distinct=False)


def feature_histograms(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bins for numeric features, value counts for category and country."""
    return profiling.histograms(staged_features(spark, base_dir, "feature_histograms"), NUMERIC_FEATURE_COLUMNS,
                                ["category", "country"], bins)


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation between every pair of numeric features."""
    return profiling.correlations(features(spark, base_dir), NUMERIC_FEATURE_COLUMNS)


def approx_feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fast profile of the raw transactions with approximate distinct counts."""
    return profiling.approx_column_statistics(
        raw(spark, base_dir, "card_txns"), ["tid", "cc_num", "category", "amount", "city", "country"])


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of label rows per fraud label value, repeats counted."""
    return profiling.label_distribution(raw(spark, base_dir, "fraud_labels"))
