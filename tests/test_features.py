"""Golden case of the transaction and rolling features, and hot-key splitting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsight.operators import  sequence
from cardsight.operators.hotkeys import MAX_ROWS_CONF, PART, max_rows_per_key, split_by_time_with_history
from cardsight.operators.prepare import prepare_transactions
from cardsight.plans import feature_jobs, training_jobs
from cardsight.plans.features import transaction_features
from cardsight.plans.reference_sql import BY_QUERY
from cardsight.schemas import CARD_PROFILE, RAW_TRANSACTION
from tests.compare import duckdb_result, mismatches


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def golden(spark):
    # Made-up transactions: card 1 has a profile, card 2 has none. t3 repeats t2's time.
    txns = spark.createDataFrame([
        ("t1", ts("2024-01-31 22:00:00"), 1, "grocery", 10.0, 0.0, 0.0, "a", "US"),
        ("t2", ts("2024-02-01 00:00:00"), 1, "grocery", 20.0, 0.0, 90.0, "b", None),
        ("t3", ts("2024-02-01 00:00:00"), 1, "grocery", 99.0, 0.0, 90.0, "b", "US"),
        ("t4", ts("2024-02-01 02:00:00"), 1, "grocery", 60.0, 0.0, -90.0, "c", "SE"),
        ("t5", ts("2024-03-05 12:00:00"), 2, "grocery", 5.0, 45.0, 45.0, "d", "US"),
    ], RAW_TRANSACTION)
    profiles = spark.createDataFrame([
        (1, "holder", "holder@example.com", ts("1984-02-01 00:00:00"), "x", "US", "visa", "credit",
         ts("2024-02-01 00:00:00")),
    ], CARD_PROFILE)
    return txns, profiles


EXPECTED = {  # tid: month, loc, time, age, expiry, abroad, mavg, mstd, freq, loc mavg (4-hour frame)
    "t1": ("2024-1", 0.0, 0.0, 40.000593, 0.083333, False, 10.0, 0.0, 1, 0.0),
    "t2": ("2024-2", 1.570796, 0.083333, 40.000821, 0.0, False, 15.0, 7.071068, 2, 0.785398),
    "t4": ("2024-2", 3.141593, 0.083333, 40.001050, -0.083333, True, 40.0, 28.284271, 2, 2.356194),
    "t5": ("2024-3", 0.0, 0.0, None, None, None, 5.0, 0.0, 1, 0.0),
}


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) < 1e-6
    return a == b


def test_input_order_and_repeats_do_not_matter(spark, golden):
    txns, profiles = golden
    base = transaction_features(txns, profiles).orderBy("tid").collect()
    shuffled = txns.unionByName(txns).repartition(7).orderBy(F.rand(3))
    again = transaction_features(shuffled, profiles).orderBy("tid").collect()
    assert base == again


def test_future_rows_never_change_past_features(spark, golden):
    txns, profiles = golden
    past = transaction_features(txns, profiles).orderBy("tid").collect()
    # A made-up later transaction of card 1.
    later = spark.createDataFrame([("t9", ts("2024-04-01 00:00:00"), 1, "fuel", 1.0, 1.0, 1.0, "e", "US")],
                                  RAW_TRANSACTION)
    more = transaction_features(txns.unionByName(later), profiles).where("tid != 't9'").orderBy("tid").collect()
    assert past == more


HOT = ["batch_transaction_features", "time_shift", "activity_level", "rolling_activity_table",
       "rolling_activity_last_n", "sequence_deltas_next_row", "point_in_time_join", "training_dataset_export",
       "prefixed_join", "rolling_aggregates_literal", "card_feature_snapshot", "is_merchant_abroad",
       "dimension_join"]
HOT_JOBS = {"batch_transaction_features": feature_jobs.batch_transaction_features,
            "time_shift": feature_jobs.time_shift, "activity_level": feature_jobs.activity_level,
            "rolling_activity_table": feature_jobs.rolling_activity_table,
            "rolling_activity_last_n": feature_jobs.rolling_activity_last_n,
            "sequence_deltas_next_row": feature_jobs.sequence_deltas_next_row,
            "point_in_time_join": training_jobs.point_in_time_join,
            "training_dataset_export": training_jobs.training_dataset_export,
            "prefixed_join": feature_jobs.prefixed_join,
            "rolling_aggregates_literal": feature_jobs.rolling_aggregates_literal,
            "card_feature_snapshot": feature_jobs.card_feature_snapshot,
            "is_merchant_abroad": feature_jobs.is_merchant_abroad,
            "dimension_join": feature_jobs.dimension_join}


@pytest.mark.parametrize("limit", ["7", "60"])
@pytest.mark.parametrize("name", HOT)
def test_hot_key_split_is_exact(spark, data_root, name, limit):
    """With a tiny per-key limit every busy card is split into many pieces; results
    must not change."""
    d = f"{data_root}/sf0.001"
    spark.conf.set(MAX_ROWS_CONF, limit)
    try:
        got = HOT_JOBS[name](spark, d).toPandas()
    finally:
        spark.conf.unset(MAX_ROWS_CONF)
    assert mismatches(got, duckdb_result(BY_QUERY[name], d), tol=1e-6) == []


def test_time_shift_three(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = prepare_transactions(spark.read.schema(RAW_TRANSACTION).parquet(f"{d}/card_txns.parquet"))
    got = sequence.time_shift(rows, 3, max_rows=7).select("tid", "cc_num", "datetime", "prev_datetime",
                                                          "next_datetime").toPandas()
    sql = BY_QUERY["time_shift"].replace("lag(datetime, 1)", "lag(datetime, 3)").replace("lead(datetime, 1)",
                                                                                          "lead(datetime, 3)")
    assert mismatches(got, duckdb_result(sql, d)) == []


def test_restart_each_month_equals_grouped_reference(spark, data_root):
    from cardsight.functions.timecols import year_month
    d = f"{data_root}/sf0.001"
    rows = prepare_transactions(spark.read.schema(RAW_TRANSACTION).parquet(f"{d}/card_txns.parquet"))
    got = (sequence.sequence_deltas(rows, restart=year_month("datetime"), max_rows=5)
           .withColumn("month", year_month("datetime"))
           .select("tid", "cc_num", "datetime", "month", "loc_delta_t_minus_1", "time_delta_t_minus_1"))
    assert mismatches(got.toPandas(), duckdb_result(BY_QUERY["grouped_feature_udf"], d), tol=1e-9) == []


@pytest.mark.parametrize("conversions", [0, 2])
def test_radian_conversion_variants(spark, data_root, conversions):
    from cardsight.plans.reference_sql import _hav
    d = f"{data_root}/sf0.001"
    rows = prepare_transactions(spark.read.schema(RAW_TRANSACTION).parquet(f"{d}/card_txns.parquet"))
    got = sequence.sequence_deltas(rows, radian_conversions=conversions).select(
        "tid", "cc_num", "datetime", "loc_delta_t_minus_1").toPandas()
    ref_hav = _hav("latitude", "longitude", "plat", "plon")
    if conversions == 0:
        ref_hav = ref_hav.replace("radians(", "(")
    else:
        ref_hav = _hav("radians(latitude)", "radians(longitude)", "radians(plat)", "radians(plon)")
    from cardsight.plans.reference_sql import PREPARED
    sql = f"""SELECT tid, cc_num, datetime, coalesce({ref_hav}, 0) AS loc_delta_t_minus_1 FROM (
      SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon FROM {PREPARED}
      WINDOW w AS (PARTITION BY cc_num ORDER BY datetime, tid))"""
    assert mismatches(got, duckdb_result(sql, d), tol=1e-9) == []


def test_activity_level_two_rows_back(spark, data_root):
    d = f"{data_root}/sf0.001"
    got = feature_jobs.activity_level(spark, d, n=2).toPandas()
    sql = (BY_QUERY["activity_level"].replace("lag(latitude)", "lag(latitude, 2)")
           .replace("lag(longitude)", "lag(longitude, 2)").replace("lag(datetime)", "lag(datetime, 2)")
           .replace("AS loc_delta_t_minus_1", "AS loc_delta_t_minus_2")
           .replace("AS time_delta_t_minus_1", "AS time_delta_t_minus_2"))
    assert mismatches(got, duckdb_result(sql, d), tol=1e-9) == []


def test_positions_are_dense_and_ordered(spark):
    from cardsight.operators.ordering import number_in_order
    df = spark.range(5000).select(((F.col("id") * 7919) % 1000).alias("k"), F.col("id")).repartition(9)
    out = number_in_order(df, [F.col("k"), F.col("id")]).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 5001))
    assert [(r.k, r.id) for r in out] == sorted((r.k, r.id) for r in out)


def test_flood_of_copies_on_one_card(spark, golden):
    txns, profiles = golden
    # Made-up flood: 600 exact copies of one transaction of card 1.
    flood = txns.where("tid = 't2'")
    for _ in range(6):
        flood = flood.unionByName(flood)
    many = txns.unionByName(flood.limit(600))
    base = transaction_features(txns, profiles, max_rows=2_000_000).orderBy("tid").collect()
    split = transaction_features(many, profiles, max_rows=20).orderBy("tid").collect()
    assert base == split


def test_positions_dense_on_a_larger_table(spark, data_root):
    """Enough rows for the sorted ranges to be grouped into tasks at run time."""
    from cardsight.operators.ordering import number_in_order
    t = spark.read.schema(RAW_TRANSACTION).parquet(f"{data_root}/sf0.1/card_txns.parquet")
    out = number_in_order(t, [F.asc_nulls_last("datetime"), F.asc_nulls_last("cc_num"), F.asc_nulls_last("tid")])
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
                    F.count_distinct("position").alias("d")).first()
    assert stats.n == t.count() == stats.hi == stats.d and stats.lo == 1


def test_busy_card_is_cut_into_pieces_of_bounded_size(spark):
    """600,000 made-up purchases on one card, a minute apart."""
    at = F.timestamp_seconds(F.col("id") * 60 + 1_700_000_000)
    rows = spark.range(600_000).select(F.lit(7).alias("cc_num"), at.alias("datetime"), F.col("id").cast("string").alias("tid"))
    pieces = split_by_time_with_history(rows, "cc_num", "datetime", "tid", 24 * 3600 * 1_000_000, max_rows_per_key(spark))
    largest = pieces.groupBy("cc_num", PART).count().agg(F.max("count")).first()[0]
    assert largest <= 500_001
