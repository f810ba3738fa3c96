"""The fraud model: quality bar on held-out rows, and save/load equality."""

import datetime as dt
from functools import partial
from threading import Barrier
from pyspark.sql import functions as F

from cardsight.operators import model
from cardsight.plans import training_jobs
from cardsight.schemas import CARD_PROFILE, RAW_TRANSACTION


def test_scoring_with_a_saved_model(spark, data_root, scratch):
    from cardsight.plans.common import raw
    d = f"{data_root}/sf0.01"
    fitted, _ = training_jobs.fit_and_save(spark, d, scratch, model_path=f"{scratch}/fraud_model")
    got = training_jobs.batch_scoring(spark, d, model_path=f"{scratch}/fraud_model").toPandas()
    expected = training_jobs.score_requests(raw(spark, d, "score_requests"),
                                            training_jobs.latest_card_features(spark, d), fitted).toPandas()
    assert len(got) == len(expected) and got["request_id"].is_unique
    merged = got.merge(expected, on="request_id", suffixes=("", "_e"))
    assert (merged["prediction"].fillna(-1) == merged["prediction_e"].fillna(-1)).all()


def test_training_and_serving_rows_share_the_view(spark, data_root):
    from cardsight.operators.model import FRAUD_VIEW, MODEL_INPUTS
    d = f"{data_root}/sf0.001"
    train = model.model_input(training_jobs.training_rows(spark, d), with_label=False)
    serve = model.model_input(training_jobs.latest_card_features(spark, d), with_label=False)
    assert train.columns == serve.columns == MODEL_INPUTS == FRAUD_VIEW.columns
    assert train.schema == serve.schema


def test_training_with_many_countries(spark):
    # Made-up training rows with 300 different countries.
    rows = [(float(i % 7), f"c{i % 300}", 0.1, 0.2, "credit", i % 2) for i in range(900)]
    train = spark.createDataFrame(rows, "amount double, country string, loc_delta_t_minus_1 double, time_delta_t_minus_1 double, "
                                        "cc_type string, fraud_label long")
    assert model.predict(model.fit(train), train).count() == 900


def test_walk_forward_months_add_up(spark, data_root):
    d = f"{data_root}/sf0.001"
    months = training_jobs.feature_view(spark, d).groupBy(F.date_format("datetime", "yyyy-M").alias("month"), F.trunc("datetime", "month").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("fraud_label").alias("frauds")).orderBy("t").collect()
    got = training_jobs.walk_forward_backtest(spark, d).collect()
    assert [(r.month, r.row_count, r.fraud_count) for r in got] == [(m.month, m.n, m.frauds) for m in months[1:]]
    assert all(0 <= r.true_positives <= r.fraud_count and 0 <= r.macro_f1 <= 1 for r in got)


def test_changed_tables_get_a_model_of_their_own(spark, data_root, scratch):
    from cardsight.plans.common import raw
    for name in training_jobs.TRAINING_TABLES:
        raw(spark, f"{data_root}/sf0.001", name).write.parquet(f"{scratch}/{name}.parquet")
    before = training_jobs.fraud_model_path(spark, scratch)
    assert before == training_jobs.fraud_model_path(spark, scratch)
    raw(spark, scratch, "fraud_labels").limit(1).write.mode("append").parquet(f"{scratch}/fraud_labels.parquet")
    assert before != training_jobs.fraud_model_path(spark, scratch)


def test_every_row_is_predicted_with_the_saved_model(spark, data_root, scratch):
    from cardsight.plans.common import features
    d = f"{data_root}/sf0.001"
    fitted, _ = training_jobs.fit_and_save(spark, d, scratch, model_path=f"{scratch}/fraud_model")
    got = training_jobs.batch_predict(spark, d, model_path=f"{scratch}/fraud_model")
    assert got.columns == ["tid", "cc_num", "datetime", "prediction", "probability"]
    rows = got.collect()
    assert sorted(r.tid for r in rows) == sorted(r.tid for r in features(spark, d).select("tid").collect())
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in rows)


def test_window_length_is_chosen_without_test_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = {r.window_hours: r for r in training_jobs.window_length_selection(spark, d, hours=(24,)).collect()}
    assert set(rows) == {0, 24} and len({(r.validation_count, r.validation_fraud_count) for r in rows.values()}) == 1
    [best] = [r for r in rows.values() if r.chosen]
    assert best.validation_f1 == max(r.validation_f1 for r in rows.values()) and [r.test_f1 is None for r in rows.values()].count(True) == 1
    # Predicting no fraud at all gives a macro F1 of at most a half.
    assert best.test_f1 > 0.6


def test_window_length_with_a_single_class(spark, scratch):
    # Made-up purchases of one card, none of them a fraud.
    times = [dt.datetime(2024, 6, 1 + i) for i in range(10)]
    txns = spark.createDataFrame([(f"t{i}", t, 1, "food", 1.0, 1.0, 1.0, "x", "US") for i, t in enumerate(times)], RAW_TRANSACTION)
    txns.write.parquet(f"{scratch}/card_txns.parquet")
    txns.selectExpr("tid", "cc_num", "0L as fraud_label", "datetime").write.parquet(f"{scratch}/fraud_labels.parquet")
    spark.createDataFrame([], CARD_PROFILE).write.parquet(f"{scratch}/card_profiles.parquet")
    rows = [tuple(r) for r in training_jobs.window_length_selection(spark, scratch, hours=(1,)).orderBy("window_hours").collect()]
    assert rows == [(0, 2, 0, 0.5, True, 0.5), (1, 2, 0, 0.5, False, None)]


def test_training_rows_are_spread_over_tasks(spark, monkeypatch):
    class Fitted:
        def fit(self, data):
            return data
    monkeypatch.setattr(model, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(model, "build_pipeline", lambda *_: Fitted())
    rows = spark.range(1_000).select((F.col("id") % 2).alias("fraud_label")).coalesce(1)
    assert model.fit(rows).rdd.getNumPartitions() == 10


def test_trials_run_side_by_side_and_keep_their_order(spark):
    together = Barrier(2, timeout=30)  # passed only if two trials run at once

    def trial(i: int) -> int:
        together.wait()
        return spark.range(i).count()
    assert model.in_parallel(spark, [partial(trial, i) for i in (5, 3)]) == [5, 3]
