"""Training-set assembly, transforms, model fitting, evaluation and scoring jobs."""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsight.functions.timecols import year_month
from cardsight.operators import asof, drift, enrich, metrics, model, prepare, rolling, splits, transforms
from cardsight.operators.model import FRAUD_VIEW
from cardsight.plans.common import dedup_labels, features, raw, stage, staged_features
from cardsight.session import path_exists, run_folder, small_frame, store_root, write_note
from cardsight.sources.csv_export import read_exact_csv, write_exact_csv
from cardsight.sources.tables import tables_fingerprint

TRAINING_TABLES = ["card_txns", "fraud_labels", "card_profiles"]
TRAINING_COLUMNS = ["cc_num", "datetime", "fraud_label", *FRAUD_VIEW.columns]

# Half-open UTC event-time ranges for the time-range split.
TIME_RANGES = [("train", "2024-06-01 00:00:00", "2024-10-01 00:00:00"),
               ("validation", "2024-10-01 00:00:00", "2024-11-01 00:00:00"),
               ("test", "2024-11-01 00:00:00", "2024-12-01 00:00:00")]


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled events: lowest tid per card and time, label present."""
    return dedup_labels(raw(spark, base_dir, "fraud_labels"), require_label=True)


def feature_view(spark: SparkSession, base_dir: str, feature_rows: DataFrame | None = None,
                 start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """Point-in-time training rows without a split: each labelled event with the
    newest transaction features of its card at or before the label time, and the
    card's type from its profile (the fraud view's training rows)."""
    feats = feature_rows if feature_rows is not None else staged_features(spark, base_dir, "feature_view")
    return FRAUD_VIEW.training_rows(training_labels(spark, base_dir), feats, raw(spark, base_dir, "card_profiles"),
                                    start_ms, end_ms).select(*TRAINING_COLUMNS)


def training_rows(spark: SparkSession, base_dir: str, feature_rows: DataFrame | None = None) -> DataFrame:
    """Point-in-time training rows split 80/20 by event-time rank: labels dated
    before the date of label floor(0.8 n) + 1 are 'train', the rest 'test'.

    The as-of join keeps one row per label, so the boundary is found on the labels
    alone, without computing the features for it."""
    bounds = splits.split_boundaries(training_labels(spark, base_dir)).first()  # four dates
    return splits.rank_split(feature_view(spark, base_dir, feature_rows), bounds["test_start"])


def staged_training_rows(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Training rows written once to a run folder of `job`, for jobs that fit on them
    and then apply to them (two reads instead of two computations)."""
    return stage(training_rows(spark, base_dir), f"{run_folder(spark, job)}/training_rows")


def training_dataset_export(spark: SparkSession, base_dir: str, version: int = 1,
                            files_per_split: int | None = None) -> DataFrame:
    """Write both splits as CSV under one versioned folder, partitioned by split,
    with microsecond timestamps, and read the export back. `files_per_split`
    optionally coalesces the write to that many tasks, hence at most that many files
    per split (off by default: few files means few writing tasks)."""
    rows = training_rows(spark, base_dir)
    if files_per_split:
        rows = rows.coalesce(int(files_per_split))
    folder = f"{run_folder(spark, 'training_dataset_export')}/training_dataset_v{version}"
    write_exact_csv(rows, folder, partition_by="split")
    schema = T.StructType([f for f in rows.schema.fields if f.name != "split"] + [T.StructField("split", T.StringType())])
    return read_exact_csv(spark, folder, schema).select(*TRAINING_COLUMNS, "split")


def point_in_time_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every label row (repeats kept) with the newest feature row of its card at or
    before the label time, attached as a unit (tid as feature_tid)."""
    labels = raw(spark, base_dir, "fraud_labels")
    feats = staged_features(spark, base_dir, "point_in_time_join").select(
        "cc_num", "datetime", "tid", F.col("tid").alias("feature_tid"),
        "amount", "loc_delta_t_minus_1", "time_delta_t_minus_1")
    return asof.point_in_time_join(labels, feats, ["feature_tid", "amount", "loc_delta_t_minus_1",
                                                   "time_delta_t_minus_1"])


def feature_view_filter(spark: SparkSession, base_dir: str, start_ms: int = 1722470400000,
                        end_ms: int = 1725148800000) -> DataFrame:
    """Training rows whose label time lies in [start, end) (Unix ms), filtered after
    the as-of join so features may come from before the range."""
    return feature_view(spark, base_dir, start_ms=start_ms, end_ms=end_ms)


def model_input_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features by name plus label and split; key and event time dropped."""
    return model.model_input(training_rows(spark, base_dir), with_label=True, extra=["split"])


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """country and cc_type codes fitted on train rows, applied to every row."""
    rows = staged_training_rows(spark, base_dir, "label_encode")
    fitted = transforms.fit_label_codes(rows.where(F.col("split") == "train"), ["country", "cc_type"])
    return transforms.apply_label_codes(fitted, rows, ["country", "cc_type"]).select(
        "cc_num", "datetime", "split", "country", "country_code", "cc_type", "cc_type_code")


def min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric features scaled by the train split's range, without clipping."""
    rows = staged_training_rows(spark, base_dir, "min_max_scale")
    cols = ["amount", "loc_delta_t_minus_1", "time_delta_t_minus_1"]
    ranges = transforms.fit_min_max(rows.where(F.col("split") == "train"), cols)
    names = {"amount": "amount_scaled", "loc_delta_t_minus_1": "loc_delta_scaled",
             "time_delta_t_minus_1": "time_delta_scaled"}
    return transforms.apply_min_max(rows, ranges, names).select(
        "cc_num", "datetime", "split", "amount_scaled", "loc_delta_scaled", "time_delta_scaled")


def time_range_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows assigned to train/validation/test by half-open time ranges."""
    return splits.time_range_split(feature_view(spark, base_dir), TIME_RANGES).select(
        "cc_num", "datetime", "fraud_label", "split")


def fractional_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Training rows split 70/15/15 from a hash of the seed and row identity."""
    return splits.fractional_split(feature_view(spark, base_dir),
                                   {"train": 0.7, "validation": 0.15, "test": 0.15}, seed).select(
        "cc_num", "datetime", "split")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class weights inverse to class frequency in the train split."""
    rows = training_rows(spark, base_dir)
    return transforms.class_weights(rows.where(F.col("split") == "train"))


def split_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date of each side of an 80/20 rank split of all label rows."""
    return splits.split_boundaries(raw(spark, base_dir, "fraud_labels"))


def fraud_model_path(spark: SparkSession, base_dir: str) -> str:
    """Where the fraud model trained on the tables in `base_dir` is saved, for every job that
    scores with it. Once a file of these tables changes, it is another place."""
    tables = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{store_root(spark)}/models/fraud/{tables}-{tables_fingerprint(spark, base_dir, TRAINING_TABLES)}"


def saved_model(spark: SparkSession, base_dir: str, folder: str, model_path: str | None = None,
                feature_rows: DataFrame | None = None) -> PipelineModel:
    """The model to score with: the one at `model_path`, by default the one that
    fraud_model_training saved for these tables. If none was trained yet, it is now."""
    path = model_path or fraud_model_path(spark, base_dir)
    if model_path or path_exists(spark, f"{path}/stages"):
        return PipelineModel.load(path)
    return fit_and_save(spark, base_dir, folder, feature_rows)[0]


def fit_and_save(spark: SparkSession, base_dir: str, folder: str, feature_rows: DataFrame | None = None,
                 model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the classifier on the train split, save it with its encoders at `model_path` (by
    default where the scoring jobs look for it), and return the reloaded model with the
    training rows, staged under `folder`."""
    rows = stage(training_rows(spark, base_dir, feature_rows), f"{folder}/training_rows")
    fitted = model.fit(rows.where(F.col("split") == "train"))
    path = model_path or fraud_model_path(spark, base_dir)
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path), rows


def fraud_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on train, predict the test split; the confusion matrix and macro F1 of the
    test predictions are written beside the saved model."""
    folder = run_folder(spark, "fraud_model_training")
    fitted, rows = fit_and_save(spark, base_dir, folder)
    test = rows.where(F.col("split") == "test")
    pred = model.predict(fitted, test).select("cc_num", "datetime", "fraud_label", "prediction")
    pred.write.mode("overwrite").parquet(f"{folder}/test_predictions")
    staged = spark.read.parquet(f"{folder}/test_predictions")
    metrics.confusion_matrix(staged).write.mode("overwrite").json(f"{folder}/confusion_matrix")
    metrics.f1_scores(staged).write.mode("overwrite").json(f"{folder}/macro_f1")
    return staged


def batch_predict(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict every transaction feature row with the saved (reloaded) model and
    write the predictions partitioned by month. The features are computed once and
    serve both the training rows and the rows to predict."""
    folder = run_folder(spark, "batch_predict")
    feats = stage(features(spark, base_dir), f"{folder}/features")
    fitted = saved_model(spark, base_dir, folder, model_path, feats)
    scoring = enrich.join_profiles(feats, raw(spark, base_dir, "card_profiles"), ["cc_type"])
    pred = model.predict(fitted, scoring).select(
        "tid", "cc_num", "datetime", "month", "prediction", "probability")
    pred.write.mode("overwrite").partitionBy("month").parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions").select(
        "tid", "cc_num", "datetime", "prediction", "probability")


def latest_card_features(spark: SparkSession, base_dir: str, feature_rows: DataFrame | None = None) -> DataFrame:
    """Per card, its current model inputs: the fraud view's serving rows."""
    f = feature_rows if feature_rows is not None else features(spark, base_dir)
    return FRAUD_VIEW.serving_rows(f, raw(spark, base_dir, "card_profiles"))


def score_requests(requests: DataFrame, latest: DataFrame, fitted: PipelineModel) -> DataFrame:
    """Score each request with its card's latest features; null features and
    prediction for a null or unknown card. Requests left-join the one-row-per-card
    table, so a card requested often is a skewed key that adaptive execution splits."""
    scored = model.predict(fitted, latest).select(
        "cc_num", "amount", "country", "loc_delta_t_minus_1", "time_delta_t_minus_1", "cc_type", "prediction")
    return requests.select("request_id", "cc_num").join(scored, "cc_num", "left").select(
        "request_id", "cc_num", "amount", "country", "loc_delta_t_minus_1", "time_delta_t_minus_1",
        "cc_type", "prediction")


def batch_scoring(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every request's card with the saved model; scores written with request_id."""
    folder = run_folder(spark, "batch_scoring")
    feats = stage(features(spark, base_dir), f"{folder}/features")
    fitted = saved_model(spark, base_dir, folder, model_path, feats)
    out = score_requests(raw(spark, base_dir, "score_requests"), latest_card_features(spark, base_dir, feats), fitted)
    out.write.mode("overwrite").parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def feature_vector_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current transformed feature vector per request: latest feature values and
    country / cc_type codes fitted on the train split."""
    feats = staged_features(spark, base_dir, "feature_vector_lookup")
    rows = training_rows(spark, base_dir, feats)
    codes = transforms.fit_label_codes(rows.where(F.col("split") == "train"), ["country", "cc_type"])
    latest = transforms.apply_label_codes(codes, latest_card_features(spark, base_dir, feats), ["country", "cc_type"])
    req = raw(spark, base_dir, "score_requests").select("request_id", "cc_num")
    return req.join(latest, "cc_num", "left").select(
        "request_id", "cc_num", "amount", "loc_delta_t_minus_1", "time_delta_t_minus_1",
        "country_code", "cc_type_code")


def walk_forward_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retraining on trial: for each month after the first, a model fitted on all
    earlier months predicts the month's rows. One row per predicted month with its
    counts and macro F1. The training rows are staged once; the months, a handful, are
    fitted a few at a time."""
    rows = stage(feature_view(spark, base_dir).withColumn("month", year_month("datetime"))
                 .withColumn("_month", F.trunc("datetime", "month")), f"{run_folder(spark, 'walk_forward_backtest')}/training_rows")
    months = [r[0] for r in rows.select("_month").distinct().orderBy("_month").collect()]

    def trial(month: date) -> tuple:
        earlier, now = rows.where(F.col("_month") < F.lit(month)), rows.where(F.col("_month") == F.lit(month))
        classes = [r[0] for r in earlier.select("fraud_label").distinct().collect()]
        if len(classes) == 1:
            predicted = now.withColumn("prediction", F.lit(classes[0]).cast("long"))
        else:
            predicted = model.predict(model.fit(earlier), now.drop("_month"))
        counts = predicted.groupBy("month").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("fraud_label") == 1).alias("fraud_count"),
            F.count_if((F.col("prediction") == 1) & (F.col("fraud_label") == 1)).alias("true_positives"),
            F.count_if((F.col("prediction") == 1) & (F.col("fraud_label") == 0)).alias("false_positives"))
        return tuple(counts.first())

    reports = model.in_parallel(spark, [partial(trial, month) for month in months[1:]])
    report = small_frame(spark, reports, "month string, row_count long, fraud_count long, true_positives long, false_positives long")
    # F1 = 2 TP / (2 TP + FP + FN) for each class; FP of one class are FN of the other.
    wrong = F.col("false_positives") + F.col("fraud_count") - F.col("true_positives")
    true_negatives = F.col("row_count") - F.col("true_positives") - wrong
    f1 = lambda hits: F.when(2 * hits + wrong == 0, F.lit(0.0)).otherwise(2 * hits / (2 * hits + wrong))
    return report.withColumn("macro_f1", (f1(F.col("true_positives")) + f1(true_negatives)) / 2)


def training_serving_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the feature values served to scoring requests are from those the fraud model was
    trained on, to see when it needs retraining. One row per feature."""
    feats = staged_features(spark, base_dir, "training_serving_skew")
    trained = training_rows(spark, base_dir, feats).where(F.col("split") == "train")
    served = raw(spark, base_dir, "score_requests").select("cc_num").join(latest_card_features(spark, base_dir, feats), "cc_num", "left")
    return drift.distribution_distances(trained, served, model.NUMERIC_INPUTS, model.CATEGORICAL_INPUTS)


def _fit_and_predict(known: DataFrame, rows: DataFrame, numbers: list[str]) -> tuple[DataFrame, PipelineModel | None]:
    """`rows` with a prediction learned from `known`, and the model. A single class is predicted
    everywhere without a model, and no fraud if nothing is known."""
    classes = [r[0] for r in known.select("fraud_label").distinct().collect()]
    if len(classes) < 2:
        return rows.withColumn("prediction", F.lit(classes[0] if classes else 0).cast("long")), None
    fitted = model.fit(known, more_numbers=numbers)
    return model.predict(fitted, rows), fitted


def window_length_selection(spark: SparkSession, base_dir: str, hours: tuple[int, ...] = (1, 24, 168)) -> DataFrame:
    """Which window length of the rolling activity features helps the fraud model most.

    One model per length, and one without these features (0 hours), is fitted on the earlier
    train rows and compared by macro F1 on the later ones. The best, the shorter length on ties, is
    fitted again on all train rows, tested on the test rows, which had no part in the choice, and
    saved with its encoders, length and metrics. The features of all lengths come from one pass."""
    folder = run_folder(spark, "window_length_selection")
    columns = {0: [], **{h: [f"w{h}h_{c}" for c in rolling.ROLLING_COLUMNS] for h in hours}}
    activity = rolling.sequence_rolling(prepare.prepare_transactions(raw(spark, base_dir, "card_txns")), {f"w{h}h_": h * 3600 for h in hours})
    view = replace(FRAUD_VIEW, features=(*FRAUD_VIEW.features, *[c for h in hours for c in columns[h]]))
    labels = training_labels(spark, base_dir)
    rows = view.training_rows(labels, stage(activity, f"{folder}/activity"), raw(spark, base_dir, "card_profiles"))
    rows = stage(splits.rank_split(rows, splits.split_boundaries(labels).first()["test_start"]), f"{folder}/training_rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    parts = splits.rank_split(train, splits.split_boundaries(train).first()["test_start"], before="fitting", after="validation")
    fitting, validation = parts.where("split = 'fitting'"), parts.where("split = 'validation'")
    count, frauds = validation.agg(F.count(F.lit(1)), F.count_if(F.col("fraud_label") == 1)).first()
    quality = lambda predicted: metrics.f1_scores(predicted).first()["macro_f1"]
    trial = lambda h: quality(_fit_and_predict(fitting, validation, columns[h])[0])
    scores = dict(zip(sorted(columns), model.in_parallel(spark, [partial(trial, h) for h in sorted(columns)])))
    best = max(sorted(scores), key=scores.get)
    predicted, fitted = _fit_and_predict(train, test, columns[best])
    test_f1 = quality(predicted)
    if fitted is not None:
        fitted.write().save(f"{folder}/model")
    write_note(spark, f"{folder}/selection.json", json.dumps({"window_hours": best, "validation_f1": scores[best], "test_f1": test_f1}))
    return small_frame(spark, [(h, count, frauds, f1, h == best, test_f1 if h == best else None) for h, f1 in scores.items()],
                       "window_hours long, validation_count long, validation_fraud_count long, validation_f1 double, chosen boolean, test_f1 double")
