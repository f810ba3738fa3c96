"""Checks, statistics and splits on small tables built here, with odd rows."""

from pyspark.sql import functions as F

from cardsight.operators import profiling, splits, validation
from cardsight.operators.validation import Check


def test_checks_on_empty_null_and_bound_values(spark):
    df = spark.createDataFrame([(1, None, 0.0), (1, "x", 5.0), (None, None, None)], "k long, c string, a double")
    checks = [Check(1, "s", "values_unique", "k"), Check(2, "s", "values_not_null", "c"),
              Check(3, "s", "min_between", "a", 0.0, None), Check(4, "s", "mean_between", "a", None, 2.5),
              Check(5, "s", "min_between", "c")]
    rep = {r.check_id: r for r in validation.validate(df, checks).collect()}
    assert not rep[1].success and rep[1].unexpected_count == 2
    assert not rep[2].success and rep[2].unexpected_count == 2
    assert rep[3].success and rep[3].observed_value == 0.0
    assert rep[4].success and rep[4].observed_value == 2.5
    assert not rep[5].success and rep[5].observed_value is None
    empty = validation.validate(df.where("false"), checks).collect()
    by_id = {r.check_id: r for r in empty}
    assert by_id[2].success and not by_id[3].success and by_id[1].element_count == 0


def test_suggested_suite_passes_on_its_table(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (2, 2.0, None), (3, 8.0, "b")], "k long, a double, c string")
    sugg = validation.suggest_checks(df)
    rep = validation.validate(df, validation.checks_from_suggestions(sugg))
    assert rep.where(~F.col("success")).count() == 0
    kinds = {(r.expectation, r.column_name) for r in sugg.collect()}
    assert ("values_unique", "k") in kinds and ("values_not_null", "c") not in kinds


def test_only_columns_without_an_early_repetition_are_counted_whole(spark):
    df = spark.range(5_000).select("id", F.lit("x").alias("same"), F.least("id", F.lit(4_998)).alias("late"))
    suggested = validation.suggest_checks(df)
    plan = suggested._jdf.queryExecution().analyzed().toString()
    assert "struct(column_name, id," in plan and "struct(column_name, same," not in plan
    assert {r.column_name for r in suggested.where("expectation = 'values_unique'").collect()} == {"id"}


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 1.0), (5.0, None)], "x double, y double")
    h = {(r.column_name, r.bin): r.row_count for r in profiling.histograms(df, ["x", "y"], [], 2).collect()}
    assert h[("x", 1)] == 1 and h[("x", 2)] == 2
    assert h[("y", 1)] == 2 and h[("y", 2)] == 0


def test_correlation_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 1.0), (3.0, 7.0, 1.0)], "a double, b double, c double")
    r = {(x.column_a, x.column_b): x.correlation for x in profiling.correlations(df, ["a", "b", "c"]).collect()}
    assert r[("a", "c")] is None and 0.9 < r[("a", "b")] <= 1.0


def test_fractional_split_is_repeatable_and_near_target(spark):
    df = spark.range(20000).select((F.col("id") % 97).alias("cc_num"),
                                   F.timestamp_seconds(F.col("id") * 61).alias("datetime"))
    fr = {"train": 0.7, "validation": 0.15, "test": 0.15}
    a = splits.fractional_split(df, fr, 7)
    b = splits.fractional_split(df.repartition(13).orderBy(F.rand(1)), fr, 7)
    assert a.exceptAll(b).count() == 0
    n = df.count()
    for name, p in fr.items():
        share = a.where(F.col("split") == name).count() / n
        assert abs(share - p) <= 3 * (p * (1 - p) / n) ** 0.5


def test_split_boundaries_need_no_row_sort(spark):
    df = spark.createDataFrame([(F_ts,) for F_ts in
                                ["2024-01-01 10:00:00", "2024-01-02 00:00:00", "2024-01-02 05:00:00",
                                 "2024-01-03 00:00:00", "2024-01-05 00:00:00"]], "t string") \
        .select(F.col("t").cast("timestamp").alias("datetime"))
    b = splits.split_boundaries(df).first()
    assert (str(b.train_start), str(b.train_end), str(b.test_start), str(b.test_end)) == \
        ("2024-01-01", "2024-01-03", "2024-01-05", "2024-01-05")


def test_approximate_distinct_counts_within_bounds(spark, data_root):
    import duckdb
    from cardsight.plans import quality_jobs
    d = f"{data_root}/sf0.01"
    got = {r.column_name: r for r in quality_jobs.approx_feature_statistics(spark, d).collect()}
    for c in ["tid", "cc_num", "category", "amount", "city", "country"]:
        exact, nulls, n = duckdb.sql(
            f"select count(distinct {c}), count(*) filter (where {c} is null), count(*) "
            f"from '{d}/card_txns.parquet'").fetchall()[0]
        r = got[c]
        assert r.row_count == n and r.null_count == nulls
        if exact <= 100:
            assert r.approx_distinct_count == exact
        else:
            assert abs(r.approx_distinct_count - exact) <= 0.15 * exact


def test_suggested_suite_passes_on_the_feature_table(spark, data_root):
    from cardsight.plans.common import staged_features
    f = staged_features(spark, f"{data_root}/sf0.01", "suite_law")
    checks = validation.checks_from_suggestions(validation.suggest_checks(f))
    assert {c.expectation for c in checks} == {"values_not_null", "values_unique", "min_between", "mean_between"}
    failed = validation.validate(f, checks).where(~F.col("success")).collect()
    assert failed == []


def test_split_labels_round_trip(spark):
    from cardsight.operators.prepare import split_labels
    # Made-up labelled transactions, one without a label.
    labelled = spark.createDataFrame(
        [("a", 1, "2024-01-01 00:00:00", 5.0, 0), ("b", 1, "2024-01-02 00:00:00", 7.0, 1),
         ("c", 2, "2024-01-03 00:00:00", 1.0, None)],
        "tid string, cc_num long, datetime string, amount double, fraud_label long")
    unlabelled, labels = split_labels(labelled)
    assert "fraud_label" not in unlabelled.columns and labels.columns == ["tid", "cc_num", "fraud_label", "datetime"]
    back = unlabelled.join(labels.drop("cc_num", "datetime"), "tid").select(*labelled.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, labelled.collect()))


def test_means_of_any_magnitude(spark):
    from cardsight.operators.validation import aggregate_with_means
    columns = {"huge": [1e30, 1.0], "tiny": [1e-12, 3e-12], "usual": [0.1, 0.2], "largest": [1.7e308, 1.7e308],
               "least": [5e-324, 5e-324], "none": [None, None], "zero": [0.0, -0.0], "odd": [float("nan"), 2.0]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    got = aggregate_with_means(df, [], {c: F.col(c) for c in columns}).first().asDict()
    want = {"huge": 5e29, "tiny": 2e-12, "usual": 0.15, "largest": 1.7e308, "least": 5e-324, "none": None, "zero": 0.0, "odd": 2.0}
    assert all(got[c] == want[c] or abs(got[c] - want[c]) <= 1e-15 * abs(want[c]) for c in columns), got


def test_statistics_with_distinct_counts(spark):
    from cardsight.operators.profiling import column_statistics
    df = spark.createDataFrame([("a", 1.0, None), ("a", 1.0, None), ("b", 4.0, None), ("b", None, None)], "g string, x double, y double")
    stats = column_statistics(df, ["x", "y"])
    # No row is copied with the sums of all columns.
    assert "Expand" not in stats._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in stats.collect()] == [("x", 3, 1, 2, 1.0, 4.0, 2.0, 3 ** 0.5), ("y", 0, 4, 0, None, None, None, None)]
    assert [tuple(r) for r in column_statistics(df.limit(0), ["x", "y"]).collect()] == [(c, 0, 0, 0, None, None, None, None) for c in "xy"]
    assert {tuple(r) for r in column_statistics(df, ["x", "y"], ["g"]).collect()} == {
        ("a", "x", 2, 0, 1, 1.0, 1.0, 1.0, 0.0), ("b", "x", 1, 1, 1, 4.0, 4.0, 4.0, None),
        ("a", "y", 0, 2, 0, None, None, None, None), ("b", "y", 0, 2, 0, None, None, None, None)}
