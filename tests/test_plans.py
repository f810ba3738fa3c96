"""Plan shape of the built-in features: no Python, pruned and pushed-down scans."""

from cardsight.plans.common import features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_features_have_no_python_and_prune_profiles(spark, data_root):
    plan = _plan(features(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(cc_num), IsNotNull(datetime)]" in plan
    assert "ReadSchema: struct<cc_num:bigint,birthdate:timestamp,cc_expiration_date:timestamp>" in plan


def test_large_profiles_do_not_reshuffle_transactions(spark, data_root):
    """With broadcasting off, the profile join reuses the window's (card, piece)
    partitioning: nothing is exchanged between the join and the window below it."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        df = features(spark, f"{data_root}/sf0.001")
        df.write.format("noop").mode("overwrite").save()
        lines = _plan(df).splitlines()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    start = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    window = next(i for i in range(start, len(lines)) if "Window [" in lines[i])
    assert not any("Exchange" in line for line in lines[start:window])
    assert "_part" in lines[start]


def test_training_view_shuffles_labels_once(spark, data_root):
    """The card type joins inside the as-of join on (card, segment): with
    broadcasting off, nothing is exchanged between that join and the as-of window."""
    from cardsight.plans.training_jobs import feature_view
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        df = feature_view(spark, f"{data_root}/sf0.001")
        df.write.format("noop").mode("overwrite").save()
        lines = _plan(df).splitlines()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line and "_seg" in line]
    assert joins
    start = joins[0]
    window = next(i for i in range(start, len(lines)) if "Window [" in lines[i])
    assert not any("Exchange" in line for line in lines[start:window])
