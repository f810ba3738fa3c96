"""User functions over groups of any size, and on a stream."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsight.operators import udfs


def test_group_arrives_in_order_and_in_pieces(spark):
    def number(batches):
        seen = 0
        for g in batches:
            assert g["at"].is_monotonic_increasing and len(g) <= 50
            yield g.assign(place=range(seen, seen + len(g)), pieces=len(g))
            seen += len(g)
    rows = spark.range(1_000).select((F.col("id") % 10 > 0).cast("int").alias("card"), F.hash("id").alias("at"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        out = udfs.apply_per_group_in_batches(rows.repartition(7), ["card"], ["at"], number, [
            T.StructField("place", T.LongType()), T.StructField("pieces", T.LongType())]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for card, size in ((0, 100), (1, 900)):
        found = sorted((r.place, r["at"]) for r in out if r.card == card)
        assert [p for p, _ in found] == list(range(size)) and [a for _, a in found] == sorted(a for _, a in found)


def test_small_groups_reach_python_together(spark):
    """Each group is still handed over alone, also one without a key, and wherever a batch ends."""
    def place(pieces):
        seen = 0
        for p in pieces:
            yield {"place": np.arange(seen, seen + len(p["id"]))}
            seen += len(p["id"])
    big = 2 ** 62 + 1
    rows = spark.range(30_000).select(F.when(F.col("id") >= 3, F.col("id") - F.col("id") % 3 + big).alias("card"), "id")
    out = udfs.apply_per_group_in_batches(rows.repartition(2), ["card"], ["id"], place, [T.StructField("place", T.LongType())], inputs=["id"])
    assert "FlatMapGroups" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.id, r.card, r.place) for r in out.collect()) == [(i, i - i % 3 + big if i >= 3 else None, i % 3) for i in range(30_000)]


def test_rows_with_their_matches(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
    right = spark.createDataFrame([(1, 10), (1, 20), (3, 30), (None, 40)], "k long, w long")
    out = udfs.apply_with_matches(left, right, "k", lambda rows, found: rows.assign(total=int(found["w"].sum())),
                                  T.StructType([T.StructField("v", T.StringType()), T.StructField("total", T.LongType())]))
    assert sorted(tuple(r) for r in out.collect()) == [("a", 30), ("b", 30), ("c", 0), ("d", 0)]
