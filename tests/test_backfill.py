"""Repairing the stream's table with late messages, and distances between distributions."""

from pyspark.sql import functions as F

from cardsight.operators.drift import distribution_distances


def test_distances_of_small_tables(spark):
    kind = "x double, y string"
    one = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (2.0, "b"), (None, None)], kind)
    other = spark.createDataFrame([(2.0, "b"), (3.0, "B")], kind)
    empty, unknown = spark.createDataFrame([], kind), one.select(F.lit(None).cast("double").alias("x"), F.lit(None).cast("string").alias("y"))

    def found(a, b):
        return {r.feature: tuple(r)[1:] for r in distribution_distances(a, b, ["x"], ["y"]).collect()}

    assert found(one, other) == {"x": (3, 2, 0.25, 0.0, 0.5), "y": (3, 2, 0.25, 0.0, 2 / 3)}
    assert found(other, one)["x"][-1] == 0.5 and found(one, one)["y"][-1] == found(one, one)["x"][-1] == 0
    assert found(one, empty) == {c: (3, 0, 0.25, None, None) for c in "xy"}
    assert found(empty, unknown) == {c: (0, 0, None, 1.0, None) for c in "xy"}
