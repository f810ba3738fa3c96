"""How far two tables' columns are apart in distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("training", "serving")


def _value_counts(training: DataFrame, serving: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """For every feature and value, its rows on each side. Each side is aggregated before the
    shuffle, so a value that most rows share is one row."""
    values = F.explode(F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in numeric],
        *[F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in text])).alias("v")
    on_side = [df.select(values, *[F.lit(int(s == side)).cast("long").alias(s) for s in SIDES]) for side, df in zip(SIDES, (training, serving))]
    return on_side[0].unionByName(on_side[1]).groupBy("v.feature", "v.number", "v.text").agg(*[F.sum(s).alias(s) for s in SIDES])


def distribution_distances(training: DataFrame, serving: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """One row per feature with both sides' non-null counts, null shares, and their distance from 0
    (same distribution) to 1 (nothing in common).

    Numbers: the greatest difference of the shares of values up to x, over all x. Text: half the sum of the
    differences of the values' shares. Null shares are null for a side without rows, the distance
    if a side has no values.

    The values are sorted over all tasks; each task's sums then start from those of the
    tasks before it, so no task sees all values of a feature."""
    # The sums of a range and its rows must come from one execution of the sort.
    counts = (_value_counts(training, serving, numeric, text).orderBy("feature", "number", "text")
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(F.when(present, F.col(s)).otherwise(0)).alias(f"{s}_count") for s in SIDES],
        *[F.sum(F.when(~present, F.col(s)).otherwise(0)).alias(f"{s}_nulls") for s in SIDES])
    values = counts.where(present)
    ranges = values.groupBy("feature", "_range").agg(*[F.sum(s).alias(f"_{s}") for s in SIDES])
    earlier = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("feature", "_range", *[F.coalesce(F.sum(f"_{s}").over(earlier), F.lit(0)).alias(f"_{s}") for s in SIDES])
    so_far = Window.partitionBy("feature", "_range").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    # `ranges` has a row for each task and feature, `totals` one for each feature.
    share = lambda rows, s: F.try_divide(rows, F.col(f"{s}_count"))
    up_to = [share(F.col(f"_{s}") + F.col(f"_to_{s}"), s) for s in SIDES]
    apart = F.abs(share(F.col(SIDES[0]), SIDES[0]) - share(F.col(SIDES[1]), SIDES[1]))
    found = (values.withColumns({f"_to_{s}": F.sum(s).over(so_far) for s in SIDES})
             .join(F.broadcast(ranges), ["feature", "_range"]).join(F.broadcast(totals), "feature")
             .groupBy("feature").agg(F.max(F.abs(up_to[0] - up_to[1])).alias("_numbers"), (F.sum(apart) / 2).alias("_texts")))
    names = totals.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in [*numeric, *text]])).alias("feature"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    distance = F.when(F.col("feature").isin(numeric), F.col("_numbers")).otherwise(F.col("_texts"))
    return names.join(totals, "feature", "left").join(found, "feature", "left").select(
        "feature", *[zero(f"{s}_count").alias(f"{s}_count") for s in SIDES],
        *[F.try_divide(F.col(f"{s}_nulls"), F.col(f"{s}_nulls") + F.col(f"{s}_count")).alias(f"{s}_null_share") for s in SIDES],
        distance.alias("distance"))
