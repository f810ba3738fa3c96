"""Descriptive statistics, histograms, correlations and label shares.

Every statistic is one aggregate pass over the table, so the table is never moved to
the driver and never shuffled beyond map-side-combined partial aggregates.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsight.session import small_frame


def column_statistics(df: DataFrame, columns: list[str], group_by: list[str] | None = None,
                      distinct: bool = True) -> DataFrame:
    """One row per (group, column): count, null_count, distinct_count (exact, when
    asked), min, max, mean and sample stddev over non-null values (stddev null with
    fewer than two values; everything but the counts null for a column without
    values)."""
    group_by = group_by or []
    if distinct:
        return _statistics_by_value(df, columns, group_by)
    aggs = []
    for c in columns:
        aggs += [a.alias(f"{c}__{name}") for name, a in _statistics(F.col(c).cast("double")).items()]
    stats = df.groupBy(*group_by).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{name}").alias(name) for name in _statistics(F.lit(0.0))])
            for c in columns]
    return stats.select(*group_by, F.inline(F.array(*rows)))


def _statistics(x: Column) -> dict[str, Column]:
    return {"count": F.count(x), "null_count": F.count_if(x.isNull()), "min": F.min(x), "max": F.max(x), "mean": F.avg(x),
            "stddev": F.when(F.count(x) >= 2, F.stddev_samp(x))}


def _statistics_by_value(df: DataFrame, columns: list[str], group_by: list[str]) -> DataFrame:
    """The statistics with exact distinct counts. Each column's values are rows of their own, so
    an entry that a task holds per distinct value has the sums of one column only. Values come
    twice, once to be summed and once to be told apart: the entries then move without sums."""
    values = (df.select(*group_by, F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("_column", "_x"))
              .withColumn("_summed", F.explode(F.array(F.lit(True), F.lit(False)))))
    x, summed = F.col("_x"), F.col("_summed")
    parts = _statistics(F.when(summed, x)) | {"null_count": F.count_if(summed & x.isNull()),
                                              "distinct_count": F.count_distinct(F.when(~summed, x))}
    stats = values.groupBy(*group_by, "_column").agg(*[a.alias(name) for name, a in parts.items()])
    names = small_frame(df.sparkSession, list(enumerate(columns)), "_column int, column_name string")
    if group_by:
        stats = stats.join(F.broadcast(names), "_column")
    else:
        # One row per column, which an empty table has too.
        stats = names.join(F.broadcast(stats), "_column", "left").fillna(0, ["count", "null_count", "distinct_count"])
    return stats.select(*group_by, "column_name", "count", "null_count", "distinct_count", "min", "max", "mean", "stddev")


def approx_column_statistics(df: DataFrame, columns: list[str], lg_config_k: int = 12) -> DataFrame:
    """row_count, exact null_count and an estimate of distinct non-null values per
    column, all in one aggregate pass with no per-column shuffle.

    The estimate is an HLL sketch (Apache DataSketches) with 2^lg_config_k
    buckets: relative standard error about 1.6% at the default, and exact in
    practice for small counts, where the sketch still keeps its values as a set.
    Non-text columns are sketched through their text form."""
    from pyspark.sql import types as T
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        dt = df.schema[c].dataType
        x = F.col(c) if isinstance(dt, (T.StringType, T.LongType, T.IntegerType, T.BinaryType)) else F.col(c).cast("string")
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.hll_sketch_agg(x, lg_config_k).alias(f"{c}__sketch")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("row_count"),
                     F.col(f"{c}__nulls").alias("null_count"),
                     F.hll_sketch_estimate(f"{c}__sketch").alias("approx_distinct_count")) for c in columns]
    return stats.select(F.inline(F.array(*rows)))


def histograms(df: DataFrame, numeric: list[str], text: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins for numeric columns, value counts for text columns.

    Numeric: over non-null values, width (hi - lo) / bins; bin i holds
    [lo + (i-1)w, lo + iw), the last bin also holds hi, and with lo = hi all values
    fall in bin 1. Every bin is listed, empty ones with row_count 0. Text: one row
    per distinct value, null included. Columns: column_name, bin, lower, upper,
    value, row_count."""
    spark = df.sparkSession
    out = []
    if numeric:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in numeric])).alias("s")
        ).select("s.*").where(F.col("x").isNotNull())
        bounds = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        # Bounds hold one row per numeric column: a fixed, tiny table.
        j = long.join(F.broadcast(bounds), "column_name")
        width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
        b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
        counts = j.groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
        grid = bounds.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
        w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
        num = (grid.join(counts, ["column_name", "bin"], "left")
               .select("column_name", F.col("bin").cast("int").alias("bin"),
                       (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                       F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
                       F.lit(None).cast("string").alias("value"),
                       F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")))
        out.append(num)
    for c in text:
        out.append(df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(c).alias("column_name"), F.lit(None).cast("int").alias("bin"),
                           F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           "value", "row_count"))
    if not out:
        return small_frame(spark, [], "column_name string, bin int, lower double, upper double, value string, "
                                      "row_count long")
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation for every unordered pair (names in ascending order) over
    rows where both are non-null; null with fewer than two such rows or a constant
    column. One aggregate pass computing, per pair, the sums needed."""
    cols = sorted(columns)
    pairs = list(combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [F.covar_samp(x, y).alias(f"cov{i}"), F.stddev_samp(x).alias(f"sx{i}"),
                 F.stddev_samp(y).alias(f"sy{i}"), F.count(x).alias(f"n{i}")]
    stats = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"cov{i}"), F.col(f"sx{i}") * F.col(f"sy{i}"))
        r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0),
                   F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))
        rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("correlation")))
    return stats.select(F.inline(F.array(*rows)))


def label_distribution(labels: DataFrame, label_col: str = "fraud_label") -> DataFrame:
    """Rows and share of rows per label value, null being its own value."""
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    # The window runs over the grouped table: one row per label value.
    return counts.select(label_col, "row_count", (F.col("row_count") / total).alias("share"))
