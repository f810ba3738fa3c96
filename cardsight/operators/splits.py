"""Train / validation / test assignment of training rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_boundaries(labels: DataFrame, time_col: str = "datetime", train_fraction: float = 0.8) -> DataFrame:
    """Dates bounding a split of rows by event-time rank: with n rows ordered by time
    and k = floor(train_fraction * n), the UTC dates of rows 1, k, k + 1 and n as
    train_start, train_end, test_start, test_end.

    Exact without a global sort: rows are counted per date (a small table, one row
    per calendar date), a running sum over dates finds the dates holding each rank.
    Needs n >= 2."""
    per_date = (labels.where(F.col(time_col).isNotNull())
                .groupBy(F.to_date(time_col).alias("d")).agg(F.count(F.lit(1)).alias("c")))
    # One row per calendar date: the running sum runs over a table of dates only.
    w_all = Window.partitionBy().orderBy("d")
    cum = per_date.select("d", "c", F.sum("c").over(w_all.rowsBetween(Window.unboundedPreceding, 0)).alias("hi"),
                          F.sum("c").over(Window.partitionBy()).alias("n"))
    k = F.floor(F.col("n") * F.lit(float(train_fraction)))
    cum = cum.withColumn("lo", F.col("hi") - F.col("c") + 1).withColumn("k", k)

    def date_of(rank):
        return F.min(F.when((F.col("lo") <= rank) & (rank <= F.col("hi")), F.col("d")))
    return cum.agg(date_of(F.lit(1)).alias("train_start"), date_of(F.col("k")).alias("train_end"),
                   date_of(F.col("k") + 1).alias("test_start"), date_of(F.col("n")).alias("test_end"))


def rank_split(df: DataFrame, boundary_date: _dt.date, time_col: str = "datetime",
               before: str = "train", after: str = "test") -> DataFrame:
    """`split` = `before` for rows dated before the boundary date, `after` otherwise."""
    return df.withColumn("split", F.when(F.to_date(time_col) < F.lit(boundary_date), F.lit(before))
                         .otherwise(F.lit(after)))


def time_range_split(df: DataFrame, ranges: list[tuple[str, object, object]], time_col: str = "datetime") -> DataFrame:
    """Assign each row the name of the half-open [start, end) range holding its time;
    rows in no range are dropped. Ranges must not overlap."""
    bounds = sorted(((F.lit(s).cast("timestamp"), F.lit(e).cast("timestamp"), name) for name, s, e in ranges),
                    key=lambda r: str(r[2]))
    expr = None
    for s, e, name in bounds:
        cond = (F.col(time_col) >= s) & (F.col(time_col) < e)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("split", expr).where(F.col("split").isNotNull())


def fractional_split(df: DataFrame, fractions: dict[str, float], seed: int,
                     identity: tuple[str, ...] = ("cc_num", "datetime")) -> DataFrame:
    """Assign each row one split by target fractions, from a hash of the seed and the
    row identity alone: reruns, input order and partitioning never change it."""
    total = sum(fractions.values())
    u = (F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity]), F.lit(1_000_000_007))
         / F.lit(1_000_000_007.0))
    expr, acc = None, 0.0
    names = list(fractions)
    for i, name in enumerate(names):
        acc += fractions[name] / total
        if i == len(names) - 1:
            expr = expr.otherwise(F.lit(name)) if expr is not None else F.lit(name)
        else:
            cond = u < F.lit(acc)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("split", expr)
