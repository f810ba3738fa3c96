"""Global ordering with dense positions, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort by `order` and number rows from 1 in that order.

    A window with no partition would put every row in one task. Instead the sort is
    Spark's range-partitioned sort; each task numbers its own rows
    (monotonically_increasing_id carries the task's partition in its upper bits),
    and a running sum over the per-partition counts - one row per partition -
    gives each partition's offset. The numbered rows are checkpointed (to the
    session's shared checkpoint folder) before they are counted: the counts and the
    rows must come from one execution of the sort, as a second one may group the
    sorted ranges into different tasks."""
    sorted_df = df.orderBy(*order)
    x = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id())
    x = x.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint(eager=True)
    counts = x.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition of the sorted data.
    offsets = counts.select("_pid", (F.sum("_c").over(Window.orderBy("_pid")) - F.col("_c")).alias("_off"))
    return (x.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_local") + 1)
            .drop("_pid", "_local", "_off"))
