"""Point-in-time (as-of) join and latest row per key.

The as-of join avoids a range join, whose cost grows with the square of a key's
rows: both sides are unioned, ordered by (time, side, tie-break) with feature rows
first at equal times, and the newest feature row is carried forward onto each label
as one struct, so nulls inside it are kept rather than filled from older rows. One
shuffle on the key; hot keys are cut into time segments, and a label at the start
of a segment takes the last feature row of the earlier segments from a small
table of segment tails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsight.operators.hotkeys import hot_keys, max_rows_per_key


def point_in_time_join(labels: DataFrame, features: DataFrame, feature_cols: list[str], *,
                       key: str = "cc_num", label_time: str = "datetime", feature_time: str = "datetime",
                       tie_break: str = "tid", prefix: str = "", max_rows: int | None = None,
                       dimension: DataFrame | None = None, dimension_cols: list[str] | None = None) -> DataFrame:
    """Attach to each label row the feature row of the same key with the greatest
    (feature_time, tie_break) not after the label time. Labels without a match, or
    with a null key or time, get null feature columns. One output row per label
    row; adding later feature rows never changes a result.

    feature_cols are attached with `prefix` prepended to their names. `dimension`
    (one row per key, no event time) adds `dimension_cols` in the same pass: it is
    joined on (key, segment), each hot key's row repeated per segment, so the
    labels are not shuffled a second time when the dimension is too large to
    broadcast."""
    spark = labels.sparkSession
    if max_rows is None:
        max_rows = max_rows_per_key(spark)
    fcols = list(dict.fromkeys(feature_cols))
    payload = F.struct(*[F.col(c).alias(c) for c in fcols])
    out_names = [prefix + c for c in fcols]

    lab_cols = labels.columns
    keyed = labels.where(F.col(key).isNotNull() & F.col(label_time).isNotNull())
    unkeyed = labels.where(F.col(key).isNull() | F.col(label_time).isNull())

    left = keyed.select(F.col(key).alias("_k"), F.col(label_time).alias("_t"), F.lit(1).alias("_side"),
                        F.lit(None).cast("string").alias("_tb"),
                        F.struct(*[F.col(c) for c in lab_cols]).alias("_label"),
                        F.lit(None).cast(payload_type(features, fcols)).alias("_feat"))
    right = (features.where(F.col(key).isNotNull() & F.col(feature_time).isNotNull())
             .select(F.col(key).alias("_k"), F.col(feature_time).alias("_t"), F.lit(0).alias("_side"),
                     F.col(tie_break).cast("string").alias("_tb"),
                     F.lit(None).cast(keyed.select(F.struct(*[F.col(c) for c in lab_cols]).alias("s")).schema["s"].dataType).alias("_label"),
                     payload.alias("_feat")))
    both = left.unionByName(right)

    t_us = F.unix_micros(F.col("_t"))
    hot = hot_keys(both, "_k", "_t", max_rows).select(
        "_k", "_t0", "_t1",
        (F.floor((F.col("_t1") - F.col("_t0")) / F.ceil(F.col("_n") / F.lit(max_rows))) + 1).alias("_w"))
    both = (both.join(F.broadcast(hot.drop("_t1")), "_k", "left")
            .withColumn("_hot", F.col("_w").isNotNull())
            .withColumn("_seg", F.coalesce(F.floor((t_us - F.col("_t0")) / F.col("_w")), F.lit(0)).cast("long"))
            .drop("_t0", "_w"))

    w = (Window.partitionBy("_k", "_seg").orderBy("_t", "_side", "_tb")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("_match", F.last("_feat", ignorenulls=True).over(w)).where(F.col("_side") == 1)

    # Last feature row of each earlier segment of a hot key: a table with one row per
    # hot segment (bounded by rows / max_rows), carried forward over segments.
    hot_rows = both.where("_hot")
    tails = (hot_rows.where(F.col("_side") == 0).groupBy("_k", "_seg")
             .agg(F.max_by("_feat", F.struct("_t", "_tb")).alias("_tail")))
    segs = hot_rows.select("_k", "_seg").distinct().join(tails, ["_k", "_seg"], "left")
    prev = segs.select("_k", "_seg", F.last("_tail", ignorenulls=True).over(
        Window.partitionBy("_k").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    carried = carried.join(F.broadcast(prev), ["_k", "_seg"], "left")
    dcols = []
    if dimension is not None:
        dcols = list(dimension_cols or [c for c in dimension.columns if c != key])
        last_seg = F.floor((F.col("_t1") - F.col("_t0")) / F.col("_w")).cast("long")
        segs_of_hot = hot.select("_k", F.sequence(F.lit(0).cast("long"), last_seg).alias("_segs"))
        dim = (dimension.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in dcols]).alias("_dim"))
               .join(F.broadcast(segs_of_hot), "_k", "left")
               .withColumn("_seg", F.explode(F.coalesce(F.col("_segs"), F.array(F.lit(0).cast("long")))))
               .drop("_segs"))
        carried = carried.join(dim, ["_k", "_seg"], "left")
    else:
        carried = carried.withColumn("_dim", F.lit(None))
    matched = carried.select("_label.*", F.coalesce("_match", "_prev").alias("_m"), "_dim").select(
        *lab_cols, *[F.col("_m")[c].alias(prefix + c) for c in fcols], *[F.col("_dim")[c].alias(c) for c in dcols])

    nulls = unkeyed.select(*lab_cols, *[F.lit(None).cast(features.schema[c].dataType).alias(prefix + c) for c in fcols],
                           *[F.lit(None).cast(dimension.schema[c].dataType).alias(c) for c in dcols])
    return matched.unionByName(nulls).select(*lab_cols, *out_names, *dcols)


def payload_type(features: DataFrame, cols: list[str]):
    return features.select(F.struct(*[F.col(c) for c in cols]).alias("s")).schema["s"].dataType


def latest_per_key(df: DataFrame, key: str = "cc_num", order: tuple[str, ...] = ("datetime", "tid")) -> DataFrame:
    """One row per key: the row greatest in `order`, whatever the arrival order.
    A partial (map-side) aggregate, so a hot key never lands whole in one task."""
    cols = [c for c in df.columns if c != key]
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_r"))
            .select(key, "_r.*").select(*df.columns))
