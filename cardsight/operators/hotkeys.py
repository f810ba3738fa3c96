"""Split hot keys so that no per-key window lands in a single task.

A per-key window (`Window.partitionBy(key)`) puts every row of a key into one task,
and adaptive execution does not split windows. One card in the data may hold a
large share of all rows, so both helpers here first count rows per key (a partial,
map-side-combined aggregate over two columns) and treat keys above
`max_rows_per_key` as hot. Hot keys are cut into pieces of bounded size; each piece
gets copies of the neighbouring rows it needs as context, flagged `_ctx`, so that a
window over `(key, _part)` gives exactly the result of a window over `key`.
Context copies are emitted with `explode` in the same pass as the rows themselves.

Cold keys keep `_part = 0` and cost nothing beyond the count. The hot-key table
has at most `rows / max_rows_per_key` entries, a size bound that makes it safe to
broadcast; the same bound holds for the per-segment offset table. A pipeline that
splits the same rows twice computes the hot-key table once (`hot_keys`) and passes
it to both splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_ROWS_CONF = "cardsight.skew.maxRowsPerKey"
#: A task's window with several rolling frames takes about 2 KB of memory for each row.
DEFAULT_MAX_ROWS_PER_KEY = 250_000

PART = "_part"
CTX = "_ctx"


def max_rows_per_key(spark: SparkSession) -> int:
    """Rows one key may hold before it is split (session conf cardsight.skew.maxRowsPerKey)."""
    return int(spark.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_ROWS_PER_KEY)))


def hot_keys(df: DataFrame, key: str, time_col: str, max_rows: int) -> DataFrame:
    """Keys with more than max_rows rows: key, row count `_n` and time span `_t0`,
    `_t1` in epoch microseconds. At most rows / max_rows entries."""
    t_us = F.unix_micros(F.col(time_col))
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), F.min(t_us).alias("_t0"), F.max(t_us).alias("_t1"))
            .where((F.col("_n") > max_rows) & F.col(key).isNotNull()))


def _with_copies(df: DataFrame, base: Column, copies: list[tuple[Column, int]]) -> DataFrame:
    """Each row once with `_part = base`, plus a context copy at `base + shift` for
    every (condition, shift) that holds: one explode, no union."""
    kind = "array<struct<d:int,c:boolean>>"
    arrays = [F.array(F.struct(F.lit(0).alias("d"), F.lit(False).alias("c")))]
    for cond, shift in copies:
        arrays.append(F.when(cond, F.array(F.struct(F.lit(shift).alias("d"), F.lit(True).alias("c"))))
                      .otherwise(F.array().cast(kind)))
    out = df.withColumn("_copy", F.explode(F.concat(*arrays)))
    return (out.withColumn(PART, (base + F.col("_copy.d")).cast("long"))
               .withColumn(CTX, F.col("_copy.c")).drop("_copy"))


def split_by_position(df: DataFrame, key: str, order: list[str], time_col: str,
                      before: int, after: int, max_rows: int,
                      first_per_time: bool = False, hot: DataFrame | None = None) -> DataFrame:
    """Add `_part` and `_ctx` so that each row sees `before` predecessors and `after`
    successors of its key inside its own `(key, _part)` window.

    Hot keys are first cut by time into segments; a window over each segment numbers
    its rows, a running sum over the (small) table of segment sizes turns that into
    the row's position in the whole key, and positions are cut into pieces of
    `max_rows` rows. The last `before` rows of a piece are copied into the next
    piece and the first `after` rows into the previous one, as context.

    With `first_per_time`, only the first row by `order` of each (key, time) is kept;
    time segments never split equal times, so this is exact. Hot rows are first
    collapsed to distinct rows by a map-side-combined aggregate. Cold keys are
    returned untouched and must be deduplicated by the caller's window.
    """
    if max_rows <= before + after:
        raise ValueError("max_rows must exceed the context size")
    hot = hot if hot is not None else hot_keys(df, key, time_col, max_rows)
    hot = hot.select(
        key, "_t0",
        (F.floor((F.col("_t1") - F.col("_t0")) / F.ceil(F.col("_n") / F.lit(max_rows))) + 1).alias("_w"))
    x = df.join(F.broadcast(hot), key, "left").withColumn(
        "_seg", F.floor((F.unix_micros(F.col(time_col)) - F.col("_t0")) / F.col("_w"))).drop("_t0")
    cold = (x.where(F.col("_w").isNull()).drop("_w", "_seg")
            .withColumn(PART, F.lit(0).cast("long")).withColumn(CTX, F.lit(False)))

    hx = x.where(F.col("_w").isNotNull()).drop("_w")
    if first_per_time:
        # Exact copies collapse map-side before the segment shuffle, so even a flood
        # of copies of one row never reaches a single task whole.
        hx = hx.distinct()
    w_seg = Window.partitionBy(key, "_seg").orderBy(*order)
    h = hx
    if first_per_time:
        h = (h.withColumn("_keep", F.coalesce(F.lag(time_col).over(w_seg) != F.col(time_col), F.lit(True)))
             .where("_keep").drop("_keep"))
        seg_rows = F.count_distinct(time_col)
    else:
        seg_rows = F.count(F.lit(1))
    h = h.withColumn("_rn", F.row_number().over(w_seg))

    # Offsets of each segment inside its key: running sum over the segment-size table.
    sizes = hx.groupBy(key, "_seg").agg(seg_rows.alias("_size"))
    offsets = sizes.select(key, "_seg", F.coalesce(F.sum("_size").over(
        Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    h = h.join(F.broadcast(offsets), [key, "_seg"]).withColumn("_pos", F.col("_off") + F.col("_rn") - 1)
    h = h.drop("_seg", "_rn", "_off")

    piece = F.floor(F.col("_pos") / F.lit(max_rows))
    within = F.col("_pos") % F.lit(max_rows)
    copies = []
    if before > 0:
        copies.append((within >= max_rows - before, 1))
    if after > 0:
        copies.append(((within < after) & (piece > 0), -1))
    hot_rows = _with_copies(h, piece, copies).drop("_pos")
    return cold.unionByName(hot_rows)


def split_by_time(df: DataFrame, key: str, time_col: str, frame_us: int, max_rows: int,
                  hot: DataFrame | None = None) -> DataFrame:
    """Add `_part` and `_ctx` for trailing time frames `(t - frame, t]`.

    Hot keys are cut into time segments at least `frame_us` wide; rows in the last
    `frame_us` of a segment are copied into the next one as context, so every frame
    lies inside one `(key, _part)` window. Rows with a null time keep `_part = 0`.
    """
    t_us = F.unix_micros(F.col(time_col))
    hot = hot if hot is not None else hot_keys(df, key, time_col, max_rows)
    width = F.greatest(
        F.floor((F.col("_t1") - F.col("_t0")) / F.ceil(F.col("_n") / F.lit(max_rows))) + 1,
        F.lit(int(frame_us)))
    hot = hot.select(key, "_t0", width.alias("_w"))
    x = df.join(F.broadcast(hot), key, "left")
    seg = F.coalesce(F.floor((t_us - F.col("_t0")) / F.col("_w")), F.lit(0))
    seg_end = F.col("_t0") + (seg + 1) * F.col("_w")
    near_end = F.col("_w").isNotNull() & (t_us > seg_end - F.lit(int(frame_us)))
    return _with_copies(x, seg, [(F.coalesce(near_end, F.lit(False)), 1)]).drop("_t0", "_w")


def dimension_for_parts(dim: DataFrame, hot: DataFrame, key: str, max_rows: int) -> DataFrame:
    """A dimension keyed by `key`, repeated for every `_part` a position split can
    give that key: `_part = 0` for cold keys, 0 .. floor((n - 1) / max_rows) + 1 for
    hot ones (a bounded number of extra rows). Joining on (key, _part) then reuses
    the fact side's partitioning from the split window, so only the dimension moves."""
    last = F.floor((F.col("_n") - 1) / F.lit(max_rows)) + 1
    parts = hot.select(key, F.sequence(F.lit(0).cast("long"), last.cast("long")).alias("_parts"))
    return (dim.join(F.broadcast(parts), key, "left")
            .withColumn(PART, F.explode(F.coalesce(F.col("_parts"), F.array(F.lit(0).cast("long")))))
            .drop("_parts"))


def split_by_time_with_history(df: DataFrame, key: str, time_col: str, tie_break: str, frame_us: int,
                               max_rows: int, hot: DataFrame | None = None) -> DataFrame:
    """Add `_part` and `_ctx` so that one window over `(key, _part)` can compute both
    row lags of one and trailing time frames `(t - frame, t]`, keeping only the first
    row by (time, tie_break) of each (key, time).

    Hot keys are cut into time segments at least `frame_us` wide. A segment gets, as
    context, all rows of the previous segment (which hold every frame's rows) and the
    last kept row before that segment (the predecessor of its first row), taken from
    a table of segment tails carried forward over segments. Hot rows are collapsed to
    distinct rows map-side first. Cold keys pass through with `_part = 0`.
    """
    t_us = F.unix_micros(F.col(time_col))
    hot = hot if hot is not None else hot_keys(df, key, time_col, max_rows)
    width = F.greatest(
        F.floor((F.col("_t1") - F.col("_t0")) / F.ceil(F.col("_n") / F.lit(max_rows))) + 1,
        F.lit(int(frame_us)))
    x = df.join(F.broadcast(hot.select(key, "_t0", width.alias("_w"))), key, "left")
    cold = (x.where(F.col("_w").isNull()).drop("_t0", "_w")
            .withColumn(PART, F.lit(0).cast("long")).withColumn(CTX, F.lit(False)))
    h = (x.where(F.col("_w").isNotNull())
         .withColumn("_seg", F.floor((t_us - F.col("_t0")) / F.col("_w")).cast("long"))
         .drop("_t0", "_w").distinct())
    cols = list(df.columns)
    # Last kept row of each segment: greatest time, lowest tie-break at that time.
    tails = (h.groupBy(key, "_seg")
             .agg(F.min_by(F.struct(*[F.col(c) for c in cols if c != key]),
                           F.struct((-t_us).alias("_nt"), F.col(tie_break).alias("_tb"))).alias("_tail")))
    # Anchor of segment s: the tail of the latest segment at or before s - 2. One row
    # per hot segment, bounded by rows / max_rows.
    anchors = tails.select(key, (F.col("_seg") + 2).alias("_from"), "_tail")
    segs = h.select(key, "_seg").distinct()
    anchor_of = (segs.join(anchors.withColumnRenamed("_from", "_seg"), [key, "_seg"], "full")
                 .select(key, "_seg", F.last("_tail", ignorenulls=True).over(
                     Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, 0))
                         .alias("_anchor"))
                 .join(segs, [key, "_seg"], "left_semi")
                 .where(F.col("_anchor").isNotNull()))
    anchor_rows = anchor_of.select(key, "_anchor.*", F.col("_seg").alias(PART), F.lit(True).alias(CTX))
    body = _with_copies(h, F.col("_seg"), [(F.lit(True), 1)]).drop("_seg")
    return cold.unionByName(body.select(*cols, PART, CTX)).unionByName(anchor_rows.select(*cols, PART, CTX))
