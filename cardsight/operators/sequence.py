"""Per-card sequence features: values of neighbouring rows along event time.

All of them are windows over `(cc_num, _part)` ordered by `(datetime, tid)`, where
`_part` splits hot cards (see `hotkeys`). Built-in `lag`/`lead` keep the work in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsight.functions.geo import haversine_angle
from cardsight.functions.timecols import days_between, interval_days, to_epoch_millis
from cardsight.operators.hotkeys import CTX, PART, max_rows_per_key, split_by_position

KEY = "cc_num"
TIME = "datetime"
ORDER = ["datetime", "tid"]


def keyed_sequence(df: DataFrame, columns: Callable[[WindowSpec], dict[str, Column] | list[dict[str, Column]]], *,
                   before: int = 1, after: int = 0, first_per_time: bool = True,
                   key: str = KEY, time_col: str = TIME, order: list[str] | None = None,
                   max_rows: int | None = None, hot: DataFrame | None = None,
                   keep_part: bool = False) -> DataFrame:
    """Add window columns computed by `columns(w)` along each key's sequence.

    `columns(w)` returns a dict of new columns, or a list of dicts applied in turn
    when later columns read earlier ones (same window, so no extra sort).
    `before`/`after` are how many neighbouring rows the columns look at. With
    `first_per_time`, only the first row by `order` of each (key, time) is kept, so
    'previous' means the previous kept row. Rows must have a key and a time.
    `keep_part` keeps the `_part` column, so that a following join on (key, _part)
    can reuse the window's partitioning.
    """
    order = order or ORDER
    if max_rows is None:
        max_rows = max_rows_per_key(df.sparkSession)
    x = split_by_position(df, key, order, time_col, before, after, max_rows, first_per_time, hot)
    w = Window.partitionBy(key, PART).orderBy(*order)
    if first_per_time:
        x = (x.withColumn("_keep", F.coalesce(F.lag(time_col).over(w) != F.col(time_col), F.lit(True)))
             .where("_keep").drop("_keep"))
    stages = columns(w)
    for stage in stages if isinstance(stages, list) else [stages]:
        x = x.withColumns(stage)
    x = x.where(~F.col(CTX)).drop(CTX)
    return x if keep_part else x.drop(PART)


def _neighbour(c: str, w: WindowSpec, offset: int, direction: str) -> Column:
    if direction == "previous":
        return F.lag(c, offset).over(w)
    if direction == "next":
        return F.lead(c, offset).over(w)
    raise ValueError(f"direction must be 'previous' or 'next', not {direction!r}")


def delta_columns(w: WindowSpec, offset: int = 1, direction: str = "previous",
                  loc_name: str | None = None, time_name: str | None = None,
                  interval_arithmetic: bool = False, radian_conversions: int = 1) -> dict[str, Column]:
    """Location delta (haversine central angle in radians, degrees converted once) and
    time delta (days) to the row `offset` places away; 0 where there is none or a
    coordinate is null. For 'previous' the time delta is current - previous, for
    'next' it is next - current, so both are non-negative along the order."""
    loc_name = loc_name or f"loc_delta_t_minus_{offset}"
    time_name = time_name or f"time_delta_t_minus_{offset}"
    lat = _neighbour("latitude", w, offset, direction)
    lon = _neighbour("longitude", w, offset, direction)
    t = _neighbour(TIME, w, offset, direction)
    loc = haversine_angle(F.col("latitude"), F.col("longitude"), lat, lon, radian_conversions)
    diff = interval_days if interval_arithmetic else days_between
    dt = diff(F.col(TIME), t) if direction == "previous" else diff(t, F.col(TIME))
    return {loc_name: F.coalesce(loc, F.lit(0.0)), time_name: F.coalesce(dt, F.lit(0.0))}


def sequence_deltas(prepared: DataFrame, direction: str = "previous", max_rows: int | None = None,
                    restart: Column | None = None, radian_conversions: int = 1,
                    hot: DataFrame | None = None, keep_part: bool = False) -> DataFrame:
    """loc_delta_t_minus_1 and time_delta_t_minus_1 over deduplicated card sequences.

    `direction='previous'` is the default, leak-free definition. `'next'` measures to
    the following row, a look-ahead variant kept for comparisons.
    `restart` (e.g. the month label, or a week number) makes each card's sequence
    start again in every value of that expression; `radian_conversions` see
    `haversine_angle`."""
    before, after = (1, 0) if direction == "previous" else (0, 1)

    def cols(w):
        return delta_columns(w, 1, direction, radian_conversions=radian_conversions)
    if restart is None:
        return keyed_sequence(prepared, cols, before=before, after=after, first_per_time=True, max_rows=max_rows,
                              hot=hot, keep_part=keep_part)
    keyed = prepared.withColumn("_seq_key", F.concat_ws("|", F.col(KEY).cast("string"), restart.cast("string")))
    out = keyed_sequence(keyed, cols, before=before, after=after, first_per_time=True, max_rows=max_rows,
                         key="_seq_key")
    return out.drop("_seq_key")


def time_shift(prepared: DataFrame, shift: int, max_rows: int | None = None) -> DataFrame:
    """Event time of the card's row `shift` places earlier and `shift` places later."""
    if shift < 1:
        raise ValueError("shift must be a positive row count")
    return keyed_sequence(
        prepared,
        lambda w: {"prev_datetime": F.lag(TIME, shift).over(w), "next_datetime": F.lead(TIME, shift).over(w)},
        before=shift, after=shift, first_per_time=True, max_rows=max_rows)


def activity_level(rows: DataFrame, n: int, max_rows: int | None = None, hot: DataFrame | None = None,
                   keep_part: bool = False) -> DataFrame:
    """Location and time deltas to the row `n` places earlier on rows that are not
    deduplicated (repeats kept), plus event time as epoch milliseconds."""
    out = keyed_sequence(rows, lambda w: delta_columns(w, n, "previous", interval_arithmetic=True),
                         before=n, after=0, first_per_time=False, max_rows=max_rows, hot=hot, keep_part=keep_part)
    return out.withColumn("datetime_ms", to_epoch_millis(TIME))
