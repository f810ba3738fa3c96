"""Running users' own pandas feature functions on Spark.

Built-in features never go through Python. These wrappers are for user code:
Series -> Series functions run as Arrow-batched pandas UDFs; table -> table
functions run per group, or per pair of matching groups. `apply_per_group` and
`apply_per_cogroup` hand over whole groups, which must fit in one Python worker's
memory. For keys that may be hot, such as a fleet card, `apply_per_group_in_batches`
passes a group piece by piece in order, and `apply_with_matches` spreads it over tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_scalar_feature(df: DataFrame, fn: Callable[[pd.Series], pd.Series], input_col: str, output_col: str,
                       return_type: T.DataType | str) -> DataFrame:
    """Add a column computed by a vectorised Series -> Series function; works on
    batch and streaming DataFrames alike."""
    return df.withColumn(output_col, F.pandas_udf(fn, return_type)(F.col(input_col)))


def extend_schema(schema: T.StructType, new_fields: list[T.StructField]) -> T.StructType:
    """The input schema plus new fields; a name already present, in any case, is
    not added again."""
    have = {f.name.lower() for f in schema.fields}
    out = list(schema.fields)
    for f in new_fields:
        if f.name.lower() not in have:
            out.append(f)
            have.add(f.name.lower())
    return T.StructType(out)


def apply_per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    new_fields: list[T.StructField]) -> DataFrame:
    """Apply a frame -> frame function per group; output schema is the input schema
    plus the new feature columns."""
    schema = extend_schema(df.schema, new_fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fn(pdf)
        return out[[f.name for f in schema.fields]]
    return df.groupBy(*keys).applyInPandas(run, schema)


Columns = dict[str, np.ndarray]


def apply_per_group_in_batches(df: DataFrame, keys: list[str], order: list[str],
                               fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]] | Callable[[Iterator[Columns]], Iterator[Columns]],
                               new_fields: list[T.StructField], inputs: list[str] | None = None) -> DataFrame:
    """Like `apply_per_group` for groups of any size: `fn` gets a group's rows sorted by
    `order` as an iterator of frames and yields frames, carrying over what later rows need.

    Each group costs milliseconds as pandas frames. For many small groups name the `inputs`: `fn`
    then takes these columns as NumPy arrays and yields the new columns, a value for each row."""
    schema = extend_schema(df.schema, new_fields)
    if inputs:
        first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
        return df.withColumn("_first", first).mapInArrow(_new_columns(fn, inputs, df.columns, schema.names[len(df.columns):]), schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for out in fn(batches):
            yield out[[f.name for f in schema.fields]]
    # Sorted by the keys first, as grouping needs it, so the order within a group stays.
    in_order = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return in_order.groupBy(*keys).applyInPandas(run, schema)


def _new_columns(fn: Callable[[Iterator[Columns]], Iterator[Columns]], inputs: list[str], kept: list[str],
                 added: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Calls `fn` for each group of sorted rows, whose first has `_first`, and adds what it yields."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = deque()

        def pieces() -> Iterator[tuple[int, Columns]]:
            group = 0
            for batch in filter(len, batches):
                waiting.append(batch)
                values = [(c, batch[c].to_numpy(zero_copy_only=False)) for c in inputs]
                starts = np.flatnonzero(batch["_first"].to_numpy(zero_copy_only=False)).tolist()
                for start, end in zip([0, *starts], [*starts, len(batch)]):
                    if start < end:
                        yield group, {c: x[start:end] for c, x in values}
                    group += end < len(batch)

        found, rows = [], 0
        for _, group in groupby(pieces(), key=itemgetter(0)):
            for new in fn(columns for _, columns in group):
                found.append(new)
                rows += len(new[added[0]])
                if rows == len(waiting[0]):
                    batch = waiting.popleft()
                    new = [pa.array(np.concatenate([x[c] for x in found]), from_pandas=True) for c in added]
                    yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, *added])
                    found, rows = [], 0
        if waiting:
            raise ValueError("the function must yield as many values as it gets rows, in pieces of the same lengths")
    return run


def apply_with_matches(left: DataFrame, right: DataFrame, key: str,
                       fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: T.StructType) -> DataFrame:
    """Apply a function to rows of `left` together with all rows of `right` of the same key.

    `fn` may get a key's left rows in several frames, each time with the same right rows, which
    must be few for each key. So a key that many left rows share is spread over tasks. Keys
    found only on the right give no call."""
    matches = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(F.struct(*right.columns)).alias("_matches"))
    names, kinds = right.columns, right.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(key, dropna=False, sort=False):
                found = rows["_matches"].iloc[0]
                frame = pd.DataFrame([tuple(r[c] for c in names) for r in (found if found is not None else [])], columns=names)
                for field in kinds.fields:
                    if isinstance(field.dataType, (T.TimestampType, T.DateType)):
                        frame[field.name] = pd.to_datetime(frame[field.name])
                yield fn(rows.drop(columns="_matches"), frame)[[f.name for f in schema.fields]]
    return left.join(matches, key, "left").mapInPandas(run, schema)


def apply_per_cogroup(left: DataFrame, right: DataFrame, key: str,
                      fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: T.StructType) -> DataFrame:
    """Apply a function to the matching groups of two tables grouped by the same key."""
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(fn, schema)
