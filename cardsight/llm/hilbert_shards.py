"""Shards in Hilbert-curve order: files that can be skipped by several metadata columns at once.

Sorting by one column lets a reader skip files by that column alone. Here every column is
divided into cells, and rows are ordered along the Hilbert curve through the grid of cells. The
curve only steps to a neighbouring cell, so a run of it covers a compact block, and each shard
has narrow ranges in every column. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsight.operators.ordering import number_in_order

#: Cells a column is divided into, as a power of two.
BITS = 5
#: Tables of up to so many distinct values are sent to the rows; longer ones are joined by a shuffle.
MAX_BROADCAST_VALUES = 100_000


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """The place of a grid cell on the Hilbert curve through 2^bits cells in each dimension.

    The cell's coordinates are rotated and reflected from the coarsest bit down, put into Gray
    code, and their bits interleaved."""
    number = lambda n: F.lit(n).cast("long")
    top_down = range(bits - 1, -1, -1)
    turns = F.array(*[F.struct(number(1 << b).alias("bit"), F.lit(i).alias("at")) for b in top_down if b for i in range(len(cells))])

    def turn(x: Column, step: Column) -> Column:
        own, below = F.get(x, step["at"]), step["bit"] - 1
        is_set = own.bitwiseAND(step["bit"]) != 0
        swapped = x[0].bitwiseXOR(own).bitwiseAND(below)
        return F.transform(x, lambda v, i: F.when(i == 0, v.bitwiseXOR(F.when(is_set, below).otherwise(swapped)))
                           .when((i == step["at"]) & ~is_set, v.bitwiseXOR(swapped)).otherwise(v))

    def gray(x: Column) -> Column:
        return F.transform(x, lambda _, i: F.aggregate(F.slice(x, 1, i + 1), number(0), lambda a, v: a.bitwiseXOR(v)))

    def corrected(x: Column) -> Column:
        odd = F.aggregate(F.array(*[number(1 << b) for b in top_down if b]), number(0), lambda a, bit: F.when(
            x[len(cells) - 1].bitwiseAND(bit) != 0, a.bitwiseXOR(bit - 1)).otherwise(a))
        return _bound(odd, lambda o: F.transform(x, lambda v: v.bitwiseXOR(o)))

    def interleaved(x: Column) -> Column:
        return sum((F.shiftright(x[i], b).bitwiseAND(number(1)) * number(1 << (b * len(cells) + len(cells) - 1 - i))
                    for b in top_down for i in range(len(cells))), number(0))

    if bits == 1:
        turned = F.array(*[c.cast("long") for c in cells])
        return _bound(_bound(turned, gray), interleaved)
    turned = F.aggregate(turns, F.array(*[c.cast("long") for c in cells]), turn)
    return _bound(_bound(_bound(turned, gray), corrected), interleaved)


def _value_cells(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """Every distinct value of `column` with the cell its place in their order gives."""
    values = number_in_order(rows.groupBy(column).agg(F.count(F.lit(1)).alias("_rows")), [F.col(column)], "_place")
    count = values.count()
    cells = values.select(F.col(column).alias("_value"), F.floor((F.col("_place") - 1) * (1 << bits) / F.lit(max(count, 1))).alias("_cell"))
    return F.broadcast(cells) if count <= MAX_BROADCAST_VALUES else cells


def assign_shards(rows: DataFrame, shards: int, categories: list[str], sizes: list[str], ties: list[str],
                  bits: int = BITS) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot` (its place in the shard, from 0).

    The dimensions are `categories`, divided by the order of their values, and the non-negative
    numbers `sizes`, divided by powers of two. Within a cell rows follow these columns and then
    `ties`. Shards are runs of the whole order whose row counts differ by one at most, so a value
    that most rows share is spread like any other. Nulls are a value of their own, before the
    rest. Every row stays, repeated ones side by side if `ties` tells them from others; earlier
    columns `shard` and `slot` are replaced. An empty table gives an empty one."""
    if len(categories + sizes) * bits > 62:
        raise ValueError("the dimensions' bits must fit into a long")
    rows = rows.drop("shard", "slot")
    placed, cells = rows, []
    for i, column in enumerate(categories):
        values = _value_cells(rows, column, bits).withColumnsRenamed({"_value": f"_value{i}", "_cell": f"_cell{i}"})
        placed = placed.join(values, placed[column].eqNullSafe(values[f"_value{i}"]), "left").drop(f"_value{i}")
        cells.append(F.col(f"_cell{i}"))
    for column in sizes:
        cells.append(F.least(F.floor(F.log2(F.coalesce(F.col(column), F.lit(0)) + 1)), F.lit((1 << bits) - 1)))
    placed = placed.withColumn("_curve", hilbert_index(cells, bits)).select(*rows.columns, "_curve")
    order = [F.col(c) for c in dict.fromkeys(["_curve", *categories, *sizes, *ties])]
    numbered = number_in_order(placed, order, "_place")
    count = F.lit(numbered.count()).cast("long")
    shard = F.expr("_before * _shards div _count")
    first = F.expr("(shard * _count + _shards - 1) div _shards")
    return (numbered.withColumns({"_before": F.col("_place") - 1, "_count": count, "_shards": F.lit(shards).cast("long")})
            .withColumn("shard", shard).withColumn("slot", F.col("_before") - first)
            .select(*rows.columns, F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(rows: DataFrame, path: str, shards: int, categories: list[str], sizes: list[str], ties: list[str]) -> None:
    """Write `rows` as Parquet, a folder `shard=N` for each shard, in the order of the curve."""
    placed = assign_shards(rows, shards, categories, sizes, ties)
    (placed.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
