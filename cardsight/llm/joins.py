"""Joins with a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def measured_side(side: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """`side`, computed once into the shared checkpoint folder and counted: up to `max_rows`
    narrow rows it is broadcast, so that the other side stays where it is; beyond that it
    is joined by a shuffle like any other table."""
    side = side.checkpoint()
    return F.broadcast(side) if side.count() <= max_rows else side
