"""Shards in Hilbert-curve order."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from cardsight.llm.hilbert_shards import assign_shards, hilbert_index, write_shards

SCHEMA = "doc_id long, source string, lang string, size long"


@pytest.mark.parametrize("dimensions, bits", [(2, 1), (2, 4), (3, 2), (3, 3)])
def test_the_curve_visits_every_cell_and_steps_to_neighbours(spark, dimensions, bits):
    cells = list(product(range(1 << bits), repeat=dimensions))
    names = [f"c{i}" for i in range(dimensions)]
    rows = spark.createDataFrame(cells, names).withColumn("at", hilbert_index([F.col(c) for c in names], bits)).collect()
    path = sorted(rows, key=lambda r: r["at"])
    assert [r["at"] for r in path] == list(range(len(cells)))
    assert all(sum(abs(a[c] - b[c]) for c in names) == 1 for a, b in zip(path, path[1:]))


def _rows(spark, n):
    return spark.range(n).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("site"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 16)).alias("source"),
        F.element_at(F.array(*map(F.lit, ["de", "en", "es", "fr"])), (F.xxhash64("id") % 4 + 4).cast("int") % 4 + 1).alias("lang"),
        F.pow(F.lit(2.0), F.abs(F.hash("id")) % 16).cast("long").alias("size"))


def test_equal_counts_gapless_slots_and_narrow_ranges(spark, tmp_path):
    write_shards(_rows(spark, 4_001), str(tmp_path / "shards"), 16, ["source", "lang"], ["size"], ["doc_id"])
    rows = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    assert sorted(rows["doc_id"]) == list(range(4_001))
    counts = rows.groupby("shard").size()
    assert len(counts) == 16 and counts.max() - counts.min() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    # A filter on any one column skips many files; ids alone would skip none.
    for column in ("source", "lang", "size"):
        ranges = rows.groupby("shard")[column].agg(["min", "max"])
        kept = [((ranges["min"] <= v) & (v <= ranges["max"])).mean() for v in rows[column].unique()]
        assert sum(kept) / len(kept) < 0.65, column


def test_odd_rows_and_an_empty_table(spark):
    odd = spark.createDataFrame([(None, None, None, None), (1, "", "en", 0), (1, "", "en", 0), (2, "a", None, 1 << 40)], SCHEMA)
    odd = odd.withColumn("shard", F.lit("mine"))
    rows = assign_shards(odd, 3, ["source", "lang"], ["size"], ["doc_id"]).collect()
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(0, 0), (0, 1), (1, 0), (2, 0)]
    assert assign_shards(odd.limit(0), 3, ["source", "lang"], ["size"], ["doc_id"]).count() == 0
