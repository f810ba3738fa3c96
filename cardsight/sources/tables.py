"""Read the raw input tables under their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.schemas import RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw table read with its declared schema, so types never depend on the files."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))


def tables_fingerprint(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """A text that changes with any file of the named tables: their names, sizes and times of
    change, of which Spark needs no row to know them."""
    files = None
    for name in names:
        of_table = read_raw(spark, base_dir, name).select(F.lit(name).alias("table"), *(
            F.col(f"_metadata.file_{c}").alias(c) for c in ("name", "size", "modification_time"))).distinct()
        files = of_table if files is None else files.unionByName(of_table)
    count, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{count},{total}".encode()).hexdigest()[:16]


def read_csv(spark: SparkSession, path: str, name: str, header: bool = True,
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """A raw table delivered as CSV, read under its declared schema (never inferred).
    Text is kept as written: leading and trailing spaces are not trimmed."""
    return (spark.read.schema(RAW_TABLES[name]).option("header", str(header).lower())
            .option("timestampFormat", timestamp_format).option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))
