"""The corpus tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A corpus table read with its declared schema; `base_dir` may be any path Spark reads."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
