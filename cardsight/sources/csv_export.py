"""CSV files that read back as exactly the rows that were written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Line breaks would end a row for readers that split files, so text has them, and the sign
# that marks them, as %XX. No text can then look like the mark of a null.
_ESCAPED = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]
_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "nullValue": "%00", "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text_columns(schema: T.StructType, change) -> list[Column]:
    return [change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema]


def _escape(text: Column) -> Column:
    for char, code in _ESCAPED:
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def _restore(text: Column) -> Column:
    for char, code in reversed(_ESCAPED):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def write_exact_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new folder of CSV files with a header, microsecond times, and nulls as %00."""
    w = df.select(*_text_columns(df.schema, _escape)).write.options(**_OPTIONS, emptyValue='""')
    (w.partitionBy(partition_by) if partition_by else w).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of `write_exact_csv` back under the written rows' schema."""
    back = spark.read.schema(schema).options(**_OPTIONS, emptyValue="").csv(path)
    return back.select(*_text_columns(schema, _restore))
