"""Headed CSV hand-off between stages, safe for commas, quotes, line breaks and Unicode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    out = []
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.TimestampNTZType):
            # Formatting would pass through the session's time zone and shift hours that it skips.
            out.append(F.substring(F.col(c).cast("string"), 1, 19).alias(c))
        elif isinstance(dtype, T.TimestampType):
            out.append(F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)


def write_feature_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ``columns`` as headed CSV files in the folder ``path``; timestamps as yyyy-MM-dd HH:mm:ss."""
    columns = columns or df.columns
    writer = _as_text(df, columns).write.mode("errorifexists")
    for k, v in _CSV_OPTIONS.items():
        if k != "multiLine":
            writer = writer.option(k, v)
    writer.option("quoteAll", "true").option("emptyValue", '""').csv(path)


def read_feature_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read ``columns`` of headed CSV files by name, whatever their order, as strings."""
    reader = spark.read
    for k, v in _CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.option("emptyValue", "").csv(path).select(*columns)
