"""Tables written once between the steps of a corpus job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mailsift import session

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand at most ``rows`` rows at once to Python workers, since whole texts and sets of shingles are long."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder in small batches and read it back."""
    with small_batches(df.sparkSession):
        return session.staged(df, name)
