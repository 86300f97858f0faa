"""Bulk rows with random unique keys, for loading and backup exercises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import materialize


def generate_rows(spark: SparkSession, n: int, path: str, partitions: int | None = None) -> DataFrame:
    """``n`` rows with one random version-4 identifier each (upper case, 36
    characters). The identifiers are random, so the rows are written to
    ``path`` and read back before anything uses them twice."""
    rows = spark.range(0, n, numPartitions=partitions).select(F.upper(F.expr("uuid()")).alias("row_key"))
    return materialize(rows, path)
