"""Full backups with a checksum per range of keys, so that a later differential
compares only the ranges in which something changed.

Under the piece's folder, ``rows/block=<n>`` holds the rows, a folder for every
``RANGES`` ranges of ``width`` keys; ``sums`` one line per range; ``_description``
the key and the width, written last. Taking a differential reads the table once to
sum it up, without a shuffle of its rows. Then only rows of ranges whose sums differ
are compared, and only folders that hold such a range are read from the piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.scalars import checksum
from tidemark.operators.recovery import table_diff
from tidemark.sources import store

#: Ranges whose rows share a folder.
RANGES = 4096
SUMS = "range BIGINT, rows BIGINT, sum DECIMAL(38,0), second DECIMAL(38,0)"


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / F.lit(width)).cast("long")


def range_sums(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Row count and two order-free checksums of the rows in each range of
    ``width`` keys. Tasks sum up their own rows first, so little is shuffled."""
    columns = sorted(rows.columns)
    second = F.sum(F.hash(*columns).cast("decimal(38,0)"))
    return rows.groupBy(_range(key, width).alias("range")).agg(
        F.count("*").alias("rows"), checksum(columns).cast("decimal(38,0)").alias("sum"), second.cast("decimal(38,0)").alias("second")
    )


def take_full(rows: DataFrame, path: str, key: str, width: int = 256) -> DataFrame:
    """Write a full backup of ``rows``, whose ``key`` is an integer that is never
    null, to the new folder ``path``. Returns the stored rows."""
    spark = rows.sparkSession
    block = F.floor(_range(key, width) / F.lit(RANGES)).cast("long")
    store.write(rows.withColumn("block", block), f"{path}/rows", ["block"], "zstd")
    stored = spark.read.schema(rows.schema).parquet(f"{path}/rows").select(*rows.columns)
    store.write(range_sums(stored, key, width), f"{path}/sums")
    store.write_json_line(spark, f"{path}/_description", {"key": key, "width": width})
    return stored


def diff_since(spark: SparkSession, path: str, now: DataFrame, work: str) -> DataFrame:
    """What turns the full backup at ``path`` into ``now``: op ``row`` with the
    values of new and changed keys, ``tombstone`` for keys that are gone. The list
    of differing ranges is written to the new folder ``work``.

    Both tables have the same columns. An empty table on either side is valid."""
    about = store.read_json_line(spark, f"{path}/_description")
    if about is None:
        raise FileNotFoundError(f"no complete backup with range checksums under {path}")
    key, width = about["key"], about["width"]
    sums = F.struct("rows", "sum", "second")
    before = spark.read.schema(SUMS).parquet(f"{path}/sums").select("range", sums.alias("before"))
    after = range_sums(now, key, width).select("range", sums.alias("after"))
    differing = before.join(after, "range", "full_outer").where("NOT before <=> after").select("range")
    differing = store.materialize(differing, work).withColumnRenamed("range", "_range")
    # At most one number per folder of the piece, of a million keys each by default.
    blocks = [r[0] for r in differing.select(F.floor(F.col("_range") / F.lit(RANGES)).cast("long")).distinct().collect()]

    def open_rows(rows: DataFrame) -> DataFrame:
        return rows.join(differing, _range(key, width) == F.col("_range"), "left_semi")

    schema = StructType([*now.schema.fields, StructField("block", LongType())])
    old = spark.read.schema(schema).parquet(f"{path}/rows").where(F.col("block").isin(blocks)).select(*now.columns)
    return table_diff(open_rows(old), open_rows(now), [key])
