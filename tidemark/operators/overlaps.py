"""Join two histories: which versions stood together, and from when to when.

An equality join on the key alone would compare all versions of a key on one
side with all on the other. So the time of keys with many versions is cut into
bins in which about equally many of them start. A version stands in every bin
that it touches, and a pair is returned only in the bin where its overlap
starts: once. Keys with few versions have a single bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import with_running_sum

#: Versions of one key that start in one bin.
PER_BIN = 10_000


def _bin(ts: Column) -> Column:
    """The number of a key's edges that are not after ``ts``."""
    return F.when(F.col("_edges").isNull(), 0).otherwise(F.size(F.filter("_edges", lambda edge: edge <= ts)))


def together(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    per_bin: int = PER_BIN,
) -> DataFrame:
    """Every pair of a ``left`` and a ``right`` version with equal keys whose
    half-open periods overlap, as ``l`` and ``r`` (the whole rows), and the period
    that they share. Rows with an empty, reversed or null period or a null key
    pair with nothing. Repeated rows pair again each time."""
    vf, vt = F.col(valid_from), F.col(valid_to)

    def side(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.where((vf < vt) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.struct(*df.columns).alias(name))

    one, two = side(left, left_key, "l"), side(right, right_key, "r")
    counts = two.groupBy("_key").agg(F.count("*").alias("_n")).where(F.col("_n") > per_bin)
    starts = two.join(counts, "_key").select("_key", F.col(f"r.{valid_from}").alias("_from"), F.lit(1).alias("_one"))
    numbered = with_running_sum(starts, ["_key"], ["_from"], "_one", "_number")
    edges = numbered.where(F.col("_number") % per_bin == 0).groupBy("_key").agg(F.collect_set("_from").alias("_edges"))

    def binned(rows: DataFrame, name: str) -> DataFrame:
        last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col(f"{name}.{valid_to}"))
        rows = rows.join(edges, "_key", "left")
        return rows.withColumn("_bin", F.explode(F.sequence(_bin(F.col(f"{name}.{valid_from}")), _bin(last))))

    start = F.greatest(f"l.{valid_from}", f"r.{valid_from}")
    end = F.least(f"l.{valid_to}", f"r.{valid_to}")
    pairs = binned(one, "l").join(binned(two, "r").drop("_edges"), ["_key", "_bin"])
    pairs = pairs.where((start < end) & (F.col("_bin") == _bin(start)))
    return pairs.select("l", "r", start.alias(valid_from), end.alias(valid_to))
