"""Deal documents into shards of bounded size by extendible hashing.

A shard is a prefix of the documents' hash bits. One shard holds everything at
first; a shard that is too large is split on its next bit, and only that one, so
shards have as many bits as their part of the documents needs. Sizes are summed
once for the finest prefixes, and the directory is worked out from those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table

SHARD_BYTES = 64_000_000
#: Bits by which a round can split beyond an even deal.
SPARE_BITS = 5
HASH_BITS = 64


def _directory(cells: DataFrame, start: int, stop: int, limit: int) -> DataFrame:
    """The shard of each cell. ``cells`` has the size of every prefix of ``stop``
    bits; prefixes of ``start`` bits are known to be too large. A cell that is
    still too large with all its bits has a null ``bits``."""
    at = F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("bits")
    prefix = F.expr(f"IF(bits = 0, 0L, shiftrightunsigned(cell, {stop} - bits))")
    levels = cells.select("cell", "size", at).withColumn("prefix", prefix)
    sizes = levels.groupBy("bits", "prefix").agg(F.sum("size").alias("shard_bytes"))
    fits = levels.drop("size").join(sizes.where(F.col("shard_bytes") <= limit), ["bits", "prefix"])
    first = F.min(F.struct("bits", "prefix", "shard_bytes")).alias("shard")
    return cells.select("cell").join(fits.groupBy("cell").agg(first), "cell", "left").select("cell", "shard.*")


def sharded(docs: DataFrame, limit: int = SHARD_BYTES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every document: the id, ``n_bytes`` of its text, ``shard``
    (its hash bits as text, empty for a single shard) and ``shard_bytes``.

    No shard is larger than ``limit``, but for one document that is itself. Equal
    rows have equal bits; where they alone exceed the limit, they are counted off
    into parts, written after the bits as ``#0``, ``#1`` and so on. Null texts
    have no bytes, null ids are hashed like others, other columns are ignored. An
    empty table gives an empty result."""
    sized = docs.select(id, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64(id, text).alias("_hash"))
    rest = stored(sized, "shards")
    total = rest.agg(F.sum("n_bytes")).first()[0] or 0
    step = max(1, (total // limit).bit_length() + SPARE_BITS)
    done, start = None, 0
    while start < HASH_BITS:
        stop = min(HASH_BITS, start + step)
        cell = F.expr(f"shiftrightunsigned(_hash, {HASH_BITS - stop})")
        rows = rest.withColumn("cell", cell)
        directory = _directory(rows.groupBy("cell").agg(F.sum("n_bytes").alias("size")), start, stop, limit)
        placed = stored(rows.join(directory, "cell"), "shards")
        name = F.expr(f"IF(bits = 0, '', right(lpad(bin(prefix), {HASH_BITS}, '0'), bits))")
        found = placed.where("bits IS NOT NULL").select(id, "n_bytes", name.alias("shard"), "shard_bytes")
        done = found if done is None else done.union(found)
        rest = placed.where("bits IS NULL").select(id, "n_bytes", "_hash")
        if rest.isEmpty():
            return done
        start = stop
    # Equal rows, or one row above the limit: whole rows are counted off.
    fit = F.expr(f"greatest(1L, {limit} div greatest(1L, n_bytes))")
    equal = rest.groupBy(id, "n_bytes", "_hash").agg(F.count("*").alias("n")).withColumn("fit", fit)
    parts = equal.withColumn("part", F.explode(F.expr("sequence(0L, (n - 1) div fit)")))
    parts = parts.withColumn("here", F.expr("least(fit, n - part * fit)"))
    name = F.concat(F.lpad(F.bin("_hash"), HASH_BITS, "0"), F.lit("#"), F.col("part").cast("string"))
    counted = parts.select(id, "n_bytes", name.alias("shard"), F.expr("here * n_bytes").alias("shard_bytes"), F.explode(F.expr("sequence(1L, here)")))
    return done.union(counted.drop("col"))


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard and the shard's size."""
    return sharded(table(spark, root, "documents"))
