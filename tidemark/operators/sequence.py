"""Per-key ordered computations that survive skewed keys.

Version history is ordered per key: the end of a version is the start of the
next, an update is a version that follows another, an overlap is a start
before the greatest earlier end. A plain ``Window.partitionBy(key)`` sorts all
of one key's rows in one task, so a key holding a third of a table stalls the
whole job.

Here a key is *hot* when a sample shows it holds more than ``slice_rows``
rows. Hot keys are cut into slices of contiguous order position at quantiles
of the sample, so that slices hold about equally many rows even where a key's
rows fall in one burst. The window runs per ``(key, slice)``, and the values
that cross a slice boundary (the
next slice's first row, the previous slice's last row, running totals of the
earlier slices) are computed on a table of one row per slice and joined back.
The result is exactly what one window per key would give. Keys that are not
hot form a single slice, and when no key is hot no stitching is planned.

Hot keys and cuts are collected to the driver: at most one of each per
``slice_rows`` rows of the input. Rows with equal values in the first order
column stay in one slice. Catalog-sized frames whose groups are small by construction (the steps of one
restore plan, the pieces of one database) pass ``CATALOG`` and skip the
sampling pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalars import micros_since_epoch

SLICE = "_slice"
HOT = "_hot"
PLACE = "_place"

DEFAULT_SLICE_ROWS = 1_000_000
DEFAULT_SAMPLE_FRACTION = 0.01
#: Rank error of the cuts, as a share of a slice.
CUT_ERROR = 0.05


@dataclass(frozen=True)
class Slicing:
    """Rows to slice when a key is hot, and how finely to sample for it."""

    slice_rows: int = DEFAULT_SLICE_ROWS
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION
    enabled: bool = True
    # A cheaper frame with the same key and order columns to sample instead
    # of the input (for example the rows before deduplication): counting a
    # superset of rows finds a superset of the hot keys, which stays exact.
    sample_from: DataFrame | None = None
    # Hot keys found already, as (key values..., number, low position, span)
    # tuples, and the cuts between their slices, so several passes over the
    # same keys sample once.
    hot: tuple | None = None
    cuts: tuple = ()

    def sampling(self, source: DataFrame) -> Slicing:
        return replace(self, sample_from=source)

    @staticmethod
    def from_session(df: DataFrame) -> Slicing:
        conf = df.sparkSession.conf
        return Slicing(
            slice_rows=int(conf.get("spark.tidemark.sliceRows", str(DEFAULT_SLICE_ROWS))),
            sample_fraction=float(
                conf.get("spark.tidemark.sliceSampleFraction", str(DEFAULT_SAMPLE_FRACTION))
            ),
        )


# For catalogs: one group is bounded by the catalog's own size (a plan's steps).
CATALOG = Slicing(enabled=False)


def _position(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return micros_since_epoch(col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(col))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("long")
    return F.col(col).cast("long")


def find_hot_keys(df: DataFrame, keys: list[str], order_first: str, slicing: Slicing | None = None) -> Slicing:
    """Sample for hot keys once and return a ``Slicing`` that carries them,
    for several ordered passes over the same keys and order column."""
    slicing = slicing or Slicing.from_session(df)
    if not slicing.enabled or slicing.hot is not None:
        return slicing
    src = df if slicing.sample_from is None else slicing.sample_from.select(*keys, order_first)
    src_pos = _position(src, order_first)
    frac = min(1.0, max(slicing.sample_fraction, 0.0))
    sample = src if frac >= 1.0 else src.sample(fraction=frac, seed=17)
    scale = 1.0 / frac if frac > 0 else 1.0
    found = (
        sample.where(src_pos.isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(src_pos).alias("_lo"), F.max(src_pos).alias("_hi"))
        .where(F.col("_n") * F.lit(scale) > F.lit(slicing.slice_rows))
        .collect()
    )
    if not found:
        return replace(slicing, hot=())
    hot = tuple((*(r[k] for k in keys), i, r["_lo"], r["_hi"] - r["_lo"] + 1) for i, r in enumerate(found))
    slices = math.ceil(sum(r["_n"] for r in found) * scale / slicing.slice_rows)
    shares = [i / slices for i in range(1, slices)]
    placed = _place(sample, keys, src_pos, hot).where(F.col(PLACE).isNotNull())
    cuts = placed.agg(F.percentile_approx(PLACE, shares, math.ceil(slices / CUT_ERROR))).first()[0] if shares else []
    return replace(slicing, hot=hot, cuts=tuple(sorted(set(cuts))))


def _place(df: DataFrame, keys: list[str], pos: Column, hot: tuple) -> DataFrame:
    """Add ``_place``: the hot key's number plus how far the row lies between the
    key's first and last position. It grows with the position within a key, and
    one list of cuts serves all keys. Null for other keys and null positions."""
    fields = [T.StructField(k, df.schema[k].dataType) for k in keys]
    fields += [T.StructField(name, T.LongType()) for name in ("_key", "_lo", "_span")]
    # At most one row per ``slice_rows`` rows of the input.
    found = F.broadcast(df.sparkSession.createDataFrame(list(hot), T.StructType(fields)))
    place = F.col("_key") + (pos - F.col("_lo")) / F.col("_span")
    return df.join(found, keys, "left").withColumns({PLACE: place, HOT: F.col("_key").isNotNull()}).drop("_key", "_lo", "_span")


def slice_keys(
    df: DataFrame, keys: list[str], order_first: str, slicing: Slicing | None = None
) -> tuple[DataFrame, bool]:
    """Add ``_slice`` (and ``_hot``) columns. Returns the frame and whether
    any key was split."""
    slicing = find_hot_keys(df, keys, order_first, slicing)
    if not slicing.enabled or not slicing.hot:
        return df.withColumns({SLICE: F.lit(0).cast("long"), HOT: F.lit(False)}), False
    placed = _place(df, keys, _position(df, order_first), slicing.hot)
    edges = [-math.inf, *slicing.cuts, math.inf]
    if len(edges) > 2:
        cut = Bucketizer(splits=edges, inputCol=PLACE, outputCol=SLICE, handleInvalid="keep").transform(placed)
    else:
        cut = placed.withColumn(SLICE, F.lit(0))
    # Null positions come first in every order, as does slice -1.
    first = F.when(F.col(HOT) & F.col(PLACE).isNull(), -1).when(~F.col(HOT), 0)
    sliced = cut.withColumn(SLICE, F.coalesce(first, F.col(SLICE)).cast("long")).drop(PLACE)
    # Rows already dealt by key would satisfy the window and keep a hot key in one task.
    return sliced.repartition(*keys, SLICE), True


def _orders(order: list[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _finish(df: DataFrame, original: list[str], extra: list[str]) -> DataFrame:
    return df.select(*original, *extra)


def with_neighbors(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    previous: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add, per key in ``order``, the previous row's values (``previous``
    maps output name to source column) and the next row's values
    (``following``), plus ``_has_prev`` and ``_has_next`` flags."""
    previous, following = previous or {}, following or {}
    cols = df.columns
    sliced, split = slice_keys(df, keys, order[0], slicing)
    w = Window.partitionBy(*keys, SLICE).orderBy(*_orders(order))
    local = sliced.withColumns(
        {
            **{n: F.lag(src).over(w) for n, src in previous.items()},
            **{n: F.lead(src).over(w) for n, src in following.items()},
            "_has_prev": F.lag(F.lit(True)).over(w).isNotNull(),
            "_has_next": F.lead(F.lit(True)).over(w).isNotNull(),
        }
    )
    extra = [*previous, *following, "_has_prev", "_has_next"]
    if not split:
        return _finish(local, cols, extra)
    # Slice boundaries come from the windowed rows (first and last of each hot
    # slice), so this branch shares the window's shuffle instead of reading
    # the input again.
    bounds = local.where(F.col(HOT) & ~(F.col("_has_prev") & F.col("_has_next")))
    edges = bounds.groupBy(*keys, SLICE).agg(
        F.max_by(F.struct(F.lit(True).alias("_x"), *[F.col(s).alias(n) for n, s in previous.items()]), F.struct(*order)).alias("_last"),
        F.min_by(F.struct(F.lit(True).alias("_x"), *[F.col(s).alias(n) for n, s in following.items()]), F.struct(*order)).alias("_first"),
    )
    by_slice = Window.partitionBy(*keys).orderBy(SLICE)
    carry = edges.select(
        *keys,
        SLICE,
        F.lag("_last").over(by_slice).alias("_pc"),
        F.lead("_first").over(by_slice).alias("_nc"),
    )
    out = local.join(carry, [*keys, SLICE], "left")
    first, last = ~F.col("_has_prev"), ~F.col("_has_next")
    out = out.withColumns(
        {
            **{n: F.when(first, F.col(f"_pc.{n}")).otherwise(F.col(n)) for n in previous},
            **{n: F.when(last, F.col(f"_nc.{n}")).otherwise(F.col(n)) for n in following},
            "_has_prev": F.col("_has_prev") | F.col("_pc").isNotNull(),
            "_has_next": F.col("_has_next") | F.col("_nc").isNotNull(),
        }
    )
    return _finish(out, cols, extra)


def with_next(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, str],
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add, per key in ``order``, the next row's value of each source column
    (``values`` maps output name to source column); null on a key's last row."""
    return with_neighbors(df, keys, order, following=values, slicing=slicing).drop("_has_prev", "_has_next")


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, str],
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add, per key in ``order``, the previous row's value of each source
    column; null on a key's first row. Adds ``_is_first`` too."""
    out = with_neighbors(df, keys, order, previous=values, slicing=slicing)
    return out.withColumn("_is_first", ~F.col("_has_prev")).drop("_has_prev", "_has_next")


def with_running_max_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out_name: str,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add the greatest ``value`` among the key's earlier rows (null if none)."""
    cols = df.columns
    sliced, split = slice_keys(df, keys, order[0], slicing)
    w = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*_orders(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    plain = Window.partitionBy(*keys, SLICE).orderBy(*_orders(order))
    local = sliced.withColumn(out_name, F.max(value).over(w))
    if not split:
        return _finish(local, cols, [out_name])
    local = local.withColumn("_last", F.lead(F.lit(True)).over(plain).isNull())
    # The slice's greatest value, read off its last windowed row.
    edge = local.where(F.col(HOT) & F.col("_last")).select(
        *keys, SLICE, F.greatest(F.col(out_name), F.col(value)).alias("_smax")
    )
    carry = edge.select(
        *keys,
        SLICE,
        F.max("_smax")
        .over(Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    out = local.join(carry, [*keys, SLICE], "left").withColumn(
        out_name, F.greatest(F.col(out_name), F.col("_carry"))
    )
    return _finish(out, cols, [out_name])


def with_running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out_name: str,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add the running total of ``value`` per key, current row included."""
    cols = df.columns
    sliced, split = slice_keys(df, keys, order[0], slicing)
    w = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*_orders(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    plain = Window.partitionBy(*keys, SLICE).orderBy(*_orders(order))
    local = sliced.withColumn(out_name, F.sum(value).over(w))
    if not split:
        return _finish(local, cols, [out_name])
    local = local.withColumn("_last", F.lead(F.lit(True)).over(plain).isNull())
    # The slice's total is the running total on its last windowed row.
    edge = local.where(F.col(HOT) & F.col("_last")).select(*keys, SLICE, F.col(out_name).alias("_ssum"))
    carry = edge.select(
        *keys,
        SLICE,
        F.sum("_ssum")
        .over(Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    here, before = F.col(out_name), F.col("_carry")
    # Null-aware: a slice of nulls still carries the earlier slices' total.
    out = local.join(carry, [*keys, SLICE], "left").withColumn(
        out_name, F.when(here.isNull(), before).when(before.isNull(), here).otherwise(here + before)
    )
    return _finish(out, cols, [out_name])


def with_global_number(df: DataFrame, order: list[str], out_name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... in a total ``order`` without gathering them in
    one task: range-partition and sort, tag each row with its partition and
    its index inside the partition in one pass, checkpoint that (so counts and
    rows see the same partitioning, whatever adaptive execution coalesced),
    and add the row counts of the earlier partitions (one small row per
    partition, broadcast)."""
    from tidemark.session import shared_root

    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    tagged = ranged.withColumns(
        {"_part": part, "_local": F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)}
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        out_name, F.col("_offset") + F.col("_local") + 1
    )
    return out.drop("_part", "_local", "_offset")
