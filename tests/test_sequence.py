"""The hot-key slicing of per-key ordered work gives exactly what one plain
window per key gives. The inputs are small rows built here, with one key
holding most rows, ties, nulls and keys with a single row; a tiny slice size
forces the split so the stitching across slices is exercised."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import (
    HOT,
    SLICE,
    Slicing,
    slice_keys,
    with_global_number,
    with_neighbors,
    with_running_max_before,
    with_running_sum,
)

FORCE = Slicing(slice_rows=3, sample_fraction=1.0)
T0 = datetime(2024, 1, 1)


def _frame(spark, rows):
    data = [(k, T0 + timedelta(minutes=m), i, v) for i, (k, m, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k long, ts timestamp_ntz, seq long, v long")


def _hot_rows():
    rows = [(1, m // 2, m) for m in range(60)]  # key 1 holds most rows, ties in ts
    rows += [(2, 5, 7), (3, 1, None), (3, 1, 4), (3, 9, 2), (None, 3, 1)]
    return rows


def _plain(df):
    w = Window.partitionBy("k").orderBy("ts", "seq")
    return df.select(
        "k", "seq",
        F.lag("v").over(w).alias("pv"), F.lead("ts").over(w).alias("nts"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
    )


def _sliced(df, slicing):
    nb = with_neighbors(df, ["k"], ["ts", "seq"], previous={"pv": "v"}, following={"nts": "ts"}, slicing=slicing)
    mx = with_running_max_before(df, ["k"], ["ts", "seq"], "v", "mx", slicing)
    rs = with_running_sum(df, ["k"], ["ts", "seq"], "v", "rs", slicing)
    return nb.select("k", "seq", "pv", "nts").join(mx.select("seq", "mx"), "seq").join(rs.select("seq", "rs"), "seq").select(
        "k", "seq", "pv", "nts", "mx", "rs"
    )


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[1])


def test_slicing_splits_and_matches_plain_window(spark):
    df = _frame(spark, _hot_rows())
    assert _sorted(_sliced(df, FORCE)) == _sorted(_plain(df))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=40))
def test_slicing_matches_plain_window_on_random_rows(spark, rows):
    df = _frame(spark, rows)
    assert _sorted(_sliced(df, FORCE)) == _sorted(_plain(df))


def test_a_burst_is_cut_into_slices_of_equal_size(spark):
    """Key 1 has two far-off rows and 5,000 within one second; key 2 is hot too,
    with some null times; the others have one row each."""
    burst = "timestamp_micros(1700000000000000 + id * 190)"
    df = spark.range(8000).selectExpr(
        "CASE WHEN id < 5002 THEN 1 WHEN id < 7000 THEN 2 ELSE id END AS k",
        f"CAST(CASE WHEN id = 5000 THEN timestamp'2001-01-01' WHEN id = 5001 THEN timestamp'2031-01-01' "
        f"WHEN id BETWEEN 6990 AND 6999 THEN NULL ELSE {burst} END AS timestamp_ntz) AS ts",
        "id AS seq", "id % 13 AS v",
    )
    slicing = Slicing(slice_rows=100, sample_fraction=1.0)
    cut, split = slice_keys(df, ["k"], "ts", slicing)
    sizes = {(r.k, r[SLICE]): r["count"] for r in cut.where(HOT).groupBy("k", SLICE).count().collect()}
    assert split and max(sizes.values()) <= 120 and len(sizes) >= 69
    assert {k for k, _ in sizes} == {1, 2} and sum(sizes.values()) == 7000
    assert _sorted(_sliced(df, slicing)) == _sorted(_plain(df))


def test_global_number_is_consecutive_in_order(spark):
    df = _frame(spark, _hot_rows())
    got = [(r.seq, r.n) for r in with_global_number(df, ["ts", "seq"], "n", partitions=4).collect()]
    want = sorted(((r.seq, r.ts) for r in df.collect()), key=lambda x: (x[1], x[0]))
    assert sorted(got, key=lambda x: x[1]) == [(seq, i + 1) for i, (seq, _) in enumerate(want)]


def test_global_number_survives_coalesced_partitions(spark):
    df = spark.range(0, 200_000, numPartitions=6).select(
        F.col("id"), (F.xxhash64("id") % 1000).alias("grp")
    )
    numbered = with_global_number(df, ["grp", "id"], "n")
    bad = numbered.withColumn(
        "expected", F.row_number().over(Window.orderBy("grp", "id"))
    ).where(F.col("n") != F.col("expected"))
    assert bad.count() == 0
