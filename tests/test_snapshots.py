"""Reads far back from stored snapshots, and merging of many small writes."""

import random
from datetime import datetime, timedelta

import pytest
from conftest import END, assert_same_rows, rows_of

from tidemark.model import Spec, Versioned, ts_lit
from tidemark.operators import travel
from tidemark.plans import employee_reads, maintenance
from tidemark.session import job_dir
from tidemark.sources import snapshots, store

SCHEMA = "k int, v int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def _table(spark, seed=0, keys=12, changes=40):
    """Keys that change at random days of five years, some at midnight of a month's first."""
    rng, live, closed = random.Random(seed), [], []
    for key in range(keys):
        days = sorted(rng.sample(range(1800), changes))
        starts = [datetime(2015, 1, 1) + timedelta(days=d) for d in days]
        starts = sorted({s.replace(day=1) if rng.random() < 0.3 else s for s in starts})
        closed += [(key, i, a, b) for i, (a, b) in enumerate(zip(starts, starts[1:]))]
        live.append((key, len(starts), starts[-1], END))
    closed += [closed[0], (99, 0, datetime(2016, 1, 1), datetime(2016, 1, 1)), (98, 0, datetime(2016, 5, 1), None)]
    return Versioned(spark.createDataFrame(live, SCHEMA), spark.createDataFrame(closed, SCHEMA), Spec(keys=("k",)))


def test_every_instant_reads_the_same_from_snapshots(spark):
    path = job_dir(spark, "snapshots")
    table = store.save_versioned(_table(spark), f"{path}/table")
    snapshots.store_ladder(table, f"{path}/ladder")
    for x in ("2014-01-01", "2015-03-01", "2016-02-29 23:59:59", "2017-01-01", "2018-07-15", "2019-12-31", "2024-01-01"):
        assert sorted(rows_of(snapshots.as_of(table, f"{path}/ladder", x))) == sorted(rows_of(travel.as_of(table, x))), x


def test_a_read_far_back_leaves_later_months_alone(spark, capsys):
    path = job_dir(spark, "snapshots")
    table = store.save_versioned(_table(spark), f"{path}/table")
    snapshots.store_ladder(table, f"{path}/ladder")
    snapshots.as_of(table, f"{path}/ladder", "2015-06-10").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "/_rung=201" in plan and "(valid_to_month" in plan and "< 201" in plan


def test_ladder_stays_right_after_new_writes_and_is_refused_after_retention(spark):
    path = job_dir(spark, "snapshots")
    table = store.save_versioned(_table(spark), f"{path}/table")
    snapshots.store_ladder(table, f"{path}/ladder")
    # The live versions end, and one that had been live for long comes late.
    late = table.current.selectExpr("k + 50 AS k", "v", "timestamp_ntz'2015-02-01' AS valid_from", "timestamp_ntz'2017-02-01' AS valid_to")
    ended = table.current.withColumn("valid_to", ts_lit("2021-01-01")).unionByName(late)
    grown = store.save_versioned(
        table.with_tables(current=table.current.limit(0), history=ended), f"{path}/grown", history_sources=table.history_sources
    )
    for x in ("2015-06-10", "2017-01-31", "2019-12-31"):
        assert sorted(rows_of(snapshots.as_of(grown, f"{path}/ladder", x))) == sorted(rows_of(travel.as_of(grown, x))), x
    shorter = store.expire(grown, ts_lit("2016-04-10"), f"{path}/shorter")
    with pytest.raises(ValueError, match="history changed"):
        snapshots.as_of(shorter, f"{path}/ladder", "2017-01-31")


def test_empty_history_has_an_empty_ladder(spark):
    path = job_dir(spark, "snapshots")
    table = _table(spark)
    table = store.save_versioned(table.with_tables(history=table.history.limit(0)), f"{path}/table")
    snapshots.store_ladder(table, f"{path}/ladder")
    assert snapshots.as_of(table, f"{path}/ladder", "2024-01-01").count() == 12


def test_rungs_hold_no_more_than_ended_since():
    months = [f"{y}-{m:02}" for y in (2019, 2020) for m in range(1, 13)]
    # Ten versions start each month from October on, and each lives for three months.
    started, ended = dict.fromkeys(months[9:21], 10), dict.fromkeys(months[12:], 10)
    assert snapshots.rung_months(started, ended) == ["2020-09", "2020-05", "2020-01"]
    # What has not changed since is not worth a copy.
    assert snapshots.rung_months({"2019-12": 120}, ended) == []


def test_compact_merges_small_writes_and_keeps_large_ones(spark):
    path = job_dir(spark, "compact")
    whole = _table(spark)
    table = store.save_versioned(whole, f"{path}/0")
    for i in range(1, 5):
        more = whole.history.where(f"k = {i}")
        table = store.save_versioned(table.with_tables(history=more), f"{path}/{i}", history_sources=table.history_sources)
    merged = store.compact(table, f"{path}/merged")
    assert merged.history_sources[0] == table.history_sources[0] and len(merged.history_sources) == 2
    assert sorted(map(str, rows_of(merged.history_rows()))) == sorted(map(str, rows_of(table.history_rows())))
    assert store.compact(merged, f"{path}/again").history_sources == merged.history_sources


def test_as_of_from_snapshots(spark, root, duck):
    assert assert_same_rows(employee_reads.as_of_from_snapshots(spark, root), duck, employee_reads.AS_OF_FROM_SNAPSHOTS_SQL)


def test_compact_history(spark, root, duck):
    assert_same_rows(maintenance.compact_history(spark, root), duck, maintenance.COMPACT_HISTORY_SQL)
