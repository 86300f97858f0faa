"""Repairs that spare later edits, joined histories, late changes and wrong
deletions, against brute force on small rows made up for the tests."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from conftest import END, assert_same_rows
from pyspark.sql import functions as F

from tidemark.model import Spec, Versioned, ts_lit
from tidemark.operators import maintain, overlaps, repair
from tidemark.operators.late import apply_late
from tidemark.plans import corrections

DAY = datetime(2021, 1, 1)
TABLE = "id long, name string, boss long, valid_from timestamp_ntz, valid_to timestamp_ntz"


def day(n):
    return DAY + timedelta(days=n)


def table(spark, current, history):
    rows = [spark.createDataFrame([(*r[:3], day(r[3]), END if r[4] is None else day(r[4])) for r in rows], TABLE) for rows in (current, history)]
    return Versioned(*rows, Spec(keys=("id",)))


def test_restore_deleted_employees(spark, root, duck):
    assert assert_same_rows(corrections.restore_deleted_employees(spark, root), duck, corrections.RESTORE_DELETED_EMPLOYEES_SQL)


def test_apply_late_changes(spark, root, duck):
    rows = assert_same_rows(corrections.apply_late_changes(spark, root), duck, corrections.APPLY_LATE_CHANGES_SQL)
    assert {r[0] for r in rows} >= {"added", "kept"}


def test_merge_keeps_what_was_edited_after_the_incident(spark):
    history = [
        (1, "a", 5, 0, 10), (1, "X", 5, 10, 12),  # boss edited since: only the name returns
        (2, "a", 5, 0, 10), (2, "X", 5, 10, 12),  # name edited since: a conflict
        (3, "a", None, 0, 10), (3, "X", 6, 10, 12),  # set back by hand already; boss from null
        (4, "a", 5, 0, 9),  # not live at the incident
        (5, "b", 5, 2, 10), (5, "a", 9, 2, 10), (5, "b", 5, 2, 10),  # two versions before: the last counts
    ]
    current = [(1, "X", 7, 12, None), (2, "Y", 5, 12, None), (3, "a", 6, 12, None), (4, "q", 5, 12, None), (5, "X", 5, 10, None), (6, "n", 1, 11, None)]
    t = table(spark, current, history)
    t = replace(t, spec=replace(t.spec, computed={}))
    got = {r.new.id: r for r in repair.merge_back(t, ts_lit("2021-01-11"), ts_lit("2021-03-01")).collect()}
    seen = {i: (r.new.name, r.new.boss, r.restored, [tuple(c) for c in r.conflicts], r.new.valid_from) for i, r in got.items()}
    at = datetime(2021, 3, 1)
    assert seen == {
        1: ("a", 7, ["name"], [], at),
        2: ("Y", 5, [], [("name", "a", "X", "Y")], day(12)),
        3: ("a", None, ["boss"], [], at),
        4: ("q", 5, [], [], day(12)),
        5: ("b", 5, ["name"], [], at),
        6: ("n", 1, [], [], day(11)),
    }


@pytest.mark.parametrize("per_bin", [overlaps.PER_BIN, 7])
def test_joined_histories_equal_brute_force(spark, per_bin):
    rnd = random.Random(per_bin)
    rows = []
    for i in range(300):
        start = rnd.randrange(200)
        rows.append((rnd.choice([1, 1, 1, 2, 3, None]), str(i), rnd.choice([1, 1, 2, 4, None]), day(start), rnd.choice([END, day(start + rnd.randrange(-1, 60))])))
    df = spark.createDataFrame(rows, TABLE)
    got = overlaps.together(df, df, "boss", "id", per_bin=per_bin).collect()
    want = [
        (p[1], e[1], max(p[3], e[3]), min(p[4], e[4]))
        for p in rows for e in rows
        if p[2] is not None and p[2] == e[0] and p[3] < p[4] and e[3] < e[4] and max(p[3], e[3]) < min(p[4], e[4])
    ]
    assert sorted((r.l.name, r.r.name, r.valid_from, r.valid_to) for r in got) == sorted(want)


def test_incident_periods(spark):
    minute = lambda m, s=0: DAY + timedelta(minutes=m, seconds=s)
    ends = [(i, minute(i)) for i in range(100, 140)]  # one change a minute is usual
    ends += [(1000 + i, minute(m, i)) for m in (10, 15, 21) for i in range(10)] + [(7, minute(12, 30)), (1000, minute(10))]
    rows = [(i, "", 1, DAY - timedelta(days=1), end) for i, end in ends] + [(1, "", 1, DAY, END)]
    t = Versioned(spark.createDataFrame([], TABLE), spark.createDataFrame(rows, TABLE), Spec(keys=("id",)))
    got = sorted(map(tuple, repair.incident_periods(t).collect()))
    assert got == [(minute(10), minute(15, 9), 11, 1.0), (minute(21), minute(21, 9), 10, 1.0)]


def test_late_changes_equal_brute_force(spark):
    rnd = random.Random(8)
    history = list({(rnd.randrange(4), rnd.choice("ab"), 1, a := rnd.randrange(30), a + rnd.randrange(-1, 9)) for _ in range(60)})
    t = table(spark, [(i, "now", 1, 40, None) for i in range(3)], history + history[:5])
    late = [(n, rnd.randrange(3), rnd.choice("IUD"), rnd.randrange(40)) for n in range(30)]
    changes = spark.createDataFrame([(n, i, op, day(d), f"late{n}", 2) for n, i, op, d in late], "change_seq long, id long, op string, changed_at timestamp_ntz, name string, boss long")
    last = {(i, d): (n, op) for n, i, op, d in late}
    want = []
    for (i, d), (n, op) in last.items():
        edges = {x for j, x in last if j == i} | {x for h in history if h[0] == i and h[3] < h[4] for x in h[3:]} | {40}
        if op != "D":
            want.append(("added", i, f"late{n}", 2, day(d), day(min(x for x in edges if x > d))))
    for i, name, boss, a, b in history:
        inside = [x for j, x in last if j == i and a <= x < b]
        if not inside:
            want.append(("kept", i, name, boss, day(a), day(b)))
        elif min(inside) > a:
            want.append(("shortened", i, name, boss, day(a), day(min(inside))))
    assert sorted(map(tuple, apply_late(t, changes).history.collect())) == sorted(want)


def test_deleted_rows_come_back_with_their_last_version(spark):
    history = [(1, "a", 1, 0, 5), (1, "b", 1, 5, 20), (2, "c", 1, 0, 9), (3, "d", 1, 0, 20), (4, "e", 1, 3, None), (5, "f", 1, 30, 20), (5, "g", None, 1, 15)]
    got = repair.deleted_since(table(spark, [(3, "d", 1, 20, None)], history), ts_lit("2021-01-16"))
    assert sorted((r.id, r.name) for r in got.collect()) == [(1, "b"), (4, "e"), (5, "g")]


def test_a_row_in_both_tables_overlaps_itself_once(spark):
    """History comes before current, so the current row is the faulty one."""
    t = table(spark, [(1, "a", 1, 0, None), (2, "z", 1, 3, 9)], [(1, "a", 1, 0, None), (2, "b", 1, 3, 9), (2, "b", 1, 3, 9)])
    found = maintain.check_consistency(t).where("rule = 'overlap'").collect()
    assert sorted((r.source, r.id) for r in found) == [("current", 1), ("current", 2)]


def test_the_last_version_before_an_incident_is_chosen_by_all_columns(spark):
    t = table(spark, [(1, "now", 1, 20, None)], [(1, "b", 1, 0, 10), (1, "a", 9, 0, 10), (1, None, 99, 0, 10)])
    before = repair.snapshot_before(t, ts_lit("2021-01-11")).collect()
    assert [(r.name, r.boss) for r in before] == [("b", 1)]
    assert t.current.where(F.col("name") == "now").count() == 1
