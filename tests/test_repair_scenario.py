"""Incident repair on a small versioned table built here (made-up people):
both keys open at t0, a mass update at X sets the flag on every live row,
then the two repairs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.model import END, Spec, Versioned, ts_lit
from tidemark.operators import repair, writes
from tidemark.operators.maintain import check_consistency

T0 = datetime(2021, 1, 1)
X = datetime(2021, 6, 15, 12, 30, 0, 250)
Y = datetime(2021, 11, 1)
SCHEMA = "person_id long, full_name string, is_employee boolean, valid_from timestamp_ntz, valid_to timestamp_ntz"
SPEC = Spec(keys=("person_id",))


def _t(dt):
    return ts_lit(dt.isoformat(sep=" "))


def _damaged(spark):
    cur = spark.createDataFrame([(9, "Nine", True, T0, END), (3017, "Other", False, T0, END)], SCHEMA)
    t = Versioned(cur, cur.limit(0), SPEC)
    return writes.update(t, {"is_employee": F.lit(True)}, None, _t(X)).table


def _rows(df):
    return sorted((r.person_id, r.is_employee, r.valid_from, r.valid_to) for r in df.collect())


def test_keep_history_repair(spark):
    fixed = repair.revert_keep_history(_damaged(spark), _t(X), _t(Y)).table
    assert _rows(fixed.current) == [(9, True, Y, END), (3017, False, Y, END)]
    assert _rows(fixed.history) == [
        (9, True, T0, X), (9, True, X, Y), (3017, False, T0, X), (3017, True, X, Y)
    ]
    assert check_consistency(fixed).count() == 0


def test_erase_history_repair_with_or_without_the_first_repair(spark):
    damaged = _damaged(spark)
    once = repair.revert_keep_history(damaged, _t(X), _t(Y)).table
    for t in (damaged, once):
        result = repair.revert_erase_history(t, _t(X))
        assert result.refused.count() == 0
        assert _rows(result.table.current) == [(9, True, T0, END), (3017, False, T0, END)]
        assert result.table.history.count() == 0


def test_erase_refuses_a_key_changed_twice_more(spark):
    t = _damaged(spark)
    hit = F.col("person_id") == 3017
    t = writes.update(t, {"full_name": F.lit("Renamed")}, hit, _t(datetime(2021, 10, 28))).table
    t = writes.update(t, {"full_name": F.lit("Again")}, hit, _t(datetime(2021, 10, 30))).table
    result = repair.revert_erase_history(t, _t(X))
    assert [r.person_id for r in result.refused.collect()] == [3017]
    # The refused key keeps its rows in both tables; the other is reopened.
    assert _rows(result.table.current) == [(9, True, T0, END), (3017, True, datetime(2021, 10, 30), END)]
    assert sorted(r.person_id for r in result.table.history.collect()) == [3017, 3017, 3017]


def test_computed_columns_are_recomputed_and_never_assigned(spark):
    from tidemark.plans.people import computed_columns

    schema = (
        "person_id long, full_name string, preferred_name string, search_name string, "
        "custom_fields string, other_languages string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    rows = [(1, " Ada Example ", "Ada", "Ada Ada Example", '{"OtherLanguages":["welsh"]}', '["welsh"]', T0, END)]
    cur = spark.createDataFrame(rows, schema)
    spec = Spec(keys=("person_id",), computed=computed_columns())
    t = Versioned(cur, cur.limit(0), spec)
    with pytest.raises(ValueError):
        writes.update(t, {"search_name": F.lit("x")}, None, _t(X))
    new = writes.update(
        t, {"preferred_name": F.lit("Addy"), "custom_fields": F.lit('{"OtherLanguages":["tamil","basque"]}')}, None, _t(X)
    ).table.current.first()
    assert new.search_name == "Addy Ada Example" and new.other_languages == '["tamil","basque"]'
