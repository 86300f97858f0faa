"""Changing the schema of a stored table without writing its rows again."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from conftest import END, assert_same_rows

from tidemark.model import Spec, Versioned, ts_lit
from tidemark.plans import maintenance as mt
from tidemark.sources import store

SCHEMA = "k long, grade string, pay decimal(8,2), note string, valid_from timestamp_ntz, valid_to timestamp_ntz"
A, B, C = (datetime(2024, m, 1) for m in (1, 2, 3))


def _table(spark, grade="7"):
    current = spark.createDataFrame([(1, grade, Decimal("5.50"), "x", B, END), (2, None, None, None, A, END)], SCHEMA)
    history = spark.createDataFrame([(1, "12", Decimal("4.00"), None, A, B)], SCHEMA)
    path = tempfile.mkdtemp(prefix="schema-")
    return store.save_versioned(Versioned(current, history, Spec(("k",))), f"{path}/first"), path


def test_files_stay_and_are_read_in_the_new_schema(spark):
    t, path = _table(spark)
    once = store.change_schema(t, f"{path}/second", {"grade": "int"}, ("note",))
    twice = store.change_schema(once, f"{path}/third", {"grade": "long", "pay": "decimal(12,4)"})
    assert not {"current", "history"} & {*os.listdir(f"{path}/second"), *os.listdir(f"{path}/third")}
    assert [f.dataType.simpleString() for f in twice.current.schema][1:3] == ["bigint", "decimal(12,4)"]
    rows = [(1, 7, Decimal("5.5"), B, END), (1, 12, Decimal(4), A, B), (2, None, None, A, END)]
    assert sorted(map(tuple, twice.stacked().collect()), key=lambda r: (r[0], -r[3].month)) == rows
    # A table written on from here mixes folders of both schemas.
    closed = spark.createDataFrame([(3, 1, Decimal(1), A, C)], twice.current.schema)
    more = store.save_versioned(twice.with_tables(history=closed), f"{path}/fourth", history_sources=twice.history_sources)
    assert sorted(r.grade for r in more.history.collect()) == [1, 12]
    left = store.expire(more, ts_lit("2024-02-15"), f"{path}/fifth")
    assert [tuple(r) for r in left.history_rows().collect()] == [(3, 1, Decimal(1), A, C)] and left.current.count() == 2


@pytest.mark.parametrize("grade", ["seven", "007", "99999999999"])
def test_values_that_do_not_fit_are_listed_and_refused(spark, grade):
    t, path = _table(spark, grade)
    with pytest.raises(ValueError, match="misfits"):
        store.change_schema(t, f"{path}/second", {"grade": "int", "pay": "decimal(6,2)"})
    assert [(r.source, r.k, r.column, r.value) for r in spark.read.parquet(f"{path}/second/misfits").collect()] == [("current", 1, "grade", grade)]
    with pytest.raises(FileNotFoundError):
        store.load_versioned(spark, f"{path}/second")


def test_keys_and_periods_cannot_change(spark):
    t, path = _table(spark)
    for column in ("k", "valid_to", "missing"):
        with pytest.raises(ValueError, match=column):
            store.change_schema(t, f"{path}/second", drop=(column,))


def test_change_stored_schema(spark, root, duck):
    assert_same_rows(mt.change_stored_schema(spark, root), duck, mt.CHANGE_STORED_SCHEMA_SQL)
