from conftest import assert_same_rows

from tidemark.plans import employee_reads as er
from tidemark.plans import feeds_as_tables as ft


def test_event_state_as_of(spark, root, duck):
    rows = assert_same_rows(ft.event_state_as_of(spark, root), duck, ft.EVENT_STATE_AS_OF_SQL)
    assert rows


def test_as_of(spark, root, duck):
    assert_same_rows(er.as_of(spark, root), duck, er.AS_OF_SQL)


def test_top_n(spark, root, duck):
    rows = [tuple(r) for r in er.top_n(spark, root).collect()]
    table = {tuple(r) for r in duck.sql("SELECT * FROM employee_current").fetchall()}
    assert len(rows) == min(10, len(table)) and len(set(rows)) == len(rows) and set(rows) <= table
