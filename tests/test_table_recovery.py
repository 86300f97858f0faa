"""Restoring, rewinding, refilling and attaching whole tables."""

from datetime import datetime

import pytest
from conftest import assert_same_rows, shuffles_of

from tidemark.model import END, Versioned, ts_lit
from tidemark.operators import feed as feeds
from tidemark.operators import maintain
from tidemark.plans import backups, employee_backups, people, table_recovery
from tidemark.sources import store
from tidemark.sources.tables import EMPLOYEE, EMPLOYEE_SPEC, PEOPLE


@pytest.mark.parametrize(
    "job, sql",
    [
        (table_recovery.reattach_archived_history, table_recovery.REATTACH_ARCHIVED_HISTORY_SQL),
        (table_recovery.rewind_employee_table, table_recovery.REWIND_EMPLOYEE_TABLE_SQL),
        (table_recovery.reload_with_new_keys, table_recovery.RELOAD_WITH_NEW_KEYS_SQL),
        (employee_backups.backup_and_restore_employees, employee_backups.BACKUP_AND_RESTORE_EMPLOYEES_SQL),
        (employee_backups.backup_employee_diff, employee_backups.BACKUP_EMPLOYEE_DIFF_SQL),
        (employee_backups.diff_by_checksum, employee_backups.DIFF_BY_CHECKSUM_SQL),
        (backups.history_from_full_backups, backups.HISTORY_FROM_FULL_BACKUPS_SQL),
        (people.edits_with_editor, people.EDITS_WITH_EDITOR_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_its_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def _version(key, start, end, name="A"):
    """An employee version made up for these tests; days of March 2021."""
    day = lambda d: datetime(2021, 3, d) if isinstance(d, int) else d
    return (key, name, None, "Labs", None, None, day(start), day(end))


def _table(spark, current, history):
    return Versioned(spark.createDataFrame(current, EMPLOYEE), spark.createDataFrame(history, EMPLOYEE), EMPLOYEE_SPEC)


def test_rewound_table_keeps_its_history_when_retention_runs(spark, tmp_path):
    table = _table(spark, [_version(1, 9, END), _version(2, 20, END)], [_version(1, 2, 9, "B"), _version(1, 2, 8, "C")])
    rewound = store.save_versioned(maintain.rewind(table, ts_lit("2021-03-05")), str(tmp_path / "table"))
    assert [(r.employee_id, r.name, r.valid_to) for r in rewound.current.collect()] == [(1, "B", END)]
    kept = maintain.apply_retention(rewound, ts_lit("2030-01-01")).history_rows().collect()
    assert [(r.name, r.valid_to) for r in kept] == [("C", datetime(2021, 3, 5))]


def test_history_is_attached_only_to_tables_without_faults(spark, tmp_path):
    good, overlap = [_version(1, 2, 9), _version(1, 2, 9)], [_version(1, 2, 12)]
    for name, history in (("good", good), ("bad", overlap)):
        table = _table(spark, [_version(1, 9, END)], history)
        table.current.write.parquet(f"{tmp_path}/{name}/employee_current.parquet")
        table.history.write.parquet(f"{tmp_path}/{name}/employee_history.parquet")
        for side in ("people_current", "people_history"):
            spark.createDataFrame([], PEOPLE).write.parquet(f"{tmp_path}/{name}/{side}.parquet")
        report = {r.table_name: tuple(r)[1:] for r in table_recovery.attach_history(spark, f"{tmp_path}/{name}").collect()}
        assert report["people_current"] == (0, True, 0)
        assert report["employee_current"] == ((0, True, 3) if name == "good" else (1, False, 0))


def test_a_faulty_restore_is_noticed(spark, root, monkeypatch):
    whole = employee_backups.states
    monkeypatch.setattr(employee_backups, "states", lambda s, path, pieces: whole(s, path, pieces[:-1]))
    with pytest.raises(ValueError, match="differs from the lost one"):
        employee_backups.backup_and_restore_employees(spark, root)


def test_states_of_keys_take_one_shuffle_of_the_logs(spark, tmp_path):
    start = _table(spark, [_version(1, 2, END), _version(2, 2, END)], []).current
    full = employee_backups.take(feeds.starting_states(start), str(tmp_path), "full", 0)
    # Changes made up for this test; the second one is in the log twice.
    changes = [(n, 1, 1, "U", datetime(2021, 3, 9 + n), None, name, None, "Labs", None, None, "committed") for n, name in ((1, "B"), (2, "C"), (2, "C"))]
    log = employee_backups.take(spark.createDataFrame(changes, employee_backups.LOGGED), str(tmp_path), "log", 2)
    known = employee_backups.states(spark, str(tmp_path), [full, log])
    assert sorted((r.employee_id, r.name, r._seq) for r in known.collect()) == [(1, "C", 2), (2, "A", None)]
    assert shuffles_of(known) == 1
