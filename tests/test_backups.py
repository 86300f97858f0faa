from conftest import assert_same_rows

from tidemark.operators.recovery import validate_chain
from tidemark.plans import backups as bk


def test_snapshot_full(spark, root, duck):
    assert_same_rows(bk.snapshot_full(spark, root), duck, bk.SNAPSHOT_FULL_SQL)


def test_backup_employee_table(spark, root, duck):
    assert_same_rows(bk.backup_employee_table(spark, root), duck, bk.BACKUP_EMPLOYEE_TABLE_SQL)


def test_snapshot_diff(spark, root, duck):
    rows = assert_same_rows(bk.snapshot_diff(spark, root), duck, bk.SNAPSHOT_DIFF_SQL)
    assert {r[2] for r in rows} == {"row", "tombstone"}


def test_copy_only_backup(spark, root, duck):
    assert_same_rows(bk.copy_only_backup(spark, root), duck, bk.COPY_ONLY_BACKUP_SQL)


def test_restore_full(spark, root, duck):
    assert_same_rows(bk.restore_full(spark, root), duck, bk.RESTORE_FULL_SQL)


def test_restore_diff(spark, root, duck):
    assert_same_rows(bk.restore_diff(spark, root), duck, bk.RESTORE_DIFF_SQL)


def test_replay_changes(spark, root, duck):
    assert_same_rows(bk.replay_changes(spark, root), duck, bk.REPLAY_CHANGES_SQL)


def test_recover_committed(spark, root, duck):
    rows = assert_same_rows(bk.recover_committed(spark, root), duck, bk.RECOVER_COMMITTED_SQL)
    assert {r[2] for r in rows} == {"committed", "aborted", "in_flight"}


def test_verify_backup_pieces(spark, root, duck):
    rows = assert_same_rows(bk.verify_backup_pieces(spark, root), duck, bk.VERIFY_BACKUP_PIECES_SQL)
    assert rows


def test_plan_restore(spark, root, duck):
    assert_same_rows(bk.plan_restore(spark, root), duck, bk.PLAN_RESTORE_SQL)


def test_validate_chain(spark, root, duck):
    rows = assert_same_rows(bk.validate_chain(spark, root), duck, bk.VALIDATE_CHAIN_SQL)
    assert "gap" in {r[4] for r in rows} and "ok" in {r[4] for r in rows}


def test_restore_database(spark, root, duck):
    assert_same_rows(bk.restore_database(spark, root), duck, bk.RESTORE_DATABASE_SQL)


def test_restore_to_point_in_time(spark, root, duck):
    rows = assert_same_rows(bk.restore_to_point_in_time(spark, root), duck, bk.RESTORE_TO_POINT_IN_TIME_SQL)
    assert rows


def test_verify_restored_table(spark, root, duck):
    assert assert_same_rows(bk.verify_restored_table(spark, root), duck, bk.VERIFY_RESTORED_TABLE_SQL)


def test_restores_that_disagree(spark):
    checked = [(p, 1, "db", p // 3, True) for p in (1, 2, 3)] + [(4, 1, "db", 1, False)]
    checked = spark.createDataFrame(checked, "plan_id long, step_no int, database_name string, last_seq long, plan_ok boolean")
    state = spark.createDataFrame(
        [(1, "a", None), (1, "b", "x"), (2, "a", None), (2, "b", "y"), (3, "a", None)], "plan_id long, row_key string, payload string"
    )
    got = bk.restore_agreement(state, checked)
    assert sorted(map(tuple, got.collect())) == [(1, "db", 0, 2, False), (2, "db", 0, 2, False), (3, "db", 1, 1, True)]
    rows = sorted((r.row_key, r.payload, r.have, r.lack) for r in bk.restore_differences(state, got).collect())
    assert rows == [("b", "x", 1, 1), ("b", "y", 1, 1)]


def test_each_fault_of_a_restore_plan_is_named(spark):
    pieces = [(1, "full", 5, 5, None), (2, "diff", 5, 8, 1), (3, "diff", 5, 8, 9), (4, "log", 8, 12, None), (5, "log", 2, 5, None)]
    pieces = spark.createDataFrame(
        [(*p, "db") for p in pieces], "piece_id long, kind string, first_seq long, last_seq long, base_piece_id long, database_name string"
    )
    plans = {1: [1, 2, 4], 2: [2, 4], 3: [1, 3, 4], 4: [1, 4, 2], 5: [1, 5], 6: [1, 77, 2]}
    steps = spark.createDataFrame([(p, i, x) for p, xs in plans.items() for i, x in enumerate(xs, 1)], "plan_id long, step_no int, piece_id long")
    got = {}
    for r in sorted(validate_chain(steps, pieces).collect(), key=lambda r: (r.plan_id, r.step_no)):
        got.setdefault(r.plan_id, []).append((r.position, r.status))
    assert got == {
        1: [(None, "ok"), (5, "ok"), (8, "ok")],
        2: [(None, "not_full")],
        3: [(None, "ok"), (5, "bad_base")],
        4: [(None, "ok"), (5, "gap")],
        5: [(None, "ok"), (5, "stale")],
        6: [(None, "ok"), (5, "missing")],
    }


def test_log_chain_breaks(spark, root, duck):
    assert_same_rows(bk.log_chain_breaks(spark, root), duck, bk.LOG_CHAIN_BREAKS_SQL)


def test_check_fulls_against_logs(spark, root, duck):
    from tidemark.plans import log_audit

    assert assert_same_rows(log_audit.check_fulls_against_logs(spark, root), duck, log_audit.CHECK_FULLS_AGAINST_LOGS_SQL)


def test_a_change_counts_from_its_commit(spark):
    """Made-up logs: the earlier of two changes to a row commits last."""
    from tidemark.plans.log_audit import states_over_time
    from tidemark.sources.tables import SCHEMAS

    sets = [(1, "d", "full", False, 0, 0, None, None, None, 1), (2, "d", "log", False, 0, 9, None, None, None, 7)]
    rows = [
        (1, "k", 0, "row", None, "old"), (1, "x", 0, "row", None, None),
        (2, "k", 1, "update", 1, "one"), (2, "k", 2, "update", 2, "two"), (2, None, 4, "commit", 2, None), (2, None, 6, "commit", 1, None),
        (2, "x", 3, "delete", None, None), (2, "x", 5, "insert", 3, "never"), (2, None, 7, "commit", None, None),
    ]
    got = states_over_time(spark.createDataFrame(sets, SCHEMAS["backup_sets"]), spark.createDataFrame(rows, SCHEMAS["backup_rows"]))
    assert sorted(map(tuple, got.collect()), key=str) == [("d", "k", "old", 0, 4), ("d", "k", "two", 4, None), ("d", "x", None, 0, 7)]
