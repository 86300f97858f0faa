import math

from conftest import assert_same_rows

from tidemark.plans import maintenance as mt


def test_check_consistency(spark, root, duck):
    rows = assert_same_rows(mt.check_consistency(spark, root), duck, mt.CHECK_CONSISTENCY_SQL)
    assert {r[-1] for r in rows} >= {"history_open", "overlap"}


def test_alter_column(spark, root, duck):
    assert_same_rows(mt.alter_column(spark, root), duck, mt.ALTER_COLUMN_SQL)


def test_drop_column(spark, root, duck):
    assert_same_rows(mt.drop_column(spark, root), duck, mt.DROP_COLUMN_SQL)


def test_truncate_history(spark, root, duck):
    assert_same_rows(mt.truncate_history(spark, root), duck, mt.TRUNCATE_HISTORY_SQL)


def test_archive_history(spark, root, duck):
    assert_same_rows(mt.archive_history(spark, root), duck, mt.ARCHIVE_HISTORY_SQL)


def test_archive_history_partitions(spark, root, duck):
    assert_same_rows(mt.archive_history_partitions(spark, root), duck, mt.ARCHIVE_HISTORY_PARTITIONS_SQL)


def test_apply_retention(spark, root, duck):
    assert_same_rows(mt.apply_retention(spark, root), duck, mt.APPLY_RETENTION_SQL)


def test_retype_then_drop_salary(spark, root, duck):
    assert_same_rows(mt.retype_then_drop_salary(spark, root), duck, mt.RETYPE_THEN_DROP_SALARY_SQL)


def test_save_versioned(spark, root, duck):
    assert_same_rows(mt.save_versioned(spark, root), duck, mt.SAVE_VERSIONED_SQL)


def test_load_versioned_table(spark, root, duck):
    assert_same_rows(mt.load_versioned_table(spark, root), duck, mt.LOAD_VERSIONED_TABLE_SQL)


def test_audit_changes(spark, root, duck):
    rows = assert_same_rows(mt.audit_changes(spark, root), duck, mt.AUDIT_CHANGES_SQL)
    assert {r[2] for r in rows} == {"insert", "update", "delete"}


def test_monthly_headcount(spark, root, duck):
    assert_same_rows(mt.monthly_headcount(spark, root), duck, mt.MONTHLY_HEADCOUNT_SQL)


def test_coalesce_versions(spark, root, duck):
    assert_same_rows(mt.coalesce_versions(spark, root), duck, mt.COALESCE_VERSIONS_SQL)


def test_approx_versions_per_key(spark, root, duck):
    counts = sorted(
        r[1]
        for r in duck.sql(f"SELECT employee_id, count(*) FROM ({mt.VERSIONS_SQL}) GROUP BY 1").fetchall()
    )
    top = duck.sql(
        f"SELECT employee_id, count(*) c FROM ({mt.VERSIONS_SQL}) GROUP BY 1 ORDER BY c DESC, employee_id LIMIT 1"
    ).fetchall()[0]
    n = len(counts)
    for r in mt.approx_versions_per_key(spark, root).collect():
        lo = counts[max(0, math.floor((r.q - 0.01) * n) - 1)]
        hi = counts[min(n - 1, math.ceil((r.q + 0.01) * n))]
        assert lo <= r.versions <= hi
        assert (r.max_versions, r.hot_key) == (top[1], top[0])


def test_history_growth(spark, root, duck):
    assert_same_rows(mt.history_growth(spark, root), duck, mt.HISTORY_GROWTH_SQL)


def test_roll_history_window(spark, root, duck):
    assert assert_same_rows(mt.roll_history_window(spark, root), duck, mt.ROLL_HISTORY_WINDOW_SQL)


def test_expiry_and_archival_keep_the_files_of_whole_months(spark, root, tmp_path):
    from tidemark.model import MONTH, ts_lit
    from tidemark.sources import store
    from tidemark.sources.tables import employees

    def files(table, low, high):
        rows = table.history.where(f"{MONTH} >= '{low}' AND {MONTH} <= '{high}'")
        return {r[0] for r in rows.selectExpr("input_file_name()").distinct().collect()}

    first = store.save_versioned(employees(spark, root), f"{tmp_path}/first")
    cutoff = ts_lit("2022-05-17 08:00:00")
    kept, old = store.expire(first, cutoff, f"{tmp_path}/kept"), store.archive(first, cutoff, f"{tmp_path}/old")
    assert files(kept, "2022-06", "9999-12") == files(first, "2022-06", "9999-12") != set()
    assert files(old, "0000-00", "2022-04") == files(first, "0000-00", "2022-04") != set()
    assert not files(kept, "0000-00", "2022-04") and not files(old, "2022-06", "9999-12")
    assert kept.current.inputFiles() == first.current.inputFiles()
    assert kept.history.where("valid_to < '2022-05-17 08:00:00'").isEmpty()
    # What was handed over comes back unchanged, also after a second move and a new session's read.
    again = store.load_versioned(spark, f"{tmp_path}/kept")
    later = ts_lit("2023-01-01")
    parts = [old, store.archive(again, later, f"{tmp_path}/old-2"), store.expire(again, later, f"{tmp_path}/kept-2")]
    rows = parts[0].history_rows().unionByName(parts[1].history_rows()).unionByName(parts[2].history_rows())
    assert rows.exceptAll(first.history_rows()).isEmpty() and first.history_rows().exceptAll(rows).isEmpty()
