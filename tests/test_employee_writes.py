from datetime import datetime
from decimal import Decimal

from conftest import END, assert_same_rows

from tidemark.plans import employee_writes as ew
from tidemark.sources.tables import SCHEMAS


def test_insert_versions(spark, root, duck):
    assert_same_rows(ew.insert_versions(spark, root), duck, ew.INSERT_VERSIONS_SQL)


def test_update_versions(spark, root, duck):
    assert_same_rows(ew.update_versions(spark, root), duck, ew.UPDATE_VERSIONS_SQL)


def test_a_raise_beyond_the_largest_salary_leaves_it_unknown(spark, tmp_path):
    # Employees made up for this test.
    start, most = datetime(2020, 1, 1), Decimal("99999999.99")
    rows = [(1, "A", None, "Research", None, most, start, END), (2, "B", None, " research", None, Decimal("100.50"), start, END)]
    spark.createDataFrame(rows, SCHEMAS["employee_current"]).write.parquet(f"{tmp_path}/employee_current.parquet")
    spark.createDataFrame([], SCHEMAS["employee_history"]).write.parquet(f"{tmp_path}/employee_history.parquet")
    got = {(r.kind, r.employee_id): r.annual_salary for r in ew.update_versions(spark, str(tmp_path)).collect()}
    assert got == {("closed", 1): most, ("opened", 1): None, ("closed", 2): Decimal("100.50"), ("opened", 2): Decimal("103.52")}


def test_update_from(spark, root, duck):
    assert_same_rows(ew.update_from(spark, root), duck, ew.UPDATE_FROM_SQL)


def test_delete_versions(spark, root, duck):
    assert_same_rows(ew.delete_versions(spark, root), duck, ew.DELETE_VERSIONS_SQL)


def test_assign_identity(spark, root, duck):
    assert_same_rows(ew.assign_identity(spark, root), duck, ew.ASSIGN_IDENTITY_SQL)


def test_check_constraints(spark, root, duck):
    rows = assert_same_rows(ew.check_constraints(spark, root), duck, ew.CHECK_CONSTRAINTS_SQL)
    assert rows


def test_apply_changes(spark, root, duck):
    assert_same_rows(ew.apply_changes(spark, root), duck, ew.APPLY_CHANGES_SQL)


def test_edit_unversioned(spark, root, duck):
    assert_same_rows(ew.edit_unversioned(spark, root), duck, ew.EDIT_UNVERSIONED_SQL)


def test_new_id(spark, root):
    rows = ew.new_id_per_employee(spark, root).collect()
    keys = [r.row_key for r in rows]
    assert len(set(keys)) == len(keys) and all(len(k) == 36 and k[14] == "4" for k in keys)


def test_utc_now(spark, root):
    from datetime import datetime, timezone

    before = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = ew.utc_now_write(spark, root).collect()
    after = datetime.now(timezone.utc).replace(tzinfo=None)
    stamps = {r.closed_at for r in rows}
    assert len(stamps) == 1 and before <= stamps.pop() <= after
