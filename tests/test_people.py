from conftest import assert_same_rows

from tidemark.plans import people as pp


def test_just_before(spark, root, duck):
    rows = assert_same_rows(pp.just_before(spark, root), duck, pp.JUST_BEFORE_SQL)
    assert rows


def test_materialize_snapshot(spark, root, duck):
    assert_same_rows(pp.materialize_snapshot(spark, root), duck, pp.MATERIALIZE_SNAPSHOT_SQL)


def test_key_timeline(spark, root, duck):
    assert_same_rows(pp.key_timeline(spark, root), duck, pp.KEY_TIMELINE_SQL, ordered=True)


def test_filter_compare(spark, root, duck):
    assert_same_rows(pp.filter_compare(spark, root), duck, pp.FILTER_COMPARE_SQL)


def test_filter_in(spark, root, duck):
    assert_same_rows(pp.filter_in(spark, root), duck, pp.FILTER_IN_SQL)


def test_purge_history(spark, root, duck):
    assert_same_rows(pp.purge_history(spark, root), duck, pp.PURGE_HISTORY_SQL)


def test_find_incidents(spark, root, duck):
    rows = assert_same_rows(pp.find_incidents(spark, root), duck, pp.FIND_INCIDENTS_SQL)
    assert any(str(r[0]).startswith("2024-03-14 09:26:53.589793") for r in rows)


def test_revert_keep_history(spark, root, duck):
    assert_same_rows(pp.revert_keep_history(spark, root), duck, pp.REVERT_KEEP_HISTORY_SQL)


def test_repair_incident_keep_history(spark, root, duck):
    assert_same_rows(pp.repair_incident_keep_history(spark, root), duck, pp.REPAIR_INCIDENT_KEEP_HISTORY_SQL)


def test_repair_incident_erase_history(spark, root, duck):
    assert_same_rows(pp.repair_incident_erase_history(spark, root), duck, pp.REPAIR_INCIDENT_ERASE_HISTORY_SQL)


def test_revert_erase_history(spark, root, duck):
    assert_same_rows(pp.revert_erase_history(spark, root), duck, pp.REVERT_ERASE_HISTORY_SQL)


def test_derive_columns(spark, root, duck):
    assert_same_rows(pp.derive_columns(spark, root), duck, pp.DERIVE_COLUMNS_SQL)


def test_people_state_diff(spark, root, duck):
    rows = assert_same_rows(pp.people_state_diff(spark, root), duck, pp.PEOPLE_STATE_DIFF_SQL)
    assert ("changed" in {r[1] for r in rows}) and any(r[2] == "is_employee" for r in rows)


def test_repair_incident_keep_edits(spark, root, duck):
    rows = assert_same_rows(pp.repair_incident_keep_edits(spark, root), duck, pp.REPAIR_INCIDENT_KEEP_EDITS_SQL)
    assert {r[-2] for r in rows} >= {"", "is_employee"}


def test_people_with_editor_versions(spark, root, duck):
    assert assert_same_rows(pp.people_with_editor_versions(spark, root), duck, pp.PEOPLE_WITH_EDITOR_VERSIONS_SQL)


def test_find_incident_periods(spark, root, duck):
    assert assert_same_rows(pp.find_incident_periods(spark, root), duck, pp.FIND_INCIDENT_PERIODS_SQL)
