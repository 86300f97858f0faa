"""Jobs on tables that leave them little or nothing to do."""

import duckdb
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from tidemark.plans import backups, change_feed, employee_writes, feeds_as_tables, maintenance


@pytest.fixture(scope="module")
def sparse(spark, root, tmp_path_factory):
    """The test tables without changes, without Research and Legal employees,
    with some departments unknown, and with one order per customer."""
    path = tmp_path_factory.mktemp("sparse")
    def source(name):
        return spark.read.parquet(f"{root}/{name}.parquet")

    department = F.when(F.col("employee_id") % 5 > 0, F.col("department"))
    for name in ("employee_current", "employee_history"):
        rows = source(name).where("lower(trim(department)) NOT IN ('research', 'legal')")
        rows.withColumn("department", department).write.parquet(f"{path}/{name}.parquet")
    source("employee_changes").limit(0).write.parquet(f"{path}/employee_changes.parquet")
    source("orders").dropDuplicates(["o_custkey"]).write.parquet(f"{path}/orders.parquet")
    con = duckdb.connect()
    for name in ("employee_current", "employee_history", "employee_changes", "orders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet/*.parquet')")
    return str(path), con


def test_writes_without_matching_rows_return_nothing(spark, sparse):
    assert employee_writes.update_versions(spark, sparse[0]).count() == 0
    assert employee_writes.delete_versions(spark, sparse[0]).count() == 0


def test_an_empty_feed_gives_no_segments(spark, sparse):
    assert change_feed.capture_changes(spark, sparse[0]).count() == 0
    assert [r.kind for r in backups.backup_employee_table(spark, sparse[0]).collect()] == ["full"]


def test_headcount_keeps_unknown_departments(spark, sparse):
    found = maintenance.monthly_headcount(spark, sparse[0])
    assert found.where("department IS NULL").count() > 0
    assert_same_rows(found, sparse[1], maintenance.MONTHLY_HEADCOUNT_SQL)


def test_retention_counts_kinds_without_versions(spark, sparse):
    found = feeds_as_tables.orders_history_retention(spark, sparse[0])
    assert {r.kind: r.versions > 0 for r in found.collect()} == {"current": True, "kept": False, "expired": False}
    assert_same_rows(found, sparse[1], feeds_as_tables.ORDERS_HISTORY_RETENTION_SQL)
