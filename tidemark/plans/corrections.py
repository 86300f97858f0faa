"""Jobs that correct the employee table's past: late changes and wrong deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import month_text
from tidemark.model import MONTH, end_col, ts_lit
from tidemark.operators import feed as feeds
from tidemark.operators import repair
from tidemark.operators.late import apply_late
from tidemark.plans.change_feed import VALID_FEED_SQL
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import employees, read, table_path

DELETED_SINCE = "2024-01-01 00:00:00"
RESTORED_AT = "2024-07-01 00:00:00"
END_SQL = "TIMESTAMP '9999-12-31 23:59:59.999999'"


def restore_deleted_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employees deleted by mistake since an instant, back in the current table
    with their last known values. History keeps its rows, so the time without
    them stays a gap. Returns the restored rows and when each was deleted."""
    t = employees(spark, root)
    path = job_dir(spark, "restore_deleted_employees")
    gone = store.materialize(repair.deleted_since(t, ts_lit(DELETED_SINCE)), f"{path}/_deleted")
    back = gone.withColumns({"deleted_at": F.col("valid_to"), "valid_from": ts_lit(RESTORED_AT), "valid_to": end_col()})
    table = t.with_tables(current=t.current.unionByName(back.drop("deleted_at")), history=t.history.limit(0))
    store.save_versioned(table, f"{path}/table", history_sources=[table_path(root, "employee_history")])
    return back


RESTORE_DELETED_EMPLOYEES_SQL = f"""
SELECT * REPLACE (TIMESTAMP '{RESTORED_AT}' AS valid_from, {END_SQL} AS valid_to), valid_to AS deleted_at
FROM (SELECT * FROM employee_history WHERE valid_from <= valid_to
      AND employee_id NOT IN (SELECT employee_id FROM employee_current)
      QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY valid_to DESC, valid_from DESC,
        name DESC NULLS LAST, position DESC NULLS LAST, department DESC NULLS LAST, address DESC NULLS LAST,
        annual_salary DESC NULLS LAST) = 1)
WHERE valid_to >= TIMESTAMP '{DELETED_SINCE}'
"""


def apply_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Work the feed's late changes into employee history at the time they
    happened. Writes the new history, what stays in quarantine, and the late
    changes of undecided transactions for the next run."""
    t = employees(spark, root)
    path = job_dir(spark, "apply_late_changes")
    commits = read(spark, root, "change_commits").select("txn_id", "status")
    rejected = feeds.classify(read(spark, root, "employee_changes"), t.current, commits)
    rejected = rejected.where(F.col("reason").isin(feeds.INVALID_KEY, feeds.INVALID_OP, feeds.LATE)).join(commits, "txn_id", "left")
    rejected = store.materialize(rejected, f"{path}/_rejected")
    is_late = F.col("reason") == feeds.LATE
    store.write(rejected.where(~is_late).drop("status"), f"{path}/quarantine")
    store.write(rejected.where(is_late & F.col("status").isNull()).drop("reason", "status"), f"{path}/pending")
    result = apply_late(t, rejected.where(is_late & (F.col("status") == "committed")))
    store.write(result.history.withColumn(MONTH, month_text("valid_to")), f"{path}/history", [MONTH])
    stored = spark.read.schema(result.history.schema).parquet(f"{path}/history")
    return stored.select(*result.history.columns)


APPLY_LATE_CHANGES_SQL = f"""
WITH late AS (
  SELECT c.* FROM ({VALID_FEED_SQL}) c JOIN change_commits k ON k.txn_id = c.txn_id AND k.status = 'committed'
  JOIN employee_current e ON e.employee_id = c.employee_id AND c.changed_at < e.valid_from
  QUALIFY row_number() OVER (PARTITION BY c.employee_id, c.changed_at ORDER BY c.change_seq DESC) = 1),
h AS (SELECT DISTINCT * FROM employee_history),
b AS (SELECT employee_id, changed_at AS t FROM late UNION SELECT employee_id, valid_from FROM employee_current
      UNION SELECT employee_id, valid_from FROM h WHERE valid_from < valid_to
      UNION SELECT employee_id, valid_to FROM h WHERE valid_from < valid_to),
f AS (SELECT h.*, (SELECT min(changed_at) FROM late l WHERE l.employee_id = h.employee_id
                   AND h.valid_from <= l.changed_at AND l.changed_at < h.valid_to) AS first FROM h)
SELECT 'added' AS kind, employee_id, name, position, department, address, annual_salary, changed_at AS valid_from,
       (SELECT min(t) FROM b WHERE b.employee_id = late.employee_id AND t > changed_at) AS valid_to
FROM late WHERE op <> 'D'
UNION ALL
SELECT CASE WHEN first IS NULL THEN 'kept' ELSE 'shortened' END, employee_id, name, position, department, address,
       annual_salary, valid_from, coalesce(first, valid_to)
FROM f WHERE first IS NULL OR first > valid_from
"""
