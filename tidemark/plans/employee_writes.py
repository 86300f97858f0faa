"""Write jobs on the versioned employee table, driven by the change feed.

Each job computes its result lazily, stores what the write changes under a
new folder in the shared job area (new current table, closed versions
appended to history by reference, reports), and returns the result read back
from storage, so a caller sees exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import fold, new_id, utc_now
from tidemark.model import ts_lit
from tidemark.operators import feed as feeds
from tidemark.operators import writes
from tidemark.operators.maintain import check_consistency
from tidemark.operators.sequence import Slicing
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import employees, read, table_path

PAYLOAD = ["name", "position", "department", "address", "annual_salary"]
EMPLOYEE_COLS = ["employee_id", *PAYLOAD, "valid_from", "valid_to"]
WRITE_AT = "2025-01-01 00:00:00"
END_SQL = "TIMESTAMP '9999-12-31 23:59:59.999999'"

VALID_FEED_SQL = """
SELECT DISTINCT * FROM employee_changes
WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
"""


def _store_write(spark: SparkSession, root: str, job: str, result: writes.WriteResult) -> str:
    """Store the table after a write: the new current table and the closed
    versions appended to the existing history (kept in place, by reference)."""
    path = job_dir(spark, job)
    t = result.table
    appended = t.with_tables(history=result.closed)
    sources = list(t.history_sources) or [table_path(root, "employee_history")]
    store.save_versioned(appended, path, history_sources=sources)
    return path


def _valid_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.valid_changes(read(spark, root, "employee_changes"))


def insert_versions(spark: SparkSession, root: str) -> DataFrame:
    """Open versions for the feed's inserts (first insert per key), refusing
    keys already in the current table; refused rows are reported."""
    t = employees(spark, root)
    ins = _valid_feed(spark, root).where(F.col("op") == "I")
    rows = ins.groupBy("employee_id").agg(
        F.min_by(F.struct(*PAYLOAD), F.col("change_seq")).alias("r")
    ).select("employee_id", *[F.col(f"r.{c}").alias(c) for c in PAYLOAD])
    result = writes.insert(t, rows, ts_lit(WRITE_AT))
    path = _store_write(spark, root, "insert_versions", result)
    store.write(result.refused, f"{path}/_refused")
    return store.load_versioned(spark, path).current.join(
        result.opened.select("employee_id"), "employee_id", "left_semi"
    ).where(F.col("valid_from") == ts_lit(WRITE_AT))


INSERT_VERSIONS_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_seq) AS rn
    FROM f WHERE op = 'I') WHERE rn = 1)
SELECT employee_id, name, position, department, address, annual_salary,
       TIMESTAMP '{WRITE_AT}' AS valid_from, {END_SQL} AS valid_to
FROM firsts WHERE employee_id NOT IN (SELECT employee_id FROM employee_current)
"""


def update_versions(spark: SparkSession, root: str) -> DataFrame:
    """A 3% raise for every Research employee as a versioned update: the old
    versions close into history and replacements open. A raised salary that the
    column can't hold becomes null; the closed version keeps the old one."""
    t = employees(spark, root)
    raised = F.round(F.col("annual_salary") * F.lit(1.03).cast("decimal(3,2)"), 2).try_cast("decimal(10,2)")
    result = writes.update(t, {"annual_salary": raised}, fold("department") == "research", ts_lit(WRITE_AT))
    path = _store_write(spark, root, "update_versions", result)
    stored = store.load_versioned(spark, path)
    opened = stored.current.where(F.col("valid_from") == ts_lit(WRITE_AT))
    closed = spark.read.schema(t.current.schema).parquet(f"{path}/history").drop(store.MONTH)
    return closed.select(F.lit("closed").alias("kind"), *EMPLOYEE_COLS).unionByName(
        opened.select(F.lit("opened").alias("kind"), *EMPLOYEE_COLS)
    )


UPDATE_VERSIONS_SQL = f"""
SELECT 'closed' AS kind, employee_id, name, position, department, address, annual_salary,
       valid_from, TIMESTAMP '{WRITE_AT}' AS valid_to
FROM employee_current WHERE lower(trim(department)) = 'research'
UNION ALL
SELECT 'opened', employee_id, name, position, department, address,
       TRY_CAST(round(annual_salary * 1.03, 2) AS DECIMAL(10,2)),
       TIMESTAMP '{WRITE_AT}', {END_SQL}
FROM employee_current WHERE lower(trim(department)) = 'research'
"""


def update_from(spark: SparkSession, root: str) -> DataFrame:
    """Joined update: each current employee with a feed update takes the
    after-image of its latest update as a new version."""
    t = employees(spark, root)
    source = (
        _valid_feed(spark, root)
        .where(F.col("op") == "U")
        .groupBy("employee_id")
        .agg(F.max_by(F.struct(*PAYLOAD), F.col("change_seq")).alias("r"))
        .select("employee_id", *[F.col(f"r.{c}").alias(c) for c in PAYLOAD])
    )
    result = writes.update_from(t, source, PAYLOAD, ts_lit(WRITE_AT))
    path = _store_write(spark, root, "update_from", result)
    return store.load_versioned(spark, path).current.where(F.col("valid_from") == ts_lit(WRITE_AT)).join(
        source.select("employee_id"), "employee_id", "left_semi"
    )


UPDATE_FROM_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_seq DESC) AS rn
    FROM f WHERE op = 'U') WHERE rn = 1)
SELECT s.employee_id, s.name, s.position, s.department, s.address, s.annual_salary,
       TIMESTAMP '{WRITE_AT}' AS valid_from, {END_SQL} AS valid_to
FROM employee_current e JOIN src s ON e.employee_id = s.employee_id
"""


def delete_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versioned delete of the Legal employees: they leave the current table
    and their versions close into history."""
    t = employees(spark, root)
    result = writes.delete(t, fold("department") == "legal", ts_lit(WRITE_AT))
    path = _store_write(spark, root, "delete_versions", result)
    return spark.read.schema(t.current.schema).parquet(f"{path}/history").select(*EMPLOYEE_COLS)


DELETE_VERSIONS_SQL = f"""
SELECT employee_id, name, position, department, address, annual_salary, valid_from,
       TIMESTAMP '{WRITE_AT}' AS valid_to
FROM employee_current WHERE lower(trim(department)) = 'legal'
"""


def assign_identity(spark: SparkSession, root: str) -> DataFrame:
    """Generated keys for inserted employees: consecutive numbers after the
    table's high-water mark in (changed_at, change_seq) order; the new mark
    is stored so keys are never reused."""
    t = employees(spark, root)
    mark = t.current.select("employee_id").unionByName(t.history.select("employee_id")).agg(
        F.max("employee_id")
    ).first()[0] or 0
    ins = _valid_feed(spark, root).where(F.col("op") == "I").select("change_seq", "changed_at")
    ids = writes.assign_identity(ins, ["changed_at", "change_seq"], mark, "new_id").select("change_seq", "new_id")
    path = job_dir(spark, "assign_identity")
    store.write(ids, f"{path}/ids")
    stored = spark.read.parquet(f"{path}/ids")
    high = stored.agg(F.max("new_id")).first()[0]
    store.write_json_line(spark, f"{path}/_high_water_mark", {"employee_id": high if high is not None else mark})
    return stored


ASSIGN_IDENTITY_SQL = f"""
WITH f AS ({VALID_FEED_SQL}),
m AS (SELECT max(employee_id) AS m FROM (
  SELECT employee_id FROM employee_current UNION ALL SELECT employee_id FROM employee_history))
SELECT change_seq, m.m + row_number() OVER (ORDER BY changed_at, change_seq) AS new_id
FROM f, m WHERE op = 'I'
"""


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key, null and length violations of the employee schema in the
    current table."""
    cur = read(spark, root, "employee_current")
    return writes.check_constraints(
        cur,
        ["employee_id"],
        ["name", "position", "department", "address", "annual_salary", "valid_from", "valid_to"],
        {"name": 100, "position": 100, "department": 100, "address": 1024},
    )


CHECK_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT employee_id, 'not_null' AS rule, 'name' AS column_name FROM employee_current WHERE name IS NULL
  UNION ALL SELECT employee_id, 'not_null', 'position' FROM employee_current WHERE position IS NULL
  UNION ALL SELECT employee_id, 'not_null', 'department' FROM employee_current WHERE department IS NULL
  UNION ALL SELECT employee_id, 'not_null', 'address' FROM employee_current WHERE address IS NULL
  UNION ALL SELECT employee_id, 'not_null', 'annual_salary' FROM employee_current WHERE annual_salary IS NULL
  UNION ALL SELECT employee_id, 'not_null', 'valid_from' FROM employee_current WHERE valid_from IS NULL
  UNION ALL SELECT employee_id, 'not_null', 'valid_to' FROM employee_current WHERE valid_to IS NULL
  UNION ALL SELECT employee_id, 'too_long', 'name' FROM employee_current WHERE length(name) > 100
  UNION ALL SELECT employee_id, 'too_long', 'position' FROM employee_current WHERE length(position) > 100
  UNION ALL SELECT employee_id, 'too_long', 'department' FROM employee_current WHERE length(department) > 100
  UNION ALL SELECT employee_id, 'too_long', 'address' FROM employee_current WHERE length(address) > 1024
  UNION ALL SELECT employee_id, 'duplicate_key', 'employee_id' FROM employee_current
            GROUP BY employee_id HAVING count(*) > 1
)
"""


def _applicable_feed(spark: SparkSession, root: str) -> DataFrame:
    t = employees(spark, root)
    valid = _valid_feed(spark, root)
    ok = feeds.committed(valid, read(spark, root, "change_commits"))
    return feeds.not_late(ok, t.current)


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Many timed inserts, updates and deletes applied in one pass: the
    touched keys' pre-feed current rows with their new end, and every version
    the feed opened."""
    t = employees(spark, root)
    changes = _applicable_feed(spark, root)
    # Hot keys are looked for in the raw feed, not after deduplication and joins.
    slicing = Slicing.from_session(changes).sampling(read(spark, root, "employee_changes"))
    result = writes.apply_changes(t, changes, "changed_at", "change_seq", "op", slicing=slicing)
    return result.replaced.unionByName(result.opened)


APPLICABLE_FEED_SQL = f"""
SELECT c.* FROM ({VALID_FEED_SQL}) c
JOIN change_commits k ON c.txn_id = k.txn_id AND k.status = 'committed'
LEFT JOIN employee_current e ON c.employee_id = e.employee_id
WHERE e.valid_from IS NULL OR c.changed_at >= e.valid_from
"""

APPLY_CHANGES_SQL = f"""
WITH a AS ({APPLICABLE_FEED_SQL}),
s AS (SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at, change_seq) AS nxt
      FROM a),
firsts AS (SELECT employee_id, min(changed_at) AS t FROM a GROUP BY employee_id)
SELECT e.employee_id, e.name, e.position, e.department, e.address, e.annual_salary,
       e.valid_from, f.t AS valid_to
FROM employee_current e JOIN firsts f ON e.employee_id = f.employee_id
UNION ALL
SELECT employee_id, name, position, department, address, annual_salary, changed_at,
       coalesce(nxt, {END_SQL})
FROM s WHERE op <> 'D'
"""


def edit_unversioned(spark: SparkSession, root: str) -> DataFrame:
    """Trim blanks around names and departments in the current table in
    place, without versions; history is reattached after a consistency
    check whose findings are stored with the table."""
    t = employees(spark, root)
    fixed = writes.edit_unversioned(
        t, lambda cur: cur.withColumns({"name": F.trim("name"), "department": F.trim("department")})
    )
    path = job_dir(spark, "edit_unversioned")
    store.write(check_consistency(fixed), f"{path}/_consistency")
    stored = store.save_versioned(
        fixed.with_tables(history=t.history_rows().limit(0)),
        f"{path}/table",
        history_sources=list(t.history_sources) or [table_path(root, "employee_history")],
    )
    return stored.current


EDIT_UNVERSIONED_SQL = """
SELECT employee_id, trim(name) AS name, position, trim(department) AS department, address,
       annual_salary, valid_from, valid_to
FROM employee_current
"""


def new_id_per_employee(spark: SparkSession, root: str) -> DataFrame:
    """A fresh random identifier for every current employee, stored once so
    that rereads see the same values."""
    ids = read(spark, root, "employee_current").select("employee_id", new_id().alias("row_key"))
    return store.materialize(ids, job_dir(spark, "new_id"))


def utc_now_write(spark: SparkSession, root: str) -> DataFrame:
    """Close the current Research employees at the current UTC time, one
    value for the whole write."""
    now = utc_now()
    cur = read(spark, root, "employee_current")
    return cur.where(fold("department") == "research").select("employee_id", now.alias("closed_at"))
