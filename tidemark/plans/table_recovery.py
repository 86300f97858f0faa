"""Jobs that attach, rewind and refill versioned tables as a whole."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import month_text
from tidemark.model import MONTH, ts_lit
from tidemark.operators import feed as feeds
from tidemark.operators import maintain, writes
from tidemark.plans.maintenance import ARCHIVE_CUTOFF, END_SQL, ORDER_SQL
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import employees, people, read

REWIND_TO = "2023-12-31 00:00:00"
REACH_BACK_TO = "2022-01-01 00:00:00"
SECOND_LOAD_FROM = "2024-08-01 00:00:00"
LOADED_AT = "2025-01-01 00:00:00"


def attach_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the employee and people tables with their history, each only if the
    consistency check finds no fault in it. The faults of a refused table are
    written to the job's folder, as ``<table>/faults``."""
    path = job_dir(spark, "attach_history")
    report = []
    for name, table in (("employee_current", employees(spark, root)), ("people_current", people(spark, root))):
        faults = store.materialize(maintain.check_consistency(table), f"{path}/{name}/faults").count()
        versions = 0
        if not faults:
            versions = store.save_versioned(table, f"{path}/{name}/table").stacked().count()
        report.append((name, faults, not faults, versions))
    return spark.createDataFrame(report, "table_name string, faults long, attached boolean, versions long")


def reattach_archived_history(spark: SparkSession, root: str) -> DataFrame:
    """Bring archived employee history of the year before the archive's cutoff
    back into the live history, with closed rows left in the current table.

    The table, the smaller archive and the faults of the attached rows are
    written. Returns the live history and where each row came from."""
    path = job_dir(spark, "reattach_archived_history")
    table = employees(spark, root)
    archive, live = maintain.archive_split(table.history, ts_lit(ARCHIVE_CUTOFF))
    table, attached, rest = maintain.reattach(table.with_tables(history=live), archive, ts_lit(REACH_BACK_TO))
    store.write(rest.withColumn(MONTH, month_text("valid_to")), f"{path}/archive", [MONTH])
    stored = store.save_versioned(table, f"{path}/table")
    faults = maintain.check_consistency(stored).where("source = 'history'")
    store.write(faults.join(attached, ["employee_id", "valid_from", "valid_to"], "left_semi"), f"{path}/faults")
    return live.select(F.lit("history").alias("source"), "*").unionByName(attached)


REATTACH_ARCHIVED_HISTORY_SQL = f"""
SELECT CASE WHEN valid_to < TIMESTAMP '{ARCHIVE_CUTOFF}' THEN 'archive' ELSE 'history' END AS source, *
FROM employee_history WHERE valid_to >= TIMESTAMP '{REACH_BACK_TO}'
UNION ALL SELECT 'current', * FROM employee_current WHERE valid_to <> {END_SQL}
"""


def rewind_employee_table(spark: SparkSession, root: str) -> DataFrame:
    """The employee table, current rows and history, put back to an instant and
    stored with its retention switched off."""
    table = maintain.rewind(employees(spark, root), ts_lit(REWIND_TO))
    return store.save_versioned(table, job_dir(spark, "rewind_employee_table")).stacked("source")


REWIND_EMPLOYEE_TABLE_SQL = f"""
WITH v AS (SELECT * FROM employee_current UNION SELECT * FROM employee_history),
live AS (
  SELECT *, lead(true) OVER (PARTITION BY employee_id ORDER BY {ORDER_SQL}) IS NULL AS is_last
  FROM v WHERE valid_from <= TIMESTAMP '{REWIND_TO}' AND valid_to > TIMESTAMP '{REWIND_TO}')
SELECT 'history' AS source, * FROM v WHERE valid_from <= TIMESTAMP '{REWIND_TO}' AND valid_to <= TIMESTAMP '{REWIND_TO}'
UNION ALL
SELECT CASE WHEN is_last THEN 'current' ELSE 'history' END, * EXCLUDE (is_last)
  REPLACE (CASE WHEN is_last THEN {END_SQL} ELSE TIMESTAMP '{REWIND_TO}' END AS valid_to) FROM live
"""


def _next_keys(spark: SparkSession, path: str, n: int) -> int:
    """Reserve ``n`` keys: returns the highest key given before. The new highest
    is written before any row has its key, so a stopped load wastes keys but
    never gives one twice."""
    marks = [json.loads(line)["highest_key"] for line in store.text_lines(spark, f"{path}/keys/*")]
    store.write_json_line(spark, f"{path}/keys/{len(marks)}", {"highest_key": max(marks) + n})
    return max(marks)


def reload_with_new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Empty the employee table and load the feed's new hires, twice, with
    generated keys that do not return after the table was emptied."""
    path = job_dir(spark, "reload_with_new_keys")
    table = employees(spark, root)
    highest = table.stacked().agg(F.coalesce(F.max("employee_id"), F.lit(0))).first()[0]
    store.write_json_line(spark, f"{path}/keys/first", {"highest_key": highest})
    hires = feeds.dedupe(read(spark, root, "employee_changes").where("op = 'I'")).drop("employee_id")
    second = F.col("changed_at") >= ts_lit(SECOND_LOAD_FROM)
    for number, load in enumerate((hires.where(~second), hires.where(second)), 1):
        empty = maintain.truncate_history(table.with_tables(current=table.current.limit(0)))
        before = _next_keys(spark, path, load.count())
        keyed = writes.assign_identity(load, ["changed_at", "change_seq"], before, "employee_id")
        keyed = store.materialize(keyed, f"{path}/load-{number}/hires")
        columns = ["employee_id", *table.spec.payload(table.current)]
        result = writes.insert(empty, keyed.select(columns), ts_lit(LOADED_AT))
        table = store.save_versioned(result.table, f"{path}/load-{number}/table")
    loaded = table.current.join(keyed.select("employee_id", "change_seq"), "employee_id")
    return loaded.select("change_seq", *table.current.columns)


RELOAD_WITH_NEW_KEYS_SQL = f"""
WITH hires AS (SELECT DISTINCT ON (change_seq) * FROM employee_changes WHERE op = 'I'),
keyed AS (SELECT *, row_number() OVER (ORDER BY changed_at, change_seq) AS n FROM hires),
m AS (SELECT max(employee_id) AS top FROM (SELECT employee_id FROM employee_current UNION ALL SELECT employee_id FROM employee_history))
SELECT change_seq, top + n AS employee_id, name, position, department, address, annual_salary,
       TIMESTAMP '{LOADED_AT}' AS valid_from, {END_SQL} AS valid_to
FROM keyed, m WHERE changed_at >= TIMESTAMP '{SECOND_LOAD_FROM}'
"""
