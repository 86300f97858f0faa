"""Read jobs over the versioned employee table: plain scans, time travel and
the relational shapes (projection, filters, sort, limit, bag union).

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
tables, and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their own names; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import travel
from tidemark.session import job_dir
from tidemark.sources import snapshots, store
from tidemark.sources.sql_functions import register
from tidemark.sources.tables import employees, read

EMPLOYEE_COLS = [
    "employee_id", "name", "position", "department", "address", "annual_salary",
    "valid_from", "valid_to",
]

# The instant and range used by the travel jobs below.
AS_OF_INSTANT = "2023-06-30 12:00:00"
FAR_BACK = "2020-03-15 12:00:00"
RANGE_START = "2022-01-01 00:00:00"
RANGE_END = "2022-07-01 00:00:00"

VERSIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM employee_current UNION ALL SELECT * FROM employee_history
) WHERE valid_from < valid_to
"""


def scan_current(spark: SparkSession, root: str) -> DataFrame:
    """Live employee versions with the declared schema, values untouched."""
    return read(spark, root, "employee_current")


SCAN_CURRENT_SQL = "SELECT * FROM employee_current"


def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """Closed employee versions as stored, repeats and faulty periods included."""
    return read(spark, root, "employee_history")


SCAN_HISTORY_SQL = "SELECT * FROM employee_history"


def all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every employee version, live and closed, once."""
    return travel.all_versions(employees(spark, root))


ALL_VERSIONS_SQL = VERSIONS_SQL


def as_of(spark: SparkSession, root: str) -> DataFrame:
    """The employee table at one instant."""
    return travel.as_of(employees(spark, root), AS_OF_INSTANT)


AS_OF_SQL = f"""
SELECT * FROM ({VERSIONS_SQL}) v
WHERE valid_from <= TIMESTAMP '{AS_OF_INSTANT}' AND valid_to > TIMESTAMP '{AS_OF_INSTANT}'
"""


def as_of_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The employee table years back, read from the nearest stored snapshot instead
    of the whole history since. Stores the table and its ladder of snapshots first."""
    path = job_dir(spark, "as_of_from_snapshots")
    table = store.save_versioned(employees(spark, root), f"{path}/table")
    snapshots.store_ladder(table, f"{path}/ladder")
    return snapshots.as_of(table, f"{path}/ladder", FAR_BACK)


AS_OF_FROM_SNAPSHOTS_SQL = AS_OF_SQL.replace(AS_OF_INSTANT, FAR_BACK)


def between(spark: SparkSession, root: str) -> DataFrame:
    """Versions live in a range, including those starting at its end."""
    return travel.between(employees(spark, root), RANGE_START, RANGE_END)


BETWEEN_SQL = f"""
SELECT * FROM ({VERSIONS_SQL}) v
WHERE valid_from <= TIMESTAMP '{RANGE_END}' AND valid_to > TIMESTAMP '{RANGE_START}'
"""


def from_to(spark: SparkSession, root: str) -> DataFrame:
    """Versions live in a range, excluding those starting at its end."""
    return travel.from_to(employees(spark, root), RANGE_START, RANGE_END)


FROM_TO_SQL = f"""
SELECT * FROM ({VERSIONS_SQL}) v
WHERE valid_from < TIMESTAMP '{RANGE_END}' AND valid_to > TIMESTAMP '{RANGE_START}'
"""


def contained_in(spark: SparkSession, root: str) -> DataFrame:
    """Versions that opened and closed inside a range."""
    return travel.contained_in(employees(spark, root), RANGE_START, RANGE_END)


CONTAINED_IN_SQL = f"""
SELECT * FROM ({VERSIONS_SQL}) v
WHERE valid_from >= TIMESTAMP '{RANGE_START}' AND valid_to <= TIMESTAMP '{RANGE_END}'
"""


def hidden_period(spark: SparkSession, root: str) -> DataFrame:
    """As-of read with the period columns left out."""
    return travel.as_of(employees(spark, root), AS_OF_INSTANT, with_period=False)


HIDDEN_PERIOD_SQL = f"""
SELECT employee_id, name, position, department, address, annual_salary FROM ({AS_OF_SQL}) a
"""


def project_tag(spark: SparkSession, root: str) -> DataFrame:
    """Every current employee column behind a constant tag."""
    cur = read(spark, root, "employee_current")
    return cur.select(F.lit("current").alias("tag"), *cur.columns)


PROJECT_TAG_SQL = "SELECT 'current' AS tag, * FROM employee_current"


def filter_nocase(spark: SparkSession, root: str) -> DataFrame:
    """Current employees outside 'sales', case ignored but blanks kept."""
    cur = read(spark, root, "employee_current")
    return cur.where(F.lower("department") != F.lit("sales")).select("employee_id", "department")


FILTER_NOCASE_SQL = """
SELECT employee_id, department FROM employee_current WHERE lower(department) <> 'sales'
"""


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Employee history ordered by key, period end, period start."""
    return read(spark, root, "employee_history").orderBy("employee_id", "valid_to", "valid_from")


SORT_ROWS_SQL = "SELECT * FROM employee_history ORDER BY employee_id, valid_to, valid_from"


def top_n(spark: SparkSession, root: str) -> DataFrame:
    """Any ten current employees; which ten is free."""
    return read(spark, root, "employee_current").limit(10)


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Current and history rows stacked by position, tagged with their source."""
    cur = read(spark, root, "employee_current")
    hist = read(spark, root, "employee_history")
    return cur.select(F.lit("current").alias("source"), "*").union(
        hist.select(F.lit("history").alias("source"), "*")
    )


UNION_ALL_SQL = """
SELECT 'current' AS source, * FROM employee_current
UNION ALL SELECT 'history' AS source, * FROM employee_history
"""


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of change-feed rows, copies and invalid rows included."""
    return read(spark, root, "employee_changes").agg(F.count(F.lit(1)).alias("rows"))


COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM employee_changes"


DEPARTMENT_MOVES = """
SELECT a.department AS from_department, b.department AS to_department, count(*) AS employees,
       sum(b.annual_salary - a.annual_salary) AS raised
FROM employee_as_of(TIMESTAMP_NTZ'2022-12-31 12:00:00') a
JOIN employee_as_of(TIMESTAMP_NTZ'2023-12-31 12:00:00') b ON a.employee_id = b.employee_id
GROUP BY a.department, b.department
"""


def department_moves(spark: SparkSession, root: str) -> DataFrame:
    """Employees by their department at two year ends, and what their salaries
    rose by: a join of the table with an earlier state of itself, in SQL."""
    register(employees(spark, root), "employee")
    return spark.sql(DEPARTMENT_MOVES)


def _at_sql(instant: str) -> str:
    return f"SELECT DISTINCT * FROM ({ALL_VERSIONS_SQL}) WHERE valid_from <= TIMESTAMP '{instant}' AND valid_to > TIMESTAMP '{instant}'"


DEPARTMENT_MOVES_SQL = f"""
SELECT a.department AS from_department, b.department AS to_department, count(*) AS employees,
       sum(b.annual_salary - a.annual_salary) AS raised
FROM ({_at_sql("2022-12-31 12:00:00")}) a JOIN ({_at_sql("2023-12-31 12:00:00")}) b USING (employee_id) GROUP BY 1, 2
"""
