"""Maintenance jobs on the versioned employee table: validation, schema
change, truncation, archival, retention, storage and reporting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import fold, month_text
from tidemark.model import MONTH, Versioned, end_col, ts_lit
from tidemark.operators import maintain
from tidemark.operators.sequence import Slicing, find_hot_keys, with_running_max_before, with_running_sum
from tidemark.session import job_dir
from tidemark.sources import store
from tidemark.sources.tables import EMPLOYEE, EMPLOYEE_SPEC, employees, read

PAYLOAD = ["name", "position", "department", "address", "annual_salary"]
EMPLOYEE_COLS = ["employee_id", *PAYLOAD, "valid_from", "valid_to"]
END_SQL = "TIMESTAMP '9999-12-31 23:59:59.999999'"
ORDER_SQL = (
    "valid_from, valid_to, name NULLS FIRST, position NULLS FIRST, department NULLS FIRST, "
    "address NULLS FIRST, annual_salary NULLS FIRST"
)
VERSIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM employee_current UNION ALL SELECT * FROM employee_history
) WHERE valid_from < valid_to
"""
STACKED_SQL = """
SELECT 'current' AS source, * FROM employee_current
UNION ALL SELECT 'history' AS source, * FROM employee_history
"""


def check_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Every period fault of the employee pair before history is attached:
    null or reversed periods, current rows not open, open history rows, and
    versions overlapping an earlier version of their key."""
    return maintain.check_consistency(employees(spark, root))


CHECK_CONSISTENCY_SQL = f"""
WITH s AS ({STACKED_SQL}),
o AS (
  SELECT *, max(valid_to) OVER (PARTITION BY employee_id ORDER BY valid_from, valid_to, source DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM (SELECT DISTINCT * FROM s WHERE valid_from < valid_to))
SELECT DISTINCT * FROM (
  SELECT source, employee_id, valid_from, valid_to, 'null_period' AS rule FROM s
  WHERE valid_from IS NULL OR valid_to IS NULL
  UNION ALL SELECT source, employee_id, valid_from, valid_to, 'reversed' FROM s WHERE valid_from > valid_to
  UNION ALL SELECT source, employee_id, valid_from, valid_to, 'current_not_open' FROM s
  WHERE source = 'current' AND valid_to <> {END_SQL}
  UNION ALL SELECT source, employee_id, valid_from, valid_to, 'history_open' FROM s
  WHERE source = 'history' AND valid_to = {END_SQL}
  UNION ALL SELECT source, employee_id, valid_from, valid_to, 'overlap' FROM o WHERE valid_from < mx)
"""


def alter_column(spark: SparkSession, root: str) -> DataFrame:
    """The salary retyped to four decimal places on both sides."""
    return maintain.alter_column(employees(spark, root), "annual_salary", "decimal(19,4)").stacked("source")


ALTER_COLUMN_SQL = """
SELECT source, employee_id, name, position, department, address,
       CAST(annual_salary AS DECIMAL(19,4)) AS annual_salary, valid_from, valid_to
FROM (SELECT 'current' AS source, * FROM employee_current
      UNION ALL SELECT 'history', * FROM employee_history)
"""


def drop_column(spark: SparkSession, root: str) -> DataFrame:
    """The address column removed from both sides."""
    return maintain.drop_column(employees(spark, root), "address").stacked("source")


DROP_COLUMN_SQL = """
SELECT source, employee_id, name, position, department, annual_salary, valid_from, valid_to
FROM (SELECT 'current' AS source, * FROM employee_current
      UNION ALL SELECT 'history', * FROM employee_history)
"""


def change_stored_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored employee table with a salary of four decimal places and without
    addresses, changed by its description alone: no row is written again."""
    path = job_dir(spark, "change_stored_schema")
    stored = store.save_versioned(employees(spark, root), f"{path}/before")
    return store.change_schema(stored, f"{path}/after", {"annual_salary": "decimal(19,4)"}, ("address",)).stacked("source")


CHANGE_STORED_SCHEMA_SQL = """
SELECT source, employee_id, name, position, department,
       CAST(annual_salary AS DECIMAL(19,4)) AS annual_salary, valid_from, valid_to
FROM (SELECT 'current' AS source, * FROM employee_current
      UNION ALL SELECT 'history', * FROM employee_history)
"""


def truncate_history(spark: SparkSession, root: str) -> DataFrame:
    """All history discarded through a versioned operation and stored as a
    new table with an empty history; the current table is unchanged."""
    t = maintain.truncate_history(employees(spark, root))
    stored = store.save_versioned(t, job_dir(spark, "truncate_history"))
    return stored.stacked("source")


TRUNCATE_HISTORY_SQL = "SELECT 'current' AS source, * FROM employee_current"

ARCHIVE_CUTOFF = "2023-01-01 00:00:00"


def archive_history(spark: SparkSession, root: str) -> DataFrame:
    """History split at a cutoff into rows to archive and rows that stay;
    the archive is written partitioned by month of ``valid_to``."""
    hist = read(spark, root, "employee_history")
    old, _ = maintain.archive_split(hist, ts_lit(ARCHIVE_CUTOFF))
    store.write(old.withColumn(MONTH, month_text("valid_to")), f"{job_dir(spark, 'archive_history')}/archive", [MONTH])
    place = F.when(F.coalesce(F.col("valid_to") < ts_lit(ARCHIVE_CUTOFF), F.lit(False)), "archive").otherwise(
        "history"
    )
    return hist.select(place.alias("place"), month_text("valid_to").alias("valid_to_month"), *EMPLOYEE_COLS)


ARCHIVE_HISTORY_SQL = f"""
SELECT CASE WHEN valid_to < TIMESTAMP '{ARCHIVE_CUTOFF}' THEN 'archive' ELSE 'history' END AS place,
       strftime(valid_to, '%Y-%m') AS valid_to_month, *
FROM employee_history
"""


def archive_history_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-window archival: history ending before the cutoff moves to a
    monthly-partitioned archive and the live history is rewritten without
    it. Returns the rows per place and month, counted from what was written."""
    hist = read(spark, root, "employee_history").withColumn(MONTH, month_text("valid_to"))
    old, keep = maintain.archive_split(hist, ts_lit(ARCHIVE_CUTOFF))
    path = job_dir(spark, "archive_history_partitions")
    store.write(old, f"{path}/archive", [MONTH])
    store.write(keep, f"{path}/history", [MONTH])
    written = (
        spark.read.schema(f"{EMPLOYEE}, {MONTH} STRING").parquet(f"{path}/archive").select(F.lit("archive").alias("place"), MONTH)
        .unionByName(
            spark.read.schema(f"{EMPLOYEE}, {MONTH} STRING").parquet(f"{path}/history").select(F.lit("history").alias("place"), MONTH)
        )
    )
    return written.groupBy("place", F.col(MONTH).alias("month")).agg(F.count(F.lit(1)).alias("rows"))


ARCHIVE_HISTORY_PARTITIONS_SQL = f"""
SELECT CASE WHEN valid_to < TIMESTAMP '{ARCHIVE_CUTOFF}' THEN 'archive' ELSE 'history' END AS place,
       strftime(valid_to, '%Y-%m') AS month, count(*) AS rows
FROM employee_history GROUP BY 1, 2
"""

# Middays inside a month: each move of the window cuts that month in two.
WINDOW_STARTS = ("2022-07-15 12:00:00", "2023-02-10 12:00:00")


def roll_history_window(spark: SparkSession, root: str) -> DataFrame:
    """Move the start of the live employee history twice. Each move archives what
    ended before it by handing over whole months; only the month of the cutoff is
    written anew. Returns the rows per place and month."""
    path = job_dir(spark, "roll_history_window")
    table = store.save_versioned(employees(spark, root), f"{path}/table-0")
    places = []
    for number, start in enumerate(WINDOW_STARTS, 1):
        places.append((f"archive {number}", store.archive(table, ts_lit(start), f"{path}/archive-{number}")))
        table = store.expire(table, ts_lit(start), f"{path}/table-{number}")
    places.append(("history", table))
    rows = [t.history.select(F.lit(place).alias("place"), F.col(MONTH).alias("month")) for place, t in places]
    return reduce(DataFrame.unionByName, rows).groupBy("place", "month").agg(F.count("*").alias("rows"))


ROLL_HISTORY_WINDOW_SQL = f"""
SELECT CASE WHEN valid_to < TIMESTAMP '{WINDOW_STARTS[0]}' THEN 'archive 1'
            WHEN valid_to < TIMESTAMP '{WINDOW_STARTS[1]}' THEN 'archive 2' ELSE 'history' END AS place,
       strftime(valid_to, '%Y-%m') AS month, count(*) AS rows
FROM employee_history GROUP BY 1, 2
"""


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge employee history that came in one write per month into few folders.
    Returns the history as read from the merged table."""
    path = job_dir(spark, "compact_history")
    table = employees(spark, root)
    history = store.materialize(table.history.withColumn("_write", F.coalesce(F.month("valid_to"), F.lit(0))), f"{path}/arrived")
    writes = []
    for number in range(12):
        rows = history.where(F.col("_write") == number).drop("_write").withColumn(MONTH, month_text("valid_to"))
        writes.append(store.write(rows, f"{path}/writes/{number}/history", [MONTH]))
    last = history.where(F.col("_write") == 12).drop("_write")
    many = store.save_versioned(table.with_tables(history=last), f"{path}/table", history_sources=writes)
    return store.compact(many, f"{path}/compacted").history_rows()


COMPACT_HISTORY_SQL = "SELECT * FROM employee_history"

RETENTION_NOW = "2025-01-01 00:00:00"


def apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """History that survives a nine-month retention before a given now; the
    rewritten history is stored and returned."""
    t = employees(spark, root)
    cutoff = maintain.retention_cutoff(ts_lit(RETENTION_NOW), 9, "MONTH")
    kept = maintain.apply_retention(t, cutoff).history
    path = job_dir(spark, "apply_retention")
    store.write(kept.withColumn(MONTH, month_text("valid_to")), path, [MONTH])
    return spark.read.schema(f"{EMPLOYEE}, {MONTH} STRING").parquet(path).drop(MONTH)


APPLY_RETENTION_SQL = f"""
SELECT * FROM employee_history
WHERE NOT coalesce(valid_to < TIMESTAMP '{RETENTION_NOW}' - INTERVAL 9 MONTH, false)
"""


def retype_then_drop_salary(spark: SparkSession, root: str) -> DataFrame:
    """Salary retyped to four decimals on both sides (every value checked to
    fit), then dropped from both; the rewritten pair is stored."""
    t = maintain.alter_column(employees(spark, root), "annual_salary", "decimal(19,4)")
    # Evaluate every cast before anything is written: ANSI casts fail on a
    # value that does not fit the new type.
    t.stacked().agg(F.sum("annual_salary")).first()
    dropped = maintain.drop_column(t, "annual_salary")
    stored = store.save_versioned(dropped, job_dir(spark, "retype_then_drop_salary"))
    return stored.stacked("source")


RETYPE_THEN_DROP_SALARY_SQL = """
SELECT source, employee_id, name, position, department, address, valid_from, valid_to
FROM (SELECT 'current' AS source, * FROM employee_current
      UNION ALL SELECT 'history', * FROM employee_history)
"""


def save_versioned(spark: SparkSession, root: str) -> DataFrame:
    """The employee pair stored with history partitioned by month and read
    back; the stored rows equal the input rows as a bag."""
    stored = store.save_versioned(employees(spark, root), job_dir(spark, "save_versioned"))
    cur = stored.current.select(F.lit("current").alias("source"), month_text("valid_to").alias(MONTH), *EMPLOYEE_COLS)
    hist = stored.history.select(F.lit("history").alias("source"), MONTH, *EMPLOYEE_COLS)
    return cur.unionByName(hist)


SAVE_VERSIONED_SQL = """
SELECT source, strftime(valid_to, '%Y-%m') AS valid_to_month, employee_id, name, position,
       department, address, annual_salary, valid_from, valid_to
FROM (SELECT 'current' AS source, * FROM employee_current
      UNION ALL SELECT 'history', * FROM employee_history)
"""


def load_versioned_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the employee files into a stored versioned table: read with the
    declared schema, quarantine rows whose period fails (open history rows,
    reversed periods, current rows not open) with the rule broken, store
    history once per exact row and partitioned by month, write the
    description last, and summarize each target."""
    t = employees(spark, root)
    vf, vt = F.col("valid_from"), F.col("valid_to")
    cur_rule = F.when(vf > vt, "reversed").when(vt != end_col(), "current_not_open")
    hist_rule = F.when(vt == end_col(), "history_open").when(vf > vt, "reversed")
    cur = t.current.withColumn("rule", cur_rule)
    hist = t.history.withColumn("rule", hist_rule)
    path = job_dir(spark, "load_versioned_table")
    quarantine = cur.where(F.col("rule").isNotNull()).withColumn("source", F.lit("current")).unionByName(
        hist.where(F.col("rule").isNotNull()).withColumn("source", F.lit("history"))
    )
    store.write(quarantine, f"{path}/quarantine")
    clean = Versioned(
        cur.where(F.col("rule").isNull()).drop("rule"),
        hist.where(F.col("rule").isNull()).drop("rule").dropDuplicates(),
        EMPLOYEE_SPEC,
        clean=True,
    )
    stored = store.save_versioned(clean, f"{path}/table")
    q = spark.read.parquet(f"{path}/quarantine")
    parts = [
        stored.current.select(F.lit("current").alias("target"), "employee_id", "valid_from", "valid_to"),
        stored.history.select(F.lit("history").alias("target"), "employee_id", "valid_from", "valid_to"),
        q.select(F.lit("quarantine").alias("target"), "employee_id", "valid_from", "valid_to"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    summary = rows.groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employee_id").alias("keys"),
        F.min("valid_from").alias("first_from"),
        F.max("valid_to").alias("last_to"),
    )
    targets = spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in ("current", "history", "quarantine")])).alias("target"))
    return targets.join(summary, "target", "left").select(
        "target",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("keys", F.lit(0)).alias("keys"),
        "first_from",
        "last_to",
    )


LOAD_VERSIONED_TABLE_SQL = f"""
WITH cur AS (
  SELECT *, CASE WHEN valid_from > valid_to THEN 'reversed'
                 WHEN valid_to <> {END_SQL} THEN 'current_not_open' END AS rule
  FROM employee_current),
his AS (
  SELECT *, CASE WHEN valid_to = {END_SQL} THEN 'history_open'
                 WHEN valid_from > valid_to THEN 'reversed' END AS rule
  FROM employee_history),
t AS (
  SELECT 'current' AS target, employee_id, valid_from, valid_to FROM cur WHERE rule IS NULL
  UNION ALL SELECT 'history', employee_id, valid_from, valid_to
            FROM (SELECT DISTINCT * FROM his WHERE rule IS NULL)
  UNION ALL SELECT 'quarantine', employee_id, valid_from, valid_to FROM cur WHERE rule IS NOT NULL
  UNION ALL SELECT 'quarantine', employee_id, valid_from, valid_to FROM his WHERE rule IS NOT NULL),
s AS (SELECT target, count(*) AS rows, count(DISTINCT employee_id) AS keys,
             min(valid_from) AS first_from, max(valid_to) AS last_to FROM t GROUP BY target)
SELECT g.target, coalesce(s.rows, 0) AS rows, coalesce(s.keys, 0) AS keys, s.first_from, s.last_to
FROM (VALUES ('current'), ('history'), ('quarantine')) g(target) LEFT JOIN s ON g.target = s.target
"""

AUDIT_START = "2024-01-01 00:00:00"
AUDIT_END = "2024-06-30 00:00:00"


def audit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Employee inserts, updates and deletes in a time range, read off the
    version history, with values before and after."""
    return maintain.audit_changes(employees(spark, root), ts_lit(AUDIT_START), ts_lit(AUDIT_END))


def _nulls(prefix: str) -> str:
    return ", ".join(
        f"CAST(NULL AS {'DECIMAL(10,2)' if c == 'annual_salary' else 'VARCHAR'}) AS {prefix}_{c}" for c in PAYLOAD
    )


def _cols(src: str, prefix: str) -> str:
    return ", ".join(f"{src}{c} AS {prefix}_{c}" for c in PAYLOAD)


AUDIT_CHANGES_SQL = f"""
WITH n AS (
  SELECT *, lag(valid_to) OVER w AS p_valid_to, lag(name) OVER w AS p_name,
         lag(position) OVER w AS p_position, lag(department) OVER w AS p_department,
         lag(address) OVER w AS p_address, lag(annual_salary) OVER w AS p_annual_salary,
         lead(valid_from) OVER w AS nx, row_number() OVER w AS rn
  FROM ({VERSIONS_SQL}) v
  WINDOW w AS (PARTITION BY employee_id ORDER BY {ORDER_SQL})),
e AS (
  SELECT employee_id, valid_from AS changed_at, 'insert' AS change_kind, {_nulls('before')},
         {_cols('', 'after')} FROM n WHERE rn = 1 OR valid_from > p_valid_to
  UNION ALL SELECT employee_id, valid_from, 'update', {_cols('p_', 'before')}, {_cols('', 'after')}
  FROM n WHERE rn > 1 AND valid_from <= p_valid_to
  UNION ALL SELECT employee_id, p_valid_to, 'delete', {_cols('p_', 'before')}, {_nulls('after')}
  FROM n WHERE rn > 1 AND valid_from > p_valid_to
  UNION ALL SELECT employee_id, valid_to, 'delete', {_cols('', 'before')}, {_nulls('after')}
  FROM n WHERE nx IS NULL AND valid_to <> {END_SQL})
SELECT * FROM e
WHERE changed_at >= TIMESTAMP '{AUDIT_START}' AND changed_at < TIMESTAMP '{AUDIT_END}'
"""

HEADCOUNT_FIRST_MONTH = (2019, 1)
HEADCOUNT_LAST_MONTH = (2024, 6)


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_start(ts: F.Column) -> F.Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), zero, zero, zero)


def monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and payroll per department at the end of every month.

    Each version covers a range of month ends. Payroll adds each live
    version's salary, so every version contributes a +salary at its first
    month and a -salary after its last. Headcount counts distinct employees,
    so each employee's overlapping coverage within a department is merged
    first (per-key ordering, hot keys split), and each merged range
    contributes +1 and -1. Running sums over the months of each department
    then give the figures, and the data stays proportional to the number of
    versions instead of versions times months.
    """
    t = employees(spark, root)
    v = t.versions()
    first = HEADCOUNT_FIRST_MONTH[0] * 12 + HEADCOUNT_FIRST_MONTH[1] - 1
    last = HEADCOUNT_LAST_MONTH[0] * 12 + HEADCOUNT_LAST_MONTH[1] - 1
    vf, vt = F.col("valid_from"), F.col("valid_to")
    # Month m is measured at the first instant of month m + 1: a version
    # covers m iff valid_from <= that instant < valid_to.
    lo = _month_index(vf) - F.when(_month_start(vf) == vf, 1).otherwise(0)
    hi = _month_index(vt) - 1 - F.when(_month_start(vt) == vt, 1).otherwise(0)
    def coverage(rows: DataFrame) -> DataFrame:
        return rows.select(
            "employee_id",
            fold("department").alias("department"),
            "annual_salary",
            F.greatest(lo, F.lit(first)).alias("lo"),
            F.least(hi, F.lit(last)).alias("hi"),
            "valid_from",
        ).where(F.col("lo") <= F.col("hi"))

    covered = coverage(v)
    # Hot keys are looked for in the raw rows, before deduplication.
    slicing = find_hot_keys(
        covered, ["employee_id", "department"], "valid_from", Slicing.from_session(covered).sampling(coverage(t.stacked()))
    )

    # Distinct employees: merge each employee's overlapping ranges per department.
    # A later start never has an earlier first month.
    keys = ["employee_id", "department"]
    ordered = with_running_max_before(covered, keys, ["valid_from", "hi"], "hi", "_reach", slicing)
    overlaps = F.coalesce(F.col("lo") <= F.col("_reach"), F.lit(False)).cast("int")
    starts = ordered.withColumn("_overlaps", overlaps).withColumn("_new", 1 - F.col("_overlaps"))
    # Of equal rows, the one that opens a run counts first.
    runs = with_running_sum(starts, keys, ["valid_from", "hi", "_overlaps"], "_new", "_run", slicing)
    merged = runs.groupBy(*keys, "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    zero = F.lit(0).cast("decimal(20,2)")
    head = merged.select(
        "department",
        F.explode(F.array(
            F.struct(F.col("lo").alias("m"), F.lit(1).alias("d")),
            F.struct((F.col("hi") + 1).alias("m"), F.lit(-1).alias("d")),
        )).alias("e"),
    ).select("department", "e.m", F.col("e.d").alias("dh"), zero.alias("dp"), F.lit(0).alias("dn"))
    salary = F.coalesce(F.col("annual_salary").cast("decimal(20,2)"), zero)
    has_salary = F.col("annual_salary").isNotNull().cast("int")
    pay = covered.select(
        "department",
        F.explode(F.array(
            F.struct(F.col("lo").alias("m"), salary.alias("p"), has_salary.alias("n")),
            F.struct((F.col("hi") + 1).alias("m"), (-salary).alias("p"), (-has_salary).alias("n")),
        )).alias("e"),
    ).select("department", "e.m", F.lit(0).alias("dh"), F.col("e.p").alias("dp"), F.col("e.n").alias("dn"))
    deltas = head.unionByName(pay).groupBy("department", "m").agg(
        F.sum("dh").alias("dh"), F.sum("dp").alias("dp"), F.sum("dn").alias("dn")
    )
    # At most one row per department and month: a short window per department.
    # A level holds from its change point until the department's next one.
    months = Window.partitionBy("department").orderBy("m")
    w = months.rowsBetween(Window.unboundedPreceding, 0)
    levels = deltas.select(
        "department",
        "m",
        F.sum("dh").over(w).alias("headcount"),
        F.sum("dp").over(w).alias("payroll"),
        F.sum("dn").over(w).alias("paid"),
        F.coalesce(F.lead("m").over(months) - 1, F.lit(last)).alias("_until"),
    ).where((F.col("m") <= last) & (F.col("headcount") > 0))
    month = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"))
    filled = levels.select(
        "department", "headcount", "payroll", "paid",
        F.explode(F.sequence(F.col("m"), F.least(F.col("_until"), F.lit(last)))).alias("m"),
    )
    return filled.select(
        month.alias("month"),
        "department",
        F.col("headcount").cast("long").alias("headcount"),
        F.when(F.col("paid") > 0, F.col("payroll")).cast("decimal(20,2)").alias("payroll"),
    )


MONTHLY_HEADCOUNT_SQL = f"""
WITH v AS ({VERSIONS_SQL}),
x AS (SELECT strftime(TIMESTAMP '2019-01-01' + to_months(CAST(k AS INTEGER)), '%Y-%m') AS month,
             TIMESTAMP '2019-02-01' + to_months(CAST(k AS INTEGER)) AS x
      FROM range(0, 66) r(k))
SELECT x.month, lower(trim(v.department)) AS department, count(DISTINCT v.employee_id) AS headcount,
       CAST(sum(v.annual_salary) AS DECIMAL(20,2)) AS payroll
FROM v JOIN x ON v.valid_from <= x.x AND x.x < v.valid_to
GROUP BY 1, 2
"""


def coalesce_versions(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent employee versions with identical values merged into one."""
    return maintain.coalesce_versions(employees(spark, root))


COALESCE_VERSIONS_SQL = f"""
WITH n AS (
  SELECT *, lag(valid_to) OVER w AS p_vt, lag(name) OVER w AS p_name, lag(position) OVER w AS p_position,
         lag(department) OVER w AS p_department, lag(address) OVER w AS p_address,
         lag(annual_salary) OVER w AS p_salary
  FROM ({VERSIONS_SQL}) v WINDOW w AS (PARTITION BY employee_id ORDER BY {ORDER_SQL})),
s AS (
  SELECT *, CASE WHEN p_vt IS NOT NULL AND valid_from = p_vt AND name IS NOT DISTINCT FROM p_name
                  AND position IS NOT DISTINCT FROM p_position
                  AND department IS NOT DISTINCT FROM p_department
                  AND address IS NOT DISTINCT FROM p_address
                  AND annual_salary IS NOT DISTINCT FROM p_salary THEN 0 ELSE 1 END AS st
  FROM n),
r AS (SELECT *, sum(st) OVER (PARTITION BY employee_id ORDER BY {ORDER_SQL}
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s)
SELECT employee_id, any_value(name) AS name, any_value(position) AS position,
       any_value(department) AS department, any_value(address) AS address,
       any_value(annual_salary) AS annual_salary, min(valid_from) AS valid_from, max(valid_to) AS valid_to
FROM r GROUP BY employee_id, run
"""


def approx_versions_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of versions per employee, with the exact
    largest count and the key holding it (smallest key on ties)."""
    counts = employees(spark, root).versions().groupBy("employee_id").agg(F.count(F.lit(1)).alias("c"))
    qs = [0.5, 0.9, 0.99, 0.999]
    agg = counts.agg(
        F.percentile_approx("c", qs, 10_000).alias("p"),
        F.max("c").alias("max_versions"),
        F.min_by("employee_id", F.struct(-F.col("c"), F.col("employee_id"))).alias("hot_key"),
    )
    return agg.select(F.posexplode("p").alias("i", "versions"), "max_versions", "hot_key").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("versions").cast("long"),
        F.col("max_versions").cast("long"),
        F.col("hot_key").cast("long"),
    )


def history_growth(spark: SparkSession, root: str) -> DataFrame:
    """History closed per month: rows and distinct employees by month of
    ``valid_to``, to size archival windows and retention before running them."""
    hist = read(spark, root, "employee_history")
    return hist.groupBy(month_text("valid_to").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("employee_id").alias("keys")
    )


HISTORY_GROWTH_SQL = """
SELECT strftime(valid_to, '%Y-%m') AS month, count(*) AS rows, count(DISTINCT employee_id) AS keys
FROM employee_history GROUP BY 1
"""
