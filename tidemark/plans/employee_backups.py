"""Backing up the employee table while a change feed alters it, and restoring
it from the pieces alone.

Under a backup folder, ``pieces/<id>`` holds each piece and ``manifest/<id>``
one line about it, written after the piece. A full piece holds the last state
of every key, a differential those that changed since the last regular full,
and a log the changes up to a position with the outcomes of their transactions.
States carry the number of the change that made them, deletions included, so
pieces can be put together in any order and a late change never wins over a
newer one. Copy-only pieces are neither a base nor move the log position.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import feed as feeds
from tidemark.operators import recovery
from tidemark.plans.change_feed import APPLY_CHANGE_FEED_SQL, apply_change_feed, apply_feed
from tidemark.session import job_dir
from tidemark.sources import range_pieces, store
from tidemark.sources.tables import EMPLOYEE, SCHEMAS, employees, read, table_path

STATE = f"{EMPLOYEE}, _seq BIGINT, _live BOOLEAN"
LOGGED = f"{SCHEMAS['employee_changes']}, outcome STRING"


def manifest(spark: SparkSession, path: str) -> list[dict]:
    """The lines about all pieces, in the order in which they were taken."""
    return sorted((json.loads(line) for line in store.text_lines(spark, f"{path}/manifest/*")), key=lambda p: p["piece"])


def _last(pieces: list[dict], *kinds: str) -> dict:
    return [p for p in pieces if p["kind"] in kinds and not p["copy_only"]][-1]


def take(rows: DataFrame, path: str, kind: str, upto: int, copy_only: bool = False) -> dict:
    """Write ``rows`` as the next piece, then its line in the manifest. A log
    starts where the last regular one ended; a differential names its base."""
    spark = rows.sparkSession
    known = manifest(spark, path)
    piece = {"piece": len(known) + 1, "kind": kind, "upto": upto, "copy_only": copy_only}
    if kind == "log":
        piece["after"] = _last(known, "full", "log")["upto"]
        rows = rows.where(F.col("change_seq").between(piece["after"] + 1, upto))
    if kind == "diff":
        piece["base"] = _last(known, "full")["piece"]
    folder = store.write(rows, f"{path}/pieces/{piece['piece']}", compression="zstd")
    piece["rows"] = spark.read.schema(rows.schema).parquet(folder).count()
    store.write_json_line(spark, f"{path}/manifest/{piece['piece']}", piece)
    return piece


def states(spark: SparkSession, path: str, pieces: list[dict]) -> DataFrame:
    """The last state of each key according to some pieces."""
    logs = [f"{path}/pieces/{p['piece']}" for p in pieces if p["kind"] == "log"]
    tables = [f"{path}/pieces/{p['piece']}" for p in pieces if p["kind"] != "log"]
    known = spark.read.schema(STATE).parquet(*tables)
    if logs:
        logged = spark.read.schema(LOGGED).parquet(*logs)
        changes = logged.where(feeds.is_valid() & (F.col("outcome") == "committed"))
        known = known.unionByName(feeds.states_after(changes, known.columns[:-2]))
    return feeds.newest_states(known)


def ways_back(pieces: list[dict]) -> dict[str, list[dict]]:
    """The sets of pieces in a manifest that restore the table to its last log:
    by the last differential, by all logs since the last full, and by the last
    copy-only full."""
    logs = [p for p in pieces if p["kind"] == "log" and not p["copy_only"]]

    def since(*start: dict) -> list[dict]:
        return [*start, *(p for p in logs if p["upto"] > start[-1]["upto"])]

    full = _last(pieces, "full")
    ways = {"logs": since(full)}
    diffs = [p for p in pieces if p["kind"] == "diff" and p["base"] == full["piece"]]
    copies = [p for p in pieces if p["kind"] == "full" and p["copy_only"]]
    return ways | {name: since(*first) for name, first in (("differential", [full, *diffs[-1:]]), ("copy", copies[-1:])) if first}


def restore(spark: SparkSession, path: str, way: str = "differential") -> DataFrame:
    """The table as of the last log, from the backup folder alone."""
    return _live(states(spark, path, ways_back(manifest(spark, path))[way]))


def _live(known: DataFrame) -> DataFrame:
    return known.where("_live").drop("_seq", "_live")


def backup_and_restore_employees(spark: SparkSession, root: str) -> DataFrame:
    """Back up the employee table during the change feed, restore it from the
    pieces in three ways, and compare each result with the table that was lost.
    Raises if one differs; returns the first."""
    path = job_dir(spark, "backup_and_restore_employees")
    table = employees(spark, root)
    full = take(feeds.starting_states(table.current), path, "full", 0)

    changes, commits = read(spark, root, "employee_changes"), read(spark, root, "change_commits")
    lost = apply_feed(table, changes, commits, f"{path}/lost", [table_path(root, "employee_history")]).current
    # Logs copy what was recorded when the feed arrived: each change once, with its outcome.
    feed = spark.read.schema(LOGGED).parquet(f"{path}/lost/classified")
    end = feed.agg(F.coalesce(F.max("change_seq"), F.lit(0))).first()[0]

    first = take(feed, path, "log", end // 3)
    take(states(spark, path, [full, first]), path, "full", end // 3, copy_only=True)
    take(feed, path, "log", end // 2, copy_only=True)
    second = take(feed, path, "log", 2 * end // 3)
    changed = states(spark, path, [full, first, second]).where("_seq IS NOT NULL")
    take(changed, path, "diff", 2 * end // 3)
    take(feed, path, "log", end)

    for way in ways_back(manifest(spark, path)):
        restored = store.materialize(restore(spark, path, way), f"{path}/restored/{way}")
        summary, differing = recovery.compare_tables(lost, restored, ["employee_id"])
        store.write(summary, f"{path}/compared/{way}")
        if not differing.isEmpty():
            raise ValueError(f"the table restored by way of {way} under {path}/restored differs from the lost one")
    return spark.read.schema(EMPLOYEE).parquet(f"{path}/restored/differential")


BACKUP_AND_RESTORE_EMPLOYEES_SQL = APPLY_CHANGE_FEED_SQL


def backup_employee_diff(spark: SparkSession, root: str) -> DataFrame:
    """A differential backup of the employee table after the change feed: rows
    that are new or differ from the last regular full, and tombstones."""
    path = job_dir(spark, "backup_employee_diff")
    base = take(read(spark, root, "employee_current"), path, "full", 0)
    now = apply_change_feed(spark, root)
    end = read(spark, root, "employee_changes").agg(F.coalesce(F.max("change_seq"), F.lit(0))).first()[0]
    take(now, path, "full", end, copy_only=True)
    before = spark.read.schema(EMPLOYEE).parquet(f"{path}/pieces/{base['piece']}")
    changed = recovery.table_diff(before, now, ["employee_id"])
    diff = take(changed, path, "diff", end)
    return spark.read.schema(changed.schema).parquet(f"{path}/pieces/{diff['piece']}")


BACKUP_EMPLOYEE_DIFF_SQL = f"""
WITH t AS ({APPLY_CHANGE_FEED_SQL})
SELECT 'row' AS op, * FROM (SELECT * FROM t EXCEPT SELECT * FROM employee_current)
UNION ALL
SELECT 'tombstone', employee_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM employee_current WHERE employee_id NOT IN (SELECT employee_id FROM t)
"""


def diff_by_checksum(spark: SparkSession, root: str) -> DataFrame:
    """The differential that the last hundredth of the change feed makes, against a
    full backup taken before it. Ranges of employees in which nothing changed are
    recognised by their checksums and not compared."""
    path = job_dir(spark, "diff_by_checksum")
    current = read(spark, root, "employee_current")
    decided = feeds.committed(feeds.valid_changes(feeds.dedupe(read(spark, root, "employee_changes"))), read(spark, root, "change_commits"))
    end = decided.agg(F.coalesce(F.max("change_seq"), F.lit(0))).first()[0]

    def table_after(changes: DataFrame) -> DataFrame:
        return _live(feeds.newest_states(feeds.starting_states(current).unionByName(feeds.states_after(changes, current.columns))))

    range_pieces.take_full(table_after(decided.where(F.col("change_seq") <= end * 99 // 100)), f"{path}/full", "employee_id")
    now = store.materialize(table_after(decided), f"{path}/now")
    return store.materialize(range_pieces.diff_since(spark, f"{path}/full", now, f"{path}/differing"), f"{path}/diff")


DIFF_BY_CHECKSUM_SQL = f"""
WITH decided AS (
  SELECT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
  AND txn_id IN (SELECT txn_id FROM change_commits WHERE status = 'committed')),
earlier AS (SELECT * FROM decided WHERE change_seq <= (SELECT max(change_seq) * 99 // 100 FROM decided)),
b AS ({APPLY_CHANGE_FEED_SQL.replace("employee_changes", "earlier")}),
t AS ({APPLY_CHANGE_FEED_SQL})
SELECT 'row' AS op, * FROM (SELECT * FROM t EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'tombstone', employee_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM b WHERE employee_id NOT IN (SELECT employee_id FROM t)
"""
