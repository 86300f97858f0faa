"""Snapshots, differentials and change segments, and restores from them.

A backup chain is re-aimed at rows. A manifest has one row per piece:
``(piece_id, database_name, kind, is_copy_only, first_seq, last_seq,
base_piece_id, row_count)``. A *full* piece holds every live key at its
position; a *diff* holds, relative to its base full, ``row`` entries for keys
changed since and ``tombstone`` entries for keys deleted since; a *log*
covers the positions ``(first_seq, last_seq]`` with ``insert``, ``update``
and ``delete`` records and ``commit``/``abort`` markers per transaction.

Restores never replay one segment after another. Every contribution to a
key (base row, diff entry, committed log record) carries the position of the
change, and the key's state is the contribution with the highest position:
one ``max_by`` aggregation per key, combined map-side, so a database holding
a third of all rows is spread over every task by its keys.

The manifest and restore plans are catalogs (one row per piece or step), so
adaptive execution broadcasts them to the row-level joins where they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import checksum
from tidemark.operators.differences import differing_rows
from tidemark.operators.sequence import CATALOG, Slicing, with_running_max_before, with_running_sum

CHANGE_OPS = ("insert", "update", "delete")
REMOVING_OPS = ("delete", "tombstone")


def manifest(pieces: DataFrame) -> DataFrame:
    """One manifest row per piece: pieces registered twice collapse."""
    return pieces.dropDuplicates(["piece_id"])


def regular(kind: str) -> Column:
    return (F.col("kind") == kind) & ~F.coalesce(F.col("is_copy_only"), F.lit(False))


def pick_per_database(m: DataFrame, where: Column, highest: bool = True) -> DataFrame:
    """Per database, the manifest row matching ``where`` with the highest (or
    lowest) ``last_seq``; ties broken by piece id."""
    agg = F.max_by if highest else F.min_by
    order = F.struct("last_seq", "piece_id")
    picked = m.where(where).groupBy("database_name").agg(agg(F.struct(*m.columns), order).alias("p"))
    return picked.select("p.*")


def rows_of(rows: DataFrame, pieces: DataFrame, cols: list[str]) -> DataFrame:
    """The content rows of the chosen pieces, with ``cols`` of the piece
    attached."""
    return rows.join(pieces.select("piece_id", *cols), "piece_id")


def one_record_per_position(records: DataFrame) -> DataFrame:
    """Log records distinct by ``(database_name, seq)``: where copies held in
    several pieces differ, the record of a regular log wins over a
    copy-only one, then the lowest piece id."""
    cols = [c for c in records.columns if c not in ("database_name", "seq")]
    best = records.groupBy("database_name", "seq").agg(
        F.min_by(F.struct(*cols), F.struct("is_copy_only", "piece_id")).alias("r")
    )
    return best.select("database_name", "seq", "r.*")


def state_from(contributions: DataFrame, keys: list[str], order: tuple[str, ...] = ("seq", "rank")) -> DataFrame:
    """Live state per key from contributions ``(keys..., op, payload, seq,
    order...)``: the contribution highest in ``order`` decides, and a
    removing op leaves no row."""
    last = contributions.groupBy(*keys).agg(
        F.max_by(F.struct("op", "payload", "seq"), F.struct(*order)).alias("s")
    )
    return last.where(~F.col("s.op").isin(*REMOVING_OPS)).select(
        *keys, F.col("s.payload").alias("payload"), F.col("s.seq").alias("seq")
    )


def committed_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """Change records whose transaction has a ``commit`` marker among
    ``records`` (grouped by ``keys``, e.g. a database or a restore plan)."""
    commits = records.where(F.col("op") == "commit").select(*keys, "txn_id").distinct()
    changes = records.where(F.col("op").isin(*CHANGE_OPS))
    return changes.join(commits, [*keys, "txn_id"], "left_semi")


def diff_entries(full_rows: DataFrame, newer_rows: DataFrame, keys: list[str]) -> DataFrame:
    """The cumulative difference from ``full_rows`` to ``newer_rows`` (both
    ``(keys..., row_key, payload)``): ``row`` for keys new or changed (null
    equal to null), ``tombstone`` for keys gone."""
    a = full_rows.select(*keys, "row_key", F.col("payload").alias("_a"), F.lit(True).alias("_in_a"))
    b = newer_rows.select(*keys, "row_key", F.col("payload").alias("_b"), F.lit(True).alias("_in_b"))
    j = a.join(b, [*keys, "row_key"], "full_outer")
    in_a, in_b = F.coalesce(F.col("_in_a"), F.lit(False)), F.coalesce(F.col("_in_b"), F.lit(False))
    changed = in_b & (~in_a | ~F.col("_a").eqNullSafe(F.col("_b")))
    return j.where(changed | (in_a & ~in_b)).select(
        *keys,
        "row_key",
        F.when(in_b, "row").otherwise("tombstone").alias("op"),
        F.when(in_b, F.col("_b")).alias("payload"),
    )


def validate_chain(steps: DataFrame, m: DataFrame, slicing: Slicing = CATALOG) -> DataFrame:
    """Check restore plans ``(plan_id, step_no, piece_id)`` against the
    manifest. Step 1 must be a full piece; a diff must be based on that full
    and end after the position reached; a log fits iff
    ``first_seq <= position < last_seq``, else it is a ``gap`` (starts after
    the position) or ``stale`` (ends at or before it). The position is the
    greatest ``last_seq`` of the earlier steps.

    Returns each plan's steps up to and including its first fault, with
    ``position`` (before the step) and ``status`` (``ok`` or the fault), and
    ``plan_ok`` on every row."""
    s = steps.dropDuplicates(["plan_id", "step_no"]).join(
        m.select("piece_id", "kind", "first_seq", "last_seq", "base_piece_id", "database_name"),
        "piece_id",
        "left",
    )
    base = s.where(F.col("step_no") == 1).select("plan_id", F.col("piece_id").alias("_base_piece"))
    s = s.join(base, "plan_id", "left")
    s = with_running_max_before(s, ["plan_id"], ["step_no"], "last_seq", "position", slicing)
    kind, pos = F.col("kind"), F.col("position")
    status = (
        F.when(kind.isNull(), "missing")
        .when(F.col("step_no") == 1, F.when(kind == "full", "ok").otherwise("not_full"))
        .when(kind == "full", "bad_step")
        .when(kind == "diff", F.when(~F.col("base_piece_id").eqNullSafe(F.col("_base_piece")), "bad_base")
              .when(F.col("last_seq") <= pos, "stale").otherwise("ok"))
        .when(kind == "log", F.when(F.col("first_seq") > pos, "gap")
              .when(F.col("last_seq") <= pos, "stale").otherwise("ok"))
        .otherwise("bad_step")
    )
    checked = s.withColumn("status", status).withColumn("_fault", (F.col("status") != "ok").cast("int"))
    checked = with_running_sum(checked, ["plan_id"], ["step_no"], "_fault", "_faults", slicing)
    # Keep steps up to the first fault: no fault before this one.
    upto = checked.where((F.col("_faults") - F.col("_fault")) == 0)
    plan_ok = upto.groupBy("plan_id").agg((F.max("_fault") == 0).alias("plan_ok"))
    return upto.join(plan_ok, "plan_id").select(
        "plan_id", "step_no", "piece_id", "database_name", "kind", "first_seq", "last_seq", "position",
        "status", "plan_ok",
    )


def log_chain(m: DataFrame, start: DataFrame, slicing: Slicing = CATALOG) -> DataFrame:
    """Regular logs that roll each database forward from ``start``
    (``database_name, position``): the logs ending after the position, in
    order, as long as each starts at or before the end of the one before."""
    logs = m.where(regular("log")).join(start, "database_name").where(F.col("last_seq") > F.col("position"))
    prev = with_running_max_before(logs, ["database_name"], ["last_seq", "piece_id"], "last_seq", "_reached", slicing)
    reached = F.greatest(F.coalesce(F.col("_reached"), F.col("position")), F.col("position"))
    gap = (F.col("first_seq") > reached).cast("int")
    marked = with_running_sum(prev.withColumn("_gap", gap), ["database_name"], ["last_seq", "piece_id"], "_gap", "_gaps", slicing)
    return marked.where(F.col("_gaps") == 0).drop("_reached", "_gap", "_gaps", "position")


def step_numbers(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Consecutive numbers from 1 per key in ``order`` (plans are short)."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))


def table_diff(base: DataFrame, now: DataFrame, keys: list[str]) -> DataFrame:
    """What turns ``base`` into ``now``: op ``row`` with the new values of keys
    that are new or differ in any column, ``tombstone`` for keys that are gone."""
    values = [c for c in now.columns if c not in keys]
    old, new = (t.select(*keys, F.struct(*values).alias(name)) for t, name in ((base, "_old"), (now, "_new")))
    op = F.when(F.col("_new").isNull(), "tombstone").otherwise("row").alias("op")
    return old.join(new, keys, "full_outer").where("NOT _old <=> _new").select(op, *keys, "_new.*")


def compare_tables(expected: DataFrame, actual: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Prove that a restored table is right: a one-row summary (row counts,
    duplicate keys in ``actual``, order-free checksums and whether all
    agree) and the rows that differ, each side against the other, repeats
    counted."""
    cols = expected.columns
    actual = actual.select(*cols)
    exp = expected.agg(F.count(F.lit(1)).alias("expected_rows"), checksum(cols).alias("expected_checksum"))
    act = actual.agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.count_distinct(*keys).alias("actual_keys"),
        checksum(cols).alias("actual_checksum"),
    )
    # Two one-row aggregates side by side.
    summary = exp.join(act, how="inner").withColumn(
        "agree",
        (F.col("expected_rows") == F.col("actual_rows"))
        & (F.col("actual_rows") == F.col("actual_keys"))
        & F.col("expected_checksum").eqNullSafe(F.col("actual_checksum")),
    )
    return summary, differing_rows(expected, actual)
