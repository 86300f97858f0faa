"""Versioned writes as DataFrame transformations.

A write never changes a row in place. It splits the current table on the
write's predicate, closes the matched versions (``valid_to = at``) into
history, and opens their replacements at ``at``. Every row of one write shares
one ``at``, passed in by the caller so results are reproducible.

Predicates are split on ``coalesce(p, false)``: a row whose predicate is null
is not matched, and is kept, never dropped from both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model import Spec, Versioned, end_col
from tidemark.operators.sequence import Slicing, with_global_number, with_next


@dataclass(frozen=True)
class WriteResult:
    """The table after a write, plus what the write opened, closed and refused."""

    table: Versioned
    opened: DataFrame
    closed: DataFrame
    refused: DataFrame | None = None
    replaced: DataFrame | None = None


def _stamp(df: DataFrame, spec: Spec, valid_from: Column, valid_to: Column) -> DataFrame:
    return df.withColumns({spec.valid_from: valid_from, spec.valid_to: valid_to})


def _matches(where: Column | None) -> Column:
    return F.lit(True) if where is None else F.coalesce(where, F.lit(False))


def _recompute(df: DataFrame, spec: Spec) -> DataFrame:
    return df.withColumns(spec.computed) if spec.computed else df


def insert(t: Versioned, rows: DataFrame, at: Column) -> WriteResult:
    """Open new versions for ``rows`` (key and payload columns). Rows whose key
    is already in the current table are refused with rule ``duplicate_key``;
    history is untouched."""
    spec = t.spec
    keys = list(spec.keys)
    live = t.current.select(*keys)
    accepted = rows.join(live, keys, "left_anti")
    refused = rows.join(live, keys, "left_semi").withColumn("rule", F.lit("duplicate_key"))
    opened = _recompute(_stamp(accepted, spec, at, end_col()), spec).select(*t.current.columns)
    return WriteResult(t.with_tables(current=t.current.unionByName(opened)), opened, opened.limit(0), refused)


def update(t: Versioned, assignments: dict[str, Column], where: Column | None, at: Column) -> WriteResult:
    """Close the matched current versions at ``at`` and open replacements
    with ``assignments`` applied. All assignments see the old values."""
    spec = t.spec
    bad = set(assignments) & (set(spec.keys) | set(spec.period) | set(spec.computed))
    if bad:
        raise ValueError(f"cannot assign key, period or computed columns: {sorted(bad)}")
    hit = _matches(where)
    matched = t.current.where(hit)
    kept = t.current.where(~hit)
    closed = matched.withColumn(spec.valid_to, at)
    opened = _recompute(_stamp(matched.withColumns(assignments), spec, at, end_col()), spec)
    opened = opened.select(*t.current.columns)
    table = t.with_tables(current=kept.unionByName(opened), history=t.history_rows().unionByName(closed))
    return WriteResult(table, opened, closed)


def update_from(t: Versioned, source: DataFrame, columns: list[str], at: Column) -> WriteResult:
    """Joined update: every current row whose key has a row in ``source``
    (one row per key) gets a new version carrying the source's ``columns``,
    even when the values are equal. Other rows, and source keys that are not
    current, are left alone."""
    spec = t.spec
    keys = list(spec.keys)
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in columns]).withColumn(
        "_matched", F.lit(True)
    )
    joined = t.current.join(src, keys, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    matched = joined.where(hit)
    kept = joined.where(~hit).select(*t.current.columns)
    closed = matched.withColumn(spec.valid_to, at).select(*t.current.columns)
    opened = matched.withColumns({c: F.col(f"_src_{c}") for c in columns})
    opened = _recompute(_stamp(opened, spec, at, end_col()), spec).select(*t.current.columns)
    table = t.with_tables(current=kept.unionByName(opened), history=t.history_rows().unionByName(closed))
    return WriteResult(table, opened, closed)


def delete(t: Versioned, where: Column | None, at: Column) -> WriteResult:
    """Close the matched current versions at ``at`` with no successor. With
    no predicate the current table empties and history keeps everything."""
    spec = t.spec
    hit = _matches(where)
    closed = t.current.where(hit).withColumn(spec.valid_to, at)
    kept = t.current.where(~hit)
    table = t.with_tables(current=kept, history=t.history_rows().unionByName(closed))
    return WriteResult(table, closed.limit(0), closed)


def enable_versioning(df: DataFrame, spec: Spec, at: Column) -> Versioned:
    """Turn a plain table into a versioned one: every row opens at ``at`` and
    the history starts empty."""
    current = _stamp(df, spec, at, end_col())
    return Versioned(current, current.limit(0), spec, clean=True)


def edit_unversioned(t: Versioned, fix) -> Versioned:
    """Change current rows in place without recording versions: ``fix`` maps
    the current table to its corrected form and must keep the period."""
    fixed = fix(t.current)
    missing = set(t.current.columns) - set(fixed.columns)
    if missing:
        raise ValueError(f"the fix dropped columns: {sorted(missing)}")
    return t.with_tables(current=fixed.select(*t.current.columns))


def open_versions(
    t: Versioned,
    changes: DataFrame,
    ts: str,
    seq: str,
    op: str,
    deletes: tuple[str, ...] = ("D",),
    slicing: Slicing | None = None,
    until: str | None = None,
) -> DataFrame:
    """The versions a set of timed changes opens: per key in ``(ts, seq)``
    order, each non-delete change opens its after-image until the key's next
    change (or ``END``). Changes that carry that time already name its column
    as ``until``, and are not ordered again."""
    spec = t.spec
    keys = list(spec.keys)
    payload = spec.payload(t.current)
    seqd = changes.withColumn("_next_ts", F.col(until)) if until else with_next(changes, keys, [ts, seq], {"_next_ts": ts}, slicing)
    versions = seqd.where(~F.col(op).isin(*deletes)).select(
        *keys,
        *payload,
        F.col(ts).alias(spec.valid_from),
        F.coalesce(F.col("_next_ts"), end_col()).alias(spec.valid_to),
    )
    return versions.select(*t.current.columns)


def apply_changes(
    t: Versioned,
    changes: DataFrame,
    ts: str,
    seq: str,
    op: str,
    deletes: tuple[str, ...] = ("D",),
    slicing: Slicing | None = None,
    opened: DataFrame | None = None,
) -> WriteResult:
    """Apply many timed changes in one pass.

    ``changes`` carries the key, the change time ``ts``, a tie-breaking
    ``seq``, the operation ``op`` and the after-image payload. Per key, in
    ``(ts, seq)`` order, every change closes the previous open version at its
    ``ts``; a change whose op is not in ``deletes`` opens a version with its
    after-image, open until the key's next change. The caller drops changes
    earlier than the key's current start (system time only advances).

    Returns the touched keys' pre-change current rows with their new end in
    ``replaced``, everything closed (those rows plus the intermediate versions
    the feed opened and closed) in ``closed``, and every version the feed
    opened in ``opened``. A caller that has ``open_versions`` already
    passes it as ``opened`` so the ordering work is not repeated.
    """
    spec = t.spec
    keys = list(spec.keys)
    if opened is None:
        opened = open_versions(t, changes, ts, seq, op, deletes, slicing)
    first = changes.groupBy(*keys).agg(F.min(ts).alias("_first_ts"))
    cur = t.current
    closed_current = cur.join(first, keys, "inner").withColumn(spec.valid_to, F.col("_first_ts"))
    closed_current = closed_current.select(*cur.columns)
    untouched = cur.join(first, keys, "left_anti")
    is_open = F.col(spec.valid_to) == end_col()
    new_current = untouched.unionByName(opened.where(is_open))
    closed = closed_current.unionByName(opened.where(~is_open))
    table = t.with_tables(current=new_current, history=t.history_rows().unionByName(closed))
    return WriteResult(table, opened, closed, replaced=closed_current)


def assign_identity(rows: DataFrame, order: list[str], high_water_mark: int, out: str) -> DataFrame:
    """Generated keys: the n-th row in ``order`` (which must be total) gets
    ``high_water_mark + n``, consecutive with no gaps or repeats, numbered
    without gathering the rows in one task."""
    numbered = with_global_number(rows, order, "_n")
    return numbered.withColumn(out, F.lit(high_water_mark) + F.col("_n")).drop("_n")


def check_constraints(
    df: DataFrame,
    keys: list[str],
    not_null: list[str],
    max_length: dict[str, int],
) -> DataFrame:
    """Constraint report: one row per ``(keys..., rule, column_name)``.

    Rules are ``not_null``, ``too_long`` (characters, blanks counted) and
    ``duplicate_key`` (``column_name`` is the key column). Each row is checked
    on its own in one pass; duplicate keys need one aggregation.
    """
    checks = [
        F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name")))
        for c in not_null
    ] + [
        F.when(
            F.length(c) > n, F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name"))
        )
        for c, n in max_length.items()
    ]
    per_row = (
        df.select(*keys, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_v"))
        .select(*keys, "_v.rule", "_v.column_name")
    )
    dup = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*keys, F.lit("duplicate_key").alias("rule"), F.lit(keys[0]).alias("column_name"))
    )
    return per_row.unionByName(dup).dropDuplicates()
