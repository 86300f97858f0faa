"""Repairing bad writes from history, and finding them.

An incident is a write at instant ``X`` that damaged many rows. The state to
restore is the table just before ``X``: each key's version with
``valid_from < X <= valid_to``. Three repairs exist:

* keep history: the pre-incident values become a *new* version at repair
  time, so the damage stays on record;
* erase history: the current row takes back the pre-incident values *and*
  start, and the versions that start or end at ``X`` are removed. A key whose
  remaining history would overlap the reopened version is refused, left as it
  was in both tables, and reported;
* keep edits: a three-way merge per column of the values before, at and after
  the incident undoes what the incident changed and nobody changed since.

All are joins on the key between the current table and the snapshot; the
snapshot has one row per key, so the joins are balanced whatever the size of
a key's history, and adaptive execution splits a hot key's history rows in
the history-side join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model import Versioned, end_col
from tidemark.operators import travel, writes


@dataclass(frozen=True)
class EraseResult:
    """Outcome of an erase-history repair."""

    table: Versioned
    refused: DataFrame


def snapshot_before(t: Versioned, x: Column) -> DataFrame:
    """The state to restore: per key, the version live at the last instant
    before ``x`` (period kept). Where overlapping history gives a key
    several such versions, the last one is taken, so a repair never opens two
    versions of one key."""
    return last_version(travel.just_before(t, x), t)


def last_version(versions: DataFrame, t: Versioned) -> DataFrame:
    """The last of each key's ``versions`` by start, end and then the other
    columns in the order of the table, nulls first."""
    last = F.max(F.struct(*t.spec.period, *t.spec.payload(t.current))).alias("_last")
    return versions.groupBy(*t.spec.keys).agg(last).select(*t.spec.keys, "_last.*").select(*t.current.columns)


def revert_keep_history(
    t: Versioned, x: Column, at: Column, before: DataFrame | None = None
) -> writes.WriteResult:
    """Every current row with a pre-incident version gets a new version at
    ``at`` carrying that version's values, even when they are equal; keys
    deleted since are not brought back and keys added since are untouched.
    ``before`` is ``snapshot_before(t, x)`` when the caller stored it already."""
    spec = t.spec
    before = snapshot_before(t, x) if before is None else before
    payload = spec.payload(t.current)
    return writes.update_from(t, before.select(*spec.keys, *payload), payload, at)


def merge_back(t: Versioned, x: Column, at: Column) -> DataFrame:
    """Undo the write at ``x`` column by column, keeping every edit made since.

    Per key, the version before ``x``, the one that starts at ``x`` and the
    current row are compared in every column that can be assigned (null equals
    null). A column that the write changed and nobody changed since gets its old
    value back. One that holds a third value by now is a conflict and stays.

    Returns a row per current row: ``old`` and ``new``, the row before and after
    the repair, the names of the ``restored`` columns, and the ``conflicts`` with
    the column's three values as text. A repaired row starts at ``at``."""
    spec, columns = t.spec, t.current.columns
    vf, vt = F.col(spec.valid_from), F.col(spec.valid_to)
    version = F.struct(*spec.period, *spec.payload(t.current))
    near = t.stacked().where(((vf < x) & (x <= vt)) | (vf == x)).groupBy(*spec.keys)
    near = near.agg(F.max(F.when(vf < x, version)).alias("b"), F.max(F.when(vf == x, version)).alias("i"))
    rows = t.current.select(*spec.keys, F.struct(*columns).alias("old")).join(near, [*spec.keys], "left")

    restored, conflicts, values = [], [], {}
    for c in spec.assignable(t.current):
        before, then, now = F.col(f"b.{c}"), F.col(f"i.{c}"), F.col(f"old.{c}")
        hit = F.col("b").isNotNull() & F.col("i").isNotNull() & ~before.eqNullSafe(then)
        undo = hit & now.eqNullSafe(then)
        values[c] = F.when(undo, before).otherwise(now)
        restored.append(F.when(undo, F.lit(c)))
        is_binary = t.current.schema[c].dataType.typeName() == "binary"
        shown = [(F.base64(v) if is_binary else v.cast("string")) for v in (before, then, now)]
        conflict = F.struct(F.lit(c).alias("column"), *(v.alias(n) for v, n in zip(shown, ("before", "at_incident", "now"))))
        conflicts.append(F.when(hit & ~now.eqNullSafe(then) & ~now.eqNullSafe(before), conflict))
    rows = rows.withColumns(
        {"restored": F.array_sort(F.array_compact(F.array(*restored))), "conflicts": F.array_sort(F.array_compact(F.array(*conflicts)))}
    )
    repaired = F.size("restored") > 0
    fixed = rows.select("old", "restored", "conflicts", *spec.keys, *(v.alias(c) for c, v in values.items()))
    fixed = fixed.withColumns({c: F.when(repaired, v).otherwise(F.col(f"old.{c}")) for c, v in spec.computed.items()})
    fixed = fixed.withColumns(
        {spec.valid_from: F.when(repaired, at).otherwise(F.col(f"old.{spec.valid_from}")),
         spec.valid_to: F.when(repaired, end_col()).otherwise(F.col(f"old.{spec.valid_to}"))}
    )
    return fixed.select("old", F.struct(*columns).alias("new"), "restored", "conflicts")


def deleted_since(t: Versioned, since: Column) -> DataFrame:
    """The last version of each key that was deleted at ``since`` or later: keys
    with history and no current row. Of several versions the last by end, start
    and the other columns counts; reversed periods don't."""
    spec = t.spec
    vf, vt = spec.period
    rows = t.history_rows().where(~F.coalesce(F.col(vf) > F.col(vt), F.lit(False)))
    last = F.max(F.struct(vt, vf, *spec.payload(t.current))).alias("_last")
    gone = rows.groupBy(*spec.keys).agg(last).join(t.current.select(*spec.keys), [*spec.keys], "left_anti")
    return gone.where(F.col(f"_last.{vt}") >= since).select(*spec.keys, "_last.*").select(*t.current.columns)


def _at_incident(t: Versioned, x: Column) -> Column:
    vf, vt = F.col(t.spec.valid_from), F.col(t.spec.valid_to)
    return F.coalesce((vf == x) | (vt == x), F.lit(False))


def purge_history(t: Versioned, where: Column) -> Versioned:
    """History without the rows matching ``where`` (a null match keeps the row)."""
    return t.with_tables(history=t.history.where(~F.coalesce(where, F.lit(False))))


def revert_erase_history(t: Versioned, x: Column, before: DataFrame | None = None) -> EraseResult:
    """Reopen each current key's pre-incident version with its original
    start and remove the versions that start or end at ``x``.

    A key is refused when a history row that remains after the removal ends
    after the reopened version's start; it is left unchanged in both tables
    and reported with the overlapping row. ``before`` is
    ``snapshot_before(t, x)`` when the caller stored it already."""
    spec = t.spec
    keys = list(spec.keys)
    vf, vt = spec.period
    payload = spec.payload(t.current)
    before = snapshot_before(t, x) if before is None else before
    reopen = t.current.select(*keys).join(
        before.select(*keys, *payload, F.col(vf).alias("_s_from")), keys, "inner"
    )
    at_x = _at_incident(t, x)
    hist = t.history_rows()
    remaining = hist.where(~at_x)
    overlapping = remaining.join(reopen.select(*keys, "_s_from"), keys, "inner").where(
        F.col(vt) > F.col("_s_from")
    )
    refused = overlapping.select(*hist.columns, F.col("_s_from").alias("reopened_from"))
    refused_keys = overlapping.select(*keys).distinct().withColumn("_refused", F.lit(True))
    accepted = reopen.join(refused_keys, keys, "left_anti")
    cur = t.current.join(
        accepted.withColumn("_hit", F.lit(True)).select(
            *keys, "_hit", "_s_from", *[F.col(c).alias(f"_s_{c}") for c in payload]
        ),
        keys,
        "left",
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new_current = cur.select(
        *keys,
        *[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in payload],
        F.when(hit, F.col("_s_from")).otherwise(F.col(vf)).alias(vf),
        F.when(hit, end_col()).otherwise(F.col(vt)).alias(vt),
    ).select(*t.current.columns)
    marked = hist.join(refused_keys, keys, "left")
    new_history = marked.where(~at_x | F.coalesce(F.col("_refused"), F.lit(False))).select(*hist.columns)
    return EraseResult(t.with_tables(current=new_current, history=new_history), refused)


def find_incidents(t: Versioned, min_share: float = 0.25) -> DataFrame:
    """Instants at which at least ``min_share`` of all keys had a history
    version end: ``(changed_at, keys_changed, share)``.

    The key count is one scalar aggregate; the per-instant distinct counts are
    an aggregation combined map-side, so an instant that touches every key
    does not load one task."""
    spec = t.spec
    (key,) = spec.keys
    n = t.current.select(key).unionByName(t.history_rows().select(key)).agg(F.count_distinct(key)).first()[0]
    if not n:
        return t.history_rows().select(
            F.col(spec.valid_to).alias("changed_at"), F.lit(0).cast("long").alias("keys_changed"),
            F.lit(0.0).alias("share"),
        ).limit(0)
    per_instant = (
        t.history_rows()
        .where(F.col(spec.valid_to).isNotNull())
        .groupBy(F.col(spec.valid_to).alias("changed_at"))
        .agg(F.count_distinct(key).alias("keys_changed"))
    )
    return per_instant.where(F.col("keys_changed") >= F.lit(n * min_share)).select(
        "changed_at", "keys_changed", (F.col("keys_changed") / F.lit(float(n))).alias("share")
    )


def incident_periods(t: Versioned, factor: float = 10, gap_minutes: int = 5) -> DataFrame:
    """Incidents that last: minutes in which at least ``factor`` times as many
    keys changed as in the median minute, joined to one incident as long as the
    next such minute starts within ``gap_minutes``.

    Returns per incident its first and last change, the keys that changed from
    its first to its last busy minute, quieter ones between them included, and
    the usual load. Repeated rows don't matter."""
    spec = t.spec
    (key,) = spec.keys
    ended = F.col(spec.valid_to)
    changes = t.history_rows().where(ended != end_col()).select(key, ended.alias("at"), F.date_trunc("minute", ended).cast("timestamp_ntz").alias("minute"))
    loads = changes.groupBy("minute").agg(F.count_distinct(key).alias("load"))
    usual = loads.agg(F.median("load").alias("usual_load"))
    # From here on at most one row per minute, whatever the size of the table.
    busy = loads.join(F.broadcast(usual), F.col("load") >= factor * F.col("usual_load"))
    # A session ends when the gap has passed: one tick more keeps a distance of exactly the gap together.
    spans = busy.groupBy(F.session_window("minute", f"{gap_minutes} minutes 1 microsecond"), "usual_load")
    spans = spans.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    minutes = spans.select("first", "usual_load", F.explode(F.expr("sequence(first, last, interval 1 minute)")).alias("minute"))
    found = changes.join(minutes, "minute").groupBy("first", "usual_load")
    found = found.agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count_distinct(key).alias("keys_changed"))
    return found.select("started_at", "ended_at", "keys_changed", "usual_load")


def state_diff(t: Versioned, a: Column, b: Column) -> DataFrame:
    """Per key live at ``a`` or ``b``: ``added``, ``removed``, ``changed`` or
    ``same``, with the sorted, comma-joined names of the payload columns
    whose values differ (null equal to null). Of several versions live at one
    instant the last counts, by period and then by the other columns."""
    spec = t.spec
    keys = list(spec.keys)
    payload = spec.payload(t.current)
    order = [spec.valid_from, spec.valid_to, *payload]

    def live(at: Column) -> DataFrame:
        last = travel.as_of(t, at).groupBy(*keys).agg(F.max(F.struct(*order)).alias("_last"))
        return last.select(*keys, "_last.*")

    at_a = live(a).select(*keys, *[F.col(c).alias(f"_a_{c}") for c in payload]).withColumn("_in_a", F.lit(True))
    at_b = live(b).select(*keys, *[F.col(c).alias(f"_b_{c}") for c in payload]).withColumn("_in_b", F.lit(True))
    both = at_a.join(at_b, keys, "full_outer")
    in_a, in_b = F.coalesce(F.col("_in_a"), F.lit(False)), F.coalesce(F.col("_in_b"), F.lit(False))
    diffs = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in payload]),
            lambda n: n.isNotNull(),
        )
    )
    changed = F.when(in_a & in_b, F.array_join(diffs, ",")).otherwise(F.lit(""))
    status = (
        F.when(~in_a, "added")
        .when(~in_b, "removed")
        .when(F.size(diffs) > 0, "changed")
        .otherwise("same")
    )
    return both.select(*keys, status.alias("status"), changed.alias("changed_columns"))
