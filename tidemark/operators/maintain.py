"""History maintenance: validation, schema change, truncation, archival,
retention, coalescing of equal neighbours, and the change audit.

None of these creates versions. Operators that rewrite history return a new
``Versioned``; the caller stores it as a new table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import fingerprint
from tidemark.model import Versioned, end_col
from tidemark.operators.sequence import (
    Slicing,
    find_hot_keys,
    with_neighbors,
    with_running_max_before,
    with_running_sum,
)

RETENTION_UNITS = ("DAY", "WEEK", "MONTH", "YEAR")


def check_consistency(t: Versioned, slicing: Slicing | None = None) -> DataFrame:
    """Period faults of a versioned table, one row per
    ``(source, keys..., valid_from, valid_to, rule)``.

    ``null_period`` and ``reversed`` apply to any row, ``current_not_open`` to
    current rows not ending at ``END``, ``history_open`` to history rows that
    do. ``overlap`` marks a version that starts before the greatest end among
    the key's earlier versions, in order of the period and, for equal ones,
    history before current. Exact repeated rows of one table count once; empty,
    reversed and null periods take no part. Gaps are legal.
    """
    spec = t.spec
    keys = list(spec.keys)
    vf_name, vt_name = spec.period
    vf, vt = F.col(vf_name), F.col(vt_name)
    rows = t.stacked("source")
    row_rules = F.array(
        F.when(vf.isNull() | vt.isNull(), F.lit("null_period")),
        F.when(vf > vt, F.lit("reversed")),
        F.when((F.col("source") == "current") & (vt != end_col()), F.lit("current_not_open")),
        F.when((F.col("source") == "history") & (vt == end_col()), F.lit("history_open")),
    )
    per_row = rows.select(
        "source", *keys, vf_name, vt_name, F.explode(F.filter(row_rules, lambda r: r.isNotNull())).alias("rule")
    )
    # Overlaps only need the key, the period and the identity of the values,
    # so wide rows are reduced to a fingerprint before any shuffle.
    payload = spec.payload(t.current)
    slim = rows.select("source", *keys, vf_name, vt_name, fingerprint(payload).alias("_fp"))
    versions = slim.where(vf < vt).dropDuplicates().withColumn("_current", F.col("source") == "current")
    slicing = (slicing or Slicing.from_session(versions)).sampling(rows)
    flagged = with_running_max_before(
        versions, keys, [vf_name, vt_name, "_current"], vt_name, "_max_before", slicing
    ).where(vf < F.col("_max_before"))
    overlaps = flagged.select("source", *keys, vf_name, vt_name, F.lit("overlap").alias("rule"))
    return per_row.unionByName(overlaps).dropDuplicates()


def alter_column(t: Versioned, column: str, dtype: str) -> Versioned:
    """Retype ``column`` on both sides. Casts are ANSI, so a value that does
    not fit the new type fails the job instead of turning null."""
    spec = t.spec
    if column in spec.keys or column in spec.period:
        raise ValueError(f"cannot retype key or period column {column}")
    cast = {column: F.col(column).cast(dtype)}
    return t.with_tables(current=t.current.withColumns(cast), history=t.history.withColumns(cast))


def drop_column(t: Versioned, column: str) -> Versioned:
    """Remove ``column`` from both sides, past values included."""
    spec = t.spec
    if column in spec.keys or column in spec.period:
        raise ValueError(f"cannot drop key or period column {column}")
    return t.with_tables(current=t.current.drop(column), history=t.history.drop(column))


def truncate_history(t: Versioned) -> Versioned:
    """Discard all history; the current table stays as it is."""
    return t.with_tables(history=t.history.limit(0))


def archive_split(history: DataFrame, cutoff: Column, valid_to: str = "valid_to") -> tuple[DataFrame, DataFrame]:
    """Rows to archive (ending before ``cutoff``) and rows that stay."""
    old = F.coalesce(F.col(valid_to) < cutoff, F.lit(False))
    return history.where(old), history.where(~old)


def reattach(t: Versioned, archive: DataFrame, since: Column) -> tuple[Versioned, DataFrame, DataFrame]:
    """Let the live history reach back to ``since`` again.

    Archived rows that ended then or later return to it, and so do closed rows
    left in the current table. Returns the table, the attached rows with their
    ``source`` (``archive`` or ``current``), and what stays archived."""
    rest, back = archive_split(archive, since, t.spec.valid_to)
    is_open = F.col(t.spec.valid_to) == end_col()
    columns = t.current.columns
    attached = back.select(F.lit("archive").alias("source"), *columns).unionByName(
        t.current.where(~is_open).select(F.lit("current").alias("source"), *columns)
    )
    history = t.history_rows().unionByName(attached.drop("source"))
    return t.with_tables(current=t.current.where(is_open), history=history), attached, rest


def rewind(t: Versioned, at: Column) -> Versioned:
    """The table as it stood at ``at``, history included, as if nothing had been
    written since. Its retention is switched off.

    Versions that began later go, those that ended by then are history, and
    those live then are open again. If faulty data gives a key several of these,
    the last by period and values is current; the others end at ``at``."""
    spec = t.spec
    keys, columns = list(spec.keys), t.current.columns
    vf, vt = F.col(spec.valid_from), F.col(spec.valid_to)
    known = t.current.unionByName(t.history_rows()).where(vf <= at).dropDuplicates()
    live = known.where(vt > at).withColumn("_row", F.struct(*spec.period, *spec.payload(t.current)))
    last = live.groupBy(*keys).agg(F.max("_row").alias("_last"))
    current = last.select(*keys, "_last.*").withColumn(spec.valid_to, end_col()).select(*columns)
    passed = live.join(last, keys).where("_row < _last").withColumn(spec.valid_to, at).select(*columns)
    rewound = t.with_tables(current=current, history=known.where(vt <= at).unionByName(passed))
    return replace(rewound, retention=False)


def retention_cutoff(now: Column, count: Column | int | None, unit: Column | str | None) -> Column:
    """``now`` minus ``count`` units (calendar arithmetic, month ends clamp);
    null when the unit is not a finite one. Works on literals or columns."""
    unit_c = F.upper(F.lit(unit) if isinstance(unit, str) or unit is None else unit)
    count_c = F.lit(count) if isinstance(count, int) or count is None else count
    count_c = count_c.cast("int")
    return (
        F.when(unit_c == "DAY", F.timestamp_add("DAY", -count_c, now))
        .when(unit_c == "WEEK", F.timestamp_add("WEEK", -count_c, now))
        .when(unit_c == "MONTH", F.timestamp_add("MONTH", -count_c, now))
        .when(unit_c == "YEAR", F.timestamp_add("YEAR", -count_c, now))
    )


def expired(valid_to: str, cutoff: Column) -> Column:
    """A history row expires iff it ended before the cutoff."""
    return F.coalesce(F.col(valid_to) < cutoff, F.lit(False))


def apply_retention(t: Versioned, cutoff: Column) -> Versioned:
    """Expire history ending before ``cutoff``; current rows never expire, nor
    does the history of a table whose retention is switched off."""
    if not t.retention:
        return t
    return t.with_tables(history=t.history.where(~expired(t.spec.valid_to, cutoff)))


def coalesce_versions(t: Versioned, slicing: Slicing | None = None) -> DataFrame:
    """Merge runs of adjacent versions with identical payloads.

    Per key in ``valid_from`` order, a version joins the previous one's run
    when it starts exactly where the previous ended and every payload column
    is equal (null equal to null). Each run becomes one version from its
    first start to its last end, so every point-in-time answer is unchanged.
    """
    spec = t.spec
    keys = list(spec.keys)
    vf, vt = spec.period
    payload = spec.payload(t.current)
    v = t.versions()
    order = [vf, vt, *payload]
    slicing = find_hot_keys(v, keys, vf, (slicing or Slicing.from_session(v)).sampling(t.stacked()))
    prev = with_neighbors(
        v, keys, order, previous={"_p_vt": vt, **{f"_p_{c}": c for c in payload}}, slicing=slicing
    )
    same = F.col(vf) == F.col("_p_vt")
    for c in payload:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    starts = prev.withColumn("_start", F.when(F.col("_has_prev") & F.coalesce(same, F.lit(False)), 0).otherwise(1))
    starts = starts.select(*v.columns, "_start")
    runs = with_running_sum(starts, keys, order, "_start", "_run", slicing)
    merged = runs.groupBy(*keys, "_run").agg(
        *[F.first(c).alias(c) for c in payload], F.min(vf).alias(vf), F.max(vt).alias(vt)
    )
    return merged.select(*t.current.columns)


def audit_changes(t: Versioned, start: Column, end: Column, slicing: Slicing | None = None) -> DataFrame:
    """Inserts, updates and deletes read off the version history, with the
    values before and after each, for changes in ``[start, end)``.

    Per key in ``(valid_from, valid_to)`` order: the first version is an
    insert at its start; a later version is an update at its start when it
    begins at or before the previous end, else a delete at the previous end
    followed by an insert at its start; a last version that is closed is a
    delete at its end. The range is applied after the events are derived.
    """
    spec = t.spec
    keys = list(spec.keys)
    vf, vt = spec.period
    payload = spec.payload(t.current)
    v = t.versions()
    slicing = (slicing or Slicing.from_session(v)).sampling(t.stacked())
    nb = with_neighbors(
        v, keys, [vf, vt, *payload], previous={"_p_vt": vt, **{f"_p_{c}": c for c in payload}}, slicing=slicing
    )
    none = F.lit(None)

    def event(kind: str, at: Column, before: bool, after: bool) -> Column:
        fields = [F.lit(kind).alias("change_kind"), at.alias("changed_at")]
        fields += [(F.col(f"_p_{c}") if before else none).alias(f"before_{c}") for c in payload]
        fields += [(F.col(c) if after else none).alias(f"after_{c}") for c in payload]
        return F.struct(*fields)

    def event_this(kind: str, at: Column) -> Column:
        fields = [F.lit(kind).alias("change_kind"), at.alias("changed_at")]
        fields += [F.col(c).alias(f"before_{c}") for c in payload]
        fields += [none.alias(f"after_{c}") for c in payload]
        return F.struct(*fields)

    has_prev, has_next = F.col("_has_prev"), F.col("_has_next")
    adjoining = F.col(vf) <= F.col("_p_vt")
    events = F.array(
        F.when(~has_prev | ~adjoining, event("insert", F.col(vf), False, True)),
        F.when(has_prev & adjoining, event("update", F.col(vf), True, True)),
        F.when(has_prev & ~adjoining, event("delete", F.col("_p_vt"), True, False)),
        F.when(~has_next & (F.col(vt) != end_col()), event_this("delete", F.col(vt))),
    )
    out = nb.select(*keys, F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).select(
        *keys,
        "e.changed_at",
        "e.change_kind",
        *[F.col(f"e.before_{c}").cast(t.current.schema[c].dataType).alias(f"before_{c}") for c in payload],
        *[F.col(f"e.after_{c}").cast(t.current.schema[c].dataType).alias(f"after_{c}") for c in payload],
    )
    return out.where((F.col("changed_at") >= start) & (F.col("changed_at") < end))
