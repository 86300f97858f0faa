"""Time travel over a versioned table.

All reads start from ``Versioned.versions()``: current and history together,
exact repeated rows once, empty or reversed periods ignored. Each form is one
period predicate; the optimizer pushes it below the deduplication and into
both Parquet scans, so only qualifying rows are read and shuffled.

Bounds follow half-open periods ``[valid_from, valid_to)``:

=============  ==========================================
all versions   every version
as of x        valid_from <= x < valid_to
between a, b   valid_from <= b and valid_to > a
from a to b    valid_from < b and valid_to > a
contained in   valid_from >= a and valid_to <= b
just before x  valid_from < x <= valid_to
=============  ==========================================

"Just before" is the table at the last instant before ``x`` at any timestamp
precision, so no tick arithmetic is needed when two instants differ only in a
digit that the storage precision drops.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model import Versioned, ts_lit


def _t(x: str | datetime | Column) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, datetime):
        return ts_lit(x.isoformat(sep=" "))
    return ts_lit(x)


def _period(t: Versioned) -> tuple[Column, Column]:
    return F.col(t.spec.valid_from), F.col(t.spec.valid_to)


def hide_period(t: Versioned, df: DataFrame, with_period: bool) -> DataFrame:
    return df if with_period else df.drop(*t.spec.period)


def all_versions(t: Versioned, with_period: bool = True) -> DataFrame:
    return hide_period(t, t.versions(), with_period)


def as_of(t: Versioned, x, with_period: bool = True) -> DataFrame:
    vf, vt = _period(t)
    rows = t.versions(end_lo=_t(x)).where((vf <= _t(x)) & (vt > _t(x)))
    return hide_period(t, rows, with_period)


def between(t: Versioned, a, b, with_period: bool = True) -> DataFrame:
    vf, vt = _period(t)
    rows = t.versions(end_lo=_t(a)).where((vf <= _t(b)) & (vt > _t(a)))
    return hide_period(t, rows, with_period)


def from_to(t: Versioned, a, b, with_period: bool = True) -> DataFrame:
    vf, vt = _period(t)
    rows = t.versions(end_lo=_t(a)).where((vf < _t(b)) & (vt > _t(a)))
    return hide_period(t, rows, with_period)


def contained_in(t: Versioned, a, b, with_period: bool = True) -> DataFrame:
    vf, vt = _period(t)
    rows = t.versions(end_lo=_t(a), end_hi=_t(b)).where((vf >= _t(a)) & (vt <= _t(b)))
    return hide_period(t, rows, with_period)


def just_before(t: Versioned, x, with_period: bool = True) -> DataFrame:
    vf, vt = _period(t)
    rows = t.versions(end_lo=_t(x)).where((vf < _t(x)) & (vt >= _t(x)))
    return hide_period(t, rows, with_period)


def key_timeline(t: Versioned, key_values: list, columns: list[str] | None = None) -> DataFrame:
    """The versions of a short list of keys, ordered by key, end and start.

    The key list is a literal ``IN`` filter, pushed into both scans."""
    (key,) = t.spec.keys
    vf, vt = t.spec.period
    rows = t.versions().where(F.col(key).isin(key_values))
    if columns:
        rows = rows.select(*columns)
    return rows.orderBy(key, vt, vf)
